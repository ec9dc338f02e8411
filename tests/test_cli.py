"""Tests for the CLI, run in the shared Spark session."""

import pytest

from starmart.cli import main
from tests import shop


@pytest.fixture
def source(spark, tmp_path) -> str:
    for name, text in shop.CLEAN_FILES.items():
        (tmp_path / name).write_text(text)
    return str(tmp_path)


def test_build_publishes_star_and_portuguese_export(spark, source):
    path_args = [
        "--source",
        source,
        "--output",
        f"{source}/star",
        "--profile",
        f"{source}/profile",
    ]
    assert (
        main(["build", *path_args, "--match", "person", "--portuguese", f"{source}/pt"])
        == 0
    )
    fact_df = spark.read.parquet(f"{source}/pt/Fato_Vendas")
    assert fact_df.columns[4:] == ["id_pedido", "preco", "valor_frete", "status_pedido"]
    assert (
        fact_df.count() == spark.read.parquet(f"{source}/star/fact_sales").count() == 4
    )


def test_gate_enforces_accepted_statuses_from_settings_file(source, tmp_path, caplog):
    yaml = pytest.importorskip("yaml")
    config = {
        "data": {
            "source_path": source,
            "output_path": f"{source}/star",
            "profiling_path": f"{source}/profile",
        },
        "data_quality": {"accepted_order_status": ["delivered"]},
    }
    (tmp_path / "settings.yaml").write_text(yaml.safe_dump(config))
    assert main(["build", "--settings", f"{source}/settings.yaml"]) == 1
    assert "accepted_values on fact_sales.order_status: 1" in caplog.text
    assert not (tmp_path / "star").exists() and not (tmp_path / "profile").exists()


def test_parser_options_are_passed_to_source_readers(source, tmp_path, caplog):
    path_args = [
        "--source",
        source,
        "--output",
        f"{source}/star",
        "--profile",
        f"{source}/profile",
    ]
    assert (
        main(
            [
                "build",
                *path_args,
                "--time-format",
                "orders",
                "yyyy-MM-dd HH:mm:ss",
                "--fail-fast",
                "orders",
            ]
        )
        == 1
    )
    assert "2024-02-03T11:00:00" in caplog.text and not (tmp_path / "star").exists()


def test_listed_job_can_be_run(spark, exports, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "check_value_ranges" in capsys.readouterr().out
    assert (
        main(["run", "check_value_ranges", exports, "--output", f"{tmp_path}/ranges"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/ranges").count() == 5


@pytest.mark.parametrize(
    "arguments",
    [[], ["build", "--source", "somewhere"], ["run", "no_such_job", "somewhere"]],
)
def test_invalid_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert "error:" in capsys.readouterr().err
