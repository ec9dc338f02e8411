"""The command line: build the sales star, list the other jobs, or run one of them."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.facts import CustomerMatch
from starmart.plans.portuguese import export_in_portuguese
from starmart.plans.retail import ORDER_STATUSES, build_sales_star
from starmart.quality.gate import QualityGateError
from starmart.session import start_session
from starmart.sources.csv_text import Binding, ParserOptions
from starmart.sources.locations import SourceFormat
from starmart.sources.typed_rows import MalformedRecordError

JOB_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "profiling",
    "incremental",
    "streaming",
    "reports",
    "learning",
    "steps",
)
# Maps each build option to its dotted key path in the config file.
CONFIG_KEY_PATHS = {
    "source": "data.source_path",
    "output": "data.output_path",
    "profile": "data.profiling_path",
    "statuses": "data_quality.accepted_order_status",
    "master": "spark.master",
    "app_name": "spark.app_name",
    "log_level": "log_level",
}

Job = Callable[[SparkSession, str], DataFrame]

_log = logging.getLogger(__name__)


def discover_jobs(package: str) -> dict[str, Job]:
    """Return the public functions of a package's ``queries`` module, each of which runs on an export directory."""
    module = importlib.import_module(f"starmart.{package}.queries")
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def load_config(path: str) -> dict:
    """Load build options from a YAML config file. PyYAML is required only by this function."""
    try:
        import yaml
    except ImportError as exc:
        raise SystemExit(
            "Reading a settings file needs PyYAML; pass the settings as options instead."
        ) from exc
    config = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    options = {}
    for option, key_path in CONFIG_KEY_PATHS.items():
        value = config
        for key in key_path.split("."):
            value = (value or {}).get(key)
        if value is not None:
            options[option] = value
    return options


def _build_parser_options(args: argparse.Namespace) -> dict[str, ParserOptions]:
    return {
        source: ParserOptions(
            binding=Binding.HEADER if source in args.by_header else args.format.binding,
            time_formats=[
                pattern for name, pattern in args.time_format if name == source
            ],
            fail_fast=source in args.fail_fast,
        )
        for source in {*args.by_header, *args.fail_fast, *dict(args.time_format)}
    }


def _build(args: argparse.Namespace) -> None:
    published = build_sales_star(
        start_session(args.app_name, args.master),
        args.source,
        args.output,
        args.profile,
        args.statuses,
        source_format=args.format,
        file_names=dict(args.file),
        parsers=_build_parser_options(args),
        match=args.match,
        strict=args.strict,
        quarantine=args.quarantine,
    )
    if args.portuguese:
        export_in_portuguese(published.star, args.portuguese)
    _log.info("Published %s in %s", ", ".join(published.star), args.output)


def _list(args: argparse.Namespace) -> None:
    for package in JOB_PACKAGES:
        print(f"\n{package}")
        for name, job in discover_jobs(package).items():
            print(f"  {name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    result = args.job(start_session(args.app_name, args.master), args.exports)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _job_named(name: str) -> Job:
    for package in JOB_PACKAGES:
        if job := discover_jobs(package).get(name):
            return job
    raise argparse.ArgumentTypeError(
        f"there is no job {name!r}; the command 'list' shows them all"
    )


def _add_build_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--settings",
        help="YAML file with defaults for the locations, statuses and session",
    )
    parser.add_argument("--source", help="where the seven sources lie")
    parser.add_argument("--output", help="folder for the six Parquet tables")
    parser.add_argument("--profile", help="folder for the JSON profile")
    parser.add_argument(
        "--format",
        type=SourceFormat,
        choices=list(SourceFormat),
        default=SourceFormat.CSV,
    )
    parser.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "NAME"),
        help="a source's own file name",
    )
    parser.add_argument(
        "--by-header",
        nargs="+",
        default=[],
        metavar="SOURCE",
        help="bind these sources by name",
    )
    parser.add_argument(
        "--time-format",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "PATTERN"),
        help="a form of its times",
    )
    parser.add_argument(
        "--fail-fast",
        nargs="+",
        default=[],
        metavar="SOURCE",
        help="refuse their malformed records",
    )
    parser.add_argument(
        "--statuses",
        nargs="+",
        default=ORDER_STATUSES,
        help="the accepted order statuses",
    )
    parser.add_argument(
        "--match",
        type=CustomerMatch,
        choices=list(CustomerMatch),
        default=CustomerMatch.ADDRESS,
    )
    parser.add_argument(
        "--strict", action="store_true", help="check 18 rules instead of 13"
    )
    parser.add_argument(
        "--quarantine", help="set bad fact rows aside in this folder instead of failing"
    )
    parser.add_argument(
        "--portuguese",
        help="also export the star to this folder under Portuguese names",
    )


def _build_arg_parser(build_defaults: dict) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument("--app-name", default="starmart")
    common.add_argument("--log-level", default="INFO")
    subparsers = parser.add_subparsers(required=True)

    build = subparsers.add_parser(
        "build",
        parents=[common],
        help="build, check, profile and publish the sales star",
    )
    _add_build_options(build)
    build.set_defaults(command=_build, **build_defaults)

    subparsers.add_parser(
        "list", parents=[common], help="say what each job does"
    ).set_defaults(command=_list)

    run = subparsers.add_parser(
        "run", parents=[common], help="run a job on a folder of exported tables"
    )
    run.add_argument("job", type=_job_named)
    run.add_argument("exports", help="folder with raw_<source>.parquet and the feeds")
    run.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    run.set_defaults(command=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 on a quality gate failure or a malformed record."""
    parser = _build_arg_parser({})
    args = parser.parse_args(argv)
    if args.command is _build:
        if args.settings:
            args = _build_arg_parser(load_config(args.settings)).parse_args(argv)
        if not (args.source and args.output and args.profile):
            parser.error(
                "the build needs --source, --output and --profile, or a settings file that names them"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(args.log_level.upper())
    try:
        args.command(args)
    except (QualityGateError, MalformedRecordError) as exc:
        _log.error("%s", exc)
        return 1
    return 0
