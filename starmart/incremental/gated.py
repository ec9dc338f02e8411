"""Incrementally load a star schema from ZIP deliveries, each of which must pass the quality gate independently."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.incremental.deliveries import (
    DELIVERY_ID_COLUMN,
    build_delivery_stars,
    compute_mean_coordinates,
)
from starmart.incremental.dimensions import HASH_KEY_COLUMNS
from starmart.operators.joins import semi_join, anti_join, may_match, disable_broadcast
from starmart.plans.facts import FACT_KEYS, SALE_SCHEMA, get_sales_from_star
from starmart.plans.retail import ORDER_STATUSES, retail_model
from starmart.quality.gate import quality_report
from starmart.quality.rules import ForeignKey, Rule
from starmart.sources.archives import unpack_archives
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.storage import files
from starmart.storage.merges import AUTO_COMPACTION_THRESHOLD, MergeTable
from starmart.storage.scratch import Scratch
from starmart.storage.tables import AppendTable, BatchTable
from starmart.table_sets import Tables, run_concurrently


def build_delivery_rules(
    accepted_statuses: Sequence[str] = ORDER_STATUSES,
) -> list[Rule]:
    """Return the 13 standard rules, followed by the fact table's customer, seller and date foreign key rules."""
    standard, strict = (
        retail_model(accepted_statuses, strict=strict).gate_rules
        for strict in (False, True)
    )
    return [
        *standard,
        *(rule for rule in strict[len(standard) :] if isinstance(rule, ForeignKey)),
    ]


def _disable_dimension_broadcast(star: Tables) -> dict[str, DataFrame]:
    """Disable broadcasting of the customer, product and seller dimensions, which grow with each delivery."""
    return {
        name: disable_broadcast(df) if name in HASH_KEY_COLUMNS else df
        for name, df in star.items()
    }


class QualityGatedStar:
    """A stored star schema that accepts or rejects each archive as a whole.

    An accepted archive adds its fact rows and new dimension members and updates the mean coordinates, which are
    stored with their running sums and counts. No data from a rejected archive is loaded into the star schema.

    Attributes:
        verdicts: The validation result for each archive, with ``failed_rule_no`` and ``reason`` if it was rejected.
        refused_archives: The quarantined archives, with the same two columns.
        refused_sales: The fact rows of rejected archives, with dimension attributes instead of surrogate keys.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule]):
        self._spark = spark
        self._rules = rules
        self._finished = f"{folder}/finished_loads"
        self._fact = BatchTable(spark, f"{folder}/fact_sales", "load_no")
        self._geography = MergeTable(
            spark, f"{folder}/dim_geography", ["geo_key"], AUTO_COMPACTION_THRESHOLD
        )
        self._members = {
            name: AppendTable(spark, f"{folder}/{name}") for name in FACT_KEYS
        }
        self.verdicts = BatchTable(spark, f"{folder}/verdicts", "load_no")
        self.refused_archives = BatchTable(
            spark, f"{folder}/quarantine/archives", "load_no"
        )
        self.refused_sales = BatchTable(spark, f"{folder}/quarantine/sales", "load_no")

    def load(self, load_no: int, archives: DataFrame) -> bool:
        """Validate and ingest archives, unless this load has already completed. Returns whether the load ran.

        An interrupted load must be retried before any other load runs. Any ``archive_id`` already validated by an
        earlier load is skipped.

        Raises:
            ValueError: If a load with a higher number has already completed.
        """
        completed = [
            int(name)
            for name in files.list_matching_names(self._spark, f"{self._finished}/*")
        ]
        if load_no in completed:
            return False
        if completed:
            if load_no < max(completed):
                raise ValueError(
                    f"Load {load_no} comes after load {max(completed)}; give it a higher number."
                )
            archives = anti_join(
                archives,
                self.verdicts.read().filter(F.col("load_no") < load_no),
                DELIVERY_ID_COLUMN,
            )
        with Scratch(self._spark) as scratch:
            deliveries = unpack_archives(archives, SOURCE_SCHEMAS, scratch)
            existing_dims = {
                name: table.read()
                for name, table in self._members.items()
                if table.exists()
            }
            stars = build_delivery_stars(deliveries.tagged, existing_dims, scratch)
            rejected = self.verdicts.write(
                self._judge(stars, deliveries.receipts), load_no
            ).filter("reason IS NOT NULL")
            accepted = {
                name: df.join(rejected, DELIVERY_ID_COLUMN, "left_anti")
                for name, df in stars.items()
            }
            dims = _disable_dimension_broadcast(
                {
                    name: stars[name].drop(DELIVERY_ID_COLUMN).distinct()
                    for name in FACT_KEYS
                }
            )
            rejected_sales = get_sales_from_star(
                dims
                | {"fact_sales": stars["fact_sales"].join(rejected, DELIVERY_ID_COLUMN)}
            )
            run_concurrently(
                self._spark,
                partial(
                    self.refused_archives.write,
                    archives.join(rejected, DELIVERY_ID_COLUMN),
                    load_no,
                ),
                partial(self.refused_sales.write, rejected_sales, load_no),
                partial(
                    self._add_points,
                    accepted["dim_geography"].drop(DELIVERY_ID_COLUMN),
                    load_no,
                ),
                *(
                    partial(
                        self._add_members, name, accepted[name].drop(DELIVERY_ID_COLUMN)
                    )
                    for name in FACT_KEYS
                ),
            )
            self._fact.write(accepted["fact_sales"], load_no)
        files.write_text(self._spark, f"{self._finished}/{load_no}")
        return True

    def read(self) -> dict[str, DataFrame]:
        """Return the six tables by name. Fact rows also include ``archive_id`` and ``load_no``."""
        geography = self._geography.read().select(
            "zip_prefix", "latitude", "longitude", "geo_key"
        )
        dims = {name: table.read() for name, table in self._members.items()}
        return {"dim_geography": geography, **dims, "fact_sales": self._fact.read()}

    def all_sales(self) -> DataFrame:
        """Return accepted sales with current customer coordinates, and rejected sales with their failed rule."""
        star = self.read()
        coords = star["dim_geography"].selectExpr(
            "zip_prefix AS customer_zip_prefix",
            "latitude AS customer_latitude",
            "longitude AS customer_longitude",
        )
        accepted = get_sales_from_star(_disable_dimension_broadcast(star)).join(
            disable_broadcast(coords), "customer_zip_prefix", "left"
        )
        sales = accepted.unionByName(
            self.refused_sales.read(), allowMissingColumns=True
        )
        return sales.select(
            DELIVERY_ID_COLUMN,
            "failed_rule_no",
            *SALE_SCHEMA.names,
            *coords.columns[1:],
        )

    def _judge(self, stars: Tables, receipts: DataFrame) -> DataFrame:
        failures = (
            quality_report(stars, self._rules, within=[DELIVERY_ID_COLUMN])
            .filter("NOT passed")
            .groupBy(DELIVERY_ID_COLUMN)
        )
        first_failures = failures.agg(
            F.min("rule_no").alias("failed_rule_no"),
            F.expr(
                "min_by(concat(rule, ' on ', table_name, '.', column_name), rule_no) AS failed_rule"
            ),
        )
        results = receipts.join(first_failures, DELIVERY_ID_COLUMN, "left")
        return results.selectExpr(
            DELIVERY_ID_COLUMN,
            "failed_rule_no",
            "coalesce(problem, failed_rule) AS reason",
        )

    def _add_points(self, sums: DataFrame, load_no: int) -> None:
        if not self._geography.exists():
            self._geography.create(compute_mean_coordinates(sums), load_no)
        elif load_no > self._geography.last_batch():
            matched = semi_join(
                self._geography.read(), disable_broadcast(sums), "geo_key"
            )
            self._geography.upsert(
                compute_mean_coordinates(matched.unionByName(sums)), batch_id=load_no
            )

    def _add_members(self, name: str, members: DataFrame) -> None:
        table, key = self._members[name], FACT_KEYS[name]
        if table.exists():
            table.append(
                anti_join(
                    disable_broadcast(members.distinct()),
                    may_match(table.read(), members, key),
                    key,
                )
            )
        else:
            table.create(members.distinct())
