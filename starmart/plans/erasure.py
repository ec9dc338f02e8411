"""Apply customer erasure requests to a persisted star schema while retaining all sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import join_skew_aware, semi_join, anti_join
from starmart.operators.keys import with_stable_key
from starmart.plans.facts import SALE_SCHEMA, join_dimension_attributes
from starmart.plans.job import alter_star, read_star
from starmart.plans.retail import STAR_FOREIGN_KEYS, retail_model
from starmart.quality.gate import enforce, quality_report
from starmart.quality.rules import OptionalForeignKey, Unique
from starmart.storage.scratch import Scratch
from starmart.table_sets import Tables

_PERSON = "customer_unique_id"
_KEY = "customer_key"
_KEY_RULES = (
    Unique("dim_customer", _KEY),
    *(OptionalForeignKey(fk.table, fk.column, fk.parent) for fk in STAR_FOREIGN_KEYS),
)


def _anonymize_customers(
    star: Tables, customer_ids: DataFrame, scratch: Scratch
) -> Tables:
    customers = star["dim_customer"]
    fact = star["fact_sales"]
    grain = customers.drop(_KEY).schema
    null_row = customer_ids.sparkSession.range(1).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in grain)
    )
    anonymous_member = scratch.keep(
        with_stable_key(null_row, _KEY, grain.names, customers)
    )
    anonymous_key = F.lit(anonymous_member.first()[_KEY]).cast("long")
    erased_keys = scratch.keep(semi_join(customers, customer_ids, _PERSON).select(_KEY))
    retained_customers = anti_join(customers, erased_keys, _KEY).filter(
        F.col(_KEY) != anonymous_key
    )
    remapped_fact = join_skew_aware(
        fact, erased_keys.withColumn("_new_key", anonymous_key), _KEY, "left"
    )
    return {
        "dim_customer": retained_customers.unionByName(anonymous_member),
        "fact_sales": remapped_fact.withColumn(_KEY, F.coalesce("_new_key", _KEY)).drop(
            "_new_key"
        ),
    }


def erase_customers(
    spark: SparkSession, output_path: str, customer_ids: DataFrame
) -> Tables:
    """Delete all customer rows with the given ``customer_unique_id`` values and return the updated star schema.

    Their sales are remapped to a single anonymous customer with all-null attributes, and no file in the star
    schema retains their IDs or former keys. Null, unknown and duplicate IDs are harmless. The operation is
    idempotent; rerun it to complete an interrupted erasure. Sources, quarantined data and exports are not modified.

    Raises:
        QualityGateError: If the persisted star schema has an orphaned foreign key.
    """
    with Scratch(spark) as scratch:
        alter_star(
            spark,
            retail_model(),
            output_path,
            lambda star: _anonymize_customers(star, customer_ids, scratch),
        )
    star = read_star(spark, retail_model(), output_path)
    enforce(quality_report(star, _KEY_RULES))
    return star


def sales_with_erased_flag(star: Tables) -> DataFrame:
    """Return sales with an ``erased`` flag for erased customers. It is false if a sale never had a customer."""
    is_erased = F.isnotnull(_KEY) & F.isnull(_PERSON)
    return join_dimension_attributes(star).select(
        *SALE_SCHEMA.names, is_erased.alias("erased")
    )
