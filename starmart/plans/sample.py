"""Star schema sampling for development, preserving referential integrity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.operators.joins import semi_join, union_all
from starmart.plans.facts import FACT_KEYS
from starmart.storage.sinks import write_table, write_tables
from starmart.table_sets import Tables

SAMPLE_RATE = 0.1
SAMPLE_SEED = 1
_SAMPLE_HASH_BITS = 53


def is_sampled(
    id_column: str, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED
) -> Column:
    """Return a hash-based predicate that selects each non-null ID with probability ``rate``.

    For a fixed seed, a higher rate selects a superset of the IDs selected at a lower rate.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"The rate must lie from 0 to 1, not at {rate}.")
    id_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_column), 64 - _SAMPLE_HASH_BITS
    )
    return F.isnotnull(id_column) & (id_hash < int(rate * 2**_SAMPLE_HASH_BITS))


def write_buyer_sample(
    star: Tables, output_path: str, rate: float = SAMPLE_RATE, seed: int = SAMPLE_SEED
) -> Tables:
    """Write the fact rows for a sample of buyers, and only the dimension rows they reference."""
    sampled_customers = star["dim_customer"].filter(
        is_sampled("customer_unique_id", rate, seed)
    )
    fact = write_table(
        semi_join(star["fact_sales"], sampled_customers, "customer_key"),
        f"{output_path}/fact_sales",
    )
    dimensions = write_tables(
        {name: semi_join(star[name], fact, key) for name, key in FACT_KEYS.items()},
        output_path,
    )
    geo_keys = union_all(
        dimensions[name].select("geo_key") for name in ("dim_customer", "dim_seller")
    )
    geography = write_table(
        semi_join(star["dim_geography"], geo_keys, "geo_key"),
        f"{output_path}/dim_geography",
    )
    return {"dim_geography": geography, **dimensions, "fact_sales": fact}
