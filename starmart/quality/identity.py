"""Identity resolution for buyers with multiple person IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import with_component
from starmart.operators.joins import join_skew_aware
from starmart.storage.scratch import materialize


def merge_identities(customers_df: DataFrame) -> DataFrame:
    """Assign each person ID the ``master_id`` and ``group_size`` of its connected component.

    Person IDs are connected when they share a customer ID. Each is linked only to the minimum person ID
    for that customer ID, which requires one edge per person instead of one per pair.
    """
    accounts_df = customers_df.select("customer_id", "customer_unique_id").dropna()
    shared_ids_df = (
        accounts_df.groupBy("customer_id")
        .agg(
            F.min("customer_unique_id").alias("smallest"),
            F.max("customer_unique_id").alias("greatest"),
        )
        .filter("smallest <> greatest")
    )
    edges_df = join_skew_aware(
        accounts_df, materialize(shared_ids_df), "customer_id"
    ).filter("customer_unique_id <> smallest")
    nodes_df = customers_df.select("customer_unique_id").dropna().distinct()
    components_df = with_component(
        nodes_df,
        "customer_unique_id",
        edges_df.select("customer_unique_id", "smallest").distinct(),
    )
    return components_df.selectExpr(
        "customer_unique_id", "component AS master_id", "component_size AS group_size"
    )
