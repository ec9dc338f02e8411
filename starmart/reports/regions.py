"""Geographic reports on trade flows, freight, demand and seller coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import from_cents
from starmart.operators.joins import join_null_safe, join_skew_aware
from starmart.operators.ordered import exact_median
from starmart.operators.spatial import find_nearest_site, find_sites_within_radius
from starmart.plans.routes import ROUTE_COLUMNS, with_distance
from starmart.reports import measures
from starmart.reports.measures import delivered
from starmart.storage.scratch import materialize, materialize_all


def _get_geocoded_prefixes(dim_geography: DataFrame) -> DataFrame:
    return dim_geography.select("zip_prefix", "latitude", "longitude").dropna()


def summarize_trade_flows(sales: DataFrame) -> DataFrame:
    """Aggregate delivered sales by seller and customer state, with each flow's share of the customer state's items."""
    flows = (
        delivered(sales)
        .groupBy("seller_state", "customer_state")
        .agg(
            measures.item_count(),
            measures.order_count(),
            measures.revenue(),
            measures.freight(),
        )
    )
    inbound_total = F.sum("item_count").over(Window.partitionBy("customer_state"))
    return flows.withColumn("inbound_share", F.col("item_count") / inbound_total)


def summarize_freight_by_distance_band(
    sales: DataFrame, dim_geography: DataFrame, band_km: int = 250
) -> DataFrame:
    """Compute mean and median freight of delivered sales per distance band; unknown distances form a null band."""
    band = (
        (F.floor(F.col("distance_km") / band_km) * band_km).cast("int").alias("band_km")
    )
    sales_with_distance = with_distance(
        delivered(sales).select(*ROUTE_COLUMNS, "freight"), dim_geography
    )
    banded = materialize(sales_with_distance.select(band, "distance_km", "freight"))
    means = banded.groupBy("band_km").agg(
        measures.item_count(),
        F.avg("distance_km").alias("mean_distance_km"),
        F.avg("freight").alias("mean_freight"),
    )
    return join_null_safe(
        means,
        exact_median(banded, ["band_km"], "freight", "median_freight"),
        ["band_km"],
        "left",
    )


def build_demand_grid(
    sales: DataFrame, dim_geography: DataFrame, cells_per_degree: int = 2
) -> DataFrame:
    """Compute delivered sales, distinct buyers and the top category per grid cell, based on customer location."""
    cell_keys = ["cell_lat", "cell_lng"]
    cells = _get_geocoded_prefixes(dim_geography).select(
        F.col("zip_prefix").alias("customer_zip_prefix"),
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_lng"),
    )
    category_keys = [*cell_keys, "category"]
    buyer_keys = [*cell_keys, "customer_unique_id"]
    subtotals = (
        join_skew_aware(delivered(sales), cells, "customer_zip_prefix")
        .groupingSets(
            [category_keys, buyer_keys], *cell_keys, "category", "customer_unique_id"
        )
        .agg(
            measures.item_count(),
            measures.revenue_cents(),
            (F.grouping("category") == 0).alias("by_category"),
        )
    )
    top_category = F.min(
        F.when(F.isnotnull("category"), F.struct(-F.col("item_count"), "category"))
    )
    return subtotals.groupBy(*cell_keys).agg(
        F.expr("sum(item_count) FILTER (WHERE by_category) AS item_count"),
        F.count("customer_unique_id").alias("buyer_count"),
        from_cents(F.expr("sum(cents) FILTER (WHERE by_category)")).alias("revenue"),
        top_category["category"].alias("top_category"),
    )


def _build_seller_sites(sellers: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Group sellers by their set of zip prefixes, and return one site per group and geocoded prefix.

    The sites of a group with multiple prefixes share a ``roaming_id`` to prevent double counting.
    """
    valid_sellers = sellers.selectExpr(
        "seller_id", "seller_zip_code_prefix AS zip_prefix"
    ).dropna()
    prefix_sets = valid_sellers.groupBy("seller_id").agg(
        F.sort_array(F.collect_set("zip_prefix")).alias("prefixes")
    )
    groups = prefix_sets.groupBy("prefixes").agg(
        F.min("seller_id").alias("seller_id"), F.count("*").alias("sellers")
    )
    roaming_id_expr = "if(size(prefixes) > 1, seller_id, NULL) AS roaming_id"
    sites = groups.selectExpr(
        "explode(prefixes) AS zip_prefix", "seller_id", "sellers", roaming_id_expr
    )
    return sites.join(
        coordinates.toDF("zip_prefix", "site_latitude", "site_longitude"), "zip_prefix"
    ).drop("zip_prefix")


def compute_seller_coverage(
    customers: DataFrame,
    sellers: DataFrame,
    dim_geography: DataFrame,
    radius_km: int = 100,
) -> DataFrame:
    """For each geocoded customer prefix, find the nearest seller at any distance and count those within the radius."""
    coordinates = materialize(_get_geocoded_prefixes(dim_geography))
    customer_counts = customers.groupBy(
        F.col("customer_zip_code_prefix").alias("zip_prefix")
    ).agg(F.count_distinct("customer_unique_id").alias("customer_count"))
    prefixes, sites = materialize_all(
        customer_counts.join(coordinates, "zip_prefix"),
        _build_seller_sites(sellers, coordinates),
    )
    covered = materialize(
        find_sites_within_radius(prefixes, sites, radius_km)
        .groupBy("zip_prefix", "roaming_id")
        .agg(
            F.min(F.struct("distance_km", "seller_id")).alias("closest"),
            F.expr("if(roaming_id IS NULL, sum(sellers), max(sellers)) AS sellers"),
        )
        .groupBy("zip_prefix")
        .agg(F.min("closest").alias("closest"), F.sum("sellers").alias("in_reach"))
        .select("zip_prefix", "closest.*", "in_reach")
    )
    uncovered = prefixes.join(covered, "zip_prefix", "left_anti")
    fallback_matches = find_nearest_site(
        uncovered, "zip_prefix", sites, "seller_id", finest_km=2 * radius_km
    )
    return prefixes.join(
        covered.unionByName(fallback_matches, allowMissingColumns=True),
        "zip_prefix",
        "left",
    ).selectExpr(
        "zip_prefix",
        "customer_count",
        "seller_id AS nearest_seller_id",
        "distance_km AS nearest_km",
        f"coalesce(in_reach, 0) AS sellers_within_{radius_km}km",
    )
