"""Model definition and build entry point for the marketplace sales star schema."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import dimensions
from starmart.plans.facts import (
    ITEM_DIMENSIONS,
    MEASURES,
    CustomerMatch,
    order_fact,
    sales_fact,
    get_sales_from_sources,
)
from starmart.plans.job import Destination, PublishResult, run
from starmart.plans.model import Dimension, Fact, Model
from starmart.quality.rules import (
    AcceptedValues,
    ForeignKey,
    NonNegative,
    NotNull,
    SameRowCount,
)
from starmart.sources.csv_text import ParserOptions
from starmart.sources.exports import read_sources
from starmart.sources.locations import SourceFormat, SourceLocation
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.table_sets import Tables

# Valid marketplace order statuses.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "invoiced",
    "processing",
    "unavailable",
    "approved",
    "created",
)

DIMENSIONS = (
    Dimension("dim_geography", "geo_key", dimensions.geography_dimension),
    Dimension(
        "dim_customer",
        "customer_key",
        dimensions.customer_dimension,
        points_at=["dim_geography"],
    ),
    Dimension("dim_product", "product_key", dimensions.product_dimension),
    Dimension(
        "dim_seller",
        "seller_key",
        dimensions.seller_dimension,
        points_at=["dim_geography"],
    ),
    Dimension("dim_date", "date_key", dimensions.purchase_date_dimension),
)

_PRODUCT_FOREIGN_KEY = ForeignKey("fact_sales", "product_key", "dim_product")
_OTHER_FACT_FOREIGN_KEYS = (
    ForeignKey("fact_sales", "customer_key", "dim_customer"),
    ForeignKey("fact_sales", "seller_key", "dim_seller"),
    ForeignKey("fact_sales", "date_key", "dim_date"),
)
# All foreign keys in the star schema: fact-to-dimension first, then dimension-to-dimension.
STAR_FOREIGN_KEYS = (
    _PRODUCT_FOREIGN_KEY,
    *_OTHER_FACT_FOREIGN_KEYS,
    ForeignKey("dim_customer", "geo_key", "dim_geography"),
    ForeignKey("dim_seller", "geo_key", "dim_geography"),
)


def retail_model(
    accepted_statuses: Sequence[str] = ORDER_STATUSES,
    match: CustomerMatch = CustomerMatch.ADDRESS,
    strict: bool = False,
) -> Model:
    """Define the sales star schema: five dimensions, one fact table and 13 data quality rules.

    Args:
        strict: Add five rules: the other three fact foreign keys, non-negative freight, and a row count
            check against the order items.
    """
    status_rule = AcceptedValues("fact_sales", "order_status", accepted_statuses)
    price_rule = NonNegative("fact_sales", "price")
    # An unmatched lookup leaves a null key, so rows can be quarantined without another join.
    reject_rules = {
        "unknown_product": NotNull("fact_sales", "product_key"),
        "bad_status": status_rule,
        "negative_price": price_rule,
    }
    strict_rules = (
        *_OTHER_FACT_FOREIGN_KEYS,
        NonNegative("fact_sales", "freight"),
        SameRowCount("fact_sales", "*", "order_items"),
    )
    return Model(
        sources=SOURCE_SCHEMAS,
        dimensions=DIMENSIONS,
        facts=[
            Fact("fact_sales", partial(sales_fact, match=match), MEASURES, reject_rules)
        ],
        rules=[
            _PRODUCT_FOREIGN_KEY,
            status_rule,
            price_rule,
            *(strict_rules if strict else ()),
        ],
    )


def order_model() -> Model:
    """Define a minimal star schema from orders and order items: the order fact table and the date dimension."""
    return Model(
        sources={name: SOURCE_SCHEMAS[name] for name in ("orders", "order_items")},
        dimensions=[
            dimension for dimension in DIMENSIONS if dimension.name == "dim_date"
        ],
        facts=[Fact("fact_orders", order_fact, measures=["revenue", "freight"])],
    )


def build_sales_star(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    profile_path: str,
    accepted_statuses: Sequence[str] = ORDER_STATUSES,
    *,
    source_format: SourceFormat = SourceFormat.CSV,
    file_names: Mapping[str, str] | None = None,
    parsers: Mapping[str, ParserOptions] | None = None,
    match: CustomerMatch = CustomerMatch.ADDRESS,
    strict: bool = False,
    quarantine: str | None = None,
) -> PublishResult:
    """Load the seven sources, build and validate the star schema, and write its JSON profile and six Parquet tables.

    See ``SourceLocation``, ``retail_model`` and ``Destination`` for the options.

    Raises:
        StarRejectedError: If any rule is violated. Existing output is left unchanged.
        MalformedRecordError: If a source parsed in fail-fast mode has a malformed record.
            Existing output is left unchanged.
    """
    model = retail_model(accepted_statuses, match, strict)
    location = SourceLocation(
        source_path, source_format, file_names or {}, parsers or {}
    )
    return run(
        spark, model, location, Destination(output_path, profile_path, quarantine)
    )


def with_dimension_members(sources: Tables) -> dict[str, DataFrame]:
    """Return the seven sources plus the dimensions required by ``get_sales_from_sources``.

    Adds the geography dimension, and the product and seller members without surrogate keys.
    """
    tables = dict(sources)
    tables["dim_geography"] = dimensions.geography_dimension(tables)
    tables["dim_product"] = dimensions.build_product_members(tables).distinct()
    tables["dim_seller"] = dimensions.build_seller_members(tables).distinct()
    return tables


def sales_of(
    sources: Tables, item_dimensions: Collection[str] = ITEM_DIMENSIONS
) -> DataFrame:
    """Build sales rows from the seven sources; see ``get_sales_from_sources``."""
    return get_sales_from_sources(with_dimension_members(sources), item_dimensions)


def read_sales(spark: SparkSession, data_dir: str, *item_dimensions: str) -> DataFrame:
    """Read sales from an export directory. Pass ``dim_product`` or ``dim_seller`` to include their attributes."""
    return sales_of(read_sources(spark, data_dir), item_dimensions)
