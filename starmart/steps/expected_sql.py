"""Expected results of the individual build steps, as DuckDB SQL over the exported tables."""

from starmart.functions.expected_sql import label, title_case
from starmart.plans.expected_sql import (
    ACCEPTED_STATUSES,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIMENSION_SIZES,
    SALES,
)
from starmart.profiling.expected_sql import STATISTICS

_PURCHASE_TIMESTAMP_COLUMN = "order_purchase_timestamp"
_LABEL_COLUMN = "product_category_name_english"

ITEM_MEASURES = "SELECT order_id, price, freight_value AS freight FROM raw_order_items"
ORDER_LINES = "SELECT DISTINCT order_id, order_item_id FROM raw_order_items"
COMPLETE_ORDERS = "SELECT * FROM raw_orders WHERE COLUMNS(*) IS NOT NULL"
ITEMS_WITH_NULL_PRODUCT_ID = "SELECT * FROM raw_order_items WHERE product_id IS NULL"
ORDERS_WITH_UNACCEPTED_STATUS = (
    f"SELECT * FROM raw_orders WHERE order_status NOT IN {ACCEPTED_STATUSES}"
)
ITEMS_WITH_NEGATIVE_PRICE = "SELECT * FROM raw_order_items WHERE price < 0"

ITEMS_WITH_ORDERS = "SELECT * FROM raw_order_items JOIN raw_orders USING (order_id)"
SELLERS_WITH_COORDINATES = f"SELECT * FROM raw_sellers LEFT JOIN ({DIM_GEOGRAPHY}) ON seller_zip_code_prefix = zip_prefix"
PRODUCTS_WITH_TRANSLATIONS = """
SELECT product_category_name, * EXCLUDE (product_category_name)
FROM raw_products LEFT JOIN raw_translation USING (product_category_name)"""
ORDERS_WITH_CALENDAR = f"SELECT * FROM raw_orders LEFT JOIN ({DIM_DATE}) ON {_PURCHASE_TIMESTAMP_COLUMN}::DATE = date"
ITEMS_WITH_UNKNOWN_PRODUCTS = (
    "SELECT * FROM raw_order_items ANTI JOIN raw_products USING (product_id)"
)
ITEMS_WITH_BUYERS = f"""
SELECT sold.*, customer_unique_id FROM ({ITEMS_WITH_ORDERS}) sold JOIN raw_customers USING (customer_id)"""

MEAN_AMOUNTS_BY_SELLER = """
SELECT seller_id, avg(price) AS price, avg(freight_value) AS freight_value FROM raw_order_items GROUP BY 1"""
DISTINCT_POINTS = "SELECT DISTINCT * FROM raw_geolocation"
ITEM_COUNTS = """
SELECT count(*) AS all_rows, count(*) - count(price) AS unpriced_rows,
       count(*) FILTER (WHERE price < 0) AS negative_rows
FROM raw_order_items"""
DISTINCT_ITEM_IDS = """
SELECT count(DISTINCT row(order_id)) AS order_ids, count(DISTINCT row(product_id)) AS product_ids,
       count(DISTINCT row(seller_id)) AS seller_ids
FROM raw_order_items"""
AMOUNT_SUMMARY = "\nUNION ALL ".join(
    f"SELECT '{name}' AS statistic, {name}(price)::DOUBLE AS price, {name}(freight_value)::DOUBLE AS freight_value "
    "FROM raw_order_items"
    for name in ("count", "mean", "stddev", "min", "max")
)
AMOUNT_PROFILE = f"""
SELECT column_name, {STATISTICS}
FROM (SELECT unnest(['price', 'freight_value']) AS column_name, unnest([price, freight_value]) AS x
      FROM raw_order_items)
GROUP BY 1"""


def _purchase_date_part_sql(date_part: str) -> str:
    return f"SELECT order_id, {_PURCHASE_TIMESTAMP_COLUMN}, {date_part} FROM raw_orders"


PURCHASE_DATES = _purchase_date_part_sql(f"{_PURCHASE_TIMESTAMP_COLUMN}::DATE AS date")
PURCHASE_YEARS = _purchase_date_part_sql(
    f"year({_PURCHASE_TIMESTAMP_COLUMN})::INT AS year"
)
PURCHASE_MONTHS = _purchase_date_part_sql(
    f"month({_PURCHASE_TIMESTAMP_COLUMN})::INT AS month"
)
PURCHASE_DAYS_OF_MONTH = _purchase_date_part_sql(
    f"day({_PURCHASE_TIMESTAMP_COLUMN})::INT AS day"
)
PURCHASE_QUARTERS = _purchase_date_part_sql(
    f"quarter({_PURCHASE_TIMESTAMP_COLUMN})::INT AS quarter"
)
PURCHASE_WEEKDAYS = _purchase_date_part_sql(
    f"strftime({_PURCHASE_TIMESTAMP_COLUMN}, '%a') AS weekday"
)


def _category_label_sql(expression: str) -> str:
    return f"SELECT product_id, {_LABEL_COLUMN}, {expression} AS label FROM ({PRODUCTS_WITH_TRANSLATIONS})"


SPACED_LABELS = _category_label_sql(f"replace({_LABEL_COLUMN}, '_', ' ')")
TITLE_CASE_LABELS = _category_label_sql(title_case(_LABEL_COLUMN))
DEFAULTED_LABELS = _category_label_sql(f"coalesce(nullif({_LABEL_COLUMN}, ''), 'N/A')")
READABLE_LABELS = _category_label_sql(label(_LABEL_COLUMN))

DIMENSION_KEY_COUNTS = f"SELECT *, row_count AS key_count FROM ({DIMENSION_SIZES})"
TABLE_ROW_COUNTS = (
    f"{DIMENSION_SIZES} UNION ALL SELECT 'fact_sales', count(*) FROM ({SALES})"
)
