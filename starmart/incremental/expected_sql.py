"""Expected results of the incremental jobs, as DuckDB SQL over the exported tables. Hash keys are excluded."""

from starmart.functions.expected_sql import label, sum_money
from starmart.plans.expected_sql import SALES, build_sales_sql
from starmart.quality.reconciliation import SALE_IDENTITY_COLUMNS

CURRENT_ORDERS = """
SELECT *, NULL::BIGINT AS last_update_id FROM raw_orders ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_status, order_purchase_timestamp, update_id
FROM (FROM order_updates QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1)
WHERE NOT is_deleted"""

CURRENT_SALES = build_sales_sql(f"({CURRENT_ORDERS})")

DAILY_SUMMARY = f"""
SELECT order_purchase_timestamp::DATE AS purchase_date, order_status, count(*) AS item_count,
       {sum_money("price")}::DOUBLE AS revenue, {sum_money("freight_value")}::DOUBLE AS freight
FROM raw_order_items JOIN ({CURRENT_ORDERS}) USING (order_id) GROUP BY 1, 2"""

BACKFILLED_TOTALS = f"""
SELECT date_trunc('month', purchase_date)::DATE AS month, order_status, count(*) AS item_count,
       {sum_money("price")}::DOUBLE AS revenue, {sum_money("freight")}::DOUBLE AS freight
FROM (FROM ({SALES}) WHERE (purchase_date BETWEEN '2024-01-01' AND '2024-06-30') IS NOT TRUE
      UNION ALL FROM ({CURRENT_SALES}) WHERE purchase_date BETWEEN '2024-01-01' AND '2024-06-30')
GROUP BY 1, 2"""

CHANGED_SALES = f"""
SELECT {", ".join(SALE_IDENTITY_COLUMNS)}, count(*) FILTER (WHERE is_old) AS old_rows,
       count(*) FILTER (WHERE NOT is_old) AS new_rows
FROM (SELECT *, true AS is_old FROM ({SALES}) UNION ALL SELECT *, false FROM ({CURRENT_SALES}))
GROUP BY ALL HAVING old_rows <> new_rows"""

_PRODUCT_STATES = """(
    (SELECT product_id, product_category_name, product_photos_qty, TIMESTAMP '1900-01-01' AS changed_at,
            NULL::BIGINT AS update_id
     FROM raw_products WHERE product_id IS NOT NULL QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY product_category_name DESC NULLS LAST, product_photos_qty DESC NULLS LAST))
    UNION ALL
    SELECT product_id, product_category_name, product_photos_qty, changed_at, update_id FROM product_updates)"""

CURRENT_PRODUCTS = f"""
SELECT product_id, min({label("product_category_name_english")}) AS category, product_photos_qty AS photo_count,
       update_id AS last_update_id,
       product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL) AS inserted
FROM (FROM {_PRODUCT_STATES}
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1)
LEFT JOIN raw_translation USING (product_category_name)
GROUP BY product_id, product_photos_qty, update_id"""

PLACEHOLDERS = f"""
SELECT product_id, item_rows, resolved_at IS NOT NULL AS resolved, resolved_at,
       coalesce(category, 'N/A') AS category, photo_count
FROM (SELECT product_id, count(*) AS item_rows FROM raw_order_items ANTI JOIN raw_products USING (product_id)
      WHERE product_id IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT product_id, min(exported_at) AS resolved_at FROM product_updates GROUP BY 1) USING (product_id)
LEFT JOIN ({CURRENT_PRODUCTS}) USING (product_id)"""


def _versions(timeline: str, key: str, tracked: str) -> str:
    return f"""
SELECT {key}, (row_number() OVER history)::INT AS version_no, {tracked}, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM (FROM ({timeline})
      QUALIFY row({tracked}) IS DISTINCT FROM lag(row({tracked})) OVER (PARTITION BY {key} ORDER BY valid_from))
WINDOW history AS (PARTITION BY {key} ORDER BY valid_from)"""


PRODUCT_VERSIONS = _versions(
    f"""SELECT product_id, changed_at AS valid_from, product_category_name AS category_name,
               product_photos_qty AS photo_count
        FROM {_PRODUCT_STATES}
        QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC) = 1""",
    "product_id",
    "category_name, photo_count",
)

ADDRESS_VERSIONS = _versions(
    """SELECT customer_unique_id, order_purchase_timestamp AS valid_from, customer_zip_code_prefix AS zip_prefix,
              customer_city AS city, customer_state AS state
       FROM raw_orders JOIN raw_customers USING (customer_id)
       WHERE customer_unique_id IS NOT NULL AND valid_from IS NOT NULL
       QUALIFY 1 = row_number() OVER (
           PARTITION BY customer_unique_id, valid_from
           ORDER BY zip_prefix DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST)""",
    "customer_unique_id",
    "zip_prefix, city, state",
)

SALES_AS_OF_PURCHASE = f"""
SELECT order_id, order_item_id, i.product_id, price, order_purchase_timestamp, past.version_no,
       past.category_name AS category_then, present.category_name AS category_now
FROM raw_order_items i JOIN raw_orders USING (order_id)
LEFT JOIN ({PRODUCT_VERSIONS}) past ON past.product_id = i.product_id AND past.valid_from <= order_purchase_timestamp
      AND order_purchase_timestamp < coalesce(past.valid_to, 'infinity')
LEFT JOIN ({PRODUCT_VERSIONS}) present ON present.product_id = i.product_id AND present.is_current"""
