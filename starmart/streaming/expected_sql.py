"""Expected results of the streaming jobs, as DuckDB SQL over the exported tables."""

from starmart.functions.expected_sql import sum_money
from starmart.plans.expected_sql import OPEN_STATUSES

_UPDATES = "(SELECT DISTINCT * FROM order_updates)"

SELLER_DAILY_SALES = f"""
SELECT order_purchase_timestamp::DATE AS purchase_date, seller_id, count(*) AS item_count,
       {sum_money("price")}::DOUBLE AS revenue, {sum_money("freight_value")}::DOUBLE AS freight
FROM raw_order_items JOIN raw_orders USING (order_id) WHERE purchase_date IS NOT NULL GROUP BY 1, 2"""

SELLER_VIOLATIONS = """
SELECT seller_id, count(*) AS checked_rows, count(*) FILTER (WHERE no_product) AS unknown_product,
       count(*) FILTER (WHERE no_order) AS unknown_order, count(*) FILTER (WHERE price < 0) AS negative_price,
       count(*) FILTER (WHERE no_product OR no_order OR price < 0) AS quarantined_rows,
       checked_rows - quarantined_rows AS accepted_rows
FROM (SELECT seller_id, price, NOT EXISTS (FROM raw_products p WHERE p.product_id = i.product_id) AS no_product,
             NOT EXISTS (FROM raw_orders o WHERE o.order_id = i.order_id) AS no_order
      FROM raw_order_items i)
GROUP BY 1"""

MATCHED_ITEMS = """
SELECT i.order_id, order_item_id, product_id, price, customer_id, order_status, order_purchase_timestamp,
       o.order_id IS NOT NULL AS matched
FROM raw_order_items i LEFT JOIN raw_orders o ON o.order_id = i.order_id"""

ORDER_MILESTONES = f"""
SELECT order_id, last(order_status ORDER BY changed_at, update_id) AS order_status,
       last(is_deleted ORDER BY changed_at, update_id) AS is_deleted, count(*) AS update_count,
       min(changed_at) FILTER (WHERE order_status = 'approved' AND NOT is_deleted) AS approved_at,
       min(changed_at) FILTER (WHERE order_status = 'shipped' AND NOT is_deleted) AS shipped_at,
       min(changed_at) FILTER (WHERE order_status = 'delivered' AND NOT is_deleted) AS delivered_at,
       date_sub('second', shipped_at, delivered_at) AS transit_seconds
FROM {_UPDATES} GROUP BY 1"""

STATUS_COUNTS = f"""
SELECT changed_at::DATE AS change_date, order_status,
       count(*) FILTER (WHERE exported_at <= changed_at + INTERVAL 72 HOUR) AS on_time_updates,
       count(*) - on_time_updates AS late_updates
FROM {_UPDATES} WHERE NOT is_deleted GROUP BY 1, 2"""

STALLED_UPDATES = f"""
SELECT update_id, order_id, order_status, changed_at,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS next_changed_at
FROM {_UPDATES}
QUALIFY NOT is_deleted AND order_status IN {OPEN_STATUSES}
    AND coalesce(next_changed_at, max(changed_at) OVER ()) > changed_at + INTERVAL 168 HOUR"""
