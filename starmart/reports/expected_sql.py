"""Reference DuckDB queries over the exported tables that define expected report results, favoring clarity over speed."""

from starmart.functions.expected_sql import distance_km, sum_money
from starmart.plans.expected_sql import (
    ACCEPTED_STATUSES,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    SALES,
)

_DATED_SALES = f"""(
    SELECT *, year(purchase_date)::INT AS year, date_trunc('month', purchase_date)::DATE AS month FROM ({SALES}))"""
_DELIVERED_SALES = f"(FROM {_DATED_SALES} WHERE order_status = 'delivered')"
_REVENUE = f"{sum_money('price')}::DOUBLE AS revenue"
_FREIGHT = f"{sum_money('freight')}::DOUBLE AS freight"
_GEOCODED_PREFIXES = (
    f"(FROM ({DIM_GEOGRAPHY}) WHERE zip_prefix + latitude + longitude IS NOT NULL)"
)

SALES_BY_QUARTER_AND_CATEGORY = f"""
SELECT year, quarter(purchase_date)::INT AS quarter, category, count(*) AS item_count, {_REVENUE}, {_FREIGHT}
FROM {_DELIVERED_SALES} WHERE purchase_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""

SALES_CUBE = f"""
SELECT grouping(year, category, customer_state)::INT AS rolled_up, year, category, customer_state,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS buyer_count, {_REVENUE}
FROM {_DATED_SALES} GROUP BY CUBE (year, category, customer_state) HAVING count(*) > 0"""

MONTHLY_GROWTH = f"""
WITH monthly AS (
    SELECT category, month, {sum_money("price")} AS total
    FROM {_DELIVERED_SALES} WHERE category IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2)
SELECT m.category, m.month, m.total::DOUBLE AS revenue, coalesce(p.total, 0)::DOUBLE AS previous_month_revenue,
       coalesce(y.total, 0)::DOUBLE AS previous_year_revenue,
       (sum(m.total) OVER (PARTITION BY m.category, year(m.month) ORDER BY m.month))::DOUBLE AS year_to_date_revenue,
       CASE WHEN y.total > 0 THEN m.total / y.total END AS year_ratio
FROM monthly m
LEFT JOIN monthly p ON p.category = m.category AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.category = m.category AND y.month = m.month - INTERVAL 1 YEAR"""

ROLLING_BY_STATE = f"""
WITH sold AS (FROM {_DELIVERED_SALES} WHERE customer_state IS NOT NULL AND purchase_date IS NOT NULL)
SELECT d.customer_state, d.purchase_date, {sum_money("price", "s.purchase_date = d.purchase_date")}::DOUBLE AS revenue,
       {sum_money("price")}::DOUBLE AS revenue_28d, count(DISTINCT customer_unique_id) AS buyers_28d
FROM (SELECT DISTINCT customer_state, purchase_date FROM sold) d
JOIN sold s ON s.customer_state = d.customer_state AND s.purchase_date BETWEEN d.purchase_date - 27 AND d.purchase_date
GROUP BY 1, 2"""

WEEKDAY_SALES = f"""
SELECT d.year, weekday, count(DISTINCT date) AS day_count, count(DISTINCT order_id) AS order_count, {_REVENUE},
       revenue / day_count AS revenue_per_day
FROM ({DIM_DATE}) d LEFT JOIN {_DELIVERED_SALES} ON purchase_date = date GROUP BY 1, 2"""

_STATUS_COLUMNS = {
    status: f"order_status = '{status}'" for status in ACCEPTED_STATUSES
} | {
    "other": f"order_status NOT IN {ACCEPTED_STATUSES}",
    "missing": "order_status IS NULL",
    "total": "true",
}
_STATUS_TOTALS = ", ".join(
    f"{sum_money('price', condition)}::DOUBLE AS {name}"
    for name, condition in _STATUS_COLUMNS.items()
)
REVENUE_BY_STATUS = f"SELECT month, {_STATUS_TOTALS} FROM {_DATED_SALES} GROUP BY 1"

BEST_SELLERS = f"""
SELECT year, category,
       (row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, product_id))::INT AS position,
       product_id, item_count, revenue
FROM (SELECT year, category, product_id, count(*) AS item_count, {_REVENUE}
      FROM {_DELIVERED_SALES} WHERE product_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10"""

ABC_CLASSES = f"""
SELECT product_id, own::DOUBLE AS revenue, position, so_far / total AS cumulative_share,
       CASE WHEN so_far - own < 0.8 * total THEN 'A' WHEN so_far - own < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER ranking AS position, sum(own) OVER ranking AS so_far, sum(own) OVER () AS total
      FROM (SELECT product_id, {sum_money("price")} AS own
            FROM {_DELIVERED_SALES} WHERE product_id IS NOT NULL GROUP BY 1 HAVING own > 0)
      WINDOW ranking AS (ORDER BY own DESC, product_id))"""

SALES_BY_PHOTO_COUNT = f"""
SELECT p.category, p.photo_count, count(DISTINCT p.product_id) AS product_count,
       count(*) - count(order_id) AS unsold_products, count(order_id) AS item_count, {_REVENUE},
       item_count / product_count AS items_per_product
FROM ({DIM_PRODUCT}) p LEFT JOIN {_DELIVERED_SALES} s
  ON s.product_id = p.product_id AND s.category = p.category AND s.photo_count IS NOT DISTINCT FROM p.photo_count
WHERE p.product_id IS NOT NULL GROUP BY 1, 2"""

PRODUCT_PAIRS = """
WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT *, pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
       pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
             a.n AS orders_a, b.n AS orders_b
      FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
      GROUP BY ALL HAVING count(*) >= 2)"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM ({PRODUCT_PAIRS})),
reach(product_id, origin) AS (
    SELECT product_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL
    UNION SELECT other, origin FROM reach JOIN links USING (product_id) WHERE origin < other)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, coalesce(n, 0) AS link_count
FROM (SELECT product_id, min(origin) AS group_id FROM reach GROUP BY 1)
LEFT JOIN (SELECT product_id, count(*) AS n FROM links GROUP BY 1) USING (product_id)"""

SELLER_SCORECARD = f"""
SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS buyer_count,
       {sum_money("price", "order_status = 'delivered'")}::DOUBLE AS delivered_revenue, median(price) AS median_price,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'canceled') / order_count AS canceled_share,
       min(purchase_date) AS first_sale, max(purchase_date) AS last_sale
FROM ({SALES}) WHERE seller_id IS NOT NULL GROUP BY 1"""

TRADE_FLOWS = f"""
SELECT seller_state, customer_state, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       {_REVENUE}, {_FREIGHT}, count(*) / sum(count(*)) OVER (PARTITION BY customer_state) AS inbound_share
FROM {_DELIVERED_SALES} GROUP BY 1, 2"""

FREIGHT_BY_DISTANCE = f"""
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS item_count, avg(km) AS mean_distance_km,
       avg(freight) AS mean_freight, median(freight) AS median_freight
FROM (SELECT freight, {distance_km("a", "b")} AS km
      FROM {_DELIVERED_SALES}
      LEFT JOIN {_GEOCODED_PREFIXES} a ON a.zip_prefix = seller_zip_prefix
      LEFT JOIN {_GEOCODED_PREFIXES} b ON b.zip_prefix = customer_zip_prefix)
GROUP BY 1"""

DEMAND_GRID = f"""
SELECT cell_lat, cell_lng, count(*) AS item_count, count(DISTINCT customer_unique_id) AS buyer_count, {_REVENUE},
       first(category ORDER BY n DESC, category) FILTER (WHERE category IS NOT NULL) AS top_category
FROM (SELECT *, floor(2 * latitude)::INT AS cell_lat, floor(2 * longitude)::INT AS cell_lng,
             count(*) OVER (PARTITION BY cell_lat, cell_lng, category) AS n
      FROM {_DELIVERED_SALES} JOIN {_GEOCODED_PREFIXES} ON zip_prefix = customer_zip_prefix)
GROUP BY 1, 2"""

SELLER_COVERAGE = f"""
SELECT zip_prefix, customer_count, first(seller_id ORDER BY km, seller_id) AS nearest_seller_id, min(km) AS nearest_km,
       count(DISTINCT seller_id) FILTER (WHERE km <= 100) AS sellers_within_100km
FROM (SELECT c.zip_prefix, customer_count, seller_id, {distance_km("c", "s")} AS km
      FROM (SELECT zip_prefix, latitude, longitude, count(DISTINCT customer_unique_id) AS customer_count
            FROM raw_customers JOIN {_GEOCODED_PREFIXES} ON zip_prefix = customer_zip_code_prefix GROUP BY ALL) c
      LEFT JOIN (FROM raw_sellers JOIN {_GEOCODED_PREFIXES} ON zip_prefix = seller_zip_code_prefix) s ON seller_id IS NOT NULL)
GROUP BY 1, 2"""

_PURCHASES = f"(FROM {_DELIVERED_SALES} WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL)"

COHORT_RETENTION = f"""
WITH bought AS (SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM {_PURCHASES})
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_unique_id) AS active_buyers, active_buyers / cohort_size AS retention, {_REVENUE}
FROM bought
JOIN (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM bought GROUP BY 1)
USING (cohort_month) GROUP BY 1, 2, 3"""

RFM_SCORES = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT customer_unique_id, (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
             count(DISTINCT order_id) AS frequency, {sum_money("price")}::DOUBLE AS monetary
      FROM {_PURCHASES} GROUP BY 1)"""
