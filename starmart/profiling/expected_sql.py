"""DuckDB reference SQL that computes the expected results of the profiling queries from the exported tables."""

from itertools import permutations

from starmart.plans.expected_sql import SALES, SALES_BY_PERSON
from starmart.profiling.queries import JOIN_KEYS
from starmart.sources.schemas import SOURCE_SCHEMAS

_UNION = "\nUNION ALL "
_MEASURE = {"string": "length({})", "timestamp_ntz": "floor(epoch({}))"}

STATISTICS = "count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max"
_UNPIVOT_MEASURES = (
    "unnest(['price', 'freight']) AS column_name, unnest([price, freight]) AS x"
)

MEASURE_PROFILE = f"""
SELECT column_name, {STATISTICS}
FROM (SELECT {_UNPIVOT_MEASURES} FROM (SELECT price, freight FROM ({SALES_BY_PERSON}) UNION ALL SELECT NULL, NULL))
GROUP BY 1"""

COLUMN_PROFILE = _UNION.join(
    f"""
SELECT 'raw_{source}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
       count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
       min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev
FROM (SELECT {field.name} AS v, {_MEASURE.get(field.dataType.typeName(), "{}").format("v")}::DOUBLE AS x
      FROM raw_{source})"""
    for source, schema in SOURCE_SCHEMAS.items()
    for field in schema
)

COLUMN_DEPENDENCIES = _UNION.join(
    f"""
SELECT 'raw_{source}' AS table_name, '{a}' AS determinant, '{b}' AS dependent,
       coalesce(sum(total), 0)::BIGINT AS checked_rows, count(*) AS value_count,
       count(*) FILTER (WHERE variants > 1) AS conflicting_values,
       coalesce(sum(total - most), 0)::BIGINT AS violating_rows,
       1 - violating_rows / nullif(checked_rows, 0) AS strength
FROM (SELECT sum(n) AS total, max(n) AS most, count(*) AS variants
      FROM (SELECT {a}, count(*) AS n FROM raw_{source} WHERE {a} IS NOT NULL GROUP BY {a}, {b}) GROUP BY {a})"""
    for source, schema in SOURCE_SCHEMAS.items()
    for a, b in permutations(schema.names, 2)
)

MONTHLY_DRIFT = f"""
SELECT *, lag(mean) OVER months AS previous_mean, lag(stddev) OVER months AS previous_stddev,
       abs(mean - previous_mean) > 0.2 * nullif(previous_stddev, 0) AS drifted
FROM (SELECT date_trunc('month', purchase_date)::DATE AS month, column_name, {STATISTICS}
      FROM (SELECT purchase_date, {_UNPIVOT_MEASURES} FROM ({SALES}) WHERE purchase_date IS NOT NULL) GROUP BY 1, 2)
WINDOW months AS (PARTITION BY column_name ORDER BY month)"""

CATEGORY_MIX_DRIFT = f"""
WITH counts AS (
    SELECT date_trunc('quarter', purchase_date)::DATE AS quarter, category, count(*) AS n
    FROM ({SALES}) WHERE purchase_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
paired AS (
    SELECT quarter, category, coalesce(a.n, 0) AS now, coalesce(b.n, 0) AS earlier
    FROM counts a FULL JOIN (SELECT (quarter + INTERVAL 3 MONTH)::DATE AS quarter, category, n FROM counts) b
    USING (quarter, category)),
totals AS (
    SELECT quarter, sum(now)::BIGINT AS item_count, sum(earlier)::BIGINT AS previous_item_count,
           count(*) AS category_count
    FROM paired GROUP BY 1),
shares AS (
    SELECT *, (now + 0.5) / (item_count + 0.5 * category_count) AS p,
           (earlier + 0.5) / (previous_item_count + 0.5 * category_count) AS r
    FROM paired JOIN totals USING (quarter) WHERE item_count > 0 AND previous_item_count > 0)
SELECT quarter, item_count, previous_item_count, category_count, sum((p - r) * ln(p / r)) AS stability_index,
       count(*) FILTER (WHERE earlier = 0) AS new_categories, count(*) FILTER (WHERE now = 0) AS lost_categories
FROM shares GROUP BY ALL"""

PRICE_OUTLIERS = f"""
SELECT order_id, product_id, category, price, avg(price) OVER peers AS category_mean,
       stddev_samp(price) OVER peers AS category_stddev, (price - category_mean) / nullif(category_stddev, 0) AS z_score
FROM ({SALES}) WHERE category IS NOT NULL AND price IS NOT NULL
WINDOW peers AS (PARTITION BY category) QUALIFY abs(z_score) > 3"""

VOLUME_ANOMALIES = """
WITH daily AS (
    SELECT order_purchase_timestamp::DATE AS date, count(DISTINCT order_id) AS n
    FROM raw_orders WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1),
calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily)
SELECT date, order_count,
       CASE WHEN count(*) OVER weeks = 28 THEN avg(order_count) OVER weeks END AS baseline_mean,
       CASE WHEN count(*) OVER weeks = 28 THEN stddev_samp(order_count) OVER weeks END AS baseline_stddev,
       CASE WHEN baseline_mean IS NULL THEN 'unknown'
            WHEN order_count > baseline_mean + 3 * baseline_stddev THEN 'spike'
            WHEN order_count < baseline_mean - 3 * baseline_stddev THEN 'drop' ELSE 'normal' END AS verdict
FROM (SELECT date, coalesce(n, 0) AS order_count FROM calendar LEFT JOIN daily USING (date))
WINDOW weeks AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)"""

HEAVY_KEYS = _UNION.join(
    f"""
(SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS key_value,
        (sum(count(*)) OVER ())::BIGINT AS total_rows, count(*) AS estimated_rows
 FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY estimated_rows * 100 >= total_rows)"""
    for table, columns in JOIN_KEYS.items()
    for column in columns
)

SORTED_MEASURES = f"""
SELECT category, column_name, list(x ORDER BY x) AS ascending
FROM (SELECT category, {_UNPIVOT_MEASURES} FROM ({SALES})) WHERE x IS NOT NULL GROUP BY 1, 2"""

EXACT_BUYERS = """
SELECT ['month_state', 'month', 'state', 'all'][grouping(month, customer_state) + 1] AS level, month, customer_state,
       count(DISTINCT customer_unique_id) AS buyers
FROM (SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month
      FROM raw_orders JOIN raw_customers USING (customer_id))
WHERE month IS NOT NULL AND customer_state IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY CUBE (month, customer_state) HAVING count(*) > 0"""

EXPORT_LAG = _UNION.join(f"""
SELECT '{feed}' AS feed, date_trunc('month', exported_at)::DATE AS month, count(*) AS updates,
       sum(sent - 1)::BIGINT AS copies, count(*) FILTER (WHERE seconds > 72 * 3600) AS late_updates,
       max(seconds) AS max_lag_seconds, median(seconds) AS median_lag_seconds
FROM (SELECT *, date_sub('second', changed_at, exported_at) AS seconds, count(*) AS sent FROM {feed} GROUP BY ALL)
GROUP BY 1, 2""" for feed in ("order_updates", "product_updates"))
