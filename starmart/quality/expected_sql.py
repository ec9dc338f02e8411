"""DuckDB reference SQL that computes the expected results of the quality queries from the exported tables."""

from collections.abc import Iterable

from starmart.functions.expected_sql import distance_km, sum_money
from starmart.plans.expected_sql import (
    ACCEPTED_STATUSES,
    FINAL_STATUSES,
    OPEN_STATUSES,
    SALES,
    SALES_BY_PERSON,
)
from starmart.sources.schemas import SOURCE_SCHEMAS

_UNION = "\nUNION ALL "
# Primary and foreign keys are redeclared here so that an incorrect declaration in the library is caught.
_DIMENSION_KEYS = {
    "dim_geography": "geo_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_seller": "seller_key",
    "dim_date": "date_key",
}
_BUSINESS_KEYS = {
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "translation": ["product_category_name"],
}
_SOURCE_KEYS = {
    f"raw_{source}": key_cols for source, key_cols in _BUSINESS_KEYS.items()
}
_SOURCE_FOREIGN_KEYS = [
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    (
        "raw_products",
        "product_category_name",
        "raw_translation",
        "product_category_name",
    ),
    (
        "raw_customers",
        "customer_zip_code_prefix",
        "raw_geolocation",
        "geolocation_zip_code_prefix",
    ),
    (
        "raw_sellers",
        "seller_zip_code_prefix",
        "raw_geolocation",
        "geolocation_zip_code_prefix",
    ),
]


def _report_sql(rules: Iterable[tuple[str, str, str, str]]) -> str:
    union_sql = _UNION.join(
        f"SELECT {rule_no} AS rule_no, '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, "
        f"({violations_sql})::BIGINT AS violations"
        for rule_no, (table, rule, column, violations_sql) in enumerate(rules, 1)
    )
    return f"SELECT *, violations = 0 AS passed FROM ({union_sql})"


def _fact_rule(
    rule: str, column: str, violation_predicate: str
) -> tuple[str, str, str, str]:
    return (
        "fact_sales",
        rule,
        column,
        f"SELECT count(*) FROM sales WHERE {violation_predicate}",
    )


_STANDARD_RULES = [
    *(
        (table, rule, key, "0")
        for table, key in _DIMENSION_KEYS.items()
        for rule in ("not_null", "unique")
    ),
    _fact_rule("foreign_key", "product_key", "product_id IS NULL"),
    _fact_rule(
        "accepted_values", "order_status", f"order_status NOT IN {ACCEPTED_STATUSES}"
    ),
    _fact_rule("non_negative", "price", "price < 0"),
]
_STRICT_RULES = [
    *_STANDARD_RULES,
    _fact_rule("foreign_key", "customer_key", "customer_unique_id IS NULL"),
    _fact_rule("foreign_key", "seller_key", "seller_id IS NULL"),
    _fact_rule("foreign_key", "date_key", "purchase_date IS NULL"),
    _fact_rule("non_negative", "freight", "freight < 0"),
    (
        "fact_sales",
        "row_count",
        "*",
        "abs((SELECT count(*) FROM sales) - (SELECT count(*) FROM raw_order_items))",
    ),
]

GATE_REPORT = f"WITH sales AS ({SALES_BY_PERSON}) {_report_sql(_STANDARD_RULES)}"
STRICT_GATE_REPORT = f"WITH sales AS ({SALES}) {_report_sql(_STRICT_RULES)}"

NOT_NULL_KEYS = _report_sql(
    (table, "not_null", column, f"SELECT count(*) - count({column}) FROM {table}")
    for table, key_cols in _SOURCE_KEYS.items()
    for column in key_cols
)
UNIQUE_KEYS = _report_sql(
    (
        table,
        "unique",
        ",".join(key_cols),
        f"SELECT count(*) - count(DISTINCT row({','.join(key_cols)})) FROM {table}",
    )
    for table, key_cols in _SOURCE_KEYS.items()
)
NON_NEGATIVE_AMOUNTS = _report_sql(
    (
        "raw_order_items",
        "non_negative",
        column,
        f"SELECT count(*) FROM raw_order_items WHERE {column} < 0",
    )
    for column in ("price", "freight_value")
)

KEY_HEALTH = _UNION.join(f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE {" IS NULL OR ".join(key_cols)} IS NULL) AS null_key_rows,
       count(*) - count(DISTINCT row({",".join(key_cols)})) AS duplicate_key_rows,
       count(*) - count(DISTINCT {table}) AS copied_rows, null_key_rows + duplicate_key_rows = 0 AS passed
FROM {table}""" for table, key_cols in _SOURCE_KEYS.items())


def _duplicate_keys_sql(source: str) -> str:
    key, *value_cols = SOURCE_SCHEMAS[source].names
    diff_sql = ", ".join(
        f"CASE WHEN count(DISTINCT row({column})) > 1 THEN '{column}' END"
        for column in value_cols
    )
    return f"""
SELECT 'raw_{source}' AS table_name, {key} AS key_value, count(*) AS row_count,
       count(DISTINCT raw_{source}) AS version_count, concat_ws(',', {diff_sql}) AS differing_columns
FROM raw_{source} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""


DUPLICATE_KEYS = _UNION.join(
    map(
        _duplicate_keys_sql,
        ("customers", "sellers", "products", "orders", "translation"),
    )
)

ORPHAN_VALUES = _UNION.join(
    f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, c.{column}::VARCHAR AS missing_value,
       count(*) AS orphan_rows
FROM {child} c ANTI JOIN {parent} p ON c.{column} = p.{parent_key} GROUP BY ALL"""
    for child, column, parent, parent_key in _SOURCE_FOREIGN_KEYS
)

UNACCEPTED_STATUSES = f"""
SELECT order_status, count(*) AS violations, count(DISTINCT order_id) AS order_count,
       min(order_purchase_timestamp) AS first_seen, max(order_purchase_timestamp) AS last_seen
FROM raw_orders WHERE order_status NOT IN {ACCEPTED_STATUSES} GROUP BY 1"""

RANGE_VIOLATIONS = _UNION.join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS checked_rows, count(bad) AS violations,
       min(bad) AS lowest_violation, max(bad) AS highest_violation, count(bad) = 0 AS passed
FROM (SELECT {column}::DOUBLE AS x, CASE WHEN {violation_predicate} THEN x END AS bad FROM {table})"""
    for table, column, violation_predicate in [
        ("raw_order_items", "price", "x < 0"),
        ("raw_order_items", "freight_value", "x < 0"),
        ("raw_products", "product_photos_qty", "x < 0"),
        ("raw_geolocation", "geolocation_lat", "abs(x) > 90"),
        ("raw_geolocation", "geolocation_lng", "abs(x) > 180"),
    ]
)

ORDER_RECONCILIATION = f"""
SELECT i.order_id, i.n AS item_rows, i.total AS item_price, coalesce(f.n, 0) AS fact_rows,
       coalesce(f.total, 0) AS fact_price, coalesce(p.n, 0) AS person_match_rows,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN f.n IS NULL THEN 'no_customer'
            WHEN f.n > i.n THEN 'repeated_keys' WHEN p.n > f.n THEN 'several_addresses' ELSE 'ok' END AS verdict
FROM (SELECT order_id, count(*) AS n, {sum_money("price")}::DOUBLE AS total FROM raw_order_items GROUP BY 1) i
LEFT JOIN (SELECT order_id, count(*) AS n, {sum_money("price")}::DOUBLE AS total FROM ({SALES}) GROUP BY 1) f
       ON f.order_id = i.order_id
LEFT JOIN (SELECT order_id, count(*) AS n FROM ({SALES_BY_PERSON}) GROUP BY 1) p ON p.order_id = i.order_id
LEFT JOIN (SELECT DISTINCT order_id FROM raw_orders) o ON o.order_id = i.order_id"""

OUTLIER_POINTS = f"""
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat::DOUBLE AS latitude,
           geolocation_lng::DOUBLE AS longitude
    FROM raw_geolocation WHERE zip_prefix + latitude + longitude IS NOT NULL),
centres AS (SELECT zip_prefix, median(latitude) AS latitude, median(longitude) AS longitude FROM points GROUP BY 1)
SELECT points.*, {distance_km("points", "centres")} AS distance_km
FROM points JOIN centres USING (zip_prefix) WHERE distance_km > 100"""

PLACE_NAMES = r"""
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_city, upper(trim(geolocation_state, ' ')) AS state,
           trim(regexp_replace(lower(strip_accents(geolocation_city)), '[\s\v]+', ' ', 'g'), ' ') AS city
    FROM raw_geolocation WHERE zip_prefix IS NOT NULL),
cities AS (
    SELECT zip_prefix, city, count(*) AS votes FROM points WHERE city <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY votes DESC, city) = 1),
states AS (
    SELECT zip_prefix, state FROM points WHERE state <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, state) = 1)
SELECT zip_prefix, city, state, point_count, coalesce(votes, 0) AS city_votes, spellings
FROM (SELECT zip_prefix, count(*) AS point_count, count(DISTINCT geolocation_city) AS spellings FROM points GROUP BY 1)
LEFT JOIN cities USING (zip_prefix) LEFT JOIN states USING (zip_prefix)"""

MERGED_IDENTITIES = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_unique_id AS person, b.customer_unique_id AS other
    FROM raw_customers a JOIN raw_customers b USING (customer_id) WHERE a.customer_unique_id <> b.customer_unique_id),
reach(person, other) AS (
    SELECT customer_unique_id, customer_unique_id FROM raw_customers WHERE customer_unique_id IS NOT NULL
    UNION SELECT reach.person, links.other FROM reach JOIN links ON links.person = reach.other)
SELECT person AS customer_unique_id, min(other) AS master_id, count(*) AS group_size FROM reach GROUP BY 1"""

MONTHLY_VIOLATIONS = _UNION.join(
    f"""
SELECT date_trunc('month', purchase_date)::DATE AS month, count(*) AS checked_rows, '{rule}' AS rule,
       count(*) FILTER (WHERE {violation_predicate}) AS violations, violations / checked_rows AS violation_share
FROM ({SALES}) GROUP BY 1"""
    for rule, violation_predicate in {
        "unknown_product": "product_id IS NULL",
        "unknown_seller": "seller_id IS NULL",
        "unknown_buyer": "customer_unique_id IS NULL",
        "bad_status": f"order_status NOT IN {ACCEPTED_STATUSES}",
        "negative_price": "price < 0",
        "negative_freight": "freight < 0",
    }.items()
)

STATE_MISMATCHES = _UNION.join(
    f"""
SELECT '{party}' AS party, zip_prefix, upper(trim({party}_state, ' ')) AS given_state, state AS expected_state,
       count(*) AS row_count
FROM raw_{party}s JOIN ({PLACE_NAMES}) ON zip_prefix = {party}_zip_code_prefix
WHERE given_state NOT IN ('', state) GROUP BY ALL""" for party in ("customer", "seller")
)


def _status_rank_sql(status_col: str) -> str:
    return f"if({status_col} IN {FINAL_STATUSES}, 99, list_position({list(OPEN_STATUSES)}, {status_col}))"


STATUS_TRANSITIONS = f"""
SELECT from_status, to_status, count(*) AS transitions, avg(seconds) / 3600 AS mean_hours,
       {_status_rank_sql("to_status")} < {_status_rank_sql("from_status")} AS backwards
FROM (SELECT order_status AS from_status, lead(order_status) OVER changes AS to_status,
             date_sub('second', changed_at, lead(changed_at) OVER changes) AS seconds
      FROM (SELECT DISTINCT * FROM order_updates WHERE NOT is_deleted)
      WINDOW changes AS (PARTITION BY order_id ORDER BY changed_at, update_id))
WHERE seconds IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2"""


def _deduplicate_sql(source: str) -> str:
    key_cols = _BUSINESS_KEYS[source]
    columns = SOURCE_SCHEMAS[source].names
    null_count_sql = " + ".join(f"({column} IS NULL)::INT" for column in columns)
    tiebreak_sql = ", ".join(f"{column} DESC NULLS LAST" for column in columns)
    return f"""
raw_{source} AS (FROM raw_{source} QUALIFY {" IS NULL OR ".join(key_cols)} IS NULL
                 OR row_number() OVER (PARTITION BY {", ".join(key_cols)} ORDER BY {null_count_sql}, {tiebreak_sql}) = 1)"""


DEDUPLICATED_SALES = f"WITH {','.join(map(_deduplicate_sql, _BUSINESS_KEYS))} {SALES}"
