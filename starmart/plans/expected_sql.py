"""DuckDB SQL for the expected star schema contents, computed from the exported tables. Hashed keys are omitted."""

from starmart.functions.expected_sql import distance_km, label, sum_money

# The marketplace's order statuses, deliberately duplicated so that errors in the library's lists are caught.
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
FINAL_STATUSES = ("delivered", "canceled", "unavailable")
ACCEPTED_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "invoiced",
    "processing",
    "unavailable",
    "approved",
    "created",
)

DIM_GEOGRAPHY = """
SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS latitude,
       avg(geolocation_lng) AS longitude, coalesce(geolocation_zip_code_prefix, 4294967296) AS geo_key
FROM raw_geolocation GROUP BY 1"""


def _address_dimension_sql(entity: str, id_col: str) -> str:
    return f"""
SELECT DISTINCT {id_col}, {entity}_city AS city, {entity}_state AS state, zip_prefix, geo_key
FROM raw_{entity}s LEFT JOIN ({DIM_GEOGRAPHY}) ON zip_prefix = {entity}_zip_code_prefix"""


DIM_CUSTOMER = _address_dimension_sql("customer", "customer_unique_id")
DIM_SELLER = _address_dimension_sql("seller", "seller_id")

DIM_PRODUCT = f"""
SELECT DISTINCT product_id, {label("product_category_name_english")} AS category, product_photos_qty AS photo_count
FROM raw_products LEFT JOIN raw_translation USING (product_category_name)"""

DIM_DATE = """
SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       quarter(date)::INT AS quarter, strftime(date, '%a') AS weekday, strftime(date, '%Y%m%d')::BIGINT AS date_key
FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS date FROM raw_orders) WHERE date IS NOT NULL"""

_ADDRESS_JOIN_CONDITION = """
    c.city IS NOT DISTINCT FROM r.customer_city AND c.state IS NOT DISTINCT FROM r.customer_state
    AND c.zip_prefix IS NOT DISTINCT FROM g.zip_prefix"""


def build_sales_sql(
    orders_relation: str, customer_match: str = _ADDRESS_JOIN_CONDITION
) -> str:
    """Build the expected sales query for the given orders relation."""
    return f"""
SELECT i.order_id, i.price, i.freight_value AS freight, o.order_status, p.product_id, p.category, p.photo_count,
       c.customer_unique_id, c.city AS customer_city, c.state AS customer_state, c.zip_prefix AS customer_zip_prefix,
       s.seller_id, s.city AS seller_city, s.state AS seller_state, s.zip_prefix AS seller_zip_prefix,
       o.order_purchase_timestamp::DATE AS purchase_date
FROM raw_order_items i
JOIN {orders_relation} o ON o.order_id = i.order_id
JOIN raw_customers r ON r.customer_id = o.customer_id
LEFT JOIN ({DIM_GEOGRAPHY}) g ON g.zip_prefix = r.customer_zip_code_prefix
LEFT JOIN ({DIM_CUSTOMER}) c ON c.customer_unique_id = r.customer_unique_id AND {customer_match}
LEFT JOIN ({DIM_PRODUCT}) p ON p.product_id = i.product_id
LEFT JOIN ({DIM_SELLER}) s ON s.seller_id = i.seller_id"""


SALES = build_sales_sql("raw_orders")
SALES_BY_PERSON = build_sales_sql("raw_orders", customer_match="true")

SALES_WITH_REASON = f"""
SELECT *, CASE WHEN product_id IS NULL THEN 'unknown_product'
               WHEN order_status NOT IN {ACCEPTED_STATUSES} THEN 'bad_status'
               WHEN price < 0 THEN 'negative_price' END AS reason
FROM ({SALES})"""

ORDER_FACT = f"""
SELECT o.order_id, order_status, order_purchase_timestamp::DATE AS purchase_date,
       strftime(order_purchase_timestamp, '%Y%m%d')::BIGINT AS date_key, count(i.order_id) AS item_count,
       count(DISTINCT product_id) AS product_count, count(DISTINCT seller_id) AS seller_count,
       {sum_money("price")}::DOUBLE AS revenue, {sum_money("freight_value")}::DOUBLE AS freight
FROM (FROM raw_orders WHERE order_id IS NOT NULL QUALIFY 1 = row_number() OVER (
      PARTITION BY order_id ORDER BY order_purchase_timestamp DESC NULLS LAST, order_status DESC NULLS LAST)) o
LEFT JOIN raw_order_items i ON i.order_id = o.order_id
GROUP BY ALL"""

ROUTES = f"""
SELECT seller_zip_prefix, customer_zip_prefix,
       seller_zip_prefix * 4294967296 + (customer_zip_prefix & 4294967295) AS route_key,
       {distance_km("a", "b")} AS distance_km, count(*) AS fact_rows
FROM ({SALES})
JOIN ({DIM_GEOGRAPHY}) a ON a.zip_prefix = seller_zip_prefix
JOIN ({DIM_GEOGRAPHY}) b ON b.zip_prefix = customer_zip_prefix
GROUP BY ALL"""

CUSTOMER_JSON = f"""
SELECT customer_unique_id, city, state, zip_prefix, '{{' || concat_ws(',',
       '"customer_unique_id":' || to_json(customer_unique_id), '"city":' || to_json(city),
       '"state":' || to_json(state), '"zip_prefix":' || zip_prefix) || '}}' AS json
FROM ({DIM_CUSTOMER})"""

DIMENSION_SIZES = f"""
SELECT 'dim_geography' AS table_name, count(*) AS row_count FROM ({DIM_GEOGRAPHY})
UNION ALL SELECT 'dim_customer', count(*) FROM ({DIM_CUSTOMER})
UNION ALL SELECT 'dim_product', count(*) FROM ({DIM_PRODUCT})
UNION ALL SELECT 'dim_seller', count(*) FROM ({DIM_SELLER})
UNION ALL SELECT 'dim_date', count(*) FROM ({DIM_DATE})"""

FULFILMENT_SIZES = f"""
SELECT table_name, count(*) FILTER (WHERE valid) AS published_rows,
       count(*) FILTER (WHERE NOT valid) AS quarantined_rows
FROM (
    SELECT 'dim_date' AS table_name, true AS valid FROM ({DIM_DATE})
    UNION ALL SELECT 'dim_status', true FROM raw_orders WHERE order_status IS NOT NULL GROUP BY order_status
    UNION ALL SELECT 'dim_shipper', true FROM raw_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id
    UNION ALL SELECT 'fact_orders', purchase_date IS NOT NULL AND order_status IS NOT NULL AND revenue >= 0
              FROM ({ORDER_FACT})
    UNION ALL SELECT 'fact_parcels',
                     coalesce(seller_id IN (SELECT seller_id FROM raw_sellers), false) AND {sum_money("freight_value")} >= 0
              FROM raw_order_items SEMI JOIN raw_orders USING (order_id) GROUP BY order_id, seller_id
    UNION ALL SELECT unnest(['dim_date', 'dim_status', 'dim_shipper', 'fact_orders', 'fact_parcels']), NULL
) GROUP BY 1"""

PORTUGUESE_SALES = f"""
SELECT order_id AS id_pedido, price AS preco, freight AS valor_frete, order_status AS status_pedido,
       product_id AS id_negocio_produto, customer_unique_id AS id_negocio_cliente, seller_id AS id_negocio_vendedor,
       purchase_date AS data
FROM ({SALES_BY_PERSON})"""

STATUS_SNAPSHOTS = """
WITH exported AS (
    FROM raw_orders WHERE order_id IS NOT NULL QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY order_purchase_timestamp DESC NULLS LAST, order_status DESC NULLS LAST)),
states AS (
    SELECT *, coalesce(changed_at, order_purchase_timestamp)::DATE AS since
    FROM (FROM order_updates UNION ALL BY NAME SELECT *, false AS is_deleted FROM exported))
SELECT date, order_status, count(*) AS order_count
FROM (FROM (SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 DAY))::DATE AS date FROM states)
      JOIN states ON since <= date
      QUALIFY 1 = row_number() OVER (PARTITION BY date, order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC))
WHERE NOT is_deleted AND order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"""
