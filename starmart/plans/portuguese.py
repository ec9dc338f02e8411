"""Export the sales star schema with Portuguese names, for dashboards and queries that depend on them."""

from starmart.storage.sinks import write_tables
from starmart.table_sets import Tables

# Maps each table to its Portuguese name and column aliases, in export column order.
PORTUGUESE_NAMES = {
    "dim_geography": (
        "Dim_Geolocalizacao",
        {
            "zip_prefix": "geolocation_zip_code_prefix",
            "latitude": "latitude",
            "longitude": "longitude",
            "geo_key": "id_geolocalizacao",
        },
    ),
    "dim_customer": (
        "Dim_Cliente",
        {
            "customer_unique_id": "id_negocio_cliente",
            "city": "cidade_cliente",
            "state": "estado_cliente",
            "geo_key": "id_geolocalizacao",
            "customer_key": "id_cliente",
        },
    ),
    "dim_product": (
        "Dim_Produto",
        {
            "product_id": "id_negocio_produto",
            "category": "categoria_produto",
            "photo_count": "product_photos_qty",
            "product_key": "id_produto",
        },
    ),
    "dim_seller": (
        "Dim_Vendedor",
        {
            "seller_id": "id_negocio_vendedor",
            "city": "cidade_vendedor",
            "state": "estado_vendedor",
            "geo_key": "id_geolocalizacao",
            "seller_key": "id_vendedor",
        },
    ),
    "dim_date": (
        "Dim_Tempo",
        {
            "date": "data",
            "year": "ano",
            "month": "mes",
            "day": "dia",
            "quarter": "trimestre",
            "weekday": "nome_dia_semana",
            "date_key": "id_tempo",
        },
    ),
    "fact_sales": (
        "Fato_Vendas",
        {
            "product_key": "id_produto",
            "customer_key": "id_cliente",
            "seller_key": "id_vendedor",
            "date_key": "id_tempo",
            "order_id": "id_pedido",
            "price": "preco",
            "freight": "valor_frete",
            "order_status": "status_pedido",
        },
    ),
}


def rename_to_portuguese(star: Tables) -> Tables:
    """Return the six tables with Portuguese table and column names. Rows and keys are unchanged."""
    return {
        target: star[source].select(*aliases).toDF(*aliases.values())
        for source, (target, aliases) in PORTUGUESE_NAMES.items()
    }


def export_in_portuguese(star: Tables, output: str) -> Tables:
    """Overwrite the Portuguese-named Parquet tables under ``output``, and return them read back from storage."""
    return write_tables(rename_to_portuguese(star), output)
