"""Readers for the five raw web-shop tables and their staged column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("raw_customers", "raw_products", "raw_shops", "raw_orders", "raw_order_positions")

# Entity name used in the landing zone for each raw table.
ENTITY_TABLES = {
    "customers": "raw_customers",
    "products": "raw_products",
    "shops": "raw_shops",
    "orders": "raw_orders",
    "order_positions": "raw_order_positions",
}

# Columns the staging layer exposes, in order. New columns that later files add
# to a raw table stop here.
STAGED_COLUMNS = {
    "raw_customers": [
        "customer_id", "address_hash_id", "country", "created_at", "updated_at",
        "currency_unit", "tax_eucountry",
    ],
    "raw_orders": [
        "order_id", "order_number", "webshop_order_number", "sales_event", "order_type",
        "customer_id", "shop_id", "payment_method", "order_date", "delivery_date",
        "booking_date", "created_at", "updated_at",
    ],
    "raw_order_positions": [
        "order_pos_id", "order_id", "product_id", "product_unit", "product_name",
        "price", "quantity", "created_at", "updated_at",
    ],
    "raw_products": [
        "product_id", "sku_id", "product_name", "product_number", "variant_name",
        "is_variant", "product_state_desc", "first_published_at", "created_at", "updated_at",
    ],
    "raw_shops": ["shop_id", "shop", "platform", "locale", "shop_locale", "platform_type"],
}

# Business key of each raw table.
BUSINESS_KEYS = {
    "raw_customers": "customer_id",
    "raw_orders": "order_id",
    "raw_order_positions": "order_pos_id",
    "raw_products": "product_id",
    "raw_shops": "shop_id",
}


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw table stored as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five raw tables of a folder, by table name."""
    return {t: read_raw(spark, folder, t) for t in RAW_TABLES}
