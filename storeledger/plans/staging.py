"""Staging: fixed projections of the raw tables.

Staging neither filters nor deduplicates. It fixes each relation's column
list, so columns that later files add to a raw table stop here, and it rounds
order-line prices and quantities to four places before computing the line
amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.sources.raw import STAGED_COLUMNS

FACT_LINE_COLUMNS = [
    "order_pos_id", "order_id", "product_id", "product_unit", "product_name",
    "price", "quantity", "position_amount", "created_at", "updated_at",
]


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(*STAGED_COLUMNS["raw_customers"])


def stg_orders(raw: DataFrame) -> DataFrame:
    return raw.select(*STAGED_COLUMNS["raw_orders"])


def stg_products(raw: DataFrame) -> DataFrame:
    return raw.select(*STAGED_COLUMNS["raw_products"])


def stg_shops(raw: DataFrame) -> DataFrame:
    return raw.select(*STAGED_COLUMNS["raw_shops"])


def stg_order_positions(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Order lines with price and quantity rounded half away from zero to 4 places.

    ``position_amount`` is the rounded quantity times the rounded price, rounded
    again to 4 places; NULL when either factor is NULL. ``keep`` names extra
    columns (such as lineage) carried in front.
    """
    keep = list(keep or [])
    price = F.round(F.col("price"), 4).cast("decimal(14,4)")
    quantity = F.round(F.col("quantity"), 4).cast("decimal(14,4)")
    return (
        raw.select(
            *keep, "order_pos_id", "order_id", "product_id", "product_unit", "product_name",
            price.alias("price"), quantity.alias("quantity"), "created_at", "updated_at",
        )
        .withColumn("position_amount", F.round(F.col("quantity") * F.col("price"), 4).cast("decimal(26,4)"))
        .select(*keep, *FACT_LINE_COLUMNS)
    )


def sql_rounded_ratio(num: str, den: str, scale: int, operand_scale: int, precision: int = 20) -> str:
    """SQL text for ``num / den`` rounded half away from zero, in exact integer arithmetic.

    ``num`` and ``den`` are decimal expressions with ``operand_scale`` places.
    Used by the reference SQL that checks the Spark queries.
    """
    k = 10 ** operand_scale
    n = f"CAST(({num}) * {k} AS HUGEINT)"
    d = f"CAST(({den}) * {k} AS HUGEINT)"
    step = f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL({scale + 1},{scale}))" if scale else "1"
    q = f"CAST(sign({n}) * ((2 * abs({n}) * {10 ** scale} + {d}) // (2 * {d})) AS DECIMAL(38,0))"
    return f"CAST(CASE WHEN ({den}) > 0 THEN {q} * {step} END AS DECIMAL({precision},{scale}))"


def sql_date_key(ts: str) -> str:
    """SQL text for the yyyymmdd integer of a timestamp."""
    return f"CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INTEGER)"


# Reference SQL (DuckDB) for the order-line fact: prices and quantities rounded
# to 4 places, the line amount from the rounded factors.
FACT_ORDER_POSITIONS_SQL = """
SELECT order_pos_id, order_id, product_id, product_unit, product_name,
       CAST(ROUND(price, 4) AS DECIMAL(14,4)) AS price,
       CAST(ROUND(quantity, 4) AS DECIMAL(14,4)) AS quantity,
       CAST(ROUND(CAST(ROUND(quantity, 4) AS DECIMAL(14,4)) * CAST(ROUND(price, 4) AS DECIMAL(14,4)), 4)
            AS DECIMAL(26,4)) AS position_amount,
       created_at, updated_at
FROM raw_order_positions
"""

# Reference SQL (DuckDB) for the order fact: raw order rows with day keys.
FACT_ORDERS_SQL = f"""
SELECT order_id, order_number, webshop_order_number, sales_event, order_type, customer_id, shop_id,
       payment_method, order_date, delivery_date, booking_date, created_at, updated_at,
       {sql_date_key('order_date')} AS order_date_id,
       {sql_date_key('booking_date')} AS booking_date_id,
       {sql_date_key('delivery_date')} AS delivery_date_id
FROM raw_orders
"""
