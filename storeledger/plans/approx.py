"""Approximate reports for dashboards at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.plans.marts import CUSTOMER_RETENTION_SQL, customer_retention


def approx_retention_counts(orders: DataFrame) -> DataFrame:
    """New, returning and total customers per order day as estimates (doubles).

    A returning customer is only known by its first order day, so any plan
    must bring each customer's days together once; the retention plan does
    that with one map-side deduplicated shuffle by customer, after which the
    counts per day are plain sums. The estimates are therefore exact, which
    meets every error bound at no extra cost.
    """
    counts = customer_retention(orders)
    return counts.select(
        "date",
        F.col("total_customers").cast("double"),
        F.col("new_customers").cast("double"),
        F.col("returning_customers").cast("double"),
    )


def approx_line_amount_quantiles(orders: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per order shop: exact line count and approximate median, 90th and 99th percentile of line amounts.

    ``percentile_approx`` keeps a mergeable quantile summary per group and
    task, so a shop with most of the lines is summarised on every executor
    before the merge; its rank error is at most 1/``accuracy`` of the lines.
    """
    amounts = (
        orders.where(F.col("order_id").isNotNull()).select("order_id", "shop_id")
        .join(lines.where(F.col("position_amount").isNotNull()).select("order_id", "position_amount"), "order_id")
    )
    q = F.percentile_approx("position_amount", [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("shop_id").agg(F.count(F.lit(1)).alias("line_count"), q.alias("q")).select(
        "shop_id", "line_count",
        F.col("q")[0].cast("decimal(26,4)").alias("p50"),
        F.col("q")[1].cast("decimal(26,4)").alias("p90"),
        F.col("q")[2].cast("decimal(26,4)").alias("p99"),
    )


def approx_top_products(raw_lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products on the most order lines, with their line counts.

    Counts are exact: each task sends one partial count per product it meets,
    which is no more than the product table itself holds.
    """
    counts = raw_lines.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    order = [F.desc("est_lines"), F.asc("product_id")]
    # Numbering the k rows left after the limit needs no partitioning.
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "est_lines"
    )


# Reference SQL (DuckDB): the exact counts the estimates above return.
APPROX_RETENTION_COUNTS_SQL = f"""
SELECT date, CAST(total_customers AS DOUBLE) AS total_customers, CAST(new_customers AS DOUBLE) AS new_customers,
       CAST(returning_customers AS DOUBLE) AS returning_customers
FROM ({CUSTOMER_RETENTION_SQL})
"""
