"""Order flow reports: status transitions, payment methods and late entries.

They explain the gap between order intake and net revenue: how orders move
between statuses, which checkout methods lose the most intake, and how many
orders are booked so late that already reported days change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import month_key
from storeledger.plans.marts import class_sums, drop_off_rate, line_totals_per_order, order_amounts
from storeledger.plans.staging import FACT_ORDER_POSITIONS_SQL, sql_rounded_ratio


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """Number of orders moving from one status to the next.

    An order's statuses are its distinct (updated_at, sales_event) pairs with
    a known order id and timestamp, in time order (ties by event); each
    consecutive pair is one transition. Orders have a handful of status
    rows, so the window per order is small.
    """
    steps = orders.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull()).select(
        "order_id", "updated_at", "sales_event"
    ).distinct()
    w = Window.partitionBy("order_id").orderBy("updated_at", F.asc_nulls_last("sales_event"))
    pairs = steps.select(F.lag("sales_event").over(w).alias("from_event"), F.col("sales_event").alias("to_event"),
                         F.row_number().over(w).alias("step"))
    return pairs.where(F.col("step") > 1).groupBy("from_event", "to_event").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def payment_method_mix(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per payment method, shop and order month: order rows, orders, intake, net revenue and drop-off.

    Amounts are the line amounts of each order row booked by its event class
    (NULL amounts as 0); order rows without lines count with 0.
    """
    rows = orders.where(F.col("order_date").isNotNull()).join(line_totals_per_order(lines), "order_id", "left")
    return rows.groupBy("payment_method", "shop_id", month_key("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("order_id").alias("orders"),
        *class_sums(null_as_zero=True),
    ).select("payment_method", "shop_id", "month", "order_rows", "orders", "total_order_intake",
             "total_net_revenue", drop_off_rate())


def late_entered_orders(orders: DataFrame, days: int = 30) -> DataFrame:
    """Per shop and order month: order rows, rows entered more than ``days`` days after the order date, and their share."""
    dated = orders.where(F.col("order_date").isNotNull() & F.col("created_at").isNotNull())
    late = F.datediff(F.to_date("created_at"), F.to_date("order_date")) > days
    counts = dated.groupBy("shop_id", month_key("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(late).alias("late_rows"),
        F.sum(F.when(late, F.col("total_amount"))).cast("decimal(24,2)").alias("late_amount"),
    )
    share = F.round(F.col("late_rows").cast("decimal(20,0)") / F.col("order_rows").cast("decimal(20,0)"), 4)
    return counts.select("shop_id", "month", "order_rows", "late_rows", "late_amount",
                         share.cast("decimal(10,4)").alias("late_share"))


# Reference SQL (DuckDB) for the three reports.
ORDER_STATUS_TRANSITIONS_SQL = """
WITH s AS (SELECT DISTINCT order_id, updated_at, sales_event FROM raw_orders
           WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
p AS (SELECT LAG(sales_event) OVER w AS from_event, sales_event AS to_event, ROW_NUMBER() OVER w AS step
      FROM s WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, sales_event NULLS LAST))
SELECT from_event, to_event, CAST(COUNT(*) AS BIGINT) AS transitions FROM p WHERE step > 1 GROUP BY ALL
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH l AS (SELECT order_id, SUM(position_amount) AS a FROM ({FACT_ORDER_POSITIONS_SQL}) WHERE order_id IS NOT NULL
           GROUP BY order_id),
x AS (SELECT o.payment_method, o.shop_id, CAST(year(o.order_date) * 100 + month(o.order_date) AS INTEGER) AS month,
             o.order_id, o.sales_event, COALESCE(l.a, 0) AS a
      FROM raw_orders o LEFT JOIN l ON o.order_id = l.order_id WHERE o.order_date IS NOT NULL),
g AS (SELECT payment_method, shop_id, month, COUNT(*) AS order_rows, COUNT(DISTINCT order_id) AS orders,
             CAST(SUM(CASE WHEN sales_event IN ('webshop_order', 'manual_order', 're_order') THEN a ELSE 0 END)
                  AS DECIMAL(38,4)) AS intake,
             CAST(SUM(CASE WHEN sales_event = 'shipped' THEN a ELSE 0 END)
                  - SUM(CASE WHEN sales_event = 'return' THEN a ELSE 0 END)
                  - SUM(CASE WHEN sales_event = 'credit_note' THEN a ELSE 0 END) AS DECIMAL(38,4)) AS net
      FROM x GROUP BY ALL)
SELECT payment_method, shop_id, month, CAST(order_rows AS BIGINT) AS order_rows, CAST(orders AS BIGINT) AS orders,
       intake AS total_order_intake, net AS total_net_revenue,
       {sql_rounded_ratio('intake - net', 'intake', 4, 4)} AS drop_off_rate
FROM g
"""

LATE_ENTERED_ORDERS_SQL = f"""
WITH d AS (SELECT shop_id, CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS month, total_amount,
                  date_diff('day', CAST(order_date AS DATE), CAST(created_at AS DATE)) > 30 AS late
           FROM raw_orders WHERE order_date IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT shop_id, month, COUNT(*) AS order_rows, COUNT(*) FILTER (WHERE late) AS late_rows,
             CAST(SUM(CASE WHEN late THEN total_amount END) AS DECIMAL(24,2)) AS late_amount FROM d GROUP BY ALL)
SELECT shop_id, month, CAST(order_rows AS BIGINT) AS order_rows, CAST(late_rows AS BIGINT) AS late_rows, late_amount,
       {sql_rounded_ratio('late_rows', 'order_rows', 4, 0, 10)} AS late_share
FROM g
"""


def revenue_by_calendar_period(orders: DataFrame, lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Intake, net revenue and drop-off per shop and calendar period of the order date, with subtotals.

    Year, quarter and month come from the order date itself and are rolled up;
    ``period_level`` names the level of a row. Orders without a date make up
    one row per shop with a NULL year. NULL amounts count as 0.
    """
    day = F.col("order_date")
    rows = order_amounts(orders, lines).join(shops.select("shop_id", "shop"), "shop_id").withColumns(
        {"year": F.year(day), "quarter": F.quarter(day), "month": F.month(day)}
    )
    level = (
        F.when(F.grouping("month") == 0, F.lit("month"))
        .when(F.grouping("quarter") == 0, F.lit("quarter"))
        .otherwise(F.lit("year"))
    )
    return (
        rows.rollup("shop_id", "shop", "year", "quarter", "month")
        .agg(*class_sums(null_as_zero=True), level.alias("period_level"))
        .where((F.grouping("year") == 0) & (F.col("year").isNotNull() | (F.grouping("quarter") == 1)))
        .select("shop_id", "shop", "year", "quarter", "month", "period_level",
                "total_order_intake", "total_net_revenue", drop_off_rate())
    )


# Reference SQL (DuckDB): the same rollup, calendar parts taken from the order date.
REVENUE_BY_CALENDAR_PERIOD_SQL = f"""
WITH l AS (SELECT order_id, SUM(position_amount) AS a FROM ({FACT_ORDER_POSITIONS_SQL}) WHERE order_id IS NOT NULL
           GROUP BY order_id),
x AS (SELECT o.shop_id, s.shop, CAST(year(o.order_date) AS INTEGER) AS year, CAST(quarter(o.order_date) AS INTEGER) AS quarter,
             CAST(month(o.order_date) AS INTEGER) AS month, o.sales_event, COALESCE(l.a, 0) AS a
      FROM raw_orders o JOIN l ON o.order_id = l.order_id JOIN raw_shops s ON o.shop_id = s.shop_id),
g AS (SELECT shop_id, shop, year, quarter, month,
             CASE WHEN GROUPING(month) = 0 THEN 'month' WHEN GROUPING(quarter) = 0 THEN 'quarter' ELSE 'year' END
               AS period_level,
             GROUPING(year) AS gy,
             CAST(SUM(CASE WHEN sales_event IN ('webshop_order', 'manual_order', 're_order') THEN a ELSE 0 END)
                  AS DECIMAL(38,4)) AS intake,
             CAST(SUM(CASE WHEN sales_event = 'shipped' THEN a ELSE 0 END)
                  - SUM(CASE WHEN sales_event = 'return' THEN a ELSE 0 END)
                  - SUM(CASE WHEN sales_event = 'credit_note' THEN a ELSE 0 END) AS DECIMAL(38,4)) AS net
      FROM x GROUP BY ROLLUP (shop_id, shop, year, quarter, month))
SELECT shop_id, shop, year, quarter, month, period_level, intake AS total_order_intake, net AS total_net_revenue,
       {sql_rounded_ratio('intake - net', 'intake', 4, 4)} AS drop_off_rate
FROM g WHERE gy = 0 AND (year IS NOT NULL OR period_level = 'year')
"""
