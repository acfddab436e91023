"""Further views of intake and revenue: current rows only, by place, and by customers' first month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import INTAKE_EVENTS, rounded_ratio
from storeledger.operators.latest import latest_per_key
from storeledger.plans.core import DIM_CUSTOMER_SQL
from storeledger.plans.kpis import DEDUPE_ORDER_POSITIONS_SQL, dedupe_order_positions
from storeledger.plans.marts import class_sums, drop_off_rate, line_totals_per_order, order_amounts
from storeledger.plans.staging import FACT_ORDER_POSITIONS_SQL, sql_rounded_ratio

_BOOKED_EVENTS = ("shipped", "return", "credit_note")


def current_shop_revenue(raw_orders: DataFrame, lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Intake and net revenue per order day, delivery day and shop, each status of an order and each line once.

    Of repeated rows the current one counts: per order and event, per order
    line, and per shop (one of its names).
    """
    orders = latest_per_key(raw_orders.where("order_id IS NOT NULL"), ["order_id", "sales_event"])
    names = shops.where("shop_id IS NOT NULL").groupBy("shop_id").agg(F.min("shop").alias("shop"))
    days = [F.to_date(c).alias(c) for c in ("order_date", "delivery_date")]
    rows = order_amounts(orders, dedupe_order_positions(lines)).select("shop_id", "sales_event", "order_amount", *days)
    sums = rows.groupBy("order_date", "delivery_date", "shop_id").agg(*class_sums(null_as_zero=True)).join(names, "shop_id")
    return sums.select(
        "order_date", "delivery_date", "shop_id", "shop", "total_order_intake", "total_net_revenue",
        F.datediff("delivery_date", "order_date").alias("shipping_lag_days"), drop_off_rate(),
    )


def intake_vs_revenue_by_location(orders: DataFrame, lines: DataFrame, shops: DataFrame, customers: DataFrame) -> DataFrame:
    """Intake on its order day beside net revenue on its delivery day, per shop and customer country.

    ``customers`` has one row per customer. Orders of unknown customers count
    under a NULL country, missing dates under a NULL day.
    """
    event = F.col("sales_event")
    day = F.when(event.isin(*INTAKE_EVENTS), F.to_date("order_date")).otherwise(F.to_date("delivery_date"))
    counted = order_amounts(orders, lines).where(event.isin(*INTAKE_EVENTS, *_BOOKED_EVENTS)).withColumn("date", day)
    countries = customers.where("customer_id IS NOT NULL").select("customer_id", "country")
    # Summed per customer first, so the joins carry few rows and no customer's orders meet in one task.
    amounts = counted.groupBy("date", "shop_id", "customer_id", "sales_event").agg(F.sum("order_amount").alias("order_amount"))
    placed = amounts.join(countries, "customer_id", "left").join(shops.select("shop_id", "shop", "platform"), "shop_id")
    return placed.groupBy("date", "shop_id", "shop", "platform", "country").agg(*class_sums(null_as_zero=True)).withColumn(
        "drop_off_rate", drop_off_rate()
    )


def acquisition_cohort_matrix(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who ordered again, and the intake they brought."""
    known = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    intake = F.when(F.col("sales_event").isin(*INTAKE_EVENTS), F.col("order_amount"))
    months = known.join(line_totals_per_order(lines), "order_id", "left").groupBy(
        "customer_id", F.trunc("order_date", "month").cast("date").alias("month")
    ).agg(F.sum(intake).alias("intake"))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = months.join(first, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("intake"), F.lit(0)).cast("decimal(38,4)").alias("total_order_intake"),
    )
    sizes = cells.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        rounded_ratio("active_customers", "cohort_size", 4).alias("retention_rate"), "total_order_intake",
    )


# Reference SQL (DuckDB) for the three reports.
_INTAKE_SQL = "sales_event IN ('webshop_order', 'manual_order', 're_order')"
_SUMS_SQL = f"""
CAST(SUM(CASE WHEN {_INTAKE_SQL} THEN COALESCE(a, 0) ELSE 0 END) AS DECIMAL(38,4)) AS intake,
CAST(SUM(CASE WHEN sales_event = 'shipped' THEN COALESCE(a, 0)
              WHEN sales_event IN ('return', 'credit_note') THEN -COALESCE(a, 0) ELSE 0 END) AS DECIMAL(38,4)) AS net
"""
_RATE_SQL = sql_rounded_ratio("intake - net", "intake", 4, 4)

CURRENT_SHOP_REVENUE_SQL = f"""
WITH o AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, sales_event ORDER BY updated_at DESC NULLS FIRST, order_number NULLS LAST,
                   webshop_order_number NULLS LAST, order_type NULLS LAST, customer_id NULLS LAST, shop_id NULLS LAST,
                   payment_method NULLS LAST, order_date NULLS LAST, delivery_date NULLS LAST, booking_date NULLS LAST,
                   created_at NULLS LAST, total_amount NULLS LAST) AS rn
                 FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
x AS (SELECT CAST(o.order_date AS DATE) AS order_date, CAST(o.delivery_date AS DATE) AS delivery_date, o.shop_id,
             o.sales_event, l.position_amount AS a
      FROM o JOIN ({DEDUPE_ORDER_POSITIONS_SQL}) l ON o.order_id = l.order_id),
g AS (SELECT order_date, delivery_date, shop_id, {_SUMS_SQL} FROM x GROUP BY ALL)
SELECT order_date, delivery_date, g.shop_id, s.shop, intake AS total_order_intake, net AS total_net_revenue,
       CAST(date_diff('day', order_date, delivery_date) AS INTEGER) AS shipping_lag_days, {_RATE_SQL} AS drop_off_rate
FROM g JOIN (SELECT shop_id, MIN(shop) AS shop FROM raw_shops GROUP BY 1) s ON g.shop_id = s.shop_id
"""

INTAKE_VS_REVENUE_BY_LOCATION_SQL = f"""
WITH x AS (
  SELECT CAST(CASE WHEN {_INTAKE_SQL} THEN o.order_date ELSE o.delivery_date END AS DATE) AS date,
         o.shop_id, s.shop, s.platform, c.country, o.sales_event, l.position_amount AS a
  FROM raw_orders o JOIN ({FACT_ORDER_POSITIONS_SQL}) l ON o.order_id = l.order_id
  JOIN raw_shops s ON o.shop_id = s.shop_id LEFT JOIN ({DIM_CUSTOMER_SQL}) c ON o.customer_id = c.customer_id
  WHERE {_INTAKE_SQL} OR o.sales_event IN ('shipped', 'return', 'credit_note')),
g AS (SELECT date, shop_id, shop, platform, country, {_SUMS_SQL} FROM x GROUP BY ALL)
SELECT date, shop_id, shop, platform, country, intake AS total_order_intake, net AS total_net_revenue,
       {_RATE_SQL} AS drop_off_rate FROM g
"""

ACQUISITION_COHORT_MATRIX_SQL = f"""
WITH o AS (SELECT * FROM raw_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, MIN(date_trunc('month', order_date)) AS m FROM o GROUP BY 1),
r AS (SELECT CAST(f.m AS DATE) AS cohort_month, CAST(date_diff('month', f.m, date_trunc('month', o.order_date)) AS INTEGER) AS k,
             o.customer_id, o.order_id, o.sales_event FROM o JOIN f ON o.customer_id = f.customer_id),
n AS (SELECT cohort_month, COUNT(DISTINCT customer_id) AS size FROM r GROUP BY 1),
a AS (SELECT cohort_month, k, COUNT(DISTINCT customer_id) AS active FROM r GROUP BY 1, 2),
i AS (SELECT cohort_month, k, SUM(l.position_amount) AS intake FROM r JOIN ({FACT_ORDER_POSITIONS_SQL}) l ON r.order_id = l.order_id
      WHERE {_INTAKE_SQL} GROUP BY 1, 2)
SELECT a.cohort_month, a.k AS months_since, size AS cohort_size, active AS active_customers,
       {sql_rounded_ratio('active', 'size', 4, 0)} AS retention_rate,
       CAST(COALESCE(intake, 0) AS DECIMAL(38,4)) AS total_order_intake
FROM a JOIN n ON a.cohort_month = n.cohort_month LEFT JOIN i ON a.cohort_month = i.cohort_month AND a.k = i.k
"""
