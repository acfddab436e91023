"""KPI reports over the star: customers, products, countries, shops and months.

Where a report needs only order-level attributes (customer, shop, dates,
event) next to line amounts, line amounts are summed per order first and the
per-order totals are joined to the orders; this is exact because sums are
additive, and it shrinks the join from one row per line to one per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.columns import (
    CREDIT_EVENTS,
    GROSS_EVENTS,
    INTAKE_EVENTS,
    RETURN_EVENTS,
    days_between,
    month_key,
    rounded_ratio,
)
from storeledger.operators.latest import latest_per_key
from storeledger.plans.core import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL
from storeledger.plans.marts import sql_retention, class_sums, drop_off_rate, line_totals_per_order, order_amounts
from storeledger.plans.staging import FACT_ORDER_POSITIONS_SQL, sql_rounded_ratio


def customer_lifetime_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer: first and last order day, orders, order rows, lifetime intake and net revenue."""
    rows = orders.where(F.col("customer_id").isNotNull()).join(line_totals_per_order(lines), "order_id", "left")
    return rows.groupBy("customer_id").agg(
        F.min(F.to_date("order_date")).alias("first_order_date"),
        F.max(F.to_date("order_date")).alias("last_order_date"),
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("order_rows"),
        *class_sums(null_as_zero=True),
    )


def net_amount(event: str = "sales_event", amount: str = "position_amount"):
    """Signed net of a line: + for shipped, - for return and credit_note, 0 otherwise or when NULL."""
    e, a = F.col(event), F.coalesce(F.col(amount), F.lit(0))
    return (
        F.when(e.isin(*GROSS_EVENTS), a)
        .when(e.isin(*RETURN_EVENTS, *CREDIT_EVENTS), -a)
        .otherwise(F.lit(0))
    )


def top_products_by_net_revenue(orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net revenue in each delivery month.

    Ranked by net revenue descending, ties by product_id. The ranking window
    keeps only the top rows per month and Spark limits each partition before
    the shuffle.
    """
    dated = orders.where(F.col("delivery_date").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "sales_event", month_key("delivery_date").alias("month")
    )
    per_product = (
        lines.where(F.col("product_id").isNotNull())
        .join(dated, "order_id")
        .groupBy("month", "product_id")
        .agg(F.sum(net_amount()).cast("decimal(38,4)").alias("net_revenue"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("net_revenue"), F.asc("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "product_id", "net_revenue")
    )


def _class_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: line count and sums of line amounts per event class, NULL amounts as 0."""
    e, a = F.col("sales_event"), F.coalesce(F.col("position_amount"), F.lit(0))

    def total(events):
        return F.sum(F.when(e.isin(*events), a).otherwise(F.lit(0))).cast("decimal(38,4)")

    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("line_count"),
        total(INTAKE_EVENTS).alias("intake"),
        total(GROSS_EVENTS).alias("gross"),
        total(RETURN_EVENTS).alias("returned"),
        total(CREDIT_EVENTS).alias("credited"),
    )


def _lines_with_event(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_id").isNotNull()).join(
        orders.where(F.col("order_id").isNotNull()).select("order_id", "sales_event"), "order_id"
    )


def base_product_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Intake and net revenue rolled up from products to their base product number.

    Lines are totalled per product and event first; only those totals meet
    the product dimension.
    """
    per_product = _class_totals(_lines_with_event(orders, lines), ["product_id"])
    numbered = per_product.join(products.select("product_id", "product_number"), "product_id", "left")
    return numbered.groupBy("product_number").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("intake").cast("decimal(38,4)").alias("total_order_intake"),
        (F.sum("gross") - F.sum("returned") - F.sum("credited")).cast("decimal(38,4)").alias("total_net_revenue"),
    )


def return_rate_by_product(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: shipped, returned and credited amounts and the share of shipped value given back."""
    totals = _class_totals(_lines_with_event(orders, lines).where(F.col("product_id").isNotNull()), ["product_id"])
    return totals.select(
        "product_id",
        F.col("gross").alias("shipped_amount"),
        F.col("returned").alias("returned_amount"),
        F.col("credited").alias("credited_amount"),
        rounded_ratio(F.col("returned") + F.col("credited"), F.col("gross"), 4).alias("return_rate"),
    )


def revenue_by_country(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Order intake, net revenue and drop-off by the customer's country (NULL when unknown)."""
    rows = order_amounts(orders, lines).join(customers.select("customer_id", "country"), "customer_id", "left")
    return rows.groupBy("country").agg(
        F.count_distinct("order_id").alias("order_count"), *class_sums(null_as_zero=True)
    ).select("country", "order_count", "total_order_intake", "total_net_revenue", drop_off_rate())


def shipping_lag_by_shop(orders: DataFrame) -> DataFrame:
    """Shipping lag in calendar days per shop and order month over shipped orders with both dates."""
    shipped = orders.where(
        (F.col("sales_event") == "shipped") & F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull()
    ).select("shop_id", month_key("order_date").alias("month"), days_between("order_date", "delivery_date").alias("lag"))
    return shipped.groupBy("shop_id", "month").agg(
        F.count(F.lit(1)).alias("shipped_rows"),
        F.avg("lag").cast("double").alias("avg_lag_days"),
        F.min("lag").cast("int").alias("min_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def shop_monthly_kpis(orders: DataFrame, lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Intake by order month and net revenue by delivery month, per shop, with the drop-off rate.

    Each order contributes its intake to its order month and its net to its
    delivery month; a NULL date removes the order from that measure only.
    """
    star = order_amounts(orders, lines).join(shops.select("shop_id", "shop", "platform"), "shop_id")
    amount = F.coalesce(F.col("order_amount"), F.lit(0))
    e = F.col("sales_event")
    intake = F.when(e.isin(*INTAKE_EVENTS), amount).otherwise(F.lit(0))
    net = net_amount("sales_event", "order_amount")
    keys = ["shop_id", "shop", "platform"]
    by_order_month = star.where(F.col("order_date").isNotNull()).select(
        *keys, month_key("order_date").alias("month"), intake.alias("intake"), F.lit(0).alias("net")
    )
    by_delivery_month = star.where(F.col("delivery_date").isNotNull()).select(
        *keys, month_key("delivery_date").alias("month"), F.lit(0).alias("intake"), net.alias("net")
    )
    return (
        by_order_month.unionByName(by_delivery_month)
        .groupBy(*keys, "month")
        .agg(
            F.sum("intake").cast("decimal(38,4)").alias("total_order_intake"),
            F.sum("net").cast("decimal(38,4)").alias("total_net_revenue"),
        )
        .select(*keys, "month", "total_order_intake", "total_net_revenue", drop_off_rate())
    )


def latest_order_status(raw_orders: DataFrame) -> DataFrame:
    """The current status row of every order id, with the number of its status rows."""
    latest = latest_per_key(raw_orders.where(F.col("order_id").isNotNull()), ["order_id"], count_as="status_rows")
    return latest.select(
        "order_id", "sales_event", "customer_id", "shop_id", "order_date", "delivery_date", "updated_at",
        F.col("status_rows").cast("bigint"),
    )


def dedupe_order_positions(lines: DataFrame) -> DataFrame:
    """The current version of every order line: latest per order_pos_id."""
    return latest_per_key(lines.where(F.col("order_pos_id").isNotNull()), ["order_pos_id"]).select(*lines.columns)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above.

_INTAKE_SQL = "sales_event IN ('webshop_order', 'manual_order', 're_order')"
_LINES_WITH_ORDERS_SQL = f"""
SELECT o.*, l.product_id, l.position_amount
FROM raw_orders o JOIN ({FACT_ORDER_POSITIONS_SQL}) l ON o.order_id = l.order_id
"""
_NET_SQL = ("CASE WHEN sales_event = 'shipped' THEN COALESCE(position_amount, 0) "
            "WHEN sales_event IN ('return', 'credit_note') THEN -COALESCE(position_amount, 0) ELSE 0 END")
_INTAKE_AMOUNT_SQL = f"CASE WHEN {_INTAKE_SQL} THEN COALESCE(position_amount, 0) ELSE 0 END"

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH c AS (
  SELECT customer_id, MIN(CAST(order_date AS DATE)) AS first_order_date, MAX(CAST(order_date AS DATE)) AS last_order_date,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count, CAST(COUNT(*) AS BIGINT) AS order_rows
  FROM raw_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
a AS (
  SELECT customer_id, SUM({_INTAKE_AMOUNT_SQL}) AS intake, SUM({_NET_SQL}) AS net
  FROM ({_LINES_WITH_ORDERS_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.*, CAST(COALESCE(a.intake, 0) AS DECIMAL(38,4)) AS total_order_intake,
       CAST(COALESCE(a.net, 0) AS DECIMAL(38,4)) AS total_net_revenue
FROM c LEFT JOIN a ON c.customer_id = a.customer_id
"""

TOP_PRODUCTS_BY_NET_REVENUE_SQL = f"""
WITH p AS (
  SELECT CAST(year(delivery_date) * 100 + month(delivery_date) AS INTEGER) AS month, product_id,
         CAST(SUM({_NET_SQL}) AS DECIMAL(38,4)) AS net_revenue
  FROM ({_LINES_WITH_ORDERS_SQL}) WHERE delivery_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY net_revenue DESC, product_id) AS INTEGER) AS rank FROM p)
SELECT month, rank, product_id, net_revenue FROM r WHERE rank <= 10
"""

_CLASS_TOTALS_SQL = f"""
SELECT product_id, COUNT(*) AS line_count,
       SUM({_INTAKE_AMOUNT_SQL}) AS intake,
       SUM(CASE WHEN sales_event = 'shipped' THEN COALESCE(position_amount, 0) ELSE 0 END) AS gross,
       SUM(CASE WHEN sales_event = 'return' THEN COALESCE(position_amount, 0) ELSE 0 END) AS returned,
       SUM(CASE WHEN sales_event = 'credit_note' THEN COALESCE(position_amount, 0) ELSE 0 END) AS credited
FROM ({_LINES_WITH_ORDERS_SQL}) GROUP BY product_id
"""

BASE_PRODUCT_REVENUE_SQL = f"""
SELECT d.product_number, CAST(SUM(t.line_count) AS BIGINT) AS line_count,
       CAST(SUM(t.intake) AS DECIMAL(38,4)) AS total_order_intake,
       CAST(SUM(t.gross) - SUM(t.returned) - SUM(t.credited) AS DECIMAL(38,4)) AS total_net_revenue
FROM ({_CLASS_TOTALS_SQL}) t LEFT JOIN ({DIM_PRODUCT_SQL}) d ON t.product_id = d.product_id
GROUP BY d.product_number
"""

RETURN_RATE_BY_PRODUCT_SQL = f"""
SELECT product_id, CAST(gross AS DECIMAL(38,4)) AS shipped_amount, CAST(returned AS DECIMAL(38,4)) AS returned_amount,
       CAST(credited AS DECIMAL(38,4)) AS credited_amount,
       {sql_rounded_ratio('returned + credited', 'gross', 4, 4)} AS return_rate
FROM ({_CLASS_TOTALS_SQL}) WHERE product_id IS NOT NULL
"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH g AS (
  SELECT d.country, COUNT(DISTINCT x.order_id) AS order_count,
         CAST(SUM({_INTAKE_AMOUNT_SQL}) AS DECIMAL(38,4)) AS intake, CAST(SUM({_NET_SQL}) AS DECIMAL(38,4)) AS net
  FROM ({_LINES_WITH_ORDERS_SQL}) x LEFT JOIN ({DIM_CUSTOMER_SQL}) d ON x.customer_id = d.customer_id
  GROUP BY d.country)
SELECT country, CAST(order_count AS BIGINT) AS order_count, intake AS total_order_intake, net AS total_net_revenue,
       {sql_rounded_ratio('intake - net', 'intake', 4, 4)} AS drop_off_rate
FROM g
"""

RETENTION_BY_SHOP_SQL = sql_retention("SELECT * FROM raw_orders", "shop_id")

SHIPPING_LAG_BY_SHOP_SQL = """
WITH s AS (
  SELECT shop_id, CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS month,
         date_diff('day', CAST(order_date AS DATE), CAST(delivery_date AS DATE)) AS lag
  FROM raw_orders WHERE sales_event = 'shipped' AND order_date IS NOT NULL AND delivery_date IS NOT NULL)
SELECT shop_id, month, CAST(COUNT(*) AS BIGINT) AS shipped_rows, CAST(AVG(lag) AS DOUBLE) AS avg_lag_days,
       CAST(MIN(lag) AS INTEGER) AS min_lag_days, CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM s GROUP BY shop_id, month
"""

SHOP_MONTHLY_KPIS_SQL = f"""
WITH x AS (
  SELECT s.shop_id, s.shop, s.platform, o.order_date, o.delivery_date, o.sales_event, o.position_amount
  FROM ({_LINES_WITH_ORDERS_SQL}) o JOIN raw_shops s ON o.shop_id = s.shop_id),
m AS (
  SELECT shop_id, shop, platform, CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS month,
         {_INTAKE_AMOUNT_SQL} AS intake, 0 AS net FROM x WHERE order_date IS NOT NULL
  UNION ALL
  SELECT shop_id, shop, platform, CAST(year(delivery_date) * 100 + month(delivery_date) AS INTEGER) AS month,
         0 AS intake, {_NET_SQL} AS net FROM x WHERE delivery_date IS NOT NULL),
g AS (SELECT shop_id, shop, platform, month, CAST(SUM(intake) AS DECIMAL(38,4)) AS intake,
             CAST(SUM(net) AS DECIMAL(38,4)) AS net FROM m GROUP BY ALL)
SELECT shop_id, shop, platform, month, intake AS total_order_intake, net AS total_net_revenue,
       {sql_rounded_ratio('intake - net', 'intake', 4, 4)} AS drop_off_rate
FROM g
"""

LATEST_ORDER_STATUS_SQL = """
SELECT order_id, sales_event, customer_id, shop_id, order_date, delivery_date, updated_at, status_rows FROM (
  SELECT *, CAST(COUNT(*) OVER (PARTITION BY order_id) AS BIGINT) AS status_rows,
         ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS FIRST,
           order_number NULLS LAST, webshop_order_number NULLS LAST, sales_event NULLS LAST, order_type NULLS LAST,
           customer_id NULLS LAST, shop_id NULLS LAST, payment_method NULLS LAST, order_date NULLS LAST,
           delivery_date NULLS LAST, booking_date NULLS LAST, created_at NULLS LAST, total_amount NULLS LAST) AS rn
  FROM raw_orders WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

DEDUPE_ORDER_POSITIONS_SQL = f"""
SELECT order_pos_id, order_id, product_id, product_unit, product_name, price, quantity, position_amount,
       created_at, updated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_pos_id ORDER BY updated_at DESC NULLS FIRST,
           order_id NULLS LAST, product_id NULLS LAST, product_unit NULLS LAST, product_name NULLS LAST,
           price NULLS LAST, quantity NULLS LAST, position_amount NULLS LAST, created_at NULLS LAST) AS rn
  FROM ({FACT_ORDER_POSITIONS_SQL}) WHERE order_pos_id IS NOT NULL)
WHERE rn = 1
"""
