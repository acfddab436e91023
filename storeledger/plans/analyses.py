"""Ad-hoc analyses: tracing customers and orders, line statistics and product profiling.

Inputs are staged relations or facts; every function returns a DataFrame.
Parameters (a customer id, an order id, a threshold) are literals, so Catalyst
pushes the filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import sorted_text_list
from storeledger.plans.staging import FACT_LINE_COLUMNS, FACT_ORDER_POSITIONS_SQL
from storeledger.sources.raw import STAGED_COLUMNS

ORDER_COLUMNS = STAGED_COLUMNS["raw_orders"]


def customer_orders(orders: DataFrame, customer_id: str) -> DataFrame:
    """All staged order rows of one customer, matched exactly."""
    return orders.where(F.col("customer_id") == F.lit(customer_id)).select(*ORDER_COLUMNS)


def line_revenue(quantity: str = "quantity", price: str = "price") -> Column:
    """Quantity times price rounded half away from zero to cents."""
    return F.round(F.col(quantity) * F.col(price), 2).cast("decimal(24,2)")


def order_line_revenue(lines: DataFrame, order_id: int) -> DataFrame:
    """The lines of one order, each led by its revenue in cents."""
    return lines.where(F.col("order_id") == F.lit(order_id)).select(line_revenue().alias("revenue"), *FACT_LINE_COLUMNS)


def high_value_lines(lines: DataFrame, threshold: float = 14600) -> DataFrame:
    """Lines whose quantity times price (not rounded again) is strictly above ``threshold``."""
    return lines.where(F.col("quantity") * F.col("price") > F.lit(threshold)).select(*FACT_LINE_COLUMNS)


def customer_order_lines(orders: DataFrame, lines: DataFrame, customer_id: str) -> DataFrame:
    """One customer's order rows joined to their lines, keeping all columns of both.

    The lines' own timestamps are renamed ``pos_created_at`` and ``pos_updated_at``.
    """
    mine = customer_orders(orders, customer_id)
    renamed = lines.select(
        "order_id", "order_pos_id", "product_id", "product_unit", "product_name", "price", "quantity",
        "position_amount", F.col("created_at").alias("pos_created_at"), F.col("updated_at").alias("pos_updated_at"),
    )
    return mine.join(renamed, "order_id").select(
        *ORDER_COLUMNS, "order_pos_id", "product_id", "product_unit", "product_name", "price", "quantity",
        "position_amount", "pos_created_at", "pos_updated_at",
    )


def mean(total: Column, count: Column, scale: int = 6) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places; NULL when count is 0."""
    q = total.cast("decimal(38,2)") / count.cast("decimal(20,0)")
    return F.when(count > 0, F.round(q, scale)).cast(f"decimal(38,{scale})")


def revenue_stats(lines: DataFrame, value: Column) -> DataFrame:
    """One row of statistics over a per-line value: mean, extremes, orders, total, total per order."""
    v = value.alias("v")
    stats = lines.select("order_id", v).agg(
        F.sum("v").alias("total"),
        F.count("v").alias("n"),
        F.min("v").alias("min_revenue"),
        F.max("v").alias("max_revenue"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return stats.select(
        mean(F.col("total"), F.col("n")).alias("revenue"),
        F.col("min_revenue").cast("decimal(24,2)"),
        F.col("max_revenue").cast("decimal(24,2)"),
        F.col("order_count").cast("bigint"),
        F.col("total").cast("decimal(38,2)").alias("total_revenue"),
        mean(F.col("total"), F.col("order_count")).alias("average_revenue_per_order"),
    )


def line_revenue_stats(lines: DataFrame) -> DataFrame:
    """Statistics of line revenue: quantity times price in cents."""
    return revenue_stats(lines, line_revenue())


def unit_price_stats(lines: DataFrame) -> DataFrame:
    """The same statistics reading price as a line total: price / quantity in cents, 0 for zero quantity."""
    q, p = F.col("quantity"), F.col("price")
    u = F.when(q == 0, F.lit(0)).otherwise(F.round(p / q, 2)).cast("decimal(24,2)")
    return revenue_stats(lines, u)


def customer_revenue_by_event(orders: DataFrame, lines: DataFrame, customer_id: str,
                              other_excludes: tuple[str, ...] = ("returned", "shipped", "webshop_order")) -> DataFrame:
    """One customer's line revenue in total and split by shipped, returned, webshop intake and the rest.

    ``revenue_else`` takes non-NULL events outside ``other_excludes``; the
    default list names ``returned``, which no event is called, so returns
    count there as well as under ``revenue_returned``.
    """
    rows = customer_order_lines(orders, lines, customer_id)
    e = F.col("sales_event")
    a = (F.col("quantity") * F.col("price")).alias("a")

    def total(cond):
        return F.sum(F.when(cond, F.col("a")).otherwise(F.lit(0))).cast("decimal(38,8)")

    return rows.select("sales_event", a).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("a").cast("decimal(38,8)").alias("revenue_total"),
        total(e == "shipped").alias("revenue_shipped"),
        total(e == "return").alias("revenue_returned"),
        total(e == "webshop_order").alias("revenue_intake"),
        total(e.isNotNull() & ~e.isin(*other_excludes)).alias("revenue_else"),
    )


def orders_by_event(orders: DataFrame) -> DataFrame:
    """Number of order rows per sales event as stored; NULL is one group."""
    return orders.groupBy("sales_event").agg(F.count(F.lit(1)).alias("order_count"))


def daily_delivered_revenue(raw_orders: DataFrame) -> DataFrame:
    """Per delivery day: order rows with an id, and the sum of their order totals."""
    return (
        raw_orders.where(F.col("delivery_date").isNotNull())
        .groupBy(F.to_date("delivery_date").alias("date"))
        .agg(
            F.count("order_id").alias("shipped_orders"),
            F.sum("total_amount").cast("decimal(24,2)").alias("revenue"),
        )
    )


def duplicate_product_names(raw_products: DataFrame) -> DataFrame:
    """Non-variant product names carried by more than one SKU, with value lists."""
    return (
        raw_products.where(F.col("is_variant") == F.lit(False))
        .groupBy("product_name", "is_variant")
        .agg(
            F.count("sku_id").alias("cnt"),
            F.count("product_id").alias("p_cnt"),
            sorted_text_list("variant_name", ", ").alias("variant_name_list"),
            sorted_text_list("product_state_desc", ", ").alias("product_state_desc_list"),
            sorted_text_list("first_published_at", ", ", timestamp=True).alias("first_published_at_list"),
            sorted_text_list("updated_at", ", ", timestamp=True).alias("updated_at_list"),
        )
        .where(F.col("cnt") > 1)
        .select("cnt", "p_cnt", "variant_name_list", "product_name", "is_variant", "product_state_desc_list",
                "first_published_at_list", "updated_at_list")
    )


def shared_addresses(raw_customers: DataFrame) -> DataFrame:
    """Address hashes shared by more than one customer, with the customers listed.

    (address, customer) pairs are deduplicated map-side first, so a widely
    shared address sends each of its customers through the shuffle once.
    """
    pairs = raw_customers.select("address_hash_id", "customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (
        pairs.groupBy("address_hash_id")
        .agg(F.count("customer_id").alias("count_customer_ids"), sorted_text_list("customer_id", ", ").alias("customer_id_list"))
        .where(F.col("count_customer_ids") > 1)
    )


def _product_group_lists(with_ids: bool) -> list[Column]:
    ids = [
        sorted_text_list("product_id", ",").alias("product_id_list"),
        sorted_text_list("sku_id", ",").alias("sku_id_list"),
    ] if with_ids else []
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct("sku_id").alias("sku_count"),
        *ids,
        sorted_text_list("variant_name", ",").alias("product_variance_list"),
        sorted_text_list("is_variant", ",").alias("is_variant_list"),
        sorted_text_list("updated_at", ",", timestamp=True).alias("update_at_list"),
        sorted_text_list("product_state_desc", "").alias("product_state_list"),
    ]


def base_product_versions(products: DataFrame) -> DataFrame:
    """Base products with more than one row per name and number, with counts and id lists."""
    return (
        products.where(F.col("is_variant") == F.lit(False))
        .groupBy("product_name", "product_number")
        .agg(*_product_group_lists(with_ids=True))
        .where(F.col("row_count") > 1)
        .select("row_count", "product_count", "product_id_list", "sku_count", "sku_id_list", "product_number",
                "product_name", "product_variance_list", "is_variant_list", "update_at_list", "product_state_list")
    )


def product_variant_groups(products: DataFrame) -> DataFrame:
    """Variant products grouped by name and number where a group has more than one row."""
    return (
        products.where(F.col("is_variant") == F.lit(True))
        .groupBy("product_name", "product_number")
        .agg(*_product_group_lists(with_ids=False))
        .where(F.col("row_count") > 1)
        .select("row_count", "product_count", "sku_count", "product_number", "product_name",
                "product_variance_list", "is_variant_list", "update_at_list", "product_state_list")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the analyses above, with their test parameters.

TRACED_CUSTOMER = "st-100000001"
TRACED_ORDER = 10000000001
HIGH_VALUE_THRESHOLD = 14600

_ORDER_COLS_SQL = ", ".join(ORDER_COLUMNS)
_LINE_COLS_SQL = ", ".join(FACT_LINE_COLUMNS)

CUSTOMER_ORDERS_SQL = f"SELECT {_ORDER_COLS_SQL} FROM raw_orders WHERE customer_id = '{TRACED_CUSTOMER}'"

ORDER_LINE_REVENUE_SQL = f"""
SELECT CAST(ROUND(quantity * price, 2) AS DECIMAL(24,2)) AS revenue, {_LINE_COLS_SQL}
FROM ({FACT_ORDER_POSITIONS_SQL}) WHERE order_id = {TRACED_ORDER}
"""

HIGH_VALUE_LINES_SQL = f"""
SELECT {_LINE_COLS_SQL} FROM ({FACT_ORDER_POSITIONS_SQL}) WHERE quantity * price > {HIGH_VALUE_THRESHOLD}
"""

CUSTOMER_ORDER_LINES_SQL = f"""
SELECT {', '.join('o.' + c for c in ORDER_COLUMNS)}, l.order_pos_id, l.product_id, l.product_unit, l.product_name,
       l.price, l.quantity, l.position_amount, l.created_at AS pos_created_at, l.updated_at AS pos_updated_at
FROM raw_orders o JOIN ({FACT_ORDER_POSITIONS_SQL}) l ON o.order_id = l.order_id
WHERE o.customer_id = '{TRACED_CUSTOMER}'
"""


def _sql_stats(value: str) -> str:
    def mean_sql(total: str, count: str) -> str:
        # exact half-away-from-zero rounding of total/count to 6 places; total has 2 places
        n = f"CAST(({total}) * 100 AS HUGEINT)"
        return (f"CAST(CASE WHEN {count} > 0 THEN CAST(sign({n}) * ((2 * abs({n}) * 10000 + {count}) // (2 * {count}))"
                f" AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS DECIMAL(38,6))")

    return f"""
WITH l AS ({FACT_ORDER_POSITIONS_SQL}),
v AS (SELECT order_id, {value} AS v FROM l),
s AS (SELECT SUM(v) AS total, COUNT(v) AS n, MIN(v) AS mn, MAX(v) AS mx, COUNT(DISTINCT order_id) AS oc FROM v)
SELECT {mean_sql('total', 'n')} AS revenue, CAST(mn AS DECIMAL(24,2)) AS min_revenue,
       CAST(mx AS DECIMAL(24,2)) AS max_revenue, CAST(oc AS BIGINT) AS order_count,
       CAST(total AS DECIMAL(38,2)) AS total_revenue, {mean_sql('total', 'oc')} AS average_revenue_per_order
FROM s
"""


LINE_REVENUE_STATS_SQL = _sql_stats("CAST(ROUND(quantity * price, 2) AS DECIMAL(24,2))")
# price / quantity to cents, rounded half away from zero in integer arithmetic
_UNIT_N = "CAST(price * 10000 AS HUGEINT)"
_UNIT_D = "CAST(quantity * 10000 AS HUGEINT)"
UNIT_PRICE_STATS_SQL = _sql_stats(
    f"CAST(CASE WHEN quantity = 0 THEN 0 ELSE CAST(sign({_UNIT_N}) * sign({_UNIT_D}) * "
    f"((2 * abs({_UNIT_N}) * 100 + abs({_UNIT_D})) // (2 * abs({_UNIT_D}))) AS DECIMAL(38,0)) "
    f"* CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(24,2))"
)

CUSTOMER_REVENUE_BY_EVENT_SQL = f"""
WITH r AS (SELECT sales_event, quantity * price AS a FROM ({CUSTOMER_ORDER_LINES_SQL}))
SELECT CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(a) AS DECIMAL(38,8)) AS revenue_total,
       CAST(SUM(CASE WHEN sales_event = 'shipped' THEN a ELSE 0 END) AS DECIMAL(38,8)) AS revenue_shipped,
       CAST(SUM(CASE WHEN sales_event = 'return' THEN a ELSE 0 END) AS DECIMAL(38,8)) AS revenue_returned,
       CAST(SUM(CASE WHEN sales_event = 'webshop_order' THEN a ELSE 0 END) AS DECIMAL(38,8)) AS revenue_intake,
       CAST(SUM(CASE WHEN sales_event IS NOT NULL AND sales_event NOT IN ('returned', 'shipped', 'webshop_order')
                THEN a ELSE 0 END) AS DECIMAL(38,8)) AS revenue_else
FROM r
"""

ORDERS_BY_EVENT_SQL = "SELECT sales_event, CAST(COUNT(*) AS BIGINT) AS order_count FROM raw_orders GROUP BY sales_event"

DAILY_DELIVERED_REVENUE_SQL = """
SELECT CAST(delivery_date AS DATE) AS date, CAST(COUNT(order_id) AS BIGINT) AS shipped_orders,
       CAST(SUM(total_amount) AS DECIMAL(24,2)) AS revenue
FROM raw_orders WHERE delivery_date IS NOT NULL GROUP BY 1
"""


def _sql_list(col: str, sep: str, ts: bool = False) -> str:
    values = f"list_sort(list_distinct(list({col})))"
    if ts:
        values = f"list_transform({values}, lambda t: strftime(t, '%Y-%m-%d %H:%M:%S.%f'))"
    else:
        values = f"list_transform({values}, lambda t: CAST(t AS VARCHAR))"
    return f"array_to_string({values}, '{sep}')"


DUPLICATE_PRODUCT_NAMES_SQL = f"""
SELECT * FROM (
  SELECT CAST(COUNT(sku_id) AS BIGINT) AS cnt, CAST(COUNT(product_id) AS BIGINT) AS p_cnt,
         {_sql_list('variant_name', ', ')} AS variant_name_list, product_name, is_variant,
         {_sql_list('product_state_desc', ', ')} AS product_state_desc_list,
         {_sql_list('first_published_at', ', ', True)} AS first_published_at_list,
         {_sql_list('updated_at', ', ', True)} AS updated_at_list
  FROM raw_products WHERE is_variant = false GROUP BY product_name, is_variant)
WHERE cnt > 1
"""

SHARED_ADDRESSES_SQL = f"""
SELECT address_hash_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS count_customer_ids,
       {_sql_list('customer_id', ', ')} AS customer_id_list
FROM raw_customers GROUP BY address_hash_id HAVING COUNT(DISTINCT customer_id) > 1
"""


def _sql_product_groups(variant: bool) -> str:
    ids = (f"{_sql_list('product_id', ',')} AS product_id_list, CAST(COUNT(DISTINCT sku_id) AS BIGINT) AS sku_count, "
           f"{_sql_list('sku_id', ',')} AS sku_id_list," if not variant
           else "CAST(COUNT(DISTINCT sku_id) AS BIGINT) AS sku_count,")
    return f"""
SELECT CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS product_count,
       {ids} product_number, product_name,
       {_sql_list('variant_name', ',')} AS product_variance_list, {_sql_list('is_variant', ',')} AS is_variant_list,
       {_sql_list('updated_at', ',', True)} AS update_at_list, {_sql_list('product_state_desc', '')} AS product_state_list
FROM raw_products WHERE is_variant = {str(variant).lower()}
GROUP BY product_name, product_number HAVING COUNT(*) > 1
"""


BASE_PRODUCT_VERSIONS_SQL = _sql_product_groups(variant=False)
PRODUCT_VARIANT_GROUPS_SQL = _sql_product_groups(variant=True)
