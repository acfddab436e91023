"""What is bought together, and order lines as they were when ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.operators.as_of import as_of
from storeledger.plans.history import CUSTOMER_HISTORY_SQL, PRODUCT_HISTORY_SQL
from storeledger.plans.staging import FACT_ORDER_POSITIONS_SQL

COMPANIONS = 5
# Products of one order are paired by parts of about this many.
BASKET_PART = 200
# Pairs are counted in tasks of about this many, or fewer.
PAIRS_PER_TASK = 2_000_000


def order_lines_as_of(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with customer and product attributes as they were on the order date.

    ``customers`` and ``products`` are version histories. Orders and lines
    meet by order_id, repeated rows each time.
    """
    placed = as_of(
        orders.where("order_id IS NOT NULL").select("order_id", "order_date", "sales_event", "shop_id", "customer_id"),
        customers, "customer_id", "order_date", ["country", "currency_unit"],
    )
    sold = placed.join(lines.select("order_id", "order_pos_id", "product_id", "position_amount"), "order_id")
    return as_of(sold, products, "product_id", "order_date", ["product_number", "product_state_desc"]).select(
        "order_pos_id", "order_id", "order_date", "sales_event", "shop_id", "customer_id", "country", "currency_unit",
        "product_id", "product_number", "product_state_desc", "position_amount",
    )


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """(product_id, companion_id, pair_orders) for every two products of a basket, the smaller id first.

    ``baskets`` has one row per order_id and product_id. The products of a
    large order are dealt into parts by a hash, and each two parts make a task of their own, so no
    single task pairs all of them. The number of tasks that count follows the number of pairs, so more
    orders need no more memory in a task.
    """
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BASKET_PART).cast("int")
    dealt = baskets.join(sizes, "order_id").select(
        "order_id", "product_id", parts.alias("parts"), F.pmod(F.xxhash64("product_id"), parts).cast("int").alias("part")
    )
    # Part i meets part j in the cell (smaller, larger); a usual order has one part and one cell.
    cells = dealt.select(
        "order_id", "product_id", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).select("order_id", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "product_id")
    cell = ["order_id", "low", "high"]
    a, b = cells, cells.select(*cell, F.col("part").alias("companion_part"), F.col("product_id").alias("companion_id"))
    # In a cell of two different parts only pairs across them count: pairs inside a part have a cell of their own.
    pairs = a.join(b, cell).where("product_id < companion_id AND (low = high OR part != companion_part)")
    expected = sizes.agg(F.sum(F.col("size").cast("double") * (F.col("size") - 1) / 2)).first()[0] or 0
    tasks = int(expected // PAIRS_PER_TASK) + baskets.sparkSession.sparkContext.defaultParallelism
    pairs = pairs.select("product_id", "companion_id").repartition(tasks, "product_id", "companion_id")
    return pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("pair_orders"))


def products_bought_together(lines: DataFrame, companions: int = COMPANIONS) -> DataFrame:
    """For each product, the products most often ordered with it, and how much more often than by chance (lift).

    An order counts once per product, however many lines name it. Ties go to
    the smaller companion_id.
    """
    baskets = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    pairs = basket_pairs(baskets)
    swapped = pairs.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "pair_orders")
    best = Window.partitionBy("product_id").orderBy(F.desc("pair_orders"), "companion_id")
    top = pairs.unionByName(swapped).withColumn("position", F.row_number().over(best)).where(F.col("position") <= companions)
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    companion_orders = orders.select(F.col("product_id").alias("companion_id"), F.col("product_orders").alias("companion_orders"))
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar().cast("double")
    by_chance = F.col("product_orders").cast("double") * F.col("companion_orders")
    return top.join(orders, "product_id").join(companion_orders, "companion_id").select(
        "product_id", "companion_id", "position", "pair_orders", "product_orders", "companion_orders",
        (F.col("pair_orders") * all_orders / by_chance).alias("lift"),
    )


def _as_of_sql(history: str, key: str, values: str) -> str:
    """SQL text for the version of every (key, order_date): the latest by then, or else the first."""
    return f"""
SELECT k, t, {values} FROM (
  SELECT p.k, p.t, h.*, ROW_NUMBER() OVER (PARTITION BY p.k, p.t ORDER BY h.valid_from <= p.t DESC,
         CASE WHEN h.valid_from <= p.t THEN h.valid_from END DESC, h.valid_from) AS n
  FROM (SELECT DISTINCT {key} AS k, order_date AS t FROM x WHERE {key} IS NOT NULL AND order_date IS NOT NULL) p
  JOIN ({history}) h ON h.{key} = p.k) WHERE n = 1"""


# Reference SQL (DuckDB): every line is held against every version of its keys.
ORDER_LINES_AS_OF_SQL = f"""
WITH x AS (SELECT l.order_pos_id, o.order_id, o.order_date, o.sales_event, o.shop_id, o.customer_id, l.product_id, l.position_amount
           FROM raw_orders o JOIN ({FACT_ORDER_POSITIONS_SQL}) l ON o.order_id = l.order_id)
SELECT order_pos_id, order_id, order_date, sales_event, shop_id, customer_id, c.country, c.currency_unit,
       product_id, p.product_number, p.product_state_desc, position_amount
FROM x LEFT JOIN ({_as_of_sql(CUSTOMER_HISTORY_SQL, 'customer_id', 'country, currency_unit')}) c ON c.k = customer_id AND c.t = order_date
LEFT JOIN ({_as_of_sql(PRODUCT_HISTORY_SQL, 'product_id', 'product_number, product_state_desc')}) p ON p.k = product_id AND p.t = order_date
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM raw_order_positions WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS companion_id, COUNT(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id != y.product_id GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY pair_orders DESC, companion_id) AS position FROM p)
SELECT r.product_id, companion_id, CAST(position AS INTEGER) AS position, pair_orders, a.orders AS product_orders,
       c.orders AS companion_orders,
       CAST(pair_orders AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (CAST(a.orders AS DOUBLE) * c.orders) AS lift
FROM r JOIN n a ON r.product_id = a.product_id JOIN n c ON companion_id = c.product_id WHERE position <= {COMPANIONS}
"""
