"""Which reported figures new files change, and from what to what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.plans.staging import stg_order_positions
from storeledger.plans.views import CURRENT_SHOP_REVENUE_SQL, current_shop_revenue
from storeledger.settings import ensure_checkpoint_dir

_SUMS = ["total_order_intake", "total_net_revenue"]
_GROUP = ["order_date", "shop_id"]


def _daily_sums(orders: DataFrame, raw_lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Intake and net revenue per order day and shop over current rows."""
    current = current_shop_revenue(orders, stg_order_positions(raw_lines), shops)
    return current.groupBy(*_GROUP).agg(*[F.sum(c).alias(c) for c in _SUMS])


def _touched_orders(raw: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Ids of orders whose rows, lines or shop the new rows may change."""
    orders, lines, shops = (raw[t] for t in ("raw_orders", "raw_order_positions", "raw_shops"))
    new_lines = new["raw_order_positions"]
    replaced = lines.join(new_lines.select("order_pos_id"), "order_pos_id", "left_semi")
    opened = new["raw_shops"].select("shop_id").join(shops, "shop_id", "left_anti")
    ids = [new["raw_orders"], new_lines, replaced, orders.join(opened, "shop_id", "left_semi")]
    out = ids[0].select("order_id")
    for frame in ids[1:]:
        out = out.unionByName(frame.select("order_id"))
    return out.where("order_id IS NOT NULL").distinct()


def restated_shop_revenue(raw: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Order days and shops whose intake or net revenue ``new`` rows change, before and after.

    ``raw`` are the raw tables, ``new`` rows to be appended to the order, order-line and shop
    tables. Both states are worked out for touched orders only, which gives the changes;
    whole sums are then taken for days and shops that do change. Rows that repeat
    others change nothing.
    """
    ensure_checkpoint_dir(raw["raw_orders"].sparkSession)
    touched = _touched_orders(raw, new).checkpoint()

    def of(ids: DataFrame, frame: DataFrame) -> DataFrame:
        return frame.join(ids, "order_id", "left_semi")

    def with_new(table: str) -> DataFrame:
        return raw[table].unionByName(new[table].select(*raw[table].columns))

    orders, lines, shops = (raw[t] for t in ("raw_orders", "raw_order_positions", "raw_shops"))
    # A line that a newer row moves to another order must not count for its old one, so all rows of a line are needed.
    all_lines = with_new("raw_order_positions")
    their_lines = of(touched, all_lines).select("order_pos_id").distinct()
    before = _daily_sums(of(touched, orders), lines.join(their_lines, "order_pos_id", "left_semi"), shops)
    after = _daily_sums(of(touched, with_new("raw_orders")), all_lines.join(their_lines, "order_pos_id", "left_semi"), with_new("raw_shops"))
    taken_out = before.select(*_GROUP, *[(-F.col(c)).alias(c) for c in _SUMS])
    changes = after.unionByName(taken_out).groupBy(*_GROUP).agg(*[F.sum(c).alias(c) for c in _SUMS])
    changes = changes.where(" OR ".join(f"{c} != 0" for c in _SUMS)).checkpoint()
    # The former sums of the changed days and shops, from every order that has a row there.
    c, o = changes.alias("c"), orders.alias("o")
    same = (F.col("c.shop_id") == F.col("o.shop_id")) & F.col("c.order_date").eqNullSafe(F.to_date("o.order_date"))
    involved = o.join(c, same, "left_semi").select("order_id").distinct()
    involved_lines = of(involved, lines).select("order_pos_id").distinct()
    former = _daily_sums(of(involved, orders), lines.join(involved_lines, "order_pos_id", "left_semi"), shops).alias("f")
    matches = (F.col("c.shop_id") == F.col("f.shop_id")) & F.col("c.order_date").eqNullSafe(F.col("f.order_date"))

    def figures(column: str, name: str) -> list:
        old = F.coalesce(F.col(f"f.{column}"), F.lit(0)).cast("decimal(38,4)")
        return [old.alias(f"{name}_before"), (old + F.col(f"c.{column}")).cast("decimal(38,4)").alias(f"{name}_after")]

    return changes.alias("c").join(former, matches, "left").select(
        "c.order_date", "c.shop_id", *figures("total_order_intake", "intake"), *figures("total_net_revenue", "net_revenue"),
        F.col("f.shop_id").isNull().alias("is_new"),
    )


def restated_shop_revenue_sql(staged_orders: str, staged_lines: str, staged_shops: str) -> str:
    """SQL text (DuckDB) for the same report from two full states; the arguments name relations of new rows."""
    def state(orders: str, lines: str, shops: str) -> str:
        report = CURRENT_SHOP_REVENUE_SQL.replace("raw_order_positions", lines).replace("raw_orders", orders).replace("raw_shops", shops)
        return f"SELECT order_date, shop_id, SUM(total_order_intake) AS i, SUM(total_net_revenue) AS n FROM ({report}) GROUP BY ALL"

    return f"""
WITH ao AS (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM {staged_orders}),
al AS (SELECT * FROM raw_order_positions UNION ALL BY NAME SELECT * FROM {staged_lines}),
a_s AS (SELECT * FROM raw_shops UNION ALL BY NAME SELECT * FROM {staged_shops}),
b AS ({state("raw_orders", "raw_order_positions", "raw_shops")}), a AS ({state("ao", "al", "a_s")})
SELECT COALESCE(a.order_date, b.order_date) AS order_date, COALESCE(a.shop_id, b.shop_id) AS shop_id,
       CAST(COALESCE(b.i, 0) AS DECIMAL(38,4)) AS intake_before, CAST(COALESCE(a.i, 0) AS DECIMAL(38,4)) AS intake_after,
       CAST(COALESCE(b.n, 0) AS DECIMAL(38,4)) AS net_revenue_before, CAST(COALESCE(a.n, 0) AS DECIMAL(38,4)) AS net_revenue_after,
       b.shop_id IS NULL AS is_new
FROM a FULL JOIN b ON a.shop_id = b.shop_id AND a.order_date IS NOT DISTINCT FROM b.order_date
WHERE COALESCE(a.i, 0) != COALESCE(b.i, 0) OR COALESCE(a.n, 0) != COALESCE(b.n, 0)
"""
