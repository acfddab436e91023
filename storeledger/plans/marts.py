"""Marts: the revenue star, the shop revenue report and customer retention.

Revenue is booked by the order row's sales event (see
:mod:`storeledger.functions.columns`). The shop revenue report sums line
amounts per order before joining orders, so the join carries one row per
order instead of one per line; because sums are additive and an order's
repeated rows each meet every line, the result equals the line-level join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.columns import (
    CREDIT_EVENTS,
    GROSS_EVENTS,
    INTAKE_EVENTS,
    RETURN_EVENTS,
    class_amounts,
    date_key,
    days_between,
    rounded_ratio,
)
from storeledger.plans.staging import (
    FACT_ORDER_POSITIONS_SQL,
    FACT_ORDERS_SQL,
    sql_date_key,
    sql_rounded_ratio,
)

REVENUE_MART_COLUMNS = [
    "order_date_id", "delivery_date_id", "shop_id", "shop", "platform",
    "total_order_intake", "total_net_revenue", "shipping_lag_days", "drop_off_rate",
]
RETENTION_COLUMNS = [
    "date", "new_customers", "total_customers", "returning_customers",
    "new_customer_share", "returning_customer_share",
]


def sales_star(orders: DataFrame, lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Every order-fact row joined to its order lines and its shop, amounts split by event class.

    Inner joins: orders without lines or without a known shop drop out, NULL
    keys never match and repeated rows multiply. The shop table is joined
    without a hint; Spark broadcasts it only when its measured size is under
    the broadcast threshold.
    """
    joined = (
        orders.where(F.col("order_id").isNotNull())
        .join(lines.where(F.col("order_id").isNotNull()).select("order_id", "quantity", "price", "position_amount"), "order_id")
        .join(shops.select("shop_id", "shop", "platform"), "shop_id")
    )
    return joined.select(
        "shop_id", "shop", "platform", "order_date_id", "delivery_date_id", "order_date", "delivery_date",
        "sales_event", "quantity", "price", *class_amounts("sales_event", "position_amount", dtype="decimal(26,4)"),
    )


def line_totals_per_order(lines: DataFrame) -> DataFrame:
    """Per order_id: the sum of its line amounts (NULL when all are NULL) and its line count."""
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("position_amount").alias("order_amount"), F.count(F.lit(1)).alias("line_count"))
    )


def order_amounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order row with the totals of its lines; orders without lines drop out."""
    return orders.where(F.col("order_id").isNotNull()).join(line_totals_per_order(lines), "order_id")


def class_sums(event: str = "sales_event", amount: str = "order_amount", null_as_zero: bool = False) -> list:
    """Aggregates ``intake`` and ``net`` (gross less returns less credits, as stored).

    Sums skip NULLs and a sum of only NULLs is NULL, unless ``null_as_zero``.
    """
    e, a = F.col(event), F.col(amount)

    def total(events):
        s = F.sum(F.when(e.isin(*events), a).otherwise(F.lit(0)))
        return F.coalesce(s, F.lit(0)) if null_as_zero else s

    intake = total(INTAKE_EVENTS)
    net = total(GROSS_EVENTS) - total(RETURN_EVENTS) - total(CREDIT_EVENTS)
    return [intake.cast("decimal(38,4)").alias("total_order_intake"), net.cast("decimal(38,4)").alias("total_net_revenue")]


def drop_off_rate(intake: str = "total_order_intake", net: str = "total_net_revenue") -> Column:
    """1 - net / intake rounded half away from zero to 4 places when intake > 0, else NULL."""
    return rounded_ratio(F.col(intake) - F.col(net), F.col(intake), 4).alias("drop_off_rate")


def shop_revenue(orders: DataFrame, lines: DataFrame, shops: DataFrame) -> DataFrame:
    """Order intake, net revenue, shipping lag and drop-off per order date, delivery date and shop.

    Groups are the raw order and delivery timestamps with the shop's id, name
    and platform, so two times on one day give two rows with equal day keys.
    Line amounts are summed per order before the join (see
    :func:`revenue_contributions`). Rows are ordered by order_date_id and
    shop, NULLs last.
    """
    return finish_revenue(revenue_contributions(orders, lines, shops))


def sort_revenue_mart(mart: DataFrame) -> DataFrame:
    """Report order of the revenue mart: order_date_id, then shop, NULLs last."""
    return mart.orderBy(F.asc_nulls_last("order_date_id"), F.asc_nulls_last("shop"))


def customer_retention(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """New, returning and total customers per order day (and per ``keys``), with shares.

    A customer is new on their earliest non-NULL order day and returning on
    every later day. Days are collected per customer first, so the shuffle
    carries at most one entry per customer and day, map-side deduplicated;
    a customer's list is bounded by the number of calendar days. Rows with a
    NULL customer only make their day appear. The NULL day is one row whose
    customers count in the total only.
    """
    keys = list(keys)
    day = F.to_date("order_date").alias("day")
    per_customer = (
        orders.select(*keys, "customer_id", day)
        .groupBy(*keys, "customer_id")
        .agg(F.collect_set("day").alias("days"), F.max(F.col("day").isNull()).alias("null_day"))
    )
    days = F.when(F.col("null_day"), F.concat("days", F.array(F.lit(None).cast("date")))).otherwise(F.col("days"))
    exploded = per_customer.select(
        *keys, "customer_id", F.array_min("days").alias("first_day"), F.explode(days).alias("date")
    )
    known = F.col("customer_id").isNotNull()
    counts = exploded.groupBy(*keys, "date").agg(
        F.count_if(known & (F.col("date") == F.col("first_day"))).alias("new_customers"),
        F.count("customer_id").alias("total_customers"),
        F.count_if(known & (F.col("date") > F.col("first_day"))).alias("returning_customers"),
    )
    def share(c):
        return rounded_ratio(c, "total_customers", 2, precision=10, operand_type="decimal(20,0)")

    return counts.select(
        *keys, "date", "new_customers", "total_customers", "returning_customers",
        share("new_customers").alias("new_customer_share"),
        share("returning_customers").alias("returning_customer_share"),
    ).orderBy(*[F.asc_nulls_last(k) for k in keys], F.asc_nulls_last("date"))


RETENTION_PARTS = ["date", "new_customers", "total_customers", "returning_customers", "order_rows"]


def retention_contributions(orders: DataFrame) -> DataFrame:
    """Retention counts per order day plus the day's order rows, additive over disjoint sets of customers.

    Each customer's days are judged against that customer's own first day,
    so counts of disjoint customer sets (the NULL customer being one set) add
    up to the counts of their union; ``order_rows`` keeps days that only
    rows of unknown customers have.
    """
    day = F.to_date("order_date").alias("day")
    per_customer = (
        orders.select("customer_id", day)
        .groupBy("customer_id")
        .agg(F.collect_set("day").alias("days"), F.max(F.col("day").isNull()).alias("null_day"))
    )
    rows_per_day = orders.groupBy(F.to_date("order_date").alias("date")).agg(F.count(F.lit(1)).alias("order_rows"))
    days = F.when(F.col("null_day"), F.concat("days", F.array(F.lit(None).cast("date")))).otherwise(F.col("days"))
    exploded = per_customer.select("customer_id", F.array_min("days").alias("first_day"), F.explode(days).alias("date"))
    known = F.col("customer_id").isNotNull()
    counts = exploded.groupBy("date").agg(
        F.count_if(known & (F.col("date") == F.col("first_day"))).alias("new_customers"),
        F.count("customer_id").alias("total_customers"),
        F.count_if(known & (F.col("date") > F.col("first_day"))).alias("returning_customers"),
    )
    c, r = counts.alias("c"), rows_per_day.alias("r")
    return c.join(r, F.col("c.date").eqNullSafe(F.col("r.date")), "full").select(
        F.coalesce(F.col("c.date"), F.col("r.date")).alias("date"),
        *[F.coalesce(F.col(f"c.{n}"), F.lit(0)).cast("bigint").alias(n) for n in RETENTION_PARTS[1:4]],
        F.coalesce(F.col("r.order_rows"), F.lit(0)).cast("bigint").alias("order_rows"),
    )


def add_retention(*parts: DataFrame, signs: Sequence[int] | None = None) -> DataFrame:
    """Sum retention contributions day by day; ``signs`` of -1 take a part out."""
    signs = signs or [1] * len(parts)
    union = None
    for part, sign in zip(parts, signs):
        signed = part.select("date", *[(F.col(c) * sign).alias(c) for c in RETENTION_PARTS[1:]])
        union = signed if union is None else union.unionByName(signed)
    return union.groupBy("date").agg(*[F.sum(c).cast("bigint").alias(c) for c in RETENTION_PARTS[1:]]).where(
        F.col("order_rows") > 0
    )


def finish_retention(parts: DataFrame) -> DataFrame:
    """The retention mart from its contributions."""

    def share(c):
        return rounded_ratio(c, "total_customers", 2, precision=10, operand_type="decimal(20,0)")

    return parts.select(
        "date", "new_customers", "total_customers", "returning_customers",
        share("new_customers").alias("new_customer_share"),
        share("returning_customers").alias("returning_customer_share"),
    ).orderBy(F.asc_nulls_last("date"))


def cohort_retention(orders: DataFrame, customer_ids: Sequence[str]) -> DataFrame:
    """:func:`customer_retention` over the listed customers' dated orders only."""
    rows = orders.where(F.col("customer_id").isin(*customer_ids) & F.col("order_date").isNotNull())
    return customer_retention(rows)


def weekly_retention(orders: DataFrame) -> DataFrame:
    """:func:`customer_retention` by ISO week, for each shop and for all shops together.

    A customer's first week is judged per shop in the shops' rows, over all shops in the others.
    """
    weeks = orders.withColumn("order_date", F.trunc("order_date", "week"))
    per_shop = customer_retention(weeks, ["shop_id"]).withColumn("all_shops", F.lit(False))
    over_all = customer_retention(weeks).withColumns({"all_shops": F.lit(True), "shop_id": F.lit(None).cast("bigint")})
    return per_shop.unionByName(over_all).select(
        "all_shops", "shop_id", F.col("date").alias("week_start"),
        F.year(F.date_add("date", 3)).alias("iso_year"),  # a week belongs to the year of its Thursday
        F.weekofyear("date").alias("iso_week"), *RETENTION_COLUMNS[1:],
    )


def signed_sales_ledger(orders: DataFrame, lines: DataFrame, shops: DataFrame, customer_id: str) -> DataFrame:
    """One customer's lines with shop, dates, event and signed class amounts.

    The amount is quantity times price without further rounding; returns and
    credit notes are negated.
    """
    mine = orders.where(F.col("customer_id") == F.lit(customer_id))
    joined = mine.join(lines.select("order_id", "quantity", "price"), "order_id").join(
        shops.select("shop_id", "shop"), "shop_id"
    )
    a = (F.col("quantity") * F.col("price")).cast("decimal(29,8)")
    return joined.select(
        "shop_id", "shop", "order_date", "delivery_date", "sales_event", "quantity", "price",
        *class_amounts("sales_event", a, signed=True, dtype="decimal(29,8)"),
    )


def _sql_class(events: tuple[str, ...], amount: str) -> str:
    listed = ", ".join(f"'{e}'" for e in events)
    return f"CASE WHEN sales_event IN ({listed}) THEN {amount} ELSE 0 END"


# Reference SQL (DuckDB) for the order-line star with amounts by event class.
SALES_STAR_SQL = f"""
WITH o AS ({FACT_ORDERS_SQL}), l AS ({FACT_ORDER_POSITIONS_SQL})
SELECT s.shop_id, s.shop, s.platform, o.order_date_id, o.delivery_date_id, o.order_date, o.delivery_date,
       o.sales_event, l.quantity, l.price,
       CAST({_sql_class(INTAKE_EVENTS, 'l.position_amount')} AS DECIMAL(26,4)) AS order_intake_amount,
       CAST({_sql_class(GROSS_EVENTS, 'l.position_amount')} AS DECIMAL(26,4)) AS gross_revenue_amount,
       CAST({_sql_class(RETURN_EVENTS, 'l.position_amount')} AS DECIMAL(26,4)) AS returned_amount,
       CAST({_sql_class(CREDIT_EVENTS, 'l.position_amount')} AS DECIMAL(26,4)) AS credit_note_amount
FROM o JOIN l ON o.order_id = l.order_id JOIN raw_shops s ON o.shop_id = s.shop_id
"""

# Reference SQL (DuckDB) for the shop revenue mart.
SHOP_REVENUE_SQL = f"""
WITH star AS ({SALES_STAR_SQL}),
g AS (
  SELECT order_date, delivery_date, shop_id, shop, platform,
         CAST(SUM(order_intake_amount) AS DECIMAL(38,4)) AS intake,
         CAST(SUM(gross_revenue_amount) - SUM(returned_amount) - SUM(credit_note_amount) AS DECIMAL(38,4)) AS net
  FROM star GROUP BY order_date, delivery_date, shop_id, shop, platform)
SELECT {sql_date_key('order_date')} AS order_date_id, {sql_date_key('delivery_date')} AS delivery_date_id,
       shop_id, shop, platform, intake AS total_order_intake, net AS total_net_revenue,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(delivery_date AS DATE)) AS INTEGER) AS shipping_lag_days,
       {sql_rounded_ratio('intake - net', 'intake', 4, 4)} AS drop_off_rate
FROM g ORDER BY order_date_id NULLS LAST, shop NULLS LAST
"""


def sql_retention(source: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    dk = "".join(f"d.{x.strip()}, " for x in keys.split(",")) if keys else ""
    return f"""
WITH r AS (SELECT {k}customer_id, CAST(order_date AS DATE) AS day FROM ({source})),
f AS (SELECT {k}customer_id, MIN(day) AS first_day FROM r WHERE customer_id IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT {k}customer_id, day FROM r),
c AS (
  SELECT {dk}d.day AS date,
         COUNT(DISTINCT CASE WHEN d.customer_id IS NOT NULL AND d.day = f.first_day THEN d.customer_id END) AS new_customers,
         COUNT(DISTINCT d.customer_id) AS total_customers,
         COUNT(DISTINCT CASE WHEN d.customer_id IS NOT NULL AND d.day > f.first_day THEN d.customer_id END) AS returning_customers
  FROM d LEFT JOIN f ON d.customer_id = f.customer_id {('AND ' + ' AND '.join(f'd.{x.strip()} IS NOT DISTINCT FROM f.{x.strip()}' for x in keys.split(','))) if keys else ''}
  GROUP BY {dk}d.day)
SELECT {k}date, CAST(new_customers AS BIGINT) AS new_customers, CAST(total_customers AS BIGINT) AS total_customers,
       CAST(returning_customers AS BIGINT) AS returning_customers,
       {sql_rounded_ratio('new_customers', 'total_customers', 2, 0, 10)} AS new_customer_share,
       {sql_rounded_ratio('returning_customers', 'total_customers', 2, 0, 10)} AS returning_customer_share
FROM c
"""


# Reference SQL (DuckDB) for the retention mart.
CUSTOMER_RETENTION_SQL = sql_retention("SELECT * FROM raw_orders")

# Reference SQL (DuckDB) for the retention of the example cohort.
COHORT_RETENTION_SQL = sql_retention(
    "SELECT * FROM raw_orders WHERE customer_id IN ('st-100000001', 'st-100000002') AND order_date IS NOT NULL"
)

# Reference SQL (DuckDB) for retention by ISO week.
_WEEKS = "SELECT * REPLACE (CAST(date_trunc('week', order_date) AS DATE) AS order_date) FROM raw_orders"
WEEKLY_RETENTION_SQL = f"""
SELECT all_shops, shop_id, date AS week_start, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week,
       new_customers, total_customers, returning_customers, new_customer_share, returning_customer_share
FROM (SELECT false AS all_shops, * FROM ({sql_retention(_WEEKS, "shop_id")})
      UNION ALL BY NAME SELECT true AS all_shops, NULL AS shop_id, * FROM ({sql_retention(_WEEKS)}))
"""

# Reference SQL (DuckDB) for the traced customer's signed ledger.
SIGNED_SALES_LEDGER_SQL = f"""
WITH o AS ({FACT_ORDERS_SQL}), l AS ({FACT_ORDER_POSITIONS_SQL}),
j AS (SELECT s.shop_id, s.shop, o.order_date, o.delivery_date, o.sales_event, l.quantity, l.price,
             l.quantity * l.price AS a
      FROM o JOIN l ON o.order_id = l.order_id JOIN raw_shops s ON o.shop_id = s.shop_id
      WHERE o.customer_id = 'st-100000001')
SELECT shop_id, shop, order_date, delivery_date, sales_event, quantity, price,
       CAST({_sql_class(INTAKE_EVENTS, 'a')} AS DECIMAL(29,8)) AS order_intake_amount,
       CAST({_sql_class(GROSS_EVENTS, 'a')} AS DECIMAL(29,8)) AS gross_revenue_amount,
       CAST({_sql_class(RETURN_EVENTS, '-a')} AS DECIMAL(29,8)) AS returned_amount,
       CAST({_sql_class(CREDIT_EVENTS, '-a')} AS DECIMAL(29,8)) AS credit_note_amount
FROM j
"""


# ---------------------------------------------------------------------------
# Additive form of the revenue mart, for incremental maintenance.

REVENUE_GROUP = ["order_date", "delivery_date", "shop_id", "shop", "platform"]
_CLASSES = {"intake": INTAKE_EVENTS, "gross": GROSS_EVENTS, "returns": RETURN_EVENTS, "credits": CREDIT_EVENTS}
CONTRIBUTION_COLUMNS = [f"{p}_{c}" for c in _CLASSES for p in ("s", "n")]


def revenue_contributions(orders: DataFrame, line_amounts: DataFrame, shops: DataFrame) -> DataFrame:
    """Per revenue-mart group: per class the sum of non-NULL amounts (s_*) and their number (n_*).

    ``orders`` carry order_id, sales_event, order_date, delivery_date and
    shop_id; ``line_amounts`` carry order_id and position_amount. Adding the
    contributions of disjoint pieces of the order-line join gives the
    contributions of the whole, so a mart can be kept up to date batch by
    batch: see :func:`finish_revenue`.
    """
    per_order = (
        line_amounts.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("position_amount").alias("a"),
            F.count("position_amount").alias("nn"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    rows = (
        orders.where(F.col("order_id").isNotNull())
        .select("order_id", "sales_event", "order_date", "delivery_date", "shop_id")
        .join(per_order, "order_id")
        .join(shops.select("shop_id", "shop", "platform"), "shop_id")
    )
    return class_contributions(rows)


def class_contributions(rows: DataFrame) -> DataFrame:
    """Contributions of rows that carry a sales event, their group and an amount.

    ``a`` is the sum of ``nn`` non-NULL amounts among ``n`` in all.
    """
    e = F.col("sales_event")
    aggs = []
    for name, events in _CLASSES.items():
        hit = e.isin(*events)
        aggs.append(F.sum(F.when(hit, F.col("a")).otherwise(F.lit(0))).cast("decimal(38,4)").alias(f"s_{name}"))
        aggs.append(F.sum(F.when(hit, F.col("nn")).otherwise(F.col("n"))).cast("bigint").alias(f"n_{name}"))
    return rows.groupBy(*REVENUE_GROUP).agg(*aggs)


def add_contributions(*parts: DataFrame) -> DataFrame:
    """Sum contribution tables group by group."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*REVENUE_GROUP).agg(
        *[F.sum(c).cast("decimal(38,4)" if c.startswith("s_") else "bigint").alias(c) for c in CONTRIBUTION_COLUMNS]
    )


def negate_contributions(contributions: DataFrame) -> DataFrame:
    """Contributions with every sum and count negated, to take a piece out of a total."""
    return contributions.select(*REVENUE_GROUP, *[(-F.col(c)).alias(c) for c in CONTRIBUTION_COLUMNS])


def live_groups(contributions: DataFrame) -> DataFrame:
    """Groups that still hold at least one order-line pair (every pair counts in three or four classes)."""
    pairs = sum((F.col(f"n_{c}") for c in _CLASSES), F.lit(0))
    return contributions.where(pairs > 0)


def finish_revenue(contributions: DataFrame) -> DataFrame:
    """The revenue mart from contributions: a class sum is NULL when it saw no non-NULL amount."""

    def value(name):
        return F.when(F.col(f"n_{name}") > 0, F.coalesce(F.col(f"s_{name}"), F.lit(0))).cast("decimal(38,4)")

    report = contributions.select(
        date_key("order_date").alias("order_date_id"),
        date_key("delivery_date").alias("delivery_date_id"),
        "shop_id", "shop", "platform",
        value("intake").alias("total_order_intake"),
        (value("gross") - value("returns") - value("credits")).cast("decimal(38,4)").alias("total_net_revenue"),
        days_between("order_date", "delivery_date").cast("int").alias("shipping_lag_days"),
    ).withColumn("drop_off_rate", drop_off_rate())
    return sort_revenue_mart(report)
