"""Small hand-worked cases: revenue, retention, product versions, incremental loads, calendar edges."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from storeledger.plans import approx, flows, marts, staging
from storeledger.plans.calendar import calendar, days_of


def ts(day, month=1, year=2024):
    return dt.datetime(year, month, day)


def raw_frame(spark, folder, table, rows):
    schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
    filled = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    return spark.createDataFrame(filled, schema)


@pytest.fixture
def shop_case(spark, small):
    # made-up orders and lines for the test
    orders = [
        (1, "c1", 1, "webshop_order", ts(1), ts(3), Decimal(2), Decimal(50)),
        (2, "c1", 1, "shipped", ts(1), ts(3), Decimal(2), Decimal(40)),
        (3, "c2", 1, "return", ts(1), ts(3), Decimal(1), Decimal(10)),
        (4, "c2", 1, "credit_note", ts(1), ts(3), Decimal(1), Decimal(5)),
        (5, "c1", 1, "manual_order", ts(2), None, Decimal(3), Decimal("0.33335")),
        (6, "c3", 1, "shipped", ts(2), ts(5), Decimal(1), Decimal(20)),
        (7, "c4", 99, "re_order", ts(2), None, Decimal(1), Decimal(7)),
        (8, "c2", 1, "failed_payment", ts(3), None, Decimal(0), Decimal(9)),
        (9, "c5", 1, "webshop_order", None, None, None, None),
    ]
    raw_orders = raw_frame(spark, small, "raw_orders", [
        dict(order_id=o, customer_id=c, shop_id=s, sales_event=e, order_date=d, delivery_date=dd, created_at=ts(1))
        for o, c, s, e, d, dd, _, _ in orders
    ])
    raw_lines = raw_frame(spark, small, "raw_order_positions", [
        dict(order_pos_id=f"L{o}", order_id=o, quantity=q, price=p, created_at=ts(1))
        for o, _, _, _, _, _, q, p in orders if q is not None
    ])
    raw_shops = raw_frame(spark, small, "raw_shops", [dict(shop_id=1, shop="one", platform="web", locale="de_DE")])
    return raw_orders, raw_lines, raw_shops


def test_retention_mart(shop_case):
    raw_orders, _, _ = shop_case
    got = [tuple(r) for r in marts.customer_retention(staging.stg_orders(raw_orders)).collect()]
    assert got == [
        (dt.date(2024, 1, 1), 2, 2, 0, Decimal("1.00"), Decimal("0.00")),
        (dt.date(2024, 1, 2), 2, 3, 1, Decimal("0.67"), Decimal("0.33")),
        (dt.date(2024, 1, 3), 0, 1, 1, Decimal("0.00"), Decimal("1.00")),
        (None, 0, 1, 0, Decimal("0.00"), Decimal("0.00")),
    ]
    for r in got:
        if r[0] is not None:
            assert r[1] + r[3] == r[2]


def _product_rows(days):
    table = [(1, "B1", False, 1), (2, "B1", False, 3), (3, "B1", True, 1), (3, "B1", True, 4),
             (4, None, False, 1), (5, None, False, 2), (6, "B2", None, 1)]
    return [dict(product_id=p, sku_id=p, product_name=f"p{p}", product_number=n, is_variant=v,
                 product_state_desc="Active", created_at=ts(1), updated_at=ts(d))
            for p, n, v, d in table if d in days]


def test_calendar_periods_end_where_they_end(spark):
    days = [dt.date(2012, 12, 31), dt.date(2021, 1, 1), dt.date(2024, 2, 29)]
    rows = calendar(spark).where(F.col("date").isin(days)).orderBy("date").collect()
    assert [(r.weekday, r.iso_year, r.iso_week, r.month_end, r.quarter_end, r.year_end) for r in rows] == [
        (1, 2013, 1, dt.date(2012, 12, 31), dt.date(2012, 12, 31), dt.date(2012, 12, 31)),
        (5, 2020, 53, dt.date(2021, 1, 31), dt.date(2021, 3, 31), dt.date(2021, 12, 31)),
        (4, 2024, 9, dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 12, 31)),
    ]


def test_calendar_adds_days_outside_its_span(spark, small):
    # made-up orders long before and after the calendar's own days
    orders = raw_frame(spark, small, "raw_orders", [
        dict(order_id=1, order_date=dt.datetime(1970, 1, 1), delivery_date=dt.datetime(9999, 12, 31), created_at=ts(1)),
        dict(order_id=2, order_date=dt.datetime(2024, 1, 1), created_at=ts(1)),
    ])
    days = calendar(spark, days_of(orders, "order_date", "delivery_date"))
    assert days.count() == 25550 + 2 == days.select("date_id").distinct().count()
    assert days.agg(F.min("date_id"), F.max("date_id")).first()[:] == (19700101, 99991231)


def test_old_and_undated_orders_count_in_the_period_report(spark, small):
    # made-up orders: one from 1970, one without a date
    orders = raw_frame(spark, small, "raw_orders", [
        dict(order_id=1, shop_id=1, sales_event="webshop_order", order_date=dt.datetime(1970, 1, 1), created_at=ts(1)),
        dict(order_id=2, shop_id=1, sales_event="webshop_order", created_at=ts(1)),
    ])
    lines = spark.createDataFrame([(1, Decimal(5)), (2, Decimal(7))], "order_id long, position_amount decimal(26,4)")
    shops = spark.createDataFrame([(1, "s")], "shop_id long, shop string")
    rows = flows.revenue_by_calendar_period(orders, lines, shops).collect()
    assert sorted((r.year or 0, r.period_level, r.total_order_intake) for r in rows) == [
        (0, "year", 7), (1970, "month", 5), (1970, "quarter", 5), (1970, "year", 5)]


def test_top_products_of_many_equal_ones(spark):
    lines = spark.range(40_000).selectExpr("id % 10000 AS product_id")
    assert [tuple(r) for r in approx.approx_top_products(lines).collect()] == [(i + 1, i, 4) for i in range(20)]


def test_retention_contributions_add_up(shop_case, spark, medium):
    raw_orders, _, _ = shop_case
    orders = staging.stg_orders(raw_orders)
    whole = marts.finish_retention(marts.add_retention(marts.retention_contributions(orders)))
    assert [tuple(r) for r in whole.collect()] == [tuple(r) for r in marts.customer_retention(orders).collect()]
    real = staging.stg_orders(spark.read.parquet(f"{medium}/raw_orders.parquet"))
    first = real.where(F.col("customer_id") < "st-100000900")
    rest = real.where(~(F.col("customer_id") < "st-100000900") | F.col("customer_id").isNull())
    summed = marts.finish_retention(marts.add_retention(
        marts.retention_contributions(first), marts.retention_contributions(rest)))
    assert sorted(map(tuple, summed.collect()), key=str) == sorted(map(tuple, marts.customer_retention(real).collect()), key=str)
