"""Approximate reports within their error bounds, households on made-up graphs, planted quality faults."""

import math

import pytest
from pyspark.sql import functions as F

from storeledger.jobs import reports
from storeledger.plans import households, quality
from storeledger.sources.raw import read_raw


def test_quantiles_within_one_percent(spark, medium):
    got = {r.shop_id: r for r in reports.approx_line_amount_quantiles(spark, medium).collect()}
    orders = read_raw(spark, medium, "raw_orders").select("order_id", "shop_id")
    lines = reports.fact_order_positions(spark, medium).where(F.col("position_amount").isNotNull())
    amounts = {}
    for r in orders.where(F.col("order_id").isNotNull()).join(lines, "order_id").select("shop_id", "position_amount").collect():
        amounts.setdefault(r.shop_id, []).append(r.position_amount)
    assert set(got) == set(amounts)
    for shop, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[shop].line_count == n
        for q, v in ((0.5, got[shop].p50), (0.9, got[shop].p90), (0.99, got[shop].p99)):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_top_products_bounds(spark, medium):
    lines = read_raw(spark, medium, "raw_order_positions").where(F.col("product_id").isNotNull())
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    got = reports.approx_top_products(spark, medium).collect()
    assert [r.rank for r in got] == list(range(1, 21))
    twentieth = sorted(exact.values(), reverse=True)[19]
    chosen = {r.product_id for r in got}
    for r in got:
        assert abs(r.est_lines - exact[r.product_id]) <= 0.005 * n
    for p, c in exact.items():
        if c > twentieth + 0.01 * n:
            assert p in chosen
        if c < twentieth - 0.01 * n:
            assert p not in chosen


def test_approx_retention_matches_exact(spark, medium):
    approx = {r.date: r for r in reports.approx_retention_counts(spark, medium).collect()}
    exact = {r.date: r for r in reports.rep_customer_retention_report(spark, medium).collect()}
    assert set(approx) == set(exact)
    for d, r in exact.items():
        for name in ("total_customers", "new_customers", "returning_customers"):
            e, a = getattr(r, name), getattr(approx[d], name)
            assert abs(a - e) <= 0.05 * e


def test_households_follow_moves_transitively(spark):
    # made-up customers: c1-c2 share A1, c2 moved to A2 shared with c3, c4 alone, c5 without address
    rows = [("c2", "A1"), ("c1", "A1"), ("c2", "A2"), ("c3", "A2"), ("c4", "A3"), ("c5", None), (None, "A1"), ("c3", "A2")]
    df = spark.createDataFrame(rows, "customer_id string, address_hash_id string")
    got = {r.customer_id: (r.household_id, r.household_size, r.address_count)
           for r in households.household_clusters(df).collect()}
    assert got == {
        "c1": ("c1", 3, 2), "c2": ("c1", 3, 2), "c3": ("c1", 3, 2), "c4": ("c4", 1, 1), "c5": ("c5", 1, 0),
    }


def test_long_chain_converges(spark):
    # made-up chain of 40 customers, each sharing one address with the next
    rows = [(f"k{i:02d}", f"a{i}") for i in range(40)] + [(f"k{i + 1:02d}", f"a{i}") for i in range(39)]
    df = spark.createDataFrame(rows, "customer_id string, address_hash_id string")
    got = {r.household_id for r in households.household_clusters(df).collect()}
    assert got == {"k00"}


def test_checks_find_planted_faults(spark, small):
    raw = {t: read_raw(spark, small, t) for t in quality.NOT_NULL_COLUMNS}
    shops = raw["raw_shops"]
    planted = shops.unionByName(shops.limit(1).withColumn("shop", F.lit(None).cast("string")))
    raw["raw_shops"] = planted
    report = {(r.table_name, r.column_name, r.check_name): r for r in quality.quality_report(raw).collect()}
    clean = {(r.table_name, r.column_name, r.check_name): r for r in
             quality.quality_report({t: read_raw(spark, small, t) for t in quality.NOT_NULL_COLUMNS}).collect()}
    assert len(report) == 49
    key = ("raw_shops", "shop", "not_null")
    assert report[key].failures == clean[key].failures + 1 and not report[key].passed
    assert report[("raw_shops", "shop_id", "unique")].failures >= 1
    with pytest.raises(quality.DataQualityError):
        quality.raise_on_errors(quality.quality_report(raw))
