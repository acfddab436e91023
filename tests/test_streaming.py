"""Streaming jobs: results after stops and restarts equal the batch reports."""

import os

from pyspark.sql import functions as F

from storeledger.jobs import reports, warehouse
from storeledger.plans import staging
from storeledger.sources.raw import read_raw
from storeledger.streaming import jobs as streams

from helpers import rows_of


def _write_files(df, folder, files, mode="append"):
    df.repartition(files).write.mode(mode).parquet(folder)


def test_counts_resume_after_stop(spark, medium, scratch):
    orders = read_raw(spark, medium, "raw_orders")
    src = f"{scratch}/orders"
    # newer status rows arrive first, older ones after a stop
    newer = orders.where(F.col("updated_at") >= "2024-06-01")
    older = orders.where((F.col("updated_at") < "2024-06-01") | F.col("updated_at").isNull())
    _write_files(newer, src, 2)
    root = f"{scratch}/run"
    streams.maintain_orders_by_event(spark, src, root, max_files=1)
    streams.maintain_latest_order_status(spark, src, root, max_files=1)
    streams.maintain_daily_delivered_revenue(spark, src, root, max_files=1)
    _write_files(older, src, 3)
    by_event = streams.maintain_orders_by_event(spark, src, root, max_files=1)
    status = streams.maintain_latest_order_status(spark, src, root, max_files=1)
    daily = streams.maintain_daily_delivered_revenue(spark, src, root, max_files=1)
    assert rows_of(by_event) == rows_of(reports.orders_by_event(spark, medium))
    assert rows_of(status) == rows_of(reports.latest_order_status(spark, medium))
    assert rows_of(daily) == rows_of(reports.daily_delivered_revenue(spark, medium))


def test_revenue_with_partners_far_apart(spark, medium, scratch):
    orders = read_raw(spark, medium, "raw_orders")
    lines = read_raw(spark, medium, "raw_order_positions")
    shops = staging.stg_shops(read_raw(spark, medium, "raw_shops"))
    o_src, l_src, root = f"{scratch}/orders", f"{scratch}/lines", f"{scratch}/run"
    _write_files(lines.where(F.col("order_id") % 2 == 0), l_src, 2)
    _write_files(orders.where(F.col("order_id") % 3 == 0), o_src, 1)
    streams.maintain_shop_revenue(spark, o_src, l_src, shops, root, max_files=1)
    _write_files(orders.where((F.col("order_id") % 3 != 0) | F.col("order_id").isNull()), o_src, 2)
    _write_files(lines.where((F.col("order_id") % 2 != 0) | F.col("order_id").isNull()), l_src, 2)
    mart = streams.maintain_shop_revenue(spark, o_src, l_src, shops, root, max_files=1)
    assert rows_of(mart) == rows_of(warehouse.shop_revenue_report(spark, medium))


def test_revenue_survives_empty_batches(spark, small, scratch):
    orders, lines = read_raw(spark, small, "raw_orders"), read_raw(spark, small, "raw_order_positions")
    shops = staging.stg_shops(read_raw(spark, small, "raw_shops"))
    o_src, l_src, root = f"{scratch}/orders", f"{scratch}/lines", f"{scratch}/run"
    _write_files(orders.limit(0), o_src, 1)
    _write_files(lines.limit(0), l_src, 1)
    streams.maintain_shop_revenue(spark, o_src, l_src, shops, root, max_files=1)
    _write_files(orders, o_src, 1)
    _write_files(lines, l_src, 1)
    mart = streams.maintain_shop_revenue(spark, o_src, l_src, shops, root, max_files=1)
    assert rows_of(mart) == rows_of(warehouse.shop_revenue_report(spark, small))


def test_a_batch_run_again_counts_once(spark, small, scratch):
    """A stop after a micro-batch's results are stored, but before its checkpoint says so."""
    orders, lines = read_raw(spark, small, "raw_orders"), read_raw(spark, small, "raw_order_positions")
    shops = staging.stg_shops(read_raw(spark, small, "raw_shops"))
    o_src, l_src, root = f"{scratch}/orders", f"{scratch}/lines", f"{scratch}/run"
    _write_files(orders, o_src, 2)
    _write_files(lines, l_src, 2)
    streams.maintain_shop_revenue(spark, o_src, l_src, shops, root, max_files=1)
    streams.maintain_latest_order_status(spark, o_src, root, max_files=1)
    for name in ("shop_revenue", "latest_order_status"):
        commits = f"{root}/checkpoints/{name}/commits"
        last = max(int(f) for f in os.listdir(commits) if f.isdigit())
        for file in (str(last), f".{last}.crc"):
            os.rename(f"{commits}/{file}", f"{scratch}/{name}{file}")
    mart = streams.maintain_shop_revenue(spark, o_src, l_src, shops, root, max_files=1)
    status = streams.maintain_latest_order_status(spark, o_src, root, max_files=1)
    assert rows_of(mart) == rows_of(warehouse.shop_revenue_report(spark, small))
    assert rows_of(status) == rows_of(reports.latest_order_status(spark, small))


def test_empty_stream_gives_empty_table(spark, medium, scratch):
    orders = read_raw(spark, medium, "raw_orders")
    src = f"{scratch}/orders"
    orders.limit(0).write.parquet(src)
    got = streams.maintain_orders_by_event(spark, src, f"{scratch}/run")
    assert got.count() == 0 and got.columns == ["sales_event", "order_count"]
