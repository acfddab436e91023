"""The restatement report against two full states, over staged files and rows made up for the tests."""

import datetime as dt

import pytest
from helpers import TABLES, normalize, rows_of
import duckdb
from storeledger.plans.restatement import restated_shop_revenue, restated_shop_revenue_sql
from storeledger.sources.raw import read_raw
from pyspark.sql import functions as F

ENTITIES = {"raw_orders": "orders", "raw_order_positions": "order_positions", "raw_shops": "shops"}


def two_states(folder, new, scratch):
    """The report by SQL from the state before and the state after, both in full."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for t, rows in new.items():
        rows.write.parquet(f"{scratch}/{t}")
        con.execute(f"CREATE VIEW new_{t[4:]} AS SELECT * FROM read_parquet('{scratch}/{t}/*.parquet')")
    sql = restated_shop_revenue_sql("new_orders", "new_order_positions", "new_shops")
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=lambda r: tuple((v is None, str(type(v)), v) for v in r))


def test_repeated_rows_change_nothing_and_moves_change_both_days(spark, small, scratch):
    raw = {t: read_raw(spark, small, t) for t in ENTITIES}
    assert restated_shop_revenue(raw, raw).count() == 0
    later = F.lit(dt.datetime(2030, 1, 1)).cast("timestamp_ntz")
    order, shop = raw["raw_orders"].where("shop_id = 999").select("order_id", "shop_id").first()
    lines = raw["raw_order_positions"].where("order_id IS NOT NULL")
    new = {
        # one order on another day; lines that now belong to another order; a shop that was unknown
        "raw_orders": raw["raw_orders"].where("sales_event = 'webshop_order'").limit(1).withColumns({"updated_at": later, "order_date": later}),
        "raw_order_positions": lines.orderBy("order_pos_id").limit(3).withColumns({"updated_at": later, "order_id": F.lit(order)}),
        "raw_shops": raw["raw_shops"].limit(1).withColumn("shop_id", F.lit(shop)),
    }
    want = two_states(small, new, scratch)
    assert rows_of(restated_shop_revenue(raw, new)) == want
    assert any(r[-1] for r in want) and not all(r[-1] for r in want)
