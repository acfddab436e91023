"""Loading staged files into raw tables and the daily warehouse run."""

import datetime as dt

import pytest

from storeledger.jobs import warehouse
from storeledger.settings import read_log
from storeledger.sources.landing import RawLanding
from storeledger.sources.raw import read_raw

from helpers import rows_of


def test_daily_run_is_repeatable(spark, small, scratch):
    first = warehouse.update_warehouse(spark, small, scratch)
    first_rows = rows_of(first)
    second = warehouse.update_warehouse(spark, small, scratch)
    assert rows_of(second) == first_rows
    assert len(first_rows) > 0


def test_added_columns_are_typed_by_all_loads(spark, small, scratch):
    # made-up files: the new column holds integers, then decimals, then text
    contents = ["order_id,bonus\n1,15\n", "order_id,bonus\n2,1.50\n", "order_id,bonus\n3,123.45\n", "order_id,bonus\n4,none\n"]
    schema = read_raw(spark, small, "stage_files").schema
    rows = [
        {f.name: {"file_id": i, "entity": "orders", "file_path": f"f{i}.csv", "arrived_at": dt.datetime(2025, 1, 1 + i),
                  "content": bytearray(c.encode())}.get(f.name) for f in schema.fields}
        for i, c in enumerate(contents)
    ]
    kinds = ["bigint", "decimal(4,2)", "decimal(5,2)", "string"]
    singly = RawLanding(spark, small, f"{scratch}/singly")
    for i, kind in enumerate(kinds):
        singly.load(spark.createDataFrame(rows[i : i + 1], schema))
        together = RawLanding(spark, small, f"{scratch}/together-{i}")
        together.load(spark.createDataFrame(rows[: i + 1], schema))
        one, all_ = singly.loaded("raw_orders"), together.loaded("raw_orders")
        assert dict(one.dtypes)["bonus"] == dict(all_.dtypes)["bonus"] == kind
        assert rows_of(one.select("order_id", "bonus")) == rows_of(all_.select("order_id", "bonus"))
        assert one.where("bonus IS NULL").count() == 0


def test_only_a_missing_log_is_empty(spark, small, scratch):
    landing = RawLanding(spark, small, scratch)
    assert landing.commits().count() == 0
    with pytest.raises(Exception):
        read_log(spark, "seq long", "nosuchstore://log")
