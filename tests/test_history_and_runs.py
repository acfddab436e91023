"""Type 2 histories merged batch by batch, and the daily warehouse run against its parts."""

import pytest
from pyspark.sql import functions as F

from storeledger.jobs import incremental, warehouse
from storeledger.plans import history, marts, quality, staging
from storeledger.sources.landing import RawLanding
from storeledger.sources.raw import read_raw
from storeledger.sources.tables import TableStore

from helpers import rows_of


def test_history_merge_equals_full_rebuild(spark, medium):
    stg = staging.stg_customers(read_raw(spark, medium, "raw_customers"))
    cut = "2023-06-01"
    early = stg.where(F.col("updated_at") < cut)
    late = stg.where((F.col("updated_at") >= cut) | F.col("updated_at").isNull())
    merged = history.merge_customer_history(history.customer_history(early), late)
    assert rows_of(merged) == rows_of(history.customer_history(stg))
    per_key = merged.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("current"))
    assert per_key.where(F.col("current") != 1).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_daily_run_equals_its_parts(spark, data_root, folder_name, scratch):
    medium = f"{data_root}/{folder_name}"
    got = warehouse.update_warehouse(spark, medium, scratch)
    stage = read_raw(spark, medium, "stage_files")
    facts = {}
    for table in ("raw_orders", "raw_order_positions"):
        entity, _, build, merge = incremental.MERGES[table]
        raw = read_raw(spark, medium, table)
        facts[table] = merge(build(raw), incremental.staged_records(stage, entity, raw))
    shops = staging.stg_shops(RawLanding(spark, medium, f"{scratch}/landing").table("raw_shops"))
    want = marts.shop_revenue(facts["raw_orders"], facts["raw_order_positions"], shops)
    assert rows_of(got) == rows_of(want)
    stored = TableStore(spark, f"{scratch}/tables").read("rep_customer_retention")
    assert rows_of(stored) == rows_of(marts.customer_retention(facts["raw_orders"]))


def test_product_history_merge_equals_full_rebuild(spark, medium):
    stg = staging.stg_products(read_raw(spark, medium, "raw_products"))
    early = stg.where(F.col("updated_at") < "2023-01-01")
    late = stg.where((F.col("updated_at") >= "2023-01-01") | F.col("updated_at").isNull())
    merged = history.merge_product_history(history.product_history(early), late)
    assert rows_of(merged) == rows_of(history.product_history(stg))


def test_daily_run_restarted_after_a_stop(spark, small, scratch):
    clean = rows_of(warehouse.update_warehouse(spark, small, f"{scratch}/clean"))
    # stop 1: the warehouse is built and the staged files are loaded, nothing merged yet
    stopped = f"{scratch}/stopped"
    store = TableStore(spark, f"{stopped}/tables")
    warehouse.build_warehouse(spark, small, store)
    landing = RawLanding(spark, small, f"{stopped}/landing")
    landing.load(read_raw(spark, small, "stage_files"))
    # stop 2: one table already merged before the stop
    stage = read_raw(spark, small, "stage_files").select("file_id", "entity", "arrived_at")
    records = landing.loaded("raw_orders").join(stage, "file_id").select(
        "entity", "file_id", "arrived_at", *landing.base("raw_orders").columns
    )
    incremental.merge_stored(store, "raw_orders", records)
    assert rows_of(warehouse.update_warehouse(spark, small, stopped)) == clean


def test_checked_run_stores_histories_and_report_before_it_fails(spark, small, scratch):
    with pytest.raises(quality.DataQualityError):
        warehouse.checked_daily_run(spark, small, scratch)
    store = TableStore(spark, f"{scratch}/tables")
    assert store.read("quality_report").count() == 49
    landed = RawLanding(spark, small, f"{scratch}/landing")
    whole = history.customer_history(staging.stg_customers(landed.table("raw_customers")))
    assert rows_of(store.read("d_customer_history")) == rows_of(whole)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, build, table", [
    (incremental.incremental_customer_history, history.customer_history, "raw_customers"),
    (incremental.incremental_product_history, history.product_history, "raw_products"),
])
def test_stored_history_equals_one_over_all_rows(spark, data_root, name, job, build, table):
    folder = f"{data_root}/{name}"
    raw = read_raw(spark, folder, table)
    staged = incremental.staged_records(read_raw(spark, folder, "stage_files"), incremental.MERGES[table][0], raw)
    assert rows_of(job(spark, folder)) == rows_of(build(raw.unionByName(staged.select(*raw.columns))))
