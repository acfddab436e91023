"""Incremental jobs: bring dimensions and facts up to date with staged files.

Each job stores the full build over the raw tables, then merges every
staged file of its entity into it as one batch, in (arrived_at, file_id) order, by a
strict high-water mark on updated_at and an upsert on the business key (see
:mod:`storeledger.operators.upsert`). Records are typed to the raw table's
columns; columns that files add are not carried into the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.columns import surrogate_key
from storeledger.operators.latest import latest_per_key
from storeledger.operators.upsert import high_water_mark, merge_batches
from storeledger.plans import core, history, staging
from storeledger.settings import new_run_dir
from storeledger.sources import stage_csv
from storeledger.sources.raw import BUSINESS_KEYS, STAGED_COLUMNS, read_raw
from storeledger.sources.tables import TableStore, parts_for

LINEAGE = ["entity", "file_id", "arrived_at"]


def staged_records(stage: DataFrame, entity: str, raw: DataFrame) -> DataFrame:
    """The entity's staged records typed to the raw table's columns, with lineage."""
    rows = stage_csv.csv_rows(stage.where(F.col("entity") == entity), keep=["arrived_at"])
    return stage_csv.typed_records(rows, raw.schema, keep=LINEAGE)


def merge_customers(target: DataFrame, records: DataFrame, marked_by: DataFrame | None = None) -> DataFrame:
    """Merge typed customer records (with lineage) into a customer dimension."""
    records = records.select(*LINEAGE, *STAGED_COLUMNS["raw_customers"])

    def latest_in_batch(kept: DataFrame) -> DataFrame:
        latest = latest_per_key(kept, [*LINEAGE, "customer_id"], "updated_at", core.CUSTOMER_TIEBREAK)
        return latest.select(*LINEAGE, surrogate_key("customer_id").alias("customer_sk"), *STAGED_COLUMNS["raw_customers"])

    return merge_batches(target, records, "customer_id", select=latest_in_batch, marked_by=marked_by)


def merge_products(target: DataFrame, records: DataFrame, marked_by: DataFrame | None = None) -> DataFrame:
    """Merge typed product records (with lineage) into a product dimension."""
    records = records.select(*LINEAGE, *core.PRODUCT_COLUMNS)

    def selection_in_batch(kept: DataFrame) -> DataFrame:
        chosen = core.product_selection(kept, batch_keys=LINEAGE)
        return chosen.select(*LINEAGE, surrogate_key("product_id").alias("product_sk"), *core.PRODUCT_COLUMNS)

    # Rows without is_variant never reach the dimension, so they do not move its mark.
    mark_value = F.when(F.col("is_variant").isNotNull(), F.col("updated_at"))
    return merge_batches(target, records, "product_id", select=selection_in_batch, mark_value=mark_value, marked_by=marked_by)


def merge_orders(target: DataFrame, records: DataFrame, marked_by: DataFrame | None = None) -> DataFrame:
    """Merge typed order records (with lineage) into an order fact."""
    return merge_batches(target, core.fact_orders(records, keep=LINEAGE), "order_id", marked_by=marked_by)


def merge_order_positions(target: DataFrame, records: DataFrame, marked_by: DataFrame | None = None) -> DataFrame:
    """Merge typed order-line records (with lineage) into an order-line fact."""
    return merge_batches(target, staging.stg_order_positions(records, keep=LINEAGE), "order_pos_id", marked_by=marked_by)


MERGES = {
    # raw table: (entity, stored table, full build, merge)
    "raw_customers": ("customers", "d_customer", lambda raw: core.dim_customer(staging.stg_customers(raw)), merge_customers),
    "raw_products": ("products", "d_products", lambda raw: core.dim_product(staging.stg_products(raw)), merge_products),
    "raw_orders": ("orders", "f_orders", lambda raw: core.fact_orders(staging.stg_orders(raw)), merge_orders),
    "raw_order_positions": ("order_positions", "f_order_positions",
                            lambda raw: staging.stg_order_positions(raw), merge_order_positions),
}


# Type 2 histories: stored table, staging projection, first build and merge, by raw table.
HISTORIES = {
    "raw_customers": ("d_customer_history", staging.stg_customers, history.customer_history, history.merge_customer_history),
    "raw_products": ("d_products_history", staging.stg_products, history.product_history, history.merge_product_history),
}


def merge_stored(store: TableStore, table: str, records: DataFrame) -> DataFrame:
    """Merge typed records of a raw table's files into its stored dimension or fact; return the new version.

    Only parts that hold a key of a newer record are written. Merging the same
    files again finds no newer record and writes nothing.
    """
    _, name, _, merge = MERGES[table]
    stored = store.read(name)
    mark = high_water_mark(stored)
    newer = records if mark is None else records.where(F.col("updated_at") > mark)
    return store.merge(name, newer.select(BUSINESS_KEYS[table]), lambda part: merge(part, newer, stored))


def merge_stored_history(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    """Add rows of a raw table, however old, to its stored version history; return the new version.

    A newer row closes the open version of its key, a late one takes its place
    between others. Only parts that hold such a key are written.
    """
    name, stage_rows, _, merge = HISTORIES[table]
    key = BUSINESS_KEYS[table]
    dated = stage_rows(rows).where(F.col(key).isNotNull() & F.col("updated_at").isNotNull())
    return store.merge(name, dated.select(key), lambda part: merge(part, dated))


def _staged_once(spark: SparkSession, folder: str, table: str, run_dir: str) -> DataFrame:
    """The table's staged records, parsed once into ``run_dir``, as merging reads them several times."""
    raw = read_raw(spark, folder, table)
    entity = MERGES[table][0]
    staged_records(read_raw(spark, folder, "stage_files"), entity, raw).write.parquet(f"{run_dir}/staged")
    return spark.read.parquet(f"{run_dir}/staged")


def _run(spark: SparkSession, folder: str, table: str) -> DataFrame:
    _, name, build, _ = MERGES[table]
    run_dir = new_run_dir(spark, f"incremental_{name}")
    store, raw = TableStore(spark, run_dir), read_raw(spark, folder, table)
    store.publish_keyed(name, build(raw), BUSINESS_KEYS[table], parts_for(raw))
    return merge_stored(store, table, _staged_once(spark, folder, table, run_dir))


def _run_history(spark: SparkSession, folder: str, table: str) -> DataFrame:
    name, stage_rows, build, _ = HISTORIES[table]
    run_dir = new_run_dir(spark, f"incremental_{name}")
    store, raw = TableStore(spark, run_dir), read_raw(spark, folder, table)
    store.publish_keyed(name, build(stage_rows(raw)), BUSINESS_KEYS[table], parts_for(raw))
    return merge_stored_history(store, table, _staged_once(spark, folder, table, run_dir))


def incremental_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "raw_customers")


def incremental_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "raw_products")


def incremental_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "raw_orders")


def incremental_fact_order_positions(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, "raw_order_positions")


def incremental_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customer history with all staged records, late ones included."""
    return _run_history(spark, folder, "raw_customers")


def incremental_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored product history with all staged records, late ones included."""
    return _run_history(spark, folder, "raw_products")
