"""Warehouse jobs: build dimensions, facts and marts from a folder of raw tables.

Each job takes a Spark session and the folder that holds the raw tables as
``<table>.parquet``. Jobs that maintain a table publish it to a fresh run
folder under the shared folder (``spark.checkpoint.dir``) and return it read
back from storage, so downstream steps start from the stored table rather
than re-running its lineage.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.jobs.incremental import HISTORIES, MERGES, merge_stored, merge_stored_history
from storeledger.plans import core, marts, staging
from storeledger.plans.calendar import calendar, days_of
from storeledger.plans.quality import check_not_null, quality_report, raise_on_errors
from storeledger.settings import new_run_dir
from storeledger.sources.landing import RawLanding
from storeledger.sources.raw import BUSINESS_KEYS, read_all_raw, read_raw
from storeledger.sources.tables import TableStore, in_parallel, parts_for


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, name))


def staged(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five staging relations over a folder of raw tables."""
    return staged_from(read_all_raw(spark, folder))


def staged_from(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five staging relations over raw tables given by name."""
    return {
        "customers": staging.stg_customers(raw["raw_customers"]),
        "products": staging.stg_products(raw["raw_products"]),
        "shops": staging.stg_shops(raw["raw_shops"]),
        "orders": staging.stg_orders(raw["raw_orders"]),
        "order_positions": staging.stg_order_positions(raw["raw_order_positions"]),
    }


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return core.fact_orders(staging.stg_orders(read_raw(spark, folder, "raw_orders")))


def fact_order_positions(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_order_positions(read_raw(spark, folder, "raw_order_positions"))


def build_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the customer dimension: latest version per customer."""
    dim = core.dim_customer(staging.stg_customers(read_raw(spark, folder, "raw_customers")))
    return _store(spark, "build_dim_customer").publish("d_customer", dim)


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the product dimension."""
    dim = core.dim_product(staging.stg_products(read_raw(spark, folder, "raw_products")))
    return _store(spark, "build_dim_product").publish("d_products", dim)


def build_dim_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the shop dimension, rebuilt in full."""
    dim = core.dim_shop(staging.stg_shops(read_raw(spark, folder, "raw_shops")))
    return _store(spark, "build_dim_shop").publish("d_shops", dim)


def calendar_of(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """The calendar, with every day on which something happened to an order."""
    return calendar(spark, days_of(orders, "order_date", "booking_date", "delivery_date"))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the calendar: 25,550 days from 1990-01-01, and any other days in the orders."""
    return _store(spark, "build_dim_date").publish("d_date", calendar_of(spark, read_raw(spark, folder, "raw_orders")))


def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the order fact."""
    return _store(spark, "build_fact_orders").publish("f_orders", fact_orders(spark, folder))


def build_fact_order_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the order-line fact."""
    return _store(spark, "build_fact_order_positions").publish("f_order_positions", fact_order_positions(spark, folder))


def sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines joined to their order and shop with amounts by event class."""
    shops = staging.stg_shops(read_raw(spark, folder, "raw_shops"))
    return marts.sales_star(fact_orders(spark, folder), fact_order_positions(spark, folder), shops)


def shop_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue mart over the raw tables, without storing it."""
    shops = staging.stg_shops(read_raw(spark, folder, "raw_shops"))
    return marts.shop_revenue(fact_orders(spark, folder), fact_order_positions(spark, folder), shops)


def rep_order_shop_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the revenue mart."""
    mart = _store(spark, "rep_order_shop_revenue").publish("rep_order_shop_revenue", shop_revenue_report(spark, folder))
    return marts.sort_revenue_mart(mart)


def rep_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the retention mart."""
    mart = marts.customer_retention(fact_orders(spark, folder))
    stored = _store(spark, "rep_customer_retention").publish("rep_customer_retention", mart)
    return stored.orderBy(F.asc_nulls_last("date"))


def build_warehouse(spark: SparkSession, folder: str, store: TableStore,
                    raw: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild every table of the warehouse in dependency order into ``store``.

    Dimensions, facts and the not-null source checks do not depend on each
    other and are written by concurrent jobs; the marts then read the stored
    facts. Each table is published only after it is completely written. A
    rerun, also after a stop part-way, publishes fresh versions and leaves
    the same tables as a clean run. Check results are stored with the tables,
    so a run over dirty extracts is visible but not blocked.
    """
    raw = raw or read_all_raw(spark, folder)
    stg = staged_from(raw)
    plain = {
        "source_checks": check_not_null(raw),
        "d_shops": core.dim_shop(stg["shops"]),
        "d_date": calendar_of(spark, raw["raw_orders"]),
    }
    jobs = {name: lambda name=name, df=df: store.publish(name, df) for name, df in plain.items()}
    for table, (_, name, build, _) in MERGES.items():
        jobs[name] = lambda table=table, name=name, build=build: store.publish_keyed(
            name, build(raw[table]), BUSINESS_KEYS[table], parts_for(raw[table])
        )
    core_tables = in_parallel(jobs)
    orders, lines, shops = core_tables["f_orders"], core_tables["f_order_positions"], core_tables["d_shops"]
    parts = store.publish_many({
        REVENUE_PARTS: marts.revenue_contributions(orders, lines, shops),
        RETENTION_PARTS: marts.retention_contributions(orders),
    }, note=_basis(store))
    return _publish_marts(store, parts)


REVENUE_PARTS = "rep_order_shop_revenue_parts"
RETENTION_PARTS = "rep_customer_retention_parts"
_BASIS_TABLES = ("f_orders", "f_order_positions", "d_shops")


def _basis(store: TableStore) -> str:
    """The versions of the facts and shops that a stored mart state was computed from."""
    return json.dumps({name: store.current_version(name) for name in _BASIS_TABLES})


def _publish_marts(store: TableStore, parts: dict[str, DataFrame]) -> DataFrame:
    mart_tables = store.publish_many({
        "rep_customer_retention": marts.finish_retention(parts[RETENTION_PARTS]),
        "rep_order_shop_revenue": marts.finish_revenue(parts[REVENUE_PARTS]),
    })
    return marts.sort_revenue_mart(mart_tables["rep_order_shop_revenue"])


def warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point: rebuild the whole warehouse and return the revenue mart."""
    return build_warehouse(spark, folder, _store(spark, "warehouse"))


def update_warehouse(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The daily run: load new staged files, merge them into the stored tables, rebuild the marts.

    ``root`` holds the warehouse tables and its landing area. On the first
    run the warehouse is built from the raw extracts. Every staged file is
    loaded once into the raw tables; files loaded but not yet merged are
    merged into the customer, product, order and order-line tables by
    high-water mark and upsert, and their customer and product rows join the
    version histories, closing the versions they replace; the shop dimension is rebuilt from the
    widened raw shops. Both marts are kept in additive form: only the orders
    touched by the merged files (or by changed shop rows), and only their
    customers, are recomputed, their old contributions taken out and the new
    ones added. A stop at any point is safe: loads commit
    per run, a table merged twice stays the same because its mark already
    covers the files, each mart state names the table versions it was
    computed from, and the ledger of merged files is written last.
    """
    store = TableStore(spark, f"{root}/tables")
    landing = RawLanding(spark, folder, f"{root}/landing")
    if not store.exists("rep_order_shop_revenue"):
        build_warehouse(spark, folder, store)
    stage = read_raw(spark, folder, "stage_files")
    landing.load(stage)
    merged_before = store.read("merged_files") if store.exists("merged_files") else None
    pending = landing.loaded_file_ids().select("file_id")
    if merged_before is not None:
        pending = pending.join(merged_before, "file_id", "left_anti")
    pending = pending.join(stage.select("file_id", "entity", "arrived_at"), "file_id")
    revenue_basis = json.loads(store.current_note(REVENUE_PARTS))
    retention_basis = json.loads(store.current_note(RETENTION_PARTS))
    old_orders, old_lines, old_shops = (store.read(name, revenue_basis[name]) for name in _BASIS_TABLES)
    jobs = {"d_shops": lambda: store.publish("d_shops", core.dim_shop(staging.stg_shops(landing.table("raw_shops"))))}
    for table, (entity, name, _, _) in MERGES.items():
        loaded = landing.loaded(table)
        if loaded is not None:
            records = loaded.join(pending.where(F.col("entity") == entity), "file_id").select(
                "entity", "file_id", "arrived_at", *landing.base(table).columns
            )
            jobs[name] = lambda table=table, records=records: merge_stored(store, table, records)
    for table, (name, stage_rows, build, _) in HISTORIES.items():
        if not store.exists(name):
            base = landing.base(table)
            store.publish_keyed(name, build(stage_rows(base)), BUSINESS_KEYS[table], parts_for(base))
        loaded = landing.loaded(table)
        if loaded is not None:
            rows = loaded.join(pending, "file_id", "left_semi")
            jobs[name] = lambda table=table, rows=rows: merge_stored_history(store, table, rows)
    current = in_parallel(jobs)
    orders = current["f_orders"] if "f_orders" in current else store.read("f_orders")
    lines = current["f_order_positions"] if "f_order_positions" in current else store.read("f_order_positions")
    shops = current["d_shops"]
    # Only orders touched by pending records or by changed shop rows can change the revenue
    # mart, and only their customers the retention mart; old contributions are taken out and
    # new ones added.
    touched = _touched_orders(landing, pending, old_lines, old_orders, orders, old_shops, shops)
    revenue = marts.live_groups(marts.add_contributions(
        store.read(REVENUE_PARTS),
        marts.negate_contributions(marts.revenue_contributions(
            old_orders.join(touched, "order_id", "left_semi"), old_lines.join(touched, "order_id", "left_semi"), old_shops)),
        marts.revenue_contributions(
            orders.join(touched, "order_id", "left_semi"), lines.join(touched, "order_id", "left_semi"), shops),
    ))
    orders_before = store.read("f_orders", retention_basis["f_orders"])
    customers = _touched_customers(landing, pending, orders_before)
    retention = marts.add_retention(
        store.read(RETENTION_PARTS),
        marts.retention_contributions(_of_customers(orders_before, customers)),
        marts.retention_contributions(_of_customers(orders, customers)),
        signs=[1, -1, 1],
    )
    parts = store.publish_many({REVENUE_PARTS: revenue, RETENTION_PARTS: retention}, note=_basis(store))
    mart = _publish_marts(store, parts)
    done = pending.select("file_id")
    if merged_before is not None:
        done = merged_before.unionByName(done)
    store.publish("merged_files", done.distinct())
    return mart


def _of_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows of the given customers; a NULL in ``customers`` selects the rows without a customer."""
    o, c = orders.alias("o"), customers.alias("c")
    return o.join(c, F.col("o.customer_id").eqNullSafe(F.col("c.customer_id")), "left_semi")


def _touched_customers(landing, pending, orders_before: DataFrame) -> DataFrame:
    """Customers (NULL included) of pending order records and of the stored rows those records may replace."""
    loaded = landing.loaded("raw_orders")
    if loaded is None:
        return orders_before.select("customer_id").limit(0)
    records = loaded.join(pending.select("file_id"), "file_id", "left_semi")
    replaced = orders_before.join(records.select("order_id").where(F.col("order_id").isNotNull()), "order_id", "left_semi")
    return records.select("customer_id").unionByName(replaced.select("customer_id")).distinct()


def _touched_orders(landing, pending, old_lines, old_orders, orders, old_shops, shops) -> DataFrame:
    """Distinct order ids whose order rows, lines or shop rows may differ after the merge."""
    ids = []
    for table, key in (("raw_orders", None), ("raw_order_positions", "order_pos_id")):
        loaded = landing.loaded(table)
        if loaded is None:
            continue
        records = loaded.join(pending.select("file_id"), "file_id", "left_semi")
        ids.append(records.select("order_id"))
        if key:
            ids.append(old_lines.join(records.select(key).where(F.col(key).isNotNull()), key, "left_semi").select("order_id"))
    shop_cols = ["shop_id", "shop", "platform"]
    changed = old_shops.select(*shop_cols).exceptAll(shops.select(*shop_cols)).unionByName(
        shops.select(*shop_cols).exceptAll(old_shops.select(*shop_cols))
    ).select("shop_id").where(F.col("shop_id").isNotNull())
    for frame in (old_orders, orders):
        ids.append(frame.join(changed, "shop_id", "left_semi").select("order_id"))
    out = ids[0]
    for frame in ids[1:]:
        out = out.unionByName(frame)
    return out.where(F.col("order_id").isNotNull()).distinct()


def refresh_warehouse(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Full refresh: rebuild every table of the warehouse at ``root`` from all inputs.

    The inputs are the raw extracts plus every staged file loaded so far, so
    rows the high-water mark skipped (late or equal timestamps) are taken
    into account again. Files merged before stay recorded as merged.
    """
    landing = RawLanding(spark, folder, f"{root}/landing")
    return build_warehouse(spark, folder, TableStore(spark, f"{root}/tables"), raw=landing.tables())


def incremental_warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Entry point for the daily run over a fresh warehouse folder; returns the revenue mart."""
    return update_warehouse(spark, folder, new_run_dir(spark, "incremental_warehouse"))


def register_staging_views(spark: SparkSession, folder: str) -> list[str]:
    """Publish the staging relations as session views (stg_customers, stg_orders, ...) for SQL users."""
    names = []
    for entity, df in staged(spark, folder).items():
        name = f"stg_{entity}"
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


def checked_daily_run(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """:func:`update_warehouse`, then the source checks over the widened raw tables.

    The report is stored as ``quality_report`` first; then error-severity
    failures end the run with
    :class:`~storeledger.plans.quality.DataQualityError`.
    """
    mart = update_warehouse(spark, folder, root)
    report = quality_report(RawLanding(spark, folder, f"{root}/landing").tables())
    raise_on_errors(TableStore(spark, f"{root}/tables").publish("quality_report", report))
    return mart
