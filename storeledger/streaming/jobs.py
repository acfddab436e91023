"""Structured Streaming jobs: loads and marts kept current as rows arrive.

Every job keeps its checkpoint and its tables under one run folder, runs all
available input (``trigger(availableNow=True)``) and returns the stored
result. Started again on the same folder, a job resumes from its checkpoint:
nothing is lost or counted twice.

* Counts per sales event and per delivery day are streaming aggregations whose
  whole result, a few rows, is published after each micro-batch.
* The latest status per order is a streaming aggregation in update mode: a
  micro-batch appends the orders it changed, and the last change of an order counts.
* The revenue mart joins the streams of orders and lines. Spark's join state holds
  the rows of both, so partners may arrive at any distance; a micro-batch adds the
  pairs it completes to the stored sums.
* Staged files are appended to the raw tables through the landing store,
  which commits each file exactly once.

No watermark is set, so no late row is dropped; the state holds one entry per
group, or per row of a joined stream. On large streams the state belongs in
RocksDB (see ``storeledger.settings.RECOMMENDED_CONF``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.latest import recency_order
from storeledger.plans import marts, staging
from storeledger.settings import new_run_dir
from storeledger.sources.landing import RawLanding
from storeledger.sources.raw import read_raw
from storeledger.sources.tables import TableStore
from storeledger.streaming.common import stream_parquet


def _run(stream: DataFrame, mode: str, apply: Callable[[DataFrame, int], object], checkpoint: str) -> None:
    """Apply a function to each micro-batch of all available input."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, batch_id: (apply(batch, batch_id), None)[1])
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _publish_whole(aggregated: DataFrame, name: str, root: str) -> DataFrame:
    """Publish the whole result of a small aggregation after each micro-batch; return the last one, empty if there is none."""
    store = TableStore(aggregated.sparkSession, f"{root}/tables")
    _run(aggregated, "complete", lambda batch, _: store.publish(name, batch), f"{root}/checkpoints/{name}")
    return store.read(name) if store.exists(name) else aggregated.sparkSession.createDataFrame([], aggregated.schema)


def maintain_orders_by_event(spark: SparkSession, orders_path: str, root: str, max_files: int | None = None) -> DataFrame:
    """Order rows per sales event, kept current from a stream of order rows."""
    counts = stream_parquet(spark, orders_path, max_files).groupBy("sales_event").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    return _publish_whole(counts, "orders_by_event", root)


def maintain_daily_delivered_revenue(spark: SparkSession, orders_path: str, root: str,
                                     max_files: int | None = None) -> DataFrame:
    """Delivered order rows and order totals per delivery day, kept current from a stream."""
    daily = (
        stream_parquet(spark, orders_path, max_files)
        .where(F.col("delivery_date").isNotNull())
        .groupBy(F.to_date("delivery_date").alias("date"))
        .agg(F.count("order_id").alias("shipped_orders"), F.sum("total_amount").cast("decimal(24,2)").alias("revenue"))
    )
    return _publish_whole(daily, "daily_delivered_revenue", root)


STATUS_COLUMNS = ["order_id", "sales_event", "customer_id", "shop_id", "order_date", "delivery_date", "updated_at"]


def maintain_latest_order_status(spark: SparkSession, orders_path: str, root: str,
                                 max_files: int | None = None) -> DataFrame:
    """Current status row per order, kept current as status rows arrive late and out of order.

    The streaming state keeps, per order, the winning row under the same
    recency rule as the batch report, so an older row arriving later never
    replaces a newer one. A micro-batch that is run again after a stop appends the same
    changes once more, which changes nothing.
    """
    rows = stream_parquet(spark, orders_path, max_files).where(F.col("order_id").isNotNull())
    cols = rows.columns
    tiebreak = [c for c in cols if c not in ("order_id", "updated_at")]
    payload = F.struct(*[F.col(c) for c in cols if c != "order_id"])
    latest = rows.groupBy("order_id").agg(
        F.min_by(payload, recency_order(rows, "updated_at", tiebreak)).alias("row"),
        F.count(F.lit(1)).alias("status_rows"),
    ).select("order_id", *[F.col(f"row.{c}").alias(c) for c in STATUS_COLUMNS[1:]], "status_rows")
    changes = f"{root}/tables/latest_order_status"
    schema = latest.withColumn("batch_id", F.lit(0).cast("bigint")).schema
    spark.createDataFrame([], schema).write.mode("append").parquet(changes)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changes)

    _run(latest, "update", append, f"{root}/checkpoints/latest_order_status")
    status = F.struct(*latest.columns[1:])
    current = spark.read.schema(schema).parquet(changes).groupBy("order_id").agg(F.max_by(status, "batch_id").alias("status"))
    return current.select("order_id", "status.*")


def maintain_shop_revenue(spark: SparkSession, orders_path: str, lines_path: str, shops: DataFrame, root: str,
                          max_files: int | None = None) -> DataFrame:
    """The revenue mart kept current while order rows and order lines arrive as two streams.

    Each micro-batch reads its own rows and Spark's join state. The pairs it
    completes are added to the stored sums, whose note names the last batch they
    hold, so a batch run again after a stop is not added twice.
    """
    store = TableStore(spark, f"{root}/tables")
    orders = stream_parquet(spark, orders_path, max_files).where("order_id IS NOT NULL").select(
        "order_id", "sales_event", "order_date", "delivery_date", "shop_id"
    )
    lines = staging.stg_order_positions(stream_parquet(spark, lines_path, max_files)).where("order_id IS NOT NULL")
    pairs = orders.join(lines.select("order_id", "position_amount"), "order_id")
    sums, mart = "shop_revenue_sums", "shop_revenue"

    def holds(name: str, batch_id: int) -> bool:
        note = store.current_note(name)
        return note is not None and int(note) >= batch_id

    def add(batch: DataFrame, batch_id: int) -> None:
        if not holds(sums, batch_id):
            amount = F.col("position_amount")
            rows = batch.join(shops.select("shop_id", "shop", "platform"), "shop_id").withColumns(
                {"a": amount, "nn": amount.isNotNull().cast("int"), "n": F.lit(1)}
            )
            new = marts.class_contributions(rows)
            store.publish(sums, marts.add_contributions(store.read(sums), new) if store.exists(sums) else new, note=str(batch_id))
        else:
            batch.write.format("noop").mode("overwrite").save()  # Spark only keeps the state of a batch that is read
        if not holds(mart, batch_id):
            store.publish(mart, marts.finish_revenue(store.read(sums)), note=str(batch_id))

    _run(pairs, "append", add, f"{root}/checkpoints/shop_revenue")
    if not store.exists(mart):
        add(spark.createDataFrame([], pairs.schema), -1)
    return marts.sort_revenue_mart(store.read(mart))


def stream_stage_loads(spark: SparkSession, folder: str, stage_path: str, root: str,
                       max_files: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Append newly arriving staged files to the raw tables exactly once; report records per file.

    Files come from the staged-file table at ``stage_path`` or, when given,
    from ``source``, a stream of staged-file rows such as
    :func:`~storeledger.sources.landing_files.stream_stage_from_folder`.
    """
    landing = RawLanding(spark, folder, f"{root}/landing")
    files = source if source is not None else stream_parquet(spark, stage_path, max_files)
    _run(files, "append", lambda batch, batch_id: landing.load(batch, f"s{batch_id:08d}"), f"{root}/checkpoints/stage_files")
    loaded = [landing.loaded(t) for t in ("raw_orders", "raw_order_positions", "raw_customers", "raw_products", "raw_shops")]
    counts = None
    for df in loaded:
        if df is None:
            continue
        part = df.groupBy("file_id").agg(F.count(F.lit(1)).alias("records_loaded"))
        counts = part if counts is None else counts.unionByName(part)
    files = landing.loaded_file_ids()
    if counts is None:
        return files.select("file_id", "entity", F.lit(0).cast("bigint").alias("records_loaded"))
    totals = counts.groupBy("file_id").agg(F.sum("records_loaded").cast("bigint").alias("records_loaded"))
    return files.join(totals, "file_id", "left").select(
        "file_id", "entity", F.coalesce("records_loaded", F.lit(0)).cast("bigint").alias("records_loaded")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables, each in a fresh run folder.

def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_orders_by_event(spark: SparkSession, folder: str) -> DataFrame:
    return maintain_orders_by_event(spark, _table(folder, "raw_orders"), new_run_dir(spark, "stream_orders_by_event"))


def stream_daily_delivered_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return maintain_daily_delivered_revenue(
        spark, _table(folder, "raw_orders"), new_run_dir(spark, "stream_daily_delivered_revenue")
    )


def stream_latest_order_status(spark: SparkSession, folder: str) -> DataFrame:
    return maintain_latest_order_status(spark, _table(folder, "raw_orders"), new_run_dir(spark, "stream_latest_order_status"))


def stream_shop_revenue(spark: SparkSession, folder: str) -> DataFrame:
    shops = staging.stg_shops(read_raw(spark, folder, "raw_shops"))
    return maintain_shop_revenue(
        spark, _table(folder, "raw_orders"), _table(folder, "raw_order_positions"), shops,
        new_run_dir(spark, "stream_shop_revenue"),
    )


def stream_stage_files(spark: SparkSession, folder: str) -> DataFrame:
    return stream_stage_loads(spark, folder, _table(folder, "stage_files"), new_run_dir(spark, "stream_stage_files"))

