"""Source data check jobs over a folder of raw tables."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.jobs.warehouse import build_warehouse
from storeledger.plans import quality, validation
from storeledger.settings import new_run_dir, shared_dir
from storeledger.sources.raw import read_all_raw
from storeledger.sources.tables import TableStore


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(read_all_raw(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(read_all_raw(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(read_all_raw(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_relationships(read_all_raw(spark, folder))


def check_price_not_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_price_not_negative(read_all_raw(spark, folder))


def _reports(spark: SparkSession, folder: str) -> TableStore:
    """The stored reports of a folder of raw tables, newest first in effect."""
    name = sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, f"{shared_dir(spark)}/storeledger/quality/{name}")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return all 49 source checks in one report, with ``passed`` per check."""
    return _reports(spark, folder).publish("quality_report", quality.quality_report(read_all_raw(spark, folder)))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's last stored report; error-severity failures in it raise :class:`~storeledger.plans.quality.DataQualityError`."""
    return quality.raise_on_errors(_reports(spark, folder).read("quality_report"))


def validated_warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the warehouse from the raw rows that pass the source checks; return its revenue mart.

    Stores the report over all raw rows, and each raw table as
    ``checked_<table>`` with the checks that every row failed, parted into kept and held-back rows. Should a
    kept row still fail, the run ends with an error before any dimension, fact
    or mart is published.
    """
    store = TableStore(spark, new_run_dir(spark, "validated_warehouse"))
    return build_validated_warehouse(spark, folder, store)


def build_validated_warehouse(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """:func:`validated_warehouse_run` into a given store."""
    raw = read_all_raw(spark, folder)
    store.publish("quality_report", quality.quality_report(raw))
    judged = {f"checked_{table}": rows for table, rows in validation.judged_rows(raw).items()}
    checked = store.publish_many(judged, partition_by=[validation.VERDICT])
    kept = {table: checked[f"checked_{table}"].where(F.col(validation.VERDICT) == validation.KEPT).select(*rows.columns) for table, rows in raw.items()}
    quality.raise_on_errors(validation.remaining_failures(kept, raw))
    return build_warehouse(spark, folder, store, raw=kept)
