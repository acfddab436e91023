"""A folder of published tables, each a series of immutable Parquet versions.

A table is written to a new version folder and only then named current by
appending one record to the table's log. A job stopped half-way leaves at most
an unreferenced folder behind, so readers never see a half-written table and a
rerun simply publishes a new version. Writing never overwrites a path that a
plan may still be reading.

A table with a key is parted by a hash of it. A merge then writes only the
parts that its keys lie in, and its version takes the other parts from earlier ones.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.settings import read_log

# `parts` has the folder of every part of a keyed table that has rows.
_LOG_SCHEMA = "seq long, version string, note string, key string, part_count int, parts array<string>, columns string"
ROWS_PER_PART = 2_000_000
# Stored versions are never overwritten, so their size counts more than the little time this takes.
COMPRESSION = "zstd"


def parts_for(rows: DataFrame) -> int:
    """Number of parts for a keyed table of about as many rows."""
    return rows.count() // ROWS_PER_PART + 1


def in_parallel(jobs: dict[str, Callable[[], DataFrame]], workers: int = 4) -> dict[str, DataFrame]:
    """Results of independent jobs, each started from its own thread of the driver."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(jobs)))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


class TableStore:
    """Published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def _new_version(self, name: str) -> tuple[int, str]:
        seq = time.time_ns()
        return seq, f"{self.root}/{name}/v{seq:020d}-{uuid.uuid4().hex[:8]}"

    def _name_current(self, name: str, *record: object) -> None:
        self.spark.createDataFrame([record], _LOG_SCHEMA).coalesce(1).write.mode("append").json(self._log_path(name))

    def publish(self, name: str, df: DataFrame, note: str = "", partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it read back."""
        seq, version = self._new_version(name)
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version)
        self._name_current(name, seq, version, note, None, None, None, None)
        return self.spark.read.schema(df.schema).parquet(version)

    def publish_keyed(self, name: str, df: DataFrame, key: str, part_count: int) -> DataFrame:
        """Like :meth:`publish`, in parts by a hash of ``key``, ready for :meth:`merge`."""
        return self._publish_parts(name, df, key, part_count, [])

    def merge(self, name: str, keys: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """A new version of a keyed table in which only the parts of ``keys`` are written anew.

        ``keys`` has the key as its one column. ``merged`` gets all stored rows of those parts and returns
        what replaces them, under no other keys. Without any key nothing is written.
        """
        current = self._record(name)
        touched = {r[0] for r in keys.select(_part(keys.columns[0], current.part_count)).distinct().collect()}
        if not touched:
            return self.read(name)
        folders = {int(path.rpartition("=")[2]): path for path in current.parts}
        stored = self._rows(T.StructType.fromJson(json.loads(current.columns)), [p for n, p in folders.items() if n in touched])
        kept = [p for n, p in folders.items() if n not in touched]
        return self._publish_parts(name, merged(stored), current.key, current.part_count, kept)

    def _publish_parts(self, name: str, df: DataFrame, key: str, part_count: int, kept: list[str]) -> DataFrame:
        seq, version = self._new_version(name)
        # Rebalancing gives each part few files, and splits a part that a frequent key makes too large.
        parted = df.withColumn("part", _part(key, part_count)).hint("rebalance", "part")
        parted.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy("part").parquet(version)
        written = self.spark.read.schema(parted.schema).parquet(version).select("part").distinct().collect()
        parts = kept + [f"{version}/part={r.part}" for r in written]
        self._name_current(name, seq, version, "", key, part_count, parts, df.schema.json())
        return self._rows(df.schema, parts)

    def _rows(self, columns: T.StructType, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(columns).parquet(*parts) if parts else self.spark.createDataFrame([], columns)

    def publish_many(self, tables: dict[str, DataFrame], workers: int = 4, note: str = "",
                     partition_by: list[str] | None = None) -> dict[str, DataFrame]:
        """Publish independent tables as concurrent Spark jobs; returns them read back by name.

        Tables that do not depend on each other each start a job from their
        own driver thread, so small stages of one table do not leave the
        cluster idle while another waits.
        """
        return in_parallel({n: lambda n=n, df=df: self.publish(n, df, note, partition_by) for n, df in tables.items()}, workers)

    def _record(self, name: str, version: str | None = None) -> Row | None:
        log = self.log(name)
        return (log if version is None else log.where(F.col("version") == version)).orderBy(F.desc("seq")).first()

    def current_version(self, name: str) -> str | None:
        """Name of the current version of ``name``, or None if never published."""
        record = self._record(name)
        return record and record.version

    def current_note(self, name: str) -> str | None:
        """The note recorded with the current version of ``name``."""
        record = self._record(name)
        return record and record.note

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The current version of ``name``, or the one given."""
        record = self._record(name, version)
        if record is None:
            raise KeyError(f"table {name} has not been published under {self.root}")
        if record.key:
            return self._rows(T.StructType.fromJson(json.loads(record.columns)), record.parts)
        return self.spark.read.parquet(record.version)

    def log(self, name: str) -> DataFrame:
        """All log records of ``name``: one per published version."""
        return read_log(self.spark, _LOG_SCHEMA, self._log_path(name))


def _part(key: str, part_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(part_count)).cast("int").alias("part")
