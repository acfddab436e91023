"""Loading staged files into the raw tables, each file exactly once.

A raw table is its initial extract plus every batch of staged records loaded
into it. A load writes one new batch folder per entity it has files of and then
appends a single commit record naming the batch.
Readers and later loads see only committed batches, so a load stopped
before its commit leaves nothing visible and is simply repeated; a load
that committed is never repeated, because committed file ids are skipped.
Batches are read with Parquet schema merging, so a batch that brings a new
column widens the table and earlier rows read NULL there. Such added columns
are stored as text and typed on reading, by what all values loaded so far
allow: loads keep every value, whatever order and batches they come in. Each
commit has a summary of its added values, so no earlier row is read for this.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.settings import read_log
from storeledger.sources.raw import ENTITY_TABLES, RAW_TABLES, read_raw
from storeledger.sources.stage_csv import SUMMARY_TYPE, convert, header_columns, merged_summary, parse_once, summarized_type, typed_records, value_summary

_COMMIT_SCHEMA = f"seq long, batch string, tables array<string>, added array<struct<table_name:string,column_name:string,summary:{SUMMARY_TYPE}>>"
_LINEAGE = ("file_id", "record_no")
_TYPES = {
    "boolean": T.BooleanType(),
    "bigint": T.LongType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "string": T.StringType(),
}


def parse_type(name: str) -> T.DataType:
    """A type name of :func:`~storeledger.sources.stage_csv.infer_schema` as a Spark type."""
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _TYPES[name]


def _typed(rows: DataFrame, added: dict[str, T.DataType]) -> DataFrame:
    """``rows`` with added columns converted from text, or NULL where their files had none."""
    return rows.withColumns({c: convert(F.col(c), t) if c in rows.columns else F.lit(None).cast(t) for c, t in added.items()})


class RawLanding:
    """The five raw tables of a folder of initial extracts, widened by staged files loaded under ``root``."""

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self.spark = spark
        self.folder = folder
        self.root = root.rstrip("/")

    @property
    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        return read_log(self.spark, _COMMIT_SCHEMA, self._commits_path)

    def _committed(self, name: str) -> DataFrame:
        """Rows of all committed batches below a folder."""
        rows = self.spark.read.option("mergeSchema", str(name != "_files")).parquet(f"{self.root}/{name}")
        return rows.join(self.commits().select("batch"), "batch", "left_semi").drop("batch")

    def loaded_file_ids(self) -> DataFrame:
        """file_id and entity of every committed file."""
        if self.commits().isEmpty():
            return self.spark.createDataFrame([], "file_id bigint, entity string")
        return self._committed("_files").select("file_id", "entity")

    def base(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.folder, table)

    def loaded(self, table: str) -> DataFrame | None:
        """Rows loaded from staged files into ``table``, with lineage file_id and record_no."""
        if self.commits().where(F.array_contains("tables", table)).isEmpty():
            return None
        return _typed(self._committed(table), self._added_types().get(table, {}))

    def _added_types(self) -> dict[str, dict[str, T.DataType]]:
        """The columns that each table's initial extract lacks, typed by the values of all loads."""
        summaries = self.commits().select(F.explode("added").alias("a")).select("a.*")
        types = summaries.groupBy("table_name", "column_name").agg(merged_summary("summary").alias("summary"))
        out: dict[str, dict[str, T.DataType]] = {}
        for r in types.withColumn("data_type", summarized_type(F.col("summary"))).orderBy("column_name").collect():
            out.setdefault(r.table_name, {})[r.column_name] = parse_type(r.data_type)
        return out

    def table(self, table: str) -> DataFrame:
        """The raw table: initial extract plus loaded rows, widened by new columns (lineage dropped)."""
        base = self.base(table)
        loaded = self.loaded(table)
        if loaded is None:
            return base
        return base.unionByName(loaded.drop(*_LINEAGE), allowMissingColumns=True)

    def typed_batch(self, stage: DataFrame, scratch: str) -> dict[str, DataFrame]:
        """Typed records of ``stage`` per raw table it has files of, with lineage, before committing anything.

        The files are parsed once into ``scratch``. A header name matches the
        table column of the same lower-cased name; absent columns are NULL;
        names the table lacks add columns of text, in the order of their first appearance.
        """
        files, rows = parse_once(stage, scratch)
        names = header_columns(files).orderBy("first_seen").collect()
        out = {}
        for entity in sorted({r.entity for r in names} & set(ENTITY_TABLES)):
            table = ENTITY_TABLES[entity]
            base = self.base(table).schema
            extra = [r.column_name for r in names if r.entity == entity and r.column_name not in base.names]
            schema = T.StructType([*base.fields, *[T.StructField(c, T.StringType()) for c in extra]])
            out[table] = typed_records(rows.where(F.col("entity") == entity), schema, keep=list(_LINEAGE))
        return out

    def load(self, stage: DataFrame, batch: str | None = None) -> dict[str, DataFrame]:
        """Load every file of ``stage`` not committed before; return the rows appended per table.

        Nothing is loaded twice: files already committed are skipped, also
        when the same batch is offered again after a restart. Only the rows of these files are read.
        """
        new = stage.join(self.loaded_file_ids().select("file_id"), "file_id", "left_anti")
        if new.isEmpty():
            return {}
        seq = time.time_ns()
        batch = f"{batch or f'b{seq:020d}'}-{uuid.uuid4().hex[:8]}"
        new.select("file_id", "entity").write.mode("errorifexists").parquet(f"{self.root}/_files/batch={batch}")
        typed = self.typed_batch(new, f"{self.root}/_parsed/{batch}")

        def write(table: str, rows: DataFrame) -> list[tuple]:
            """Write one table's rows; return the summaries of the columns its initial extract lacks."""
            path = f"{self.root}/{table}/batch={batch}"
            rows.write.mode("errorifexists").parquet(path)
            given = {*self.base(table).columns, *_LINEAGE}
            added = [c for c in rows.columns if c not in given]
            if not added:
                return []
            found = self.spark.read.schema(rows.schema).parquet(path).agg(*[value_summary(F.col(c)).alias(c) for c in added]).first()
            return [(table, c, found[c]) for c in added]

        # The tables are written by concurrent jobs; nothing is visible before the commit below.
        with ThreadPoolExecutor(max_workers=len(ENTITY_TABLES)) as pool:
            added = [a for f in [pool.submit(write, t, rows) for t, rows in typed.items()] for a in f.result()]
        commit = self.spark.createDataFrame([(seq, batch, list(typed), added)], _COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").json(self._commits_path)
        written = {t: self.spark.read.schema(rows.schema).parquet(f"{self.root}/{t}/batch={batch}") for t, rows in typed.items()}
        types = self._added_types()
        return {table: _typed(rows, types.get(table, {})) for table, rows in written.items()}

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in RAW_TABLES}
