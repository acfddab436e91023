"""A landing folder of CSV files as staged-file rows.

Files land as ``<root>/.../<entity>/<name>.csv``. Each becomes one row of the
staged-file layout (file_id, file_path, entity, arrived_at, content), so the
same parsing, inference and loading apply to a folder as to the
``stage_files`` table. The file id is a hash of the path, so a copy under a
new name is a new file; arrival is the file's modification time in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _as_stage(files: DataFrame) -> DataFrame:
    parts = F.split("path", "/")
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_path"),
        F.element_at(parts, -2).alias("entity"),
        F.timestamp_add("MICROSECOND", F.unix_micros("modificationTime"), F.expr(_EPOCH)).alias("arrived_at"),
        "content",
    )


def _reader(reader, pattern: str):
    return reader.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)


def stage_from_folder(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Every CSV file under ``path`` as a staged-file row."""
    return _as_stage(_reader(spark.read, pattern).load(path))


def stream_stage_from_folder(spark: SparkSession, path: str, pattern: str = "*.csv",
                             max_files: int | None = None) -> DataFrame:
    """CSV files arriving under ``path`` as a stream of staged-file rows."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = _reader(spark.readStream.schema(schema), pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _as_stage(reader.load(path))
