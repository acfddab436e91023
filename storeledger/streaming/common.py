"""Stream sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream: a folder of files, or a single local file.

    New files dropped into the folder are picked up by later triggers;
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
