"""Small helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_SAMPLE_SLOTS = 1 << 30
BITMAP_SLOTS = 1 << 25
# What a Python worker keeps for its later tasks; see ``kept_in_worker``.
_KEPT: list[Callable] = []


def bounded_sample(rows: DataFrame, key: str, expected_rows: int) -> DataFrame:
    """About ``expected_rows`` rows of ``rows``, chosen by a hash of ``key``; all rows when there are no more.

    The choice depends on the keys alone, so a recomputed task picks the same
    rows again.
    """
    total = rows.count()
    if total <= expected_rows:
        return rows
    kept = int(_SAMPLE_SLOTS * expected_rows / total)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(_SAMPLE_SLOTS)) < kept)


def fold_of(key: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its key, written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def may_be_among(keys: DataFrame) -> Callable[[str], Column]:
    """A condition on a key column: false only for keys that are not in the one column of ``keys``.

    The keys are hashed to a bitmap of fixed size, so it can go to every task
    however many there are. It spares a shuffle to rows that a join by the key
    would not change; with very many keys it spares fewer, and stays right.
    """
    bits = slot_bitmap(keys.select(slot_of(keys.columns[0]).alias("slot")))

    @F.arrow_udf("boolean")
    def among(slot: pa.Array) -> pa.Array:
        slot = slot.to_numpy()
        return pa.array((bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool))

    return lambda key: among(slot_of(key))


def slot_of(key: str) -> Column:
    """Slot of a key in a bitmap of ``BITMAP_SLOTS`` bits."""
    return F.pmod(F.xxhash64(key), F.lit(BITMAP_SLOTS))


def slot_bitmap(slots: DataFrame) -> np.ndarray:
    """Bitmap, lowest bit first, of the slots in the one column of ``slots``."""
    slot = F.col(slots.columns[0]) + 1  # these functions count from 1
    rows = slots.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    ).collect()
    bitmap = np.zeros((BITMAP_SLOTS >> 15, 1 << 12), dtype=np.uint8)
    for r in rows:
        bitmap[r["bucket"] - 1] = np.frombuffer(r["bits"], dtype=np.uint8)
    return bitmap.reshape(-1)


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 1,000 rows, unless the session has a setting of its own.

    Spark's default of 10,000 rows is meant for rows of numbers; as many texts
    take a good part of a worker's memory.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, "1000")


def kept_in_worker(make: Callable) -> Callable:
    """``make``, whose results a Python worker keeps for later tasks, until it turns to a step that has no use for them."""
    kept = cache(make)
    _KEPT.append(kept)
    return kept


def tidy(step: Step, keeps: Callable | None = None) -> Step:
    """``step``, which gives memory back to the system before and after its task.

    Spark keeps Python workers for later tasks, and allocators keep what was
    freed: without this, every worker goes on holding the most it ever used.
    ``keeps`` is the function marked ``kept_in_worker`` whose results the step uses.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory(keeps)
        yield from step(batches)
        release_memory(keeps)

    return run


def release_memory(keeps: Callable | None = None) -> None:
    """Forget what other steps kept in this worker, and give free memory back to the system."""
    for kept in _KEPT:
        if kept is not keeps:
            kept.cache_clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
