"""Point-in-time join: the version of a key that was valid at a row's own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys with more versions than this are looked up by sorting instead of comparing each row with all versions.
PAIRED_VERSIONS = 50
# Rows of one key are dealt into this many shares by their time, so a frequent key does not fill one task.
SHARES = 8


def _carried(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``events`` with the latest ``version`` at or before each one's ``time``, NULL times being the earliest."""
    order = [F.asc_nulls_first("time"), F.col("version").isNull()]  # a version counts from its own instant on
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("carried", F.last("version", ignorenulls=True).over(so_far))


def as_of(rows: DataFrame, history: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with ``values`` of the version of ``key`` that was valid at ``at``.

    ``history`` has one row per ``key`` and ``valid_from``. Rows from before a
    key's first version get that version; without a key, a time or a version
    the values are NULL. All rows are kept.

    Rows meet the versions of their key, which takes one shuffle of the rows. Keys with very many versions
    are searched apart, so the work for a row stays bounded.
    """
    dated = history.where(F.col(key).isNotNull() & F.col("valid_from").isNotNull())
    busy = dated.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > PAIRED_VERSIONS).select(key)
    if busy.isEmpty():
        return _paired(rows, dated, key, at, values)
    return _paired(rows.join(busy, key, "left_anti").select(rows.columns), dated, key, at, values).unionByName(
        _searched(rows.join(busy, key, "left_semi").select(rows.columns), dated.join(busy, key, "left_semi"), key, at, values)
    )


def _paired(rows: DataFrame, history: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """:func:`as_of` by holding each row against the versions of its key; at most one of them is valid.

    Each share of a key's rows gets all its versions, which are few.
    """
    by_time = Window.partitionBy(key).orderBy("valid_from")
    spans = history.select(
        F.col(key).alias("__key"), F.when(F.lag("valid_from").over(by_time).isNotNull(), F.col("valid_from")).alias("__from"),
        F.lead("valid_from").over(by_time).alias("__until"), *values,
    ).withColumn("__share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    time = F.col(at).cast("timestamp_ntz")
    begun = F.col("__from").isNull() | (F.col("__from") <= time)
    open_still = F.col("__until").isNull() | (time < F.col("__until"))
    share = F.pmod(F.xxhash64(time), F.lit(SHARES)).cast("int")
    valid = (F.col(key) == F.col("__key")) & (share == F.col("__share")) & time.isNotNull() & begun & open_still
    return rows.join(spans, valid, "left").drop("__key", "__from", "__until", "__share")


def _searched(rows: DataFrame, history: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """:func:`as_of` for keys with many versions.

    Versions are looked up once for each distinct (key, time), so a key on a
    large part of the rows costs no more than its different times, and these are cut by month:
    a first pass finds the version each month opens with, a second one
    follows the changes inside the month. The rows themselves then meet the found
    versions by key and time, which spreads a frequent key over its times.
    """
    first = F.lag("valid_from").over(Window.partitionBy(key).orderBy("valid_from")).isNull()
    versions = history.select(
        key, F.when(~first, F.col("valid_from")).alias("time"), F.struct(*values).alias("version")
    )

    def month(time: str) -> Column:
        return F.trunc(F.to_date(time), "month").alias("month")

    points = rows.select(key, F.col(at).cast("timestamp_ntz").alias("time")).where(F.col(key).isNotNull() & F.col("time").isNotNull()).distinct()
    months = points.select(key, month("time")).distinct()
    starts = months.select(key, F.col("month").cast("timestamp_ntz").alias("time"), "month")
    openings = _carried(starts.unionByName(versions, allowMissingColumns=True), [key]).where("month IS NOT NULL").select(
        key, "month", F.lit(None).cast("timestamp_ntz").alias("time"), F.col("carried").alias("version")
    )
    changes = versions.where("time IS NOT NULL").select(key, month("time"), "time", "version")
    asked = points.select(key, month("time"), "time", F.lit(True).alias("asked"))
    events = asked.unionByName(openings, allowMissingColumns=True).unionByName(changes, allowMissingColumns=True)
    found = _carried(events, [key, "month"]).where("asked").select(
        F.col(key).alias("__key"), F.col("time").alias("__time"), *[F.col("carried")[v].alias(v) for v in values]
    )
    matches = (F.col(key) == F.col("__key")) & (F.col(at).cast("timestamp_ntz") == F.col("__time"))
    return rows.join(found, matches, "left").drop("__key", "__time")
