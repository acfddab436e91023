"""Type 2 history: one row per version of a key with its validity interval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.operators.latest import first_per_key


def version_history(rows: DataFrame, key: str, ts: str = "updated_at", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Versions of each ``key``: one row per (key, ts), with valid_from, valid_to and is_current.

    Rows with a NULL key or timestamp are not versions. When several rows
    share a key and timestamp, the first by ``tiebreak`` (ascending, NULLs
    last) is the version. ``valid_to`` is the key's next greater timestamp,
    NULL for the current version, so intervals never overlap and exactly one
    version per key is current.
    """
    dated = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    versions = first_per_key(dated, [key, ts], list(tiebreak))
    w = Window.partitionBy(key).orderBy(ts)
    return versions.select(
        *[c for c in versions.columns if c != ts],
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_history(history: DataFrame, rows: DataFrame, key: str, ts: str = "updated_at",
                  tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add new rows to a stored history: only keys with new rows are recomputed.

    The open version of such a key is closed by the newer one. Versions
    already stored keep their values; a new row for an existing (key,
    valid_from) competes with it under the same tie-break.
    """
    payload = [c for c in history.columns if c not in ("valid_from", "valid_to", "is_current")]
    fresh = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(*payload, ts)
    touched = fresh.select(key).distinct()
    stored = history.join(touched, key, "left_semi").select(*payload, F.col("valid_from").alias(ts))
    kept = history.join(touched, key, "left_anti")
    redone = version_history(stored.unionByName(fresh), key, ts, tiebreak).select(*history.columns)
    return kept.unionByName(redone)
