"""Pick one row per key by recency.

The newest row of a key is found with an arg-min aggregate over an ordering
struct instead of a window: the aggregate combines rows map-side before the
shuffle, so a key that holds a large share of all rows (a guest account, the
NULL key) is reduced on every executor rather than sorted in one task. The
same expression also works as a streaming aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _descending(c: Column, dtype: str) -> Column:
    """A value that sorts ascending where ``c`` sorts descending."""
    if dtype == "timestamp_ntz":
        # Microseconds from the value back to the epoch: independent of the session zone.
        return F.timestamp_diff("MICROSECOND", c, F.expr(_EPOCH))
    if dtype == "timestamp":
        return F.lit(0) - F.unix_micros(c)
    if dtype == "date":
        return F.lit(0) - F.unix_date(c)
    return F.lit(0) - c


def recency_order(df: DataFrame, ts: str, tiebreak: Sequence[str]) -> Column:
    """Ordering struct: greatest ``ts`` first (NULL counts as greatest), then ``tiebreak`` ascending, NULLs last."""
    dtypes = dict(df.dtypes)
    fields = [F.col(ts).isNotNull(), _descending(F.col(ts), dtypes[ts])]
    for c in tiebreak:
        fields += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "updated_at",
    tiebreak: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``ts``, NULL counting as greatest.

    Ties are broken by ``tiebreak`` (default: every other column in table
    order), ascending with NULLs last, so exact repeats collapse to one row.
    NULL keys form one group of their own. With ``count_as`` the number of
    input rows of each key is added under that name.
    """
    keys = list(keys)
    cols = df.columns
    if tiebreak is None:
        tiebreak = [c for c in cols if c not in keys and c != ts]
    payload = F.struct(*[F.col(c) for c in cols if c not in keys])
    aggs = [F.min_by(payload, recency_order(df, ts, tiebreak)).alias("__row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    rest = [F.col(f"__row.{c}").alias(c) for c in cols if c not in keys]
    extra = [count_as] if count_as else []
    return out.select(*[F.col(k) for k in keys], *rest, *extra).select(*cols, *extra)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` columns ascending, NULLs last."""
    keys = list(keys)
    cols = df.columns
    fields = []
    for c in order:
        fields += [F.col(c).isNull(), F.col(c)]
    rank = F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)]) if fields else F.lit(0)
    payload = F.struct(*[F.col(c) for c in cols if c not in keys])
    out = df.groupBy(*keys).agg(F.min_by(payload, rank).alias("__row"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in cols if c not in keys]).select(*cols)
