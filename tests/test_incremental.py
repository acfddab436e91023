"""One-pass merging of staged batches against a file-by-file reference merge in plain Python."""

import datetime as dt

import pytest

from storeledger.jobs import incremental
from storeledger.sources.raw import read_raw
from storeledger.sources.tables import TableStore

EPOCH = dt.datetime(1970, 1, 1)


def recency(row, tiebreak):
    ts = row["updated_at"]
    first = (0, 0) if ts is None else (1, -((ts - EPOCH) // dt.timedelta(microseconds=1)))
    return (first, [(row[c] is None, row[c]) for c in tiebreak])


def latest(rows, key, tiebreak):
    groups = {}
    for r in rows:
        groups.setdefault(r[key], []).append(r)
    return [min(g, key=lambda r: recency(r, tiebreak)) for g in groups.values()]


def file_by_file(target, records, key, select=None, mark_of=None):
    table = list(target)
    for _, file_id in sorted({(r["arrived_at"], r["file_id"]) for r in records}):
        marks = [r["updated_at"] for r in table if r["updated_at"] is not None]
        mark = max(marks) if marks else None
        batch = [r for r in records if r["file_id"] == file_id]
        kept = [r for r in batch if mark is None or (r["updated_at"] is not None and r["updated_at"] > mark)]
        rows = select(kept) if select else kept
        keys = {r[key] for r in rows if r[key] is not None}
        table = [r for r in table if r[key] is None or r[key] not in keys] + rows
    return table


CUSTOMER = "customer_id string, address_hash_id string, country string, created_at timestamp_ntz, updated_at timestamp_ntz, currency_unit string, tax_eucountry boolean"


def test_rerunning_a_batch_changes_nothing(spark, medium):
    entity, name, build, merge = incremental.MERGES["raw_orders"]
    raw = read_raw(spark, medium, "raw_orders")
    records = incremental.staged_records(read_raw(spark, medium, "stage_files"), entity, raw)
    once = merge(build(raw), records).cache()
    twice = merge(once, records)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_stored_tables_are_compressed_alike(spark, scratch):
    store, rows = TableStore(spark, scratch), spark.range(9)
    for table in (store.publish("plain", rows), store.publish_keyed("keyed", rows, "id", 3)):
        assert table.count() == 9
        assert all(f.endswith(".zstd.parquet") for f in table.inputFiles())
