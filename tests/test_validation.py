"""Held-back rows and the gate before the warehouse."""

import pytest
from pyspark.sql import functions as F

from storeledger.jobs import quality as jobs
from storeledger.plans import quality, validation
from storeledger.sources.raw import read_all_raw
from storeledger.sources.tables import TableStore


def plain_verdicts(raw):
    """Every row of every table with the checks it fails, by going through them one by one."""
    rows = {t: [r.asDict() for r in df.collect()] for t, df in raw.items()}
    out = {}
    for table, mine in rows.items():
        checks = [(f"not_null({c})", lambda r, c=c: r[c] is None) for c in quality.NOT_NULL_COLUMNS[table]]
        if table == "raw_customers":
            checks.append(("accepted_values(currency_unit)", lambda r: r["currency_unit"] not in (None, "EUR", "SEK", "GBP", "PLN", "DKK", "CZK")))
        if table == "raw_order_positions":
            checks.append(("expression_is_true(price)", lambda r: r["price"] is not None and r["price"] < 0))
        for child, column, parent, key in quality.RELATIONSHIPS:
            if child == table:
                known = {p[key] for p in rows[parent]} | {None}
                checks.append((f"relationships({column})", lambda r, c=column, known=known: r[c] not in known))
        out[table] = sorted(str((list(r.values()), sorted(name for name, fails in checks if fails(r)))) for r in mine)
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_kept_and_held_back_rows_are_the_raw_rows(spark, data_root, scratch, name):
    raw = read_all_raw(spark, f"{data_root}/{name}")
    store = TableStore(spark, scratch)
    jobs.build_validated_warehouse(spark, f"{data_root}/{name}", store)
    want = plain_verdicts(raw)
    for table, rows in raw.items():
        checked = store.read(f"checked_{table}").select(*rows.columns, validation.FAILED, validation.VERDICT).collect()
        assert sorted(str((list(r[:-2]), sorted(r[-2]))) for r in checked) == want[table]
        assert all(r[-1] == (validation.HELD_BACK if r[-2] else validation.KEPT) for r in checked)
    assert store.exists("quality_report") and store.exists("rep_order_shop_revenue")


def test_nothing_is_published_when_a_kept_row_fails(spark, small, scratch, monkeypatch):
    # A fault put in on purpose: negative prices are let through.
    let_through = validation.judged_rows

    def careless(raw):
        judged = let_through(raw)
        verdict = F.when(F.col("price") < 0, validation.KEPT).otherwise(F.col(validation.VERDICT))
        lines = judged["raw_order_positions"].withColumn(validation.VERDICT, verdict)
        return judged | {"raw_order_positions": lines}

    monkeypatch.setattr(validation, "judged_rows", careless)
    store = TableStore(spark, scratch)
    with pytest.raises(quality.DataQualityError, match="price"):
        jobs.build_validated_warehouse(spark, small, store)
    assert store.exists("quality_report") and store.exists("checked_raw_orders")
    assert not any(store.exists(t) for t in ("d_customer", "f_orders", "rep_order_shop_revenue"))


def test_the_gate_reads_the_stored_report(spark, small, monkeypatch):
    stored = jobs.quality_report(spark, small).collect()
    monkeypatch.setattr(quality, "quality_report", None)  # it must not be worked out again
    with pytest.raises(quality.DataQualityError) as error:
        jobs.quality_gate(spark, small)
    failed = [r for r in stored if r.severity == "error" and r.failures]
    assert str(error.value).startswith(f"{len(failed)} error-severity checks failed")
