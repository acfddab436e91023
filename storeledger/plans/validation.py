"""Row by row verdicts of the source checks, to keep failing rows out of the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.plans import quality
from storeledger.plans.marts import SHOP_REVENUE_SQL

FAILED = "failed_checks"
VERDICT = "verdict"
KEPT, HELD_BACK = "kept", "held_back"
_ACCEPTED = [(table, column, values) for table, column, values, severity in quality.ACCEPTED_VALUES if severity == "error"]


def _orphan_keys(rows: DataFrame, column: str, parents: DataFrame, key: str) -> DataFrame:
    """Values of ``column`` that no parent row has. Few as a rule, so flagging rows by them moves few rows."""
    keys = rows.select(column).where(F.col(column).isNotNull()).distinct()
    return keys.join(parents.select(F.col(key).alias(column)), column, "left_anti")


def judged_rows(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each raw table with the error-severity checks that a row fails, as ``check(column)``, and the verdict.

    Only checks that judge single rows count: required columns, foreign keys
    (against all rows of the parent table), accepted values and prices.
    Repeated keys hold nothing back. Copies of a row are judged alike.
    """
    out = {}
    for table, rows in raw.items():
        verdicts: list[tuple[str, str, Column]] = [("not_null", c, F.col(c).isNull()) for c in quality.NOT_NULL_COLUMNS[table]]
        verdicts += [("accepted_values", c, ~F.col(c).isin(*values)) for t, c, values in _ACCEPTED if t == table]
        if table == "raw_order_positions":
            verdicts.append(("expression_is_true", "price", F.col("price") < 0))
        judged, columns = rows, rows.columns
        for child, column, parent, key in quality.RELATIONSHIPS:
            if child == table:
                flag = f"__{column}_is_orphan"
                orphans = _orphan_keys(rows, column, raw[parent], key).withColumn(flag, F.lit(True))
                judged = judged.join(orphans, column, "left")
                verdicts.append(("relationships", column, F.col(flag)))
        failed = F.filter(F.array(*[F.when(fails, f"{check}({column})") for check, column, fails in verdicts]), lambda name: name.isNotNull())
        out[table] = judged.withColumn(FAILED, failed).select(*columns, FAILED, F.when(F.size(FAILED) > 0, HELD_BACK).otherwise(KEPT).alias(VERDICT))
    return out


def remaining_failures(kept: dict[str, DataFrame], raw: dict[str, DataFrame]) -> DataFrame:
    """The same checks counted over ``kept`` rows, foreign keys against all ``raw`` rows; no failures are expected."""
    rules = [r for r in quality.ACCEPTED_VALUES if r[3] == "error"]
    return (
        quality.check_not_null(kept)
        .unionByName(quality.check_accepted_values(kept, rules))
        .unionByName(quality.check_relationships(kept, parents=raw))
        .unionByName(quality.check_price_not_negative(kept))
    )


def _kept_sql(table: str) -> str:
    """SQL text for the rows of ``table`` that fail no check."""
    conditions = [f"{c} IS NOT NULL" for c in quality.NOT_NULL_COLUMNS[table]]
    for t, c, values in _ACCEPTED:
        if t == table:
            conditions.append(f"{c} IN ({', '.join(repr(v) for v in values)})")
    conditions += [f"{c} IN (SELECT {k} FROM {p})" for t, c, p, k in quality.RELATIONSHIPS if t == table]
    if table == "raw_order_positions":
        conditions.append("price >= 0")
    return f"SELECT * FROM {table} WHERE {' AND '.join(conditions)}"


# Reference SQL (DuckDB): the revenue mart over the rows that fail no check.
VALIDATED_SHOP_REVENUE_SQL = f"""
WITH kept_positions AS ({_kept_sql("raw_order_positions")}), kept_orders AS ({_kept_sql("raw_orders")}), kept_shops AS ({_kept_sql("raw_shops")})
SELECT * FROM ({SHOP_REVENUE_SQL.replace("raw_order_positions", "kept_positions").replace("raw_orders", "kept_orders").replace("raw_shops", "kept_shops")})
"""
