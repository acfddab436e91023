"""Source data checks over the five raw tables.

Every check returns rows of ``(table_name, column_name, check_name, failures,
severity)``. Each table is scanned once per check kind: all not-null counts
of a table come from one aggregate, all accepted-value counts from one
aggregate, and relationship checks are anti-joins against the distinct
parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["table_name", "column_name", "check_name", "failures", "severity"]

# Columns that must never be NULL, per raw table.
NOT_NULL_COLUMNS = {
    "raw_customers": ["customer_id", "address_hash_id", "country", "created_at", "updated_at", "currency_unit", "tax_eucountry"],
    "raw_orders": ["order_id", "order_number", "sales_event", "order_type", "customer_id", "shop_id", "order_date",
                   "booking_date", "created_at", "updated_at"],
    "raw_order_positions": ["order_pos_id", "order_id", "product_id", "product_unit", "price", "created_at", "updated_at"],
    "raw_products": ["product_id", "sku_id", "product_name", "is_variant", "product_state_desc", "created_at", "updated_at"],
    "raw_shops": ["shop_id", "shop", "platform", "locale", "shop_locale"],
}

# Declared primary key of each raw table.
UNIQUE_COLUMNS = [
    ("raw_customers", "customer_id"),
    ("raw_orders", "order_id"),
    ("raw_order_positions", "order_pos_id"),
    ("raw_products", "product_id"),
    ("raw_shops", "shop_id"),
]

# Accepted values: (table, column, values, severity).
ACCEPTED_VALUES = [
    ("raw_customers", "country",
     ["DE", "PT", "IT", "NL", "BE", "PL", "FR", "DK", "FI", "AT", "GB", "IE", "ES", "CH", "CZ", "LU", "AE", "GP",
      "SK", "KZ", "NO", "SE", "AU", "NU", "CY"], "warn"),
    ("raw_customers", "currency_unit", ["EUR", "SEK", "GBP", "PLN", "DKK", "CZK"], "error"),
    ("raw_products", "is_variant", [True, False], "error"),
]

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_orders", "shop_id", "raw_shops", "shop_id"),
    ("raw_order_positions", "order_id", "raw_orders", "order_id"),
    ("raw_order_positions", "product_id", "raw_products", "product_id"),
]


class DataQualityError(RuntimeError):
    """An error-severity source check found failures."""


def _rows(table: str, counts: DataFrame, columns: list[str], check: str, severities: list[str]) -> DataFrame:
    """Turn a one-row frame of per-column failure counts into one check row per column."""
    stack = ", ".join(f"'{c}', '{s}', `{c}`" for c, s in zip(columns, severities))
    return counts.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, severity, failures)").select(
        F.lit(table).alias("table_name"), "column_name", F.lit(check).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"), "severity",
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(raw: dict[str, DataFrame], columns: dict[str, list[str]] = NOT_NULL_COLUMNS) -> DataFrame:
    """NULL count of every required column; empty strings are not NULL."""
    frames = []
    for table, cols in columns.items():
        counts = raw[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(_rows(table, counts, cols, "not_null", ["error"] * len(cols)))
    return _union(frames)


def check_unique(raw: dict[str, DataFrame], columns: list[tuple[str, str]] = UNIQUE_COLUMNS) -> DataFrame:
    """Number of distinct non-NULL values occurring in more than one row."""
    frames = []
    for table, col in columns:
        repeated = (
            raw[table].where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias(col))
        )
        frames.append(_rows(table, repeated, [col], "unique", ["error"]))
    return _union(frames)


def check_accepted_values(raw: dict[str, DataFrame], rules: list = ACCEPTED_VALUES) -> DataFrame:
    """Number of distinct non-NULL values outside each accepted list; text compares exactly."""
    frames = []
    for table, col, values, severity in rules:
        c = F.col(col)
        outside = raw[table].agg(F.count_distinct(F.when(c.isNotNull() & ~c.isin(*values), c)).alias(col))
        frames.append(_rows(table, outside, [col], "accepted_values", [severity]))
    return _union(frames)


def check_relationships(raw: dict[str, DataFrame], rules: list = RELATIONSHIPS,
                        parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key; repeated child rows each count.

    Parent keys come from ``parents``, by default the same tables.
    """
    parent_tables = parents or raw
    frames = []
    for child, col, parent, key in rules:
        keys = parent_tables[parent].select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
        orphans = raw[child].select(col).where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        frames.append(_rows(child, orphans.agg(F.count(F.lit(1)).alias(col)), [col], "relationships", ["error"]))
    return _union(frames)


def check_expression(df: DataFrame, table: str, column: str, rule, severity: str = "error") -> DataFrame:
    """Rows where ``rule`` is false; a NULL result is not a failure."""
    counts = df.agg(F.count_if(~rule).alias(column))
    return _rows(table, counts, [column], "expression_is_true", [severity])


def check_price_not_negative(raw: dict[str, DataFrame]) -> DataFrame:
    """Order lines with a negative price."""
    return check_expression(raw["raw_order_positions"], "raw_order_positions", "price", F.col("price") >= 0)


def quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """All source checks together, with ``passed`` when a check found no failures."""
    report = _union([
        check_not_null(raw),
        check_unique(raw),
        check_accepted_values(raw),
        check_relationships(raw),
        check_price_not_negative(raw),
    ])
    return report.withColumn("passed", F.col("failures") == 0)


def raise_on_errors(report: DataFrame) -> DataFrame:
    """Fail when an error-severity check has failures; warn-severity failures only report.

    Returns the collected report (a few dozen rows) as a DataFrame when the
    gate passes.
    """
    rows = report.collect()
    bad = [r for r in rows if r["severity"] == "error" and r["failures"] > 0]
    if bad:
        listed = ", ".join(f"{r['check_name']}({r['table_name']}.{r['column_name']})={r['failures']}" for r in bad)
        raise DataQualityError(f"{len(bad)} error-severity checks failed: {listed}")
    return report


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the checks, generated from the same rule lists.

def _sql_row(table: str, column: str, check: str, failures: str, severity: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
            f"CAST(({failures}) AS BIGINT) AS failures, '{severity}' AS severity")


def _sql_literal(v) -> str:
    return str(v).lower() if isinstance(v, bool) else f"'{v}'"


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    _sql_row(t, c, "not_null", f"SELECT COUNT(*) FROM {t} WHERE {c} IS NULL", "error")
    for t, cols in NOT_NULL_COLUMNS.items() for c in cols
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    _sql_row(t, c, "unique", f"SELECT COUNT(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)",
             "error")
    for t, c in UNIQUE_COLUMNS
)

CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    _sql_row(t, c, "accepted_values",
             f"SELECT COUNT(DISTINCT {c}) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(_sql_literal(v) for v in vals)})",
             sev)
    for t, c, vals, sev in ACCEPTED_VALUES
)

CHECK_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    _sql_row(ct, cc, "relationships",
             f"SELECT COUNT(*) FROM {ct} x WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = x.{cc})",
             "error")
    for ct, cc, pt, pc in RELATIONSHIPS
)

CHECK_PRICE_NOT_NEGATIVE_SQL = _sql_row(
    "raw_order_positions", "price", "expression_is_true", "SELECT COUNT(*) FROM raw_order_positions WHERE price < 0", "error"
)

QUALITY_REPORT_SQL = f"""
SELECT *, failures = 0 AS passed FROM (
{CHECK_NOT_NULL_SQL}
UNION ALL
{CHECK_UNIQUE_SQL}
UNION ALL
{CHECK_ACCEPTED_VALUES_SQL}
UNION ALL
{CHECK_RELATIONSHIPS_SQL}
UNION ALL
{CHECK_PRICE_NOT_NEGATIVE_SQL})
"""
