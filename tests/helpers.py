import decimal

import duckdb

TABLES = ["raw_shops", "raw_products", "raw_customers", "raw_orders", "raw_order_positions", "stage_files"]


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) for v in row)


def rows_of(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_key)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, folder, sql):
    got, want = rows_of(df), duckdb_rows(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
