"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(sql: str, root: str, tables=("vehicle_fuel_data", "csv_lines", "stream_records", "transform_batches")):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, sql, root):
    got, want = rows_of(df), duck_rows(sql, root)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
