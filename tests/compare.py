"""Compare a DataFrame with a SQL definition run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb

SPARK_TO_DUCK = {
    "string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN", "double": "DOUBLE",
}


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(source_dir: str, sql: str):
    con = duck(source_dir)
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    return cols, types, rows


def assert_matches_sql(df, source_dir: str, sql: str, check_types: bool = True) -> int:
    cols, types, expected = duck_rows(source_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    if check_types:
        for field, dtype in zip(df.schema.fields, types):
            want = SPARK_TO_DUCK.get(field.dataType.simpleString(), field.dataType.simpleString().upper())
            assert want == dtype, (field.name, field.dataType.simpleString(), dtype)
    actual = rows_of(df)
    a, e = Counter(actual), Counter(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)}; missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}")
    return len(actual)
