"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["behavior_lines", "access_log_lines", "behavior_topic", "login_events", "order_events"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    types = [str(t) for t in rel.types]
    wrapped = ", ".join(
        f'epoch_us("{c}") AS "{c}"' if t.startswith("TIMESTAMP")
        else f'date_diff(\'day\', DATE \'1970-01-01\', "{c}") AS "{c}"' if t == "DATE"
        else f'"{c}"'
        for c, t in zip(cols, types)
    )
    rows = con.sql(f"SELECT {wrapped} FROM ({sql})").fetchall()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return df.columns, rows


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", x) for x in row)


def assert_same(df: DataFrame, sql: str, data_dir: str, check_columns: bool = True) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    if check_columns:
        assert s_cols == d_cols, (s_cols, d_cols)
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    if s != d:
        only_s = [r for r in s if r not in set(d)][:5]
        only_d = [r for r in d if r not in set(s)][:5]
        raise AssertionError(f"{len(s)} spark rows vs {len(d)} duckdb rows; spark only {only_s}; duckdb only {only_d}")
    return len(s)
