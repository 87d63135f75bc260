"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "feed_specs", "inbound_listing", "inbound_payloads", "fetched_files", "partner_formats", "partner_lines", "target_listing", "extract_lines",
    "account_records", "account_directory", "run_log",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), 9)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, list | np.ndarray):
        return tuple(_norm(x) for x in v)
    if v is pd.NA:
        return None
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df, columns: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    cols = columns or df.columns
    rows = [tuple(r) for r in df.select(*cols).collect()]
    frame = pd.DataFrame(rows, columns=cols, dtype=object)
    return cols, rows_of(frame, cols)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str, label: str = "") -> None:
    expected = con.execute(sql).df()
    cols = list(expected.columns)
    assert cols == list(df.columns), f"{label}: columns {list(df.columns)} != {cols}"
    _, got = spark_rows(df, cols)
    want = rows_of(expected.astype(object).where(expected.notna(), None), cols)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected\n only in spark: {extra}\n only in sql: {missing}"
        )
