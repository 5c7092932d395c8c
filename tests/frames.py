"""Comparing result tables from Spark and DuckDB as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["auth_events", "event_messages", "raw_results", "alert_lines", "rule_specs", "scope_presets"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return ("",)
    if isinstance(v, float) and math.isnan(v):
        return ("",)
    if type(v) is dt.date:  # DuckDB gives a date as its midnight
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return ("t", ts.value // 1000)
    if isinstance(v, dict):
        return ("r", tuple(_cell(x) for x in v.values()))
    if isinstance(v, tuple):
        return ("r", tuple(_cell(x) for x in v))
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    return ("s", str(v))


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_cell(pd.Timestamp(v) if _is_time(v) else v) for v in rec))
    return sorted(out)


def _is_time(v) -> bool:
    import datetime
    import numpy as np

    return isinstance(v, (datetime.datetime, np.datetime64)) and not pd.isna(v)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(expected.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns)
    a, e = rows(actual, columns), rows(expected, columns)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
