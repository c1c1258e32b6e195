"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame


TABLES = (
    "observations",
    "station_lines",
    "inventory_lines",
    "country_lines",
    "target_stations",
    "element_config",
    "narratives",
    "prompt_batches",
    "model_replies",
)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> int:
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    for i, (a, b) in enumerate(zip(got, expected)):
        assert a == b, f"row {i} differs:\n spark {a}\n duck  {b}"
    return len(got)
