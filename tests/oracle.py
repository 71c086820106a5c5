"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
import re

import duckdb

TABLES = (
    "plays_train", "plays_validation", "plays_test", "tracks", "track_revisions",
    "user_factors", "track_factors", "model_runs",
)


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


_TRAILING_NUMBER = re.compile(r"^(.*: )(-?[0-9][0-9.]*(?:e[+-]?[0-9]+)?)$")


def _norm(value, places: int):
    if isinstance(value, str):
        match = _TRAILING_NUMBER.match(value)
        if match:
            return (match.group(1), round(float(match.group(2)), places) + 0.0)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, places) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value.asDict().values())
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def normalise(rows, places: int = 6) -> list:
    return sorted((tuple(_norm(v, places) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, root: str, places: int = 6) -> None:
    got = normalise(spark_rows(df), places)
    want = normalise(duck(root).sql(sql).fetchall(), places)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference: {a} != {b}"
