"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ["game_events", "participant_frames", "matches", "participants", "teams", "event_assists"]


def data_root(sf: str) -> str:
    """Folder of one scale factor below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(df, sql: str, root: str, digits: int = 6, ordered: bool = False) -> None:
    """Spark rows equal DuckDB rows as a bag (or as a list when ``ordered``)."""
    cols, expected = duckdb_rows(sql, root)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    actual = [tuple(r) for r in df.collect()]
    if ordered:
        a = [tuple(_norm(v, digits) for v in r) for r in actual]
        e = [tuple(_norm(v, digits) for v in r) for r in expected]
        assert a == e, _diff(Counter(a), Counter(e))
        return
    a, e = normalize(actual, digits), normalize(expected, digits)
    assert a == e, _diff(a, e)


def _diff(a: Counter, e: Counter) -> str:
    extra = list((a - e).items())[:5]
    missing = list((e - a).items())[:5]
    return f"rows {sum(a.values())} vs {sum(e.values())}; only spark: {extra}; only duckdb: {missing}"
