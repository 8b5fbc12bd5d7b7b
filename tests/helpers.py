"""Shared test helpers: DuckDB over the same Parquet tables, and row-multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = [
    "fact_employee_activity",
    "dim_date",
    "dim_employee",
    "dim_department",
    "dim_location",
    "dim_job",
    "dim_project",
    "dim_time_type",
    "hr_fact_table",
    "hr_dim_date",
    "hr_dim_employee",
    "hr_dim_time_type",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def duck_frames(frames: dict, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over pandas frames registered under the given names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _split(row) -> tuple[tuple, tuple]:
    """A row's exact part (floats masked) and its float part."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, (float, decimal.Decimal)) and not (isinstance(v, float) and math.isnan(v)):
            exact.append("<float>")
            floats.append(float(v))
        else:
            exact.append(_norm(v, 6))
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple, tol: float) -> bool:
    return all(math.isclose(x, y, rel_tol=tol, abs_tol=tol) for x, y in zip(a, b))


def assert_same_rows(actual, expected, digits: int = 6, tol: float = 1e-9) -> None:
    """Equal multisets of rows, with floats compared to a relative tolerance."""
    a, e = normalize(actual, digits), normalize(expected, digits)
    if a == e:
        return
    pool: dict[tuple, list[tuple]] = {}
    for row in actual:
        key, floats = _split(row)
        pool.setdefault(key, []).append(floats)
    missing = []
    for row in expected:
        key, floats = _split(row)
        candidates = pool.get(key, [])
        match = next((i for i, c in enumerate(candidates) if _close(c, floats, tol)), None)
        if match is None:
            missing.append(row)
        else:
            candidates.pop(match)
    extra = [k for k, v in pool.items() for _ in v]
    if missing or extra:
        raise AssertionError(
            f"rows differ: {len(list(actual))} actual vs {len(list(expected))} expected; "
            f"missing {missing[:5]}; unexpected {extra[:5]}"
        )
