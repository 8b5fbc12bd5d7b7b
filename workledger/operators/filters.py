"""Row filters with typed literals.

Parameters are bound as literals (never pasted into SQL text), so a value
cannot change the meaning of a query.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.functions.dates import wall_clock


def filter_equals(df: DataFrame, *, collation: str | None = None, **values) -> DataFrame:
    """Rows whose columns equal all the given values (joined by AND); NULL never matches.

    Text compares exactly by default. ``collation="UTF8_LCASE_RTRIM"``
    ignores case and trailing spaces, as many databases do by default.
    """
    if not values:
        return df
    conds: list[Column] = []
    for name, value in values.items():
        col = F.col(name)
        if collation and isinstance(value, str):
            col = F.collate(col, collation)
        conds.append(col == F.lit(value))
    return df.filter(functools.reduce(lambda a, b: a & b, conds))


def filter_threshold(
    df: DataFrame, *, hours_above: float | None = None, since: dt.datetime | None = None,
    hours_col: str = "hours_worked", time_col: str = "start_time",
) -> DataFrame:
    """Rows with hours strictly above ``hours_above`` and a time at or after ``since``; NULLs fail both."""
    if hours_above is not None:
        df = df.filter(F.col(hours_col) > F.lit(hours_above))
    if since is not None:
        df = df.filter(F.col(time_col) >= wall_clock(since))
    return df


def as_flag(value: bool | int) -> bool:
    """A boolean from a bit-style 0/1 parameter; comparing a boolean column with 1 is an analysis error."""
    if isinstance(value, bool):
        return value
    if value in (0, 1):
        return bool(value)
    raise ValueError(f"flag must be true/false or 0/1, got {value!r}")
