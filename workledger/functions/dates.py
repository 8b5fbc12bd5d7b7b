"""Calendar helpers, all built from Spark's own column functions.

Reporting windows are resolved once per call into literal dates on the
Python side, so Catalyst folds them into constants and pushes them to scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text form of calendar dates in the lake: four-digit year, two-digit month and day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_of_date(as_of: str | dt.date | dt.datetime | None = None) -> dt.date:
    """Resolve a reporting date once: ``None`` means today."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of)[:10])


def as_of_timestamp(as_of: str | dt.date | dt.datetime | None = None) -> dt.datetime:
    """Resolve a reporting instant once: ``None`` means now; a date means its midnight."""
    if as_of is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(as_of, dt.datetime):
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def wall_clock(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp literal without time zone: the same wall-clock time in every session."""
    text = as_of_timestamp(value).isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(text))


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift the first of ``day``'s month by ``months`` (negative goes back)."""
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def window_start(as_of: str | dt.date | None, months: int) -> dt.date:
    """First day of the month that lies ``months`` months before as_of's month."""
    return add_months(as_of_date(as_of), -months)


def month_end(day: dt.date) -> dt.date:
    """Last day of ``day``'s month."""
    return add_months(day, 1) - dt.timedelta(days=1)


def parse_date(col: Column | str, lenient: bool = False) -> Column:
    """Read yyyy-MM-dd text as a date.

    Strict mode fails the job on text that is not a date, whatever the ANSI
    setting; lenient mode gives NULL instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    if lenient:
        return parsed
    failure = F.raise_error(F.concat(F.lit("date text does not parse as yyyy-MM-dd: "), c))
    return F.when(c.isNull(), F.lit(None).cast("date")).when(parsed.isNull(), failure.cast("date")).otherwise(parsed)


def parse_date_strict_text(col: Column | str) -> Column:
    """NULL unless the text is exactly four, two and two digits forming a real day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def date_key(col: Column | str) -> Column:
    """A date as its integer yyyyMMdd key."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("bigint")


def date_from_key(col: Column | str) -> Column:
    """A yyyyMMdd key as a date; NULL when the key is not a real calendar day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.between(10000101, 99991231),
        F.try_to_date(F.lpad(c.cast("string"), 8, "0"), "yyyyMMdd"),
    )


def key_year(col: Column | str) -> Column:
    """Year of a yyyyMMdd key: the key divided by 10000."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(10000)).cast("int")


def key_month(col: Column | str) -> Column:
    """Month of a yyyyMMdd key: the key divided by 100, modulo 100."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.floor(c / F.lit(100)), F.lit(100)).cast("int")


def shift_days(col: Column | str, n: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_add(c, n)


def shift_hours(col: Column | str, n: Column | int) -> Column:
    """Add whole hours to a timestamp, keeping its type (NTZ stays NTZ)."""
    c = F.col(col) if isinstance(col, str) else col
    hours = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add("HOUR", hours, c)


def date_parts(col: Column | str) -> dict[str, Column]:
    """Year, quarter, month and day of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return {"year": F.year(c), "quarter": F.quarter(c), "month": F.month(c), "day": F.dayofmonth(c)}
