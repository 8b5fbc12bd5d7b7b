"""Reading warehouse and lake tables from a storage root.

A root holds one Parquet dataset per table, named ``<table>.parquet`` (a file
or a folder of files; Spark reads both the same way). Lake facts may be filed
in ``year=Y/month=M`` folders; partition discovery then supplies ``year`` and
``month`` and filters on them prune folders before any file is opened.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger import schemas
from workledger.sources.storage import path_exists


#: Where a table lives under a storage root, unless a location is given for it.
DEFAULT_LAYOUT = "{root}/{name}.parquet"


def table_path(root: str, name: str, layout: str = DEFAULT_LAYOUT) -> str:
    """Location of table ``name`` under ``root``."""
    if not name or "/" in name or ".." in name:
        raise ValueError(f"invalid table name: {name!r}")
    return layout.format(root=root.rstrip("/"), name=name)


def read_table(spark: SparkSession, path: str, name: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read the dataset at ``path`` with the declared schema of table ``name`` (or ``schema`` when given)."""
    declared = schema if schema is not None else schemas.ALL_TABLES.get(name or "")
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(path)


def scan_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a whole table with its declared schema (or ``schema`` when given)."""
    return read_table(spark, table_path(root, name), name, schema)


class Tables:
    """The tables of one storage root, read lazily by name.

    ``layout`` places every table under the root (``{root}`` and ``{name}``
    are filled in); ``locations`` names the path of individual tables, for
    lakes whose folders are named otherwise, such as
    ``{"hr_dim_date": "s3a://lake/calendar"}``.
    """

    def __init__(
        self, spark: SparkSession, root: str, *, layout: str = DEFAULT_LAYOUT, locations: dict[str, str] | None = None
    ):
        self.spark = spark
        self.root = root
        self.layout = layout
        self.locations = dict(locations or {})

    def __call__(self, name: str, *columns: str) -> DataFrame:
        df = read_table(self.spark, self.path(name), name)
        return df.select(*columns) if columns else df

    def path(self, name: str) -> str:
        return self.locations.get(name) or table_path(self.root, name, self.layout)


def scan_month(spark: SparkSession, root: str, year: int, month: int, name: str = "hr_fact_table") -> DataFrame:
    """Facts filed in one month folder, keeping the ``year`` and ``month`` columns."""
    return scan_table(spark, root, name).filter(filed_in_month(year, month))


def scan_month_range(
    spark: SparkSession,
    root: str,
    first: tuple[int, int],
    last: tuple[int, int],
    *,
    strict: bool = False,
    all_columns: bool = False,
    name: str = "hr_fact_table",
) -> DataFrame:
    """Facts filed in the month folders from ``first`` to ``last``, both included.

    Missing folders are skipped; with ``strict`` a missing folder of a
    partitioned dataset is an error. With ``all_columns`` the files' own
    columns are read, not just the declared ones.
    """
    if strict:
        base = table_path(root, name)
        missing = [
            f"year={y}/month={m}" for y, m in month_keys(first, last) if not path_exists(spark, f"{base}/year={y}/month={m}")
        ]
        if missing:
            raise FileNotFoundError(f"month folders missing under {base}: {', '.join(missing)}")
    facts = spark.read.parquet(table_path(root, name)) if all_columns else scan_table(spark, root, name)
    return facts.filter(filed_in_months(first, last))


def dated_within(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """The facts whose ``date_id`` lies between the smallest and largest one of ``calendar``.

    An inner join to the calendar drops all others anyway. As a plain range
    the bounds reach the scan, where Parquet skips row groups outside them.
    """
    first, last = calendar.agg(F.min("date_id"), F.max("date_id")).first()
    return fact.filter(F.col("date_id").between(F.lit(first).cast("bigint"), F.lit(last).cast("bigint")))


def filed_in_month(year: int, month: int) -> Column:
    """Predicate for facts filed in one month folder."""
    return (F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month))


def filed_in_months(first: tuple[int, int], last: tuple[int, int]) -> Column:
    """Predicate for facts filed in the month folders from ``first`` to ``last``, both included.

    Written as plain comparisons on the partition columns, so on a
    partitioned dataset it becomes a partition filter (other folders are
    never listed) and on plain files it is pushed to the Parquet reader,
    which skips row groups by their statistics.
    """
    (y1, m1), (y2, m2) = first, last
    year, month = F.col("year"), F.col("month")
    after_first = (year > F.lit(y1)) | ((year == F.lit(y1)) & (month >= F.lit(m1)))
    before_last = (year < F.lit(y2)) | ((year == F.lit(y2)) & (month <= F.lit(m2)))
    return after_first & before_last


def month_keys(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """(year, month) pairs from ``first`` to ``last`` inclusive."""
    out = []
    y, m = first
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def select_columns(df: DataFrame, columns: Iterable[str] | None) -> DataFrame:
    """Keep ``columns`` in the given order; an empty or missing list keeps every column."""
    cols = list(columns or [])
    return df.select(*cols) if cols else df
