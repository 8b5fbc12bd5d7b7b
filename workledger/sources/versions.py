"""Several tables that change together.

A store holds numbered versions of a set of tables. A version counts once its
marker exists, which is written last. Readers therefore see either all of a
change or nothing of it, and a run that stops halfway leaves the earlier
version in use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from workledger.sources.storage import list_names, mark_done, path_exists, refuse_overlap
from workledger.sources.tables import table_path

_MARKERS = "_versions"


def current_version(spark: SparkSession, store: str) -> str | None:
    """Folder of the newest complete version, to be read as a storage root; None if there is none."""
    store = store.rstrip("/")
    markers = f"{store}/{_MARKERS}"
    names = sorted(list_names(spark, markers)) if path_exists(spark, markers) else []
    return f"{store}/{names[-1]}" if names else None


def write_version(spark: SparkSession, store: str, tables: dict[str, DataFrame], *, sources: list[str]) -> str:
    """Write ``tables`` as the next version of ``store`` and return its folder.

    The sources may be an earlier version of the same store, as each one has
    a folder of its own.
    """
    store = store.rstrip("/")
    newest = current_version(spark, store)
    number = int(newest.rsplit("/", 1)[1].split("-")[0]) + 1 if newest else 1
    name = f"{number:08d}-{uuid.uuid4().hex[:8]}"
    refuse_overlap(spark, f"{store}/{name}", sources)
    for table, rows in tables.items():
        rows.write.parquet(table_path(f"{store}/{name}", table))
    mark_done(spark, f"{store}/{_MARKERS}/{name}")
    return f"{store}/{name}"
