"""Joining the small files of a lake's month folders while deliveries go on.

Loads add files to ``year=Y/month=M`` folders at any time and never change
one. A compaction writes the rows of small files anew, in few files of a
folder that plain readers skip, and lists the files these replace. All of it
counts from the moment that one marker file exists. Until then, and for
readers that began before, the small files are in use; a delivery in the
meantime is replaced by nothing. Replaced files stay where they are, so a
plain read of the folders is right as well, only slower, until
``replaced_files`` are removed by the storage's own retention rules.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger import schemas
from workledger.sources.storage import list_names, mark_done, path_exists, qualified

#: Size that joined files should have. Files under half of it are small.
TARGET_BYTES = 256 * 1024 * 1024

_ROWS, _REPLACED, _ADOPTED = "_compacted/rows", "_compacted/replaced", "_compacted/adopted"


def _sizes(spark: SparkSession, path: str, part: str = "") -> dict[str, int]:
    """Bytes of each Parquet file below ``part`` of the dataset, by its path within the dataset."""
    if not path_exists(spark, f"{path}/{part}"):
        return {}
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{path}/{part}")
    start = len(qualified(spark, path)) + 1
    return {file.path[start:]: file.length for file in files.select("path", "length").collect()}


def _files(spark: SparkSession, path: str) -> tuple[dict[str, int], set[str]]:
    """Sizes of the files in use, and the names of those that compactions replaced."""
    # Markers are read first: files delivered afterwards can only add to what they describe.
    markers = sorted(list_names(spark, f"{path}/{_ADOPTED}")) if path_exists(spark, f"{path}/{_ADOPTED}") else []
    listed = defaultdict(set)
    if markers:
        for row in spark.read.schema("file string, run string").parquet(f"{path}/{_REPLACED}").collect():
            listed[row.run].add(row.file)
    replaced, in_force = set(), set()
    for run in (marker.split("-", 1)[1] for marker in markers):
        makers = {file.split("run=")[1].split("/")[0] for file in listed[run] if file.startswith(_ROWS)}
        # Of two compactions that ran at once over the same files, the first one adopted counts.
        if makers <= in_force and not listed[run] & replaced:
            in_force.add(run)
            replaced |= listed[run]
    joined = _sizes(spark, path, _ROWS) if in_force else {}
    joined = {file: size for file, size in joined.items() if file.split("run=")[1].split("/")[0] in in_force}
    live = _sizes(spark, path) | joined
    return {file: size for file, size in live.items() if file not in replaced}, replaced


def _read(spark: SparkSession, path: str, files: list[str], schema: T.StructType) -> DataFrame:
    rows = spark.createDataFrame([], schema)
    for base in ("", _ROWS):
        own = [f"{path}/{file}" for file in files if file.startswith(_ROWS) == bool(base)]
        if own:
            part = spark.read.schema(schema).option("basePath", f"{path}/{base}").parquet(*own)
            rows = rows.unionByName(part.select(*schema.names))
    return rows


def read_month_folders(spark: SparkSession, path: str, schema: T.StructType = schemas.LAKE_FACT) -> DataFrame:
    """Every delivered row once, from joined files where there are some.

    The files are chosen when this is called. Filters on ``year`` and
    ``month`` still leave out whole folders.
    """
    path = path.rstrip("/")
    return _read(spark, path, sorted(_files(spark, path)[0]), schema)


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Files, by their path within the dataset, that ``read_month_folders`` no longer needs."""
    return sorted(_files(spark, path.rstrip("/"))[1])


def join_small_files(
    spark: SparkSession, path: str, schema: T.StructType = schemas.LAKE_FACT, *, target_bytes: int = TARGET_BYTES
) -> str | None:
    """Write the rows of small files anew in few files, and return the run's name; None if there is nothing to join.

    Nobody reads the result before ``adopt_joined_files``. The names of files
    pass through the driver, as in every file listing of Spark; rows don't.
    """
    path = path.rstrip("/")
    small = defaultdict(dict)
    for file, size in _files(spark, path)[0].items():
        if size < target_bytes / 2:
            small["/".join(file.split("/")[-3:-1])][file] = size
    wanted = {folder: max(1, round(sum(own.values()) / target_bytes)) for folder, own in small.items()}
    wanted = {folder: count for folder, count in wanted.items() if count < len(small[folder])}
    if not wanted:
        return None
    run = uuid.uuid4().hex
    chosen = [file for folder in wanted for file in small[folder]]
    rows = _read(spark, path, chosen, schema)
    # One row per month folder; only folders that fill several files need a share for each row.
    several = {folder: count for folder, count in wanted.items() if count > 1}
    folder = F.concat(F.lit("year="), "year", F.lit("/month="), "month")
    counts = F.create_map(*[F.lit(x) for pair in several.items() for x in pair]) if several else None
    share = F.pmod(F.xxhash64(*schema.names), F.coalesce(counts[folder], F.lit(1))) if several else F.lit(0)
    spread = rows.repartition(sum(wanted.values()), "year", "month", share)
    spread.write.partitionBy("year", "month").parquet(f"{path}/{_ROWS}/run={run}")
    spark.createDataFrame([(file,) for file in chosen], "file string").write.parquet(f"{path}/{_REPLACED}/run={run}")
    return run


def adopt_joined_files(spark: SparkSession, path: str, run: str) -> None:
    """Let readers use the joined files of ``run`` in place of those they replace."""
    mark_done(spark, f"{path.rstrip('/')}/{_ADOPTED}/{time.time_ns():020d}-{run}")


def compact_month_folders(
    spark: SparkSession, path: str, schema: T.StructType = schemas.LAKE_FACT, *, target_bytes: int = TARGET_BYTES
) -> None:
    """Join the small files of every month folder. Loads may add files meanwhile, and a stopped run changes nothing."""
    run = join_small_files(spark, path, schema, target_bytes=target_bytes)
    if run:
        adopt_joined_files(spark, path, run)
