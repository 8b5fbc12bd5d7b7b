"""Storage paths, scratch space and safe sinks.

Scratch data (staged snapshots, default job outputs) lives under the shared
folder the cluster names in ``spark.checkpoint.dir``, never on one machine's
local disk. Paths go through Hadoop's FileSystem API, so the same code works
on local disks, HDFS and object stores.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder (``spark.checkpoint.dir``).

    On a cluster the setting must name a shared folder. Only a local-mode
    session without one gets a fresh temporary folder, which is then also
    used for checkpoints.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and scratch data")
        configured = tempfile.mkdtemp(prefix="workledger-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path under the shared scratch folder."""
    return "/".join([shared_dir(spark), "workledger", *parts, uuid.uuid4().hex])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority included)."""
    fs, hpath = _fs_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in the folder ``path``."""
    fs, hpath = _fs_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def mark_done(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``, recording that a step finished."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, True).close()


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    qa, qb = qualified(spark, a) + "/", qualified(spark, b) + "/"
    return qa.startswith(qb) or qb.startswith(qa)


def input_paths(df: DataFrame) -> list[str]:
    """Files a DataFrame reads, as listed by Spark."""
    return list(df.inputFiles())


def refuse_overlap(spark: SparkSession, destination: str, sources: list[str]) -> None:
    """Raise before anything is written when ``destination`` overlaps any source path.

    Overwriting a dataset that the same job reads would delete its input
    before the read completes.
    """
    for src in sources:
        if overlaps(spark, destination, src):
            raise ValueError(f"destination {destination} overlaps the input {src}")


def write_overwrite(df: DataFrame, path: str, *, sources: list[str] | None = None) -> None:
    """Replace the dataset at ``path``; refuses a destination that overlaps the input.

    Where a dataset exists, the new rows are first computed into scratch
    storage. An error in computing them leaves the old dataset whole. An error
    in replacing it leaves the computed rows, and names their folder.
    """
    spark = df.sparkSession
    refuse_overlap(spark, path, sources if sources is not None else input_paths(df))
    if not path_exists(spark, path):
        df.write.parquet(path)
        return
    computed = scratch_path(spark, "computed")
    try:
        df.write.parquet(computed)
    except Exception:
        remove_own_folder(spark, computed)
        raise
    try:
        spark.read.schema(df.schema).parquet(computed).write.mode("overwrite").parquet(path)
    except Exception as err:
        err.add_note(f"{path} was not replaced in full; all its new rows are in {computed}")
        raise
    remove_own_folder(spark, computed)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: list[str],
    *,
    dynamic: bool = False,
    sources: list[str] | None = None,
) -> None:
    """Write ``df`` in ``key=value`` folders of the ``by`` columns.

    By default the whole dataset is replaced, months absent from ``df``
    included. With ``dynamic`` only the folders present in ``df`` are
    replaced. A rebalance on the partition columns gives each folder few,
    large files, and adaptive execution splits a hot folder over several
    tasks instead of one.
    """
    refuse_overlap(df.sparkSession, path, sources if sources is not None else input_paths(df))
    mode = "dynamic" if dynamic else "static"
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*by)
        .parquet(path)
    )


@contextlib.contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Snapshot ``df`` under the session name ``name`` for the length of a block.

    The rows are written once to shared scratch storage, so later changes to
    the source do not alter the snapshot and a lost executor does not lose
    it. On exit the name is dropped and the snapshot removed; anything the
    block returns must not depend on it (checkpoint the result first).
    """
    spark = df.sparkSession
    path = scratch_path(spark, "staged", name)
    df.write.parquet(path)
    snapshot = spark.read.parquet(path)
    snapshot.createOrReplaceTempView(name)
    try:
        yield snapshot
    finally:
        spark.catalog.dropTempView(name)
        remove_own_folder(spark, path)
