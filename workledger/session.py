"""Session settings suggested for running the jobs on a cluster.

The jobs never change session settings themselves; a deployment applies
these (or its own) when it builds the session.
"""

from __future__ import annotations

import math

_MIB = 1024 * 1024


def cluster_settings(
    input_bytes: int,
    total_cores: int,
    *,
    partition_bytes: int = 256 * _MIB,
    max_shuffle_partitions: int = 20_000,
) -> dict[str, str]:
    """Settings sized for reading ``input_bytes`` of Parquet on ``total_cores`` executor cores.

    * Scan splits of ``partition_bytes`` keep each task's input bounded.
    * The initial shuffle partition count follows the input size (at least
      two waves of tasks, at most ``max_shuffle_partitions``); adaptive
      execution then merges partitions that partial aggregation left small
      and splits skewed join partitions at run time.
    * Streaming state (the deduplication of re-delivered activities) lives
      in RocksDB on local disk rather than in executor memory.
    """
    shuffle_partitions = min(max_shuffle_partitions, max(2 * total_cores, math.ceil(input_bytes / partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
