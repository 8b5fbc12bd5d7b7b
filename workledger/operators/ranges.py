"""Range partitioning that moves the rows in compressed batches.

``repartitionByRange`` sends each row on its own, at 8 bytes a column and more.
Sorted rows are much alike, column by column. So each task sorts its rows,
cuts them at the ranges' bounds and sends every piece as one compressed Arrow
batch. For activities that takes less than half the bytes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of rows that a task sorts and packs at a time.
PACKED_BYTES = 64 * 1024 * 1024
#: Rows of each range, on average, that its bounds are chosen from. As in repartitionByRange, they only balance the ranges.
BOUNDS_SAMPLE = 200
#: Rows that are handed back to Spark at a time.
UNPACKED_ROWS = 10_000


def _sort_key(values: Sequence) -> tuple:
    """Orders rows as Spark does: NULL first."""
    return tuple((v is not None, v) for v in values)


def _bounds(df: DataFrame, ranges: int, order: Sequence[str], rows: int) -> list[tuple]:
    """The least key of every range but the first."""
    if ranges == 1:
        return []
    share = min(1.0, BOUNDS_SAMPLE * ranges / max(1, rows))
    keys = df.select(*order).sample(share, seed=42).orderBy(*order).toArrow().to_pylist()
    return [_sort_key(keys[i * len(keys) // ranges].values()) for i in range(1, ranges)] if keys else []


def _packer(order: Sequence[str], bounds: list[tuple], packed_bytes: int) -> Callable:
    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks()
        places = pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in order], null_placement="at_start")
        rows = rows.take(places).combine_chunks()
        keys = [rows[c] for c in order]
        cuts = [0]
        for bound in bounds:
            cuts.append(bisect_left(range(len(rows)), bound, cuts[-1], key=lambda i: _sort_key([k[i].as_py() for k in keys])))
        pieces = [(n, rows[a:b]) for n, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(rows)])) if a < b]
        return pa.record_batch(
            [pa.array([n for n, _ in pieces], pa.int32()), pa.array([_compressed(piece) for _, piece in pieces], pa.binary())],
            names=["range", "packed"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= packed_bytes:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    return pack


def _compressed(rows: pa.Table) -> bytes:
    # Texts such as a status repeat, so they are sent as numbers and a list of the different ones.
    columns = [c.dictionary_encode() if pa.types.is_string(c.type) else c for c in rows.columns]
    rows, sink = pa.table(columns, names=rows.column_names), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["packed"]:
            rows = pa.ipc.open_stream(packed.as_buffer()).read_all()
            plain = [c.cast(c.type.value_type) if pa.types.is_dictionary(c.type) else c for c in rows.columns]
            yield from pa.table(plain, names=rows.column_names).to_batches(UNPACKED_ROWS)


def partition_by_range(
    df: DataFrame, ranges: int, order: Sequence[str], *, rows: int, packed_bytes: int = PACKED_BYTES
) -> DataFrame:
    """``df``, which has about ``rows`` rows, in ``ranges`` partitions with disjoint, ascending ranges of ``order``.

    Rows that are equal in all ``order`` columns share a partition. The order
    within a partition is free.
    """
    pack = _packer(order, _bounds(df, ranges, order, rows), packed_bytes)
    moved = df.mapInArrow(pack, "range int, packed binary").repartitionById(ranges, F.col("range"))
    return moved.select("packed").mapInArrow(_unpack, df.schema)
