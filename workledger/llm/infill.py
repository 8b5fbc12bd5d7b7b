"""Texts rearranged for fill-in-the-middle training.

A text is cut in two places between its tokens and its parts are put in
another order, behind marks that tell them apart. Where the token of a given
rank ends is looked up in a piecewise-linear index over the ends of all
tokens: a segment predicts the place, and a stored residual of one byte
corrects it exactly. Segments are halved until all their residuals fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.textbytes import TextBytes, parts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = "<[PSM]>"
#: Percent of texts that are rearranged, and percent of these that start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
#: Tokens of a segment before it is halved for the first time.
SEGMENT_TOKENS = 4_096
LARGEST_RESIDUAL = 127


class RankIndex:
    """Ascending places by their rank, as line segments and one byte for each place."""

    def __init__(self, places: np.ndarray):
        self.residuals = np.zeros(len(places), np.int8)
        first = np.arange(0, len(places), SEGMENT_TOKENS)
        last = np.minimum(first + SEGMENT_TOKENS, len(places))
        fitted = []
        while len(first):
            size = last - first
            slope = (places[last - 1] - places[first]) / np.maximum(size - 1, 1)
            own = np.repeat(np.arange(len(first)), size)
            begins = np.cumsum(size) - size
            rank = np.arange(len(own)) - begins[own] + first[own]
            left_over = places[rank] - self._predicted(rank, first[own], places[first][own], slope[own])
            fits = np.maximum.reduceat(np.abs(left_over), begins) <= LARGEST_RESIDUAL
            self.residuals[rank[fits[own]]] = left_over[fits[own]]
            fitted.append(np.column_stack([first[fits], places[first[fits]], slope[fits]]))
            first, last = first[~fits], last[~fits]
            middle = (first + last) // 2
            first, last = np.concatenate([first, middle]), np.concatenate([middle, last])
        segments = np.concatenate(fitted) if fitted else np.zeros((0, 3))
        segments = segments[np.argsort(segments[:, 0])]
        self.first, self.start = segments[:, 0].astype(np.int64), segments[:, 1].astype(np.int64)
        self.slope = segments[:, 2]

    @staticmethod
    def _predicted(rank: np.ndarray, first: np.ndarray, start: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return start + np.floor((rank - first) * slope).astype(np.int64)

    def __getitem__(self, rank: np.ndarray) -> np.ndarray:
        own = np.searchsorted(self.first, rank, side="right") - 1
        return self._predicted(rank, self.first[own], self.start[own], self.slope[own]) + self.residuals[rank]


def token_ends(texts: TextBytes) -> np.ndarray:
    """Where each token ends: a word with the white space before it, or white space at the end of a text."""
    filled = np.flatnonzero(np.diff(texts.bounds))
    ends = texts.bounds[filled + 1]
    return np.sort(np.concatenate([texts.word_ends(), ends[texts.space[ends - 1]]]))


def _rearrange(texts: pa.Array, draws: list[np.ndarray]) -> list[pa.Array]:
    """Output, form, tokens, and characters of prefix and middle of each text."""
    own = TextBytes(texts)
    ends = token_ends(own)
    before = np.searchsorted(ends, own.bounds, side="right")
    tokens = np.diff(before)
    one, other, whether, which = draws
    cuts = np.sort([one % (tokens + 1), other % (tokens + 1)], axis=0)
    index = RankIndex(ends)
    places = np.repeat(own.bounds[None, :-1], 2, axis=0)
    inner = cuts > 0  # a cut before the first token lies where the text begins
    places[inner] = index[(before[:-1] + cuts - 1)[inner]]
    marked = pc.fill_null(pc.match_substring_regex(texts, MARKS), False).to_numpy(zero_copy_only=False)
    plain = (np.diff(own.bounds) == 0) | marked | (whether % 100 >= REARRANGED)
    form = np.where(plain, "plain", np.where(which % 100 < SUFFIX_FIRST, "spm", "psm"))
    characters = np.append(0, np.cumsum(own.characters()))
    data, output = own.data.tobytes(), []
    for kind, start, low, high, end in zip(form, own.bounds[:-1], *places, own.bounds[1:]):
        head, middle, tail = data[start:low], data[low:high], data[high:end]
        if kind == "plain":
            output.append(data[start:end])
        elif kind == "spm":
            output.append(b"".join((SUFFIX, tail, PREFIX, head, MIDDLE, middle)))
        else:
            output.append(b"".join((PREFIX, head, SUFFIX, tail, MIDDLE, middle)))
    sizes = [characters[places[0]] - characters[own.bounds[:-1]], characters[places[1]] - characters[places[0]]]
    sizes = [pa.array(size, pa.int64(), mask=plain) for size in sizes]
    return [pa.array(output, pa.binary()).cast(pa.string()), pa.array(form), pa.array(tokens, pa.int64()), *sizes]


MADE = {"output": "string", "form": "string", "n": "long", "prefix_chars": "long", "middle_chars": "long"}


def rearranged(docs: DataFrame, *, seed: int = 42) -> DataFrame:
    """``docs`` with ``output``, its ``form`` and tokens ``n`` in place of ``text``; columns of these names are replaced.

    ``form`` is ``psm`` or ``spm`` by the order of prefix, suffix and middle,
    or ``plain`` for texts left as they are: empty and null ones (the output
    is then empty), those that hold a mark, and a share drawn by ``doc_id``.
    Cuts and forms depend on ``seed`` and ``doc_id`` alone, so rows that
    repeat an id are drawn alike; a null id counts as empty. ``prefix_chars``
    and ``middle_chars`` are null for plain texts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"__draw{i}") for i in range(4)]
    kept = [c for c in docs.columns if c != "text" and c not in MADE]
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in parts(batch.column("text")):
                part = batch.slice(at, rows)
                drawn = [part.column(f"__draw{i}").to_numpy() for i in range(4)]
                columns = [part.column(c) for c in kept] + _rearrange(part.column("text"), drawn)
                yield pa.RecordBatch.from_arrays(columns, [*kept, *MADE])

    return docs.select(*kept, "text", *draws).mapInArrow(cut, ", ".join([*types, *(f"{n} {t}" for n, t in MADE.items())]))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that was rearranged into ``output``."""
    form, output = (F.col(c) if isinstance(c, str) else c for c in (form, output))
    piece = F.split(output, MARKS, -1)
    return (
        F.when(form == "psm", F.concat(piece[1], piece[3], piece[2]))
        .when(form == "spm", F.concat(piece[2], piece[3], piece[1]))
        .otherwise(output)
    )


def rearrange_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents; show each output and the text restored from it by their digests."""
    docs = rearranged(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return docs.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
