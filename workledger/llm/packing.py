"""Packing documents into fixed-length token sequences by their length histogram.

Every document is tokenized and cut into full sequences and a tail. Only the
histogram of piece lengths, with at most one row per length, reaches the
driver. Lengths are placed from the longest to the shortest, each into the
shortest packs that are open; packs that look alike are counted, not listed,
so the plan stays small for any number of documents. The placements are then
joined back to the pieces by length and rank.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.llm.textbytes import parts
from workledger.sources.storage import checkpointed

SEQUENCE_TOKENS = 1024
#: Id that ends every document.
END_ID = 0
#: Pieces of one length ranked together, at least, before the length is split into slices.
ROWS_PER_SLICE = 1_000
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Tokens of this vocabulary that stand for a whole mark in a text, beside those of the rank file.
ADDED_TOKENS = {"<|endoftext|>": 50256}
# The public split pattern of this vocabulary, and the white space it knows.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

PIECES = "start long, length long, doc_tokens long, ids binary"


@functools.lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    name = os.path.basename(path)
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)


@functools.lru_cache(maxsize=2)
def _token_bytes(encoding: tiktoken.Encoding) -> np.ndarray:
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def _encode_stretches(stretches: pa.Array, encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the distinct ``stretches`` one after another, and how many each has.

    Stretches from a blank to the last letter of a word are encoded as one
    text; their lengths in bytes tell whose each token is.
    """
    plain = pc.and_(pc.starts_with(stretches, " "), pc.invert(pc.match_substring_regex(stretches, f"{SPACE}$")))
    order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
    joint = stretches.take(pa.array(order[: pc.sum(plain).as_py() or 0]))
    flat = encoding.encode_to_numpy("".join(joint.to_pylist()), disallowed_special=()).astype(np.uint32)
    ends = np.searchsorted(np.cumsum(_token_bytes(encoding)[flat]), np.cumsum(pc.binary_length(joint).to_numpy())) + 1
    rest = [encoding.encode_ordinary(x) for x in stretches.take(pa.array(order[len(joint) :])).to_pylist()]
    sizes = np.concatenate([np.diff(ends, prepend=0), [len(x) for x in rest]]).astype(np.int64)
    flat = np.concatenate([flat, *[np.array(x, np.uint32) for x in rest]])
    # Back to the order of the stretches.
    begins, lengths = np.empty_like(sizes), np.empty_like(sizes)
    begins[order], lengths[order] = np.cumsum(sizes) - sizes, sizes
    out = np.cumsum(lengths)
    return flat[np.repeat(begins - out + lengths, lengths) + np.arange(len(flat))], lengths


def encode_texts(texts: pa.Array, encoding: tiktoken.Encoding) -> list[np.ndarray]:
    """Token ids of each text; null counts as empty.

    Most tokens of a text start at a blank between two words, where the
    vocabulary never joins tokens. Texts are cut there and every distinct
    stretch is encoded once for the whole batch. Texts that hold a blank next
    to other white space, an added token or the cut mark are encoded as they are.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    added = "|".join(map(re.escape, ADDED_TOKENS))
    odd = pc.match_substring_regex(texts, f" {SPACE}|{SPACE} |\\x00|{added}").to_numpy(zero_copy_only=False)
    marked = pc.replace_substring(pc.if_else(pa.array(odd), "", texts), " ", "\x00 ")
    stretches = pc.split_pattern(marked, "\x00")
    coded = stretches.flatten().dictionary_encode()
    flat, lengths = _encode_stretches(coded.dictionary, encoding)
    begins = np.cumsum(lengths) - lengths
    out, bounds, codes = [], stretches.offsets.to_numpy(), coded.indices.to_numpy()
    for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if odd[row]:
            out.append(np.array(encoding.encode(texts[row].as_py(), allowed_special="all"), np.uint32))
            continue
        own = codes[a - bounds[0] : b - bounds[0]]
        n = lengths[own]
        ends = np.cumsum(n)
        out.append(flat[np.repeat(begins[own] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)])
    return out


def tokenized_pieces(
    docs: DataFrame, rank_file: str, *, sequence_tokens: int = SEQUENCE_TOKENS, id_bytes: int = 4
) -> DataFrame:
    """One row for each full sequence and tail of every document, in place of ``text``.

    ``ids`` holds a piece's tokens as little-endian unsigned numbers of
    ``id_bytes`` bytes, ``start`` the number of the document's tokens before it, ``doc_tokens``
    all of the document's tokens with the end id. Other columns are repeated
    for each piece, but for those that have one of these names.
    """
    made = ("start", "length", "doc_tokens", "ids")
    kept = [c for c in docs.columns if c not in ("text", *made)]
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            for at, rows in parts(batch.column("text")):
                part = batch.slice(at, rows)
                own, start, length, total, ids = [], [], [], [], []
                for row, tokens in enumerate(encode_texts(part.column("text"), encoding)):
                    tokens = np.append(tokens, np.uint32(END_ID)).astype(f"<u{id_bytes}")
                    for first in range(0, len(tokens), sequence_tokens):
                        piece = tokens[first : first + sequence_tokens]
                        own.append(row)
                        start.append(first)
                        length.append(len(piece))
                        total.append(len(tokens))
                        ids.append(piece.tobytes())
                rest = [part.column(c).take(pa.array(own, pa.int64())) for c in kept]
                new = [pa.array(v, pa.int64()) for v in (start, length, total)]
                yield pa.RecordBatch.from_arrays([*rest, *new, pa.array(ids, pa.binary())], [*kept, *made])

    return docs.select(*kept, "text").mapInArrow(cut, ", ".join([*types, PIECES]))


def place_lengths(histogram: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Placements ``(length, rank, count, sequence, offset)`` of pieces into sequences of ``room`` tokens.

    The ``count`` pieces of this length from ``rank`` on go to as many
    sequences from ``sequence`` on, one to each, at ``offset``.
    """
    packs: list[tuple[int, int, int]] = []  # filled length, first sequence, how many alike
    placed, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, count = 0, histogram[length]
        while rank < count:
            if packs and packs[0][0] + length <= room:  # the shortest pack first
                filled, first, alike = heapq.heappop(packs)
            else:  # it fits into none: open as many as the rest of this length fills
                filled, first, alike = 0, sequences, -(-(count - rank) // (room // length))
                sequences += alike
            now = min(count - rank, alike)
            placed.append((length, rank, now, first, filled))
            if alike > now:
                heapq.heappush(packs, (filled, first + now, alike - now))
            if filled + length < room:
                heapq.heappush(packs, (filled + length, first, now))
            rank += now
    return placed


def pack(pieces: DataFrame, *, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset`` in it; columns of these names are replaced.

    Pieces (with ``doc_id``, ``start`` and ``length``) are ranked within their
    length by id. A length that many pieces share is ranked in hash slices,
    about four to a shuffle partition, whose offsets are running totals.
    """
    spark = pieces.sparkSession
    pieces = checkpointed(pieces.drop("sequence_id", "offset"))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed = place_lengths(histogram, sequence_tokens)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_slice = max(ROWS_PER_SLICE, sum(histogram.values()) // (4 * partitions))
    slices = spark.createDataFrame(
        [(length, -(-count // per_slice)) for length, count in histogram.items()], "length long, __slices long"
    )
    row = F.xxhash64(*pieces.columns)
    sliced = pieces.join(F.broadcast(slices), "length").withColumn("__slice", F.pmod(row, F.col("__slices")))
    groups = ["length", "__slice"]
    before = Window.partitionBy("length").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(*groups).agg(F.count("*").alias("__n"))
    offsets = offsets.select(*groups, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(*groups).orderBy("doc_id", "start", row)
    # One row for each length and slice, so no more than lengths and four times the partitions.
    ranked = sliced.withColumn("__row", F.row_number().over(within)).join(F.broadcast(offsets), groups)
    ranked = ranked.withColumn("__rank", F.col("__before") + F.col("__row") - 1)
    plan = spark.createDataFrame(placed, "length long, __first long, __count long, __sequence long, offset long")
    inside = (F.col("__rank") >= F.col("__first")) & (F.col("__rank") < F.col("__first") + F.col("__count"))
    joined = ranked.join(F.broadcast(plan.withColumnRenamed("length", "__length")), (F.col("length") == F.col("__length")) & inside)
    sequence = F.col("__sequence") + F.col("__rank") - F.col("__first")
    return joined.select(*pieces.columns, sequence.alias("sequence_id"), "offset")


def _widened(ids: Column | str, id_bytes: int) -> Column:
    """Ids of ``id_bytes`` bytes as 32-bit numbers: each gets the zero bytes that it lacks."""
    lacking = "00" * (4 - id_bytes)
    return F.unhex(F.regexp_replace(F.hex(ids), f"(.{{{2 * id_bytes}}})", f"$1{lacking}"))


def pack_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Pieces of all ``docs`` with their token ids and their place in the packed sequences.

    The pieces of one ``sequence_id`` in the order of ``offset`` are a sequence to train on.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    # Ids take no more bytes than the vocabulary needs while they are stored and shuffled.
    id_bytes = 2 if load_encoding(rank_file).n_vocab <= 1 << 16 else 4
    packed = pack(tokenized_pieces(docs.select("doc_id", "text"), rank_file, id_bytes=id_bytes))
    return packed.withColumn("ids", _widened("ids", id_bytes))


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens, and show each piece's ids as a checksum."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
