"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

Every distinct fingerprint gets a table of its Hamming distances to fixed
reference fingerprints, the pivots. Two fingerprints at distance d differ by
at most d in every coordinate of their tables, so pairs whose largest
coordinate difference exceeds the bound are discarded without a comparison.

The pivots come in families, one for each block of eight bits. The members of
a family differ from the all-zero pivot inside their block only, so their
coordinates, relative to that pivot's, change only when the block does. Two
links of at most d bits touch at most d blocks and leave the relative
coordinates of all others equal. Joining on the coordinates of every choice
of untouched families therefore finds every link. A group of such a join holds
fingerprints that differ in d blocks only, so its size has a bound that does
not depend on the corpus.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.components import connected_components
from workledger.sources.storage import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 8
#: Patterns of a family's pivots inside their block: the masks of a Hadamard matrix, which together fix the block.
PATTERNS = tuple(int("".join(str(1 - bin(i & j).count("1") % 2) for j in range(8)), 2) for i in range(8))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a whole text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle has one shingle, one without words
    (or null) the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        digest = xxhash.xxh64_intdigest
        spans = zip(starts.tolist(), ends[shingle_words - 1 :].tolist())
        hashes = [digest(joined[s:e], 42) for s, e in spans]
    ones = np.zeros(64, np.int64)
    h = np.array(hashes, "<u8")
    for at in range(0, len(h), 65_536):  # bounded memory for very long texts
        part = h[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(h), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, fingerprint_col: str = "fingerprint") -> DataFrame:
    """``docs`` with the 64-bit fingerprint of each whole text as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(fingerprint_col, of(F.col("text")))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _distance(fp: Column, pivot: int) -> Column:
    return F.bit_count(fp.bitwiseXOR(F.lit(_signed(pivot)).cast("long")))


def pivot_tables(prints: DataFrame) -> DataFrame:
    """``fp`` with its distances to all pivots: ``origin`` and one array for each family."""
    families = [F.array(*[_distance(F.col("fp"), p << 8 * k).cast("byte") for p in PATTERNS]) for k in range(BLOCKS)]
    return prints.select("fp", _distance(F.col("fp"), 0).cast("byte").alias("origin"), F.array(*families).alias("families"))


def fingerprint_links(prints: DataFrame, *, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits."""
    tables = pivot_tables(prints)
    relative = [
        F.transform(F.col("families")[k], lambda d: d - F.col("origin")).alias(f"r{k}") for k in range(BLOCKS)
    ]
    # Distances to the pivots that fill one block, seven bits each, for the coordinate test.
    whole = PATTERNS.index(255)
    packed = sum((F.shiftleft(F.col("families")[k][whole].cast("long"), 7 * k) for k in range(BLOCKS)), F.lit(0).cast("long"))
    tables = tables.select("fp", packed.alias("near"), *relative)
    keys = [
        F.xxhash64(F.lit(i), *[F.col(f"r{k}") for k in kept])
        for i, kept in enumerate(itertools.combinations(range(BLOCKS), BLOCKS - max_bits))
    ]
    keyed = tables.select("fp", "near", F.explode(F.array(*keys)).alias("key"))
    left, right = keyed.alias("l"), keyed.alias("r")

    def coordinate(side: str, k: int) -> Column:
        return F.shiftright(F.col(f"{side}.near"), 7 * k).bitwiseAND(F.lit(127))

    apart = F.greatest(*[F.abs(coordinate("l", k) - coordinate("r", k)) for k in range(BLOCKS)])
    bits = F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp")))
    found = left.join(
        right,
        (F.col("l.key") == F.col("r.key")) & (F.col("l.fp") < F.col("r.fp")) & (apart <= max_bits) & (bits <= max_bits),
    )
    return found.select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b"))


def near_duplicate_groups(prints: DataFrame, *, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp`` and ``component_id`` for every distinct fingerprint of ``prints`` (``doc_id``, ``fp``).

    The component is named by the smallest document id that can be reached
    over links. Documents with equal fingerprints are merged first, so a large
    group of copies takes part as one row. Null ids never name a component
    unless it has no other.
    """
    merged = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(merged.select("fp"), max_bits=max_bits))
    grouped = merged.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fp"))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return grouped.join(named, "component").select("fp", "component_id")


def one_per_group(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, with its columns unchanged.

    The document with the smallest id stays. Rows that repeat this id are
    reduced to the one whose text hashes lowest; equal rows to one of them.
    """
    row_key = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.xxhash64(*docs.columns).alias("hash"))
    prints = with_fingerprint(docs.withColumn("__row", row_key), fingerprint_col="__fp").select(
        F.col("__fp").alias("fp"), F.col("__row").alias("doc_id")
    )
    firsts = near_duplicate_groups(checkpointed(prints), max_bits=max_bits).select(F.col("component_id").alias("__row")).distinct()
    kept = docs.withColumn("__row", row_key).join(firsts, "__row", "left_semi")
    return kept.dropDuplicates(["__row"]).drop("__row")


def simhash_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    prints = checkpointed(with_fingerprint(docs, fingerprint_col="fp").select("doc_id", "fp"))
    groups = near_duplicate_groups(prints)
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
