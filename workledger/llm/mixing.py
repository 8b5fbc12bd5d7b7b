"""Mixing overlapping sources to target sizes by min-cost flow.

Documents are aggregated by membership pattern, the set of sources they belong
to. Each pattern offers its words once for free, a second time at a cost, a
third time at a higher one; words flow from patterns to the quotas of their
sources at the least total cost, so nothing is repeated while fresh text is
left. Documents then fill the flow of their pattern in a seeded order.

Only one row per pattern reaches the driver. The seeded order works on
hash slots: each document falls into one of ``SLOTS`` slots of its pattern,
and whole slots are taken. A slot larger than what is still missing is passed
over, so one long document doesn't keep the later ones out. Rows that share an
id are taken together.
"""

from __future__ import annotations

import math
from collections import deque
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.sources.storage import checkpointed

#: Times a document may be taken, at most.
MAX_COPIES = 3
#: Hash slots in which the documents of a pattern are taken.
SLOTS = 65_536
#: Slots at either side of the limit that are chosen anew to come near a target.
CHOSEN_ANEW = 24
SEED = 11
SOURCE_WEIGHTS = (1, 2, 3)


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space in a whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_by_weight(sizes: list[int], weights: list[float], max_copies: int = MAX_COPIES) -> list[float]:
    """Targets that share the total size by weight, none above ``max_copies`` times its source's size.

    What a bounded source can't take is shared again among the others.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > max_copies * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_copies * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


@dataclass
class _Network:
    """A flow network with costs; edge ``e`` and its reverse ``e ^ 1`` are stored side by side."""

    to: list[int] = field(default_factory=list)
    room: list[int] = field(default_factory=list)
    cost: list[int] = field(default_factory=list)
    out: dict[int, list[int]] = field(default_factory=dict)

    def link(self, a: int, b: int, room: int, cost: int = 0) -> int:
        for u, v, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            self.out.setdefault(u, []).append(len(self.to))
            self.to.append(v)
            self.room.append(r)
            self.cost.append(c)
        return len(self.to) - 2

    def cheapest_path(self, start: int, end: int) -> list[int]:
        """Edges of the cheapest path with room left; empty if there is none."""
        best, via, queue = {start: 0}, {}, deque([start])
        while queue:
            u = queue.popleft()
            for e in self.out.get(u, ()):
                v, c = self.to[e], best[u] + self.cost[e]
                if self.room[e] > 0 and c < best.get(v, math.inf):
                    best[v], via[v] = c, e
                    queue.append(v)
        path, at = [], end
        while at in via and at != start:
            path.append(via[at])
            at = self.to[via[at] ^ 1]
        return path

    def run(self, start: int, end: int) -> None:
        while path := self.cheapest_path(start, end):
            moved = min(self.room[e] for e in path)
            for e in path:
                self.room[e] -= moved
                self.room[e ^ 1] += moved


def route(
    patterns: dict[tuple, int], quotas: dict[str | None, float], max_copies: int = MAX_COPIES
) -> dict[tuple, int]:
    """Words to take from each pattern (a tuple of sources) so that the quotas are met at the least repetition."""
    net, start, end = _Network(), 0, 1
    source_at = {s: i + 2 for i, s in enumerate(quotas)}
    for s, quota in quotas.items():
        net.link(source_at[s], end, round(quota))
    entries = {}
    for at, (members, size) in enumerate(patterns.items(), 2 + len(quotas)):
        entries[members] = [net.link(start, at, size, cost=copy) for copy in range(max_copies)]
        for s in members:
            if s in source_at:
                net.link(at, source_at[s], size * max_copies)
    net.run(start, end)
    return {members: sum(net.room[e ^ 1] for e in edges) for members, edges in entries.items()}


def _slot(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(SLOTS))


def best_subset(sizes: list[int], room: int) -> list[int]:
    """Positions of the ``sizes`` whose sum comes nearest to ``room``, to a millionth of it.

    Bit n of a number tells whether some of the sizes so far add up to n.
    """
    unit = 1 + room // 1_000_000
    sizes, room = [size // unit for size in sizes], room // unit
    within = (1 << 2 * room + 1) - 1  # a sum beyond is worse than taking nothing
    sums = [1]
    for size in sizes:
        sums.append(sums[-1] | (sums[-1] << size & within if size <= 2 * room else 0))
    below = (sums[-1] & (1 << room + 1) - 1).bit_length() - 1
    above = sums[-1] >> room
    above = room + (above & -above).bit_length() - 1 if above else math.inf
    left, taken = below if room - below <= above - room else above, []
    for at in reversed(range(len(sizes))):
        if not sums[at] >> left & 1:
            taken.append(at)
            left -= sizes[at]
    return taken[::-1]


def fill(sizes: list[int], room: int) -> list[int]:
    """Positions of the ``sizes`` that are taken, in order, to fill ``room``.

    Sizes that don't fit into what is left are passed over. The last ones
    taken and the smallest ones passed are then chosen anew, so that together
    they come as near to the room as they can. Empty sizes would always fit;
    they count up to the first that doesn't.
    """
    taken, passed = [], []
    for at, size in enumerate(sizes):
        if size <= room and (size or not passed):
            taken.append(at)
            room -= size
        else:
            passed.append(at)
    if not room or not passed:
        return taken
    last = [at for at in taken if sizes[at]][-CHOSEN_ANEW:]
    again = last + sorted((at for at in passed if sizes[at]), key=lambda at: (sizes[at], at))[:CHOSEN_ANEW]
    chosen = best_subset([sizes[at] for at in again], room + sum(sizes[at] for at in last))
    return sorted({*taken} - {*last} | {again[i] for i in chosen})


def _fill_slots(slots: pd.DataFrame) -> pd.DataFrame:
    """The slots taken of one pattern, as a bit for each in words of 64."""
    slots = slots.sort_values("slot")
    taken = slots["slot"].to_numpy()[fill(slots["size"].tolist(), int(slots["rest"].iloc[0]))]
    bits = np.zeros(SLOTS, np.uint8)
    bits[taken] = 1
    words = np.packbits(bits, bitorder="little").view("<i8")
    return pd.DataFrame({"pattern": [slots["pattern"].iloc[0]], "extra": [words]})


def plan_mix(
    sized: DataFrame, quotas: dict[str | None, float], *, max_copies: int = MAX_COPIES, seed: int = SEED
) -> DataFrame:
    """For each pattern: ``copies`` of all its documents, and the slots whose documents get one ``extra``.

    These are a bit for each slot, 8 KiB a pattern, or null if there are none.

    ``sized`` has ``doc_id``, ``sources`` (sorted, distinct array) and ``size``.
    """
    spark = sized.sparkSession
    slots = checkpointed(
        sized.groupBy("sources", _slot(F.col("doc_id"), seed).alias("slot")).agg(F.sum("size").alias("size"))
    )
    totals = slots.groupBy("sources").agg(F.sum("size").alias("size")).orderBy("sources").collect()
    flow = route({tuple(r["sources"]): r["size"] for r in totals}, quotas, max_copies)
    rows = [
        (at, list(k), *(divmod(flow[tuple(k)], size) if size else (0, 0)))
        for at, (k, size) in enumerate((r["sources"], r["size"]) for r in totals)
    ]
    plan = spark.createDataFrame(rows, "pattern long, sources array<string>, copies long, rest long")
    open_ = slots.join(F.broadcast(plan), "sources").filter(F.col("rest") > 0).select("pattern", "slot", "size", "rest")
    # A group is one pattern's slots, no more than SLOTS rows for any number of documents.
    extra = open_.groupBy("pattern").applyInPandas(_fill_slots, "pattern long, extra array<long>")
    return checkpointed(plan.join(extra, "pattern", "left").select("sources", "copies", "extra"))


def with_copies(docs: DataFrame, sources: Column, plan: DataFrame, *, seed: int = SEED, copies_col: str = "copies") -> DataFrame:
    """``docs`` with the number of times the mix takes each document (0: left out).

    ``plan`` has a row for each membership pattern, as few as reached the
    driver to route them, and is broadcast.
    """
    known = plan.select(*[F.col(c).alias(f"__mix_{c}") for c in plan.columns])
    slot = _slot(docs["doc_id"], seed)
    word = F.get("__mix_extra", F.floor(slot / 64).cast("int"))
    extra = F.coalesce(F.getbit(word, (slot % 64).cast("int")), F.lit(0)).cast("long")
    joined = docs.join(F.broadcast(known), sources == F.col("__mix_sources"), "left")
    return joined.withColumn(copies_col, F.coalesce("__mix_copies", F.lit(0)) + extra).drop(*known.columns)


def source_targets(sized: DataFrame, *, max_copies: int = MAX_COPIES) -> list[tuple[str | None, int, float]]:
    """Source, size and target; sources in code point order, null last, weigh 1, 2, 3, 1, ..."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = [r["size"] for r in rows]
    weights = [float(SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)]) for i in range(len(rows))]
    return [(r["source"], r["size"], t) for r, t in zip(rows, share_by_weight(sizes, weights, max_copies))]


def remix(docs: DataFrame) -> DataFrame:
    """The documents of the mix by source targets, each repeated as often as taken, with columns unchanged."""
    sized = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    quotas = {source: target for source, _, target in source_targets(sized)}
    plan = plan_mix(sized.select("doc_id", F.array("source").alias("sources"), "size"), quotas)
    counted = with_copies(docs, F.array(docs["source"]), plan, copies_col="__copies").filter(F.col("__copies") > 0)
    times = F.explode(F.sequence(F.lit(1), F.col("__copies")))
    return counted.withColumn("__copy", times).drop("__copies", "__copy")


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Words the mix takes from every document, beside its source's size and target."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sized)
    plan = plan_mix(
        sized.select("doc_id", F.array("source").alias("sources"), "size"), {s: t for s, _, t in targets}
    )
    known = spark.createDataFrame(targets, "of string, source_size long, target double")
    counted = with_copies(sized, F.array(sized["source"]), plan)
    return counted.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
