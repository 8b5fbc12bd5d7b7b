"""Quality rules as a cascade that stops at the first rule a document breaks.

Each rule is timed on a sample, where it also shows which documents it
rejects. The rule with most rejections per second among the documents still
open goes first. A later rule then runs only on what the earlier ones passed.
A document is kept when it breaks no rule, so the order changes the cost of
the run but never its result.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.textbytes import TextBytes, numbered, parts, pieces

#: Documents on which the rules are timed, at most. Only speed depends on them.
SAMPLE_ROWS = 1_000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Words of a passage that counts as repeated, a power of two.
PASSAGE_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of a document's words

Counts = dict[str, np.ndarray]
#: What ``judged`` reports for each document.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(word: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Words of each text that lie in a passage found twice or more in it, from the number of each word.

    A passage can only be repeated if both its halves are, so few positions
    are left to compare when the length has been doubled once or twice.
    """
    code, span = np.full(len(word), -1), 1
    key = numbered(word * texts + owner)
    again = np.bincount(key)[key] > 1 if len(key) else np.zeros(0, bool)
    code[again] = key[again]
    while span < PASSAGE_WORDS and len(code) > span:
        at = np.flatnonzero((code[:-span] >= 0) & (code[span:] >= 0) & (owner[: len(code) - span] == owner[span : len(code)]))
        key = numbered(code[at] * (code.max() + 1) + code[at + span])
        again = np.bincount(key)[key] > 1 if len(key) else np.zeros(0, bool)
        code = np.full(len(code) - span, -1)
        code[at[again]] = key[again]
        span *= 2
    found = np.flatnonzero(code >= 0) if span == PASSAGE_WORDS else np.zeros(0, np.int64)
    edges = np.bincount(found, minlength=len(word) + 1) - np.bincount(found + span, minlength=len(word) + 1)
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=texts)


def _lines(texts: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines that hold a word, and those of them that equal an earlier one."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    begins = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, texts.bounds[1:]]), kind="stable")
    owner = np.repeat(np.arange(len(texts)), texts.per_text(texts.data == 0x0A) + 1)
    letters = np.append(0, np.cumsum(~texts.space))
    worded = letters[ends] > letters[begins]
    line = numbered(pieces(texts.data[texts.data != 0x0A], ends - begins))
    owner, line = owner[worded], line[worded]
    different = np.unique(line * len(texts) + owner) % max(1, len(texts))
    total = np.bincount(owner, minlength=len(texts))
    return total, total - np.bincount(different, minlength=len(texts))


def count_texts(texts: pa.Array) -> Counts:
    """The ``REPORTED`` counts of each text, and some that only rules read; null texts count as empty.

    These are ``lines`` that hold a word, and ``stutters``: words equal to the one before.
    """
    own = TextBytes(texts)
    starts = own.word_starts()
    owner = np.repeat(np.arange(len(own)), np.diff(np.searchsorted(starts, own.bounds)))
    letters = ~own.space
    held = np.append(0, np.cumsum(letters))
    word = numbered(pieces(own.data[letters], np.diff(np.append(held[starts], held[-1]))))
    stutters = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    lines, repeated = _lines(own)
    return {
        "n_words": np.bincount(owner, minlength=len(own)),
        "word_chars": own.per_text(own.characters() & ~own.space),
        "n_symbols": own.per_text(SYMBOLS[own.data]),
        "n_dup_lines": repeated,
        "n_repeat_words": _repeated_words(word, owner, len(own)),
        "lines": lines,
        "stutters": np.bincount(owner[1:][stutters], minlength=len(own)),
    }


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells, from texts and their counts, which of them break the rule."""

    name: str
    rejects: Callable[[pa.Array, Counts], np.ndarray]


def _found(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.fill_null(pc.count_substring_regex(texts, pattern), 0).to_numpy(zero_copy_only=False)


def _squeezable(texts: pa.Array, counts: Counts) -> np.ndarray:
    sizes = [(len(t), len(zlib.compress(t, 1))) for t in (s.as_buffer() or b"" for s in texts.cast(pa.large_binary()))]
    return np.array([size > 1_000 and size > 15 * small for size, small in sizes], bool)


RULES = (
    Rule("few words", lambda t, n: n["n_words"] < LEAST_WORDS),
    Rule("repeated passages", lambda t, n: 100 * n["n_repeat_words"] > MOST_REPEATED * n["n_words"]),
    Rule("repeated lines", lambda t, n: 2 * n["n_dup_lines"] > n["lines"]),
    Rule("symbols", lambda t, n: 5 * n["n_symbols"] > n["n_words"]),
    Rule("stutter", lambda t, n: 5 * n["stutters"] > n["n_words"]),
    Rule("word length", lambda t, n: (n["word_chars"] < 2 * n["n_words"]) | (n["word_chars"] > 20 * n["n_words"])),
    Rule("words without letters", lambda t, n: 10 * _found(t, r"\pL\S*") < 6 * n["n_words"]),
    Rule("shouting", lambda t, n: 2 * _found(t, r"\p{Lu}") > n["word_chars"]),
    Rule("monotony", _squeezable),
)


def order_rules(texts: pa.Array, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejections per second among those texts that the rules before them pass."""
    counts = count_texts(texts)
    cost, rejected = {}, {}
    for rule in rules:
        begun = time.perf_counter()
        rejected[rule] = rule.rejects(texts, counts)
        cost[rule] = time.perf_counter() - begun
    left, order, still_open = list(rules), [], np.ones(len(texts), bool)
    while left:
        best = max(left, key=lambda r: ((rejected[r] & still_open).sum() / max(cost[r], 1e-9), -cost[r]))
        left.remove(best)
        order.append(best)
        still_open &= ~rejected[best]
    return order


def passes(texts: pa.Array, counts: Counts, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts break none of the rules; each rule sees only those that the earlier ones pass."""
    still_open = np.arange(len(texts))
    for rule in rules:
        if not len(still_open):
            break
        own = texts if len(still_open) == len(texts) else texts.take(pa.array(still_open))
        still_open = still_open[~rule.rejects(own, {name: n[still_open] for name, n in counts.items()})]
    return np.isin(np.arange(len(texts)), still_open)


def judged(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with the ``REPORTED`` counts of each whole text and ``kept``; columns of these names are replaced.

    Null and empty texts have no words, so that the default rules reject
    them. Repeated rows are judged alike. An empty table gives an empty result.
    """
    sample = docs.select("text").head(SAMPLE_ROWS)
    rules = order_rules(pa.array([r["text"] for r in sample], pa.string()), rules) if sample else list(rules)
    docs = docs.drop(*REPORTED, "kept")
    names = [*docs.columns, *REPORTED, "kept"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in parts(batch.column("text")):
                part = batch.slice(at, rows)
                texts = part.column("text")
                counts = count_texts(texts)
                new = [pa.array(counts[name], pa.int64()) for name in REPORTED]
                yield pa.RecordBatch.from_arrays([*part.columns, *new, pa.array(passes(texts, counts, rules))], names)

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"{name} long" for name in REPORTED]
    return docs.mapInArrow(judge, ", ".join([*types, "kept boolean"]))


def judge_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document; ``base_failed`` marks those that are too short or repeat themselves."""
    docs = judged(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return docs.select("doc_id", *REPORTED, failed.alias("base_failed"), "kept")
