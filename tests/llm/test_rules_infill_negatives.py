"""Quality rules, rearranged texts and hard negatives against brute force, on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from workledger.llm import cascade, infill, negatives, textbytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " \n", "\n\n a\na\n a\n", "é b\x0b c", "one two three", "one two three", "keep <S> this", "many words " * 40_000]


def random_texts(count, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choice("ab  \n#ü") for _ in range(draw.randrange(200))) for _ in range(count)]


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force():
    texts = ODD + random_texts(300)
    counts = cascade.count_texts(pa.array(texts))
    assert [tuple(counts[n][i] for n in cascade.REPORTED) for i in range(len(texts))] == [counted(t) for t in texts]
    assert all(len(n) == 0 for n in cascade.count_texts(pa.array([], pa.string())).values())


def test_order_of_rules_follows_rejections_and_never_changes_the_verdict():
    texts = pa.array(ODD + random_texts(200) + ["a plain sentence of some words that nobody says twice in one text " + "xyz " * n for n in range(9)])
    useless = cascade.Rule("rejects nothing", lambda t, n: np.zeros(len(t), bool))
    rules = [useless, *cascade.RULES]
    order = cascade.order_rules(texts, rules)
    assert set(order) == set(rules) and order[0] is not useless
    counts = cascade.count_texts(texts)
    expected = ~np.any([rule.rejects(texts, counts) for rule in rules], axis=0)
    for rules in (order, order[::-1]):
        assert (cascade.passes(texts, counts, rules) == expected).all()


def test_later_rules_see_only_what_is_left():
    seen = []

    def watch(texts, counts):
        seen.extend(texts.to_pylist())
        return np.zeros(len(texts), bool)

    texts = pa.array(["a", "b c", "d e"])
    rules = [cascade.Rule("one word", lambda t, n: n["n_words"] < 2), cascade.Rule("watch", watch)]
    assert cascade.passes(texts, cascade.count_texts(texts), rules).tolist() == [False, True, True]
    assert seen == ["b c", "d e"]


def test_judged_documents_keep_clean_text_and_other_columns(spark):
    clean = "The committee met on Tuesday and agreed that the old bridge needs new railings before the winter starts, said Ms Brown."
    junk = ["BUY NOW!! " * 3 + clean.upper(), "home | news | about | contact | " * 6, clean + "\n" + clean + "\n" + clean, "so so so so so " * 9]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate([clean, *junk, None, ""])], "doc_id long, text string, kept string, `odd name` int")
    got = {r["doc_id"]: r for r in cascade.judged(docs).collect()}
    assert {i for i, r in got.items() if r["kept"]} == {0}
    assert got[0]["text"] == clean and got[3]["odd name"] == 3 and got[5]["n_words"] == 0
    assert cascade.judged(docs.limit(0)).count() == 0


def test_rank_index_gives_every_place():
    draw = np.random.default_rng(3)
    for steps in (draw.integers(1, 9, 20_000), draw.integers(1, 100_000, 5_000), np.ones(3, int), np.zeros(0, int)):
        places = np.cumsum(steps)
        index = infill.RankIndex(places)
        assert (index[np.arange(len(places))] == places).all()
    assert len(infill.RankIndex(np.cumsum(draw.integers(1, 9, 20_000))).first) < 200


def rearranged(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, other, whether, which = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    low, high = sorted((one % (len(tokens) + 1), other % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if not text or re.search("<[PSM]>", text) or whether % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if which % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_brute_force_and_can_be_restored(spark):
    texts = ODD + random_texts(120)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    rows = infill.rearranged(docs).withColumn("back", infill.restored("output", "form")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == rearranged(r["doc_id"], text)
        assert r["back"] == (text or "")
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    assert infill.rearranged(docs.limit(0)).count() == 0


def test_parts_hold_all_rows(monkeypatch):
    monkeypatch.setattr(textbytes, "PART_BYTES", 10)
    texts = pa.array(["a" * 4, None, "b" * 30, "", "c" * 6, "d" * 5])
    assert list(textbytes.parts(texts)) == [(0, 2), (2, 1), (3, 2), (5, 1)]


def mined(rows, positives=5, negatives_=5):
    rows = sorted((i, label, np.array(v, float)) for i, label, v in rows)
    out = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        ranked = sorted(((-float(vector @ v), i, other) for i, other, v in rows if i != anchor))
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fit = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:negatives_]
            out += [(anchor, positive, n + 1, r[1], -score, -r[0]) for n, r in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("copies", [0, 80])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, copies):
    monkeypatch.setattr(negatives, "LEAST_LEAF", 20)
    draw = np.random.default_rng(5)
    vectors = draw.integers(-9, 10, (240, 4))
    vectors[:copies] = vectors[0]  # a large group of copies, which ties everywhere
    rows = [(i, int(draw.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None, [1] * 4), (510, 1, None), (520, 1, [1, None, 1, 1]), (530, 1, [float("nan")] * 4), (540, 1, [1]), (None, 1, [1] * 4), rows[10]]
    frame = spark.createDataFrame([(i, n, v and [x if x is None else float(x) for x in v]) for i, n, v in rows + odd], "vec_id long, label int, vector array<double>")
    got = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == mined(rows)
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_queries_skip_leaves_that_cannot_matter(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAST_LEAF", 20)
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(12, 8)) * 100  # groups far from one another
    vectors = np.concatenate([c + draw.normal(size=(40, 8)) for c in centres])
    frame = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, label long, vector array<double>")
    tree = negatives.fit_tree(frame)
    scores = vectors @ vectors.T
    low = np.sort(scores, axis=1)[:, [-6]]
    visits = 0
    leaf = tree.leaf_of(vectors)
    found = np.zeros(scores.shape, bool)
    for number, rows in tree.reach(vectors, low, np.full_like(low, np.inf)):
        visits += len(rows)
        found[np.ix_(rows, leaf == number)] = True
    assert found[scores >= low].all() and visits < 0.5 * tree.leaves * len(vectors)
