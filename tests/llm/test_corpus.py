"""Corpus operators on small made-up rows, against brute force, round trips and labels."""

import itertools
import math
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from workledger.llm import (
    components,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    quantised,
    simhash,
    toxicity,
    urls,
)

DOCS = "doc_id long, text string, lang string, source string, score string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)
# Made-up texts: nulls, blanks, repeats, odd white space and one very long text.
ODD = [None, "", " ", "  a  b\n\n c ", "one two three", "one two three", "It's 3x  don't x 　y", "<|endoftext|> a", "a <|endoftext|> b  <|endoftext|>", "word " * 60_000]


def make_docs(spark, texts):
    return spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], DOCS)


def test_fingerprints_follow_their_definition():
    text = "The cat\tSAT on the mat the cat sat on"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_fingerprint_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = [int(x) for x in rng.integers(-(2**62), 2**62, 60)]
    prints = sorted(set(base) | {x ^ (1 << int(a)) ^ (1 << int(b)) for x in base for a, b in rng.integers(0, 62, (4, 2))})
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long")).distinct().collect()
    near = {(a, b) for a, b in itertools.combinations(prints, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert {tuple(r) for r in found} == near


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(3, i) for i in range(50, 60)] + [(7, 7), (None, 1)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    got = {r["node"]: r["component"] for r in found.collect()}
    assert got == {**{i: 20 for i in range(20, 41)}, 3: 3, **{i: 3 for i in range(50, 60)}}


def test_one_document_of_each_group_stays(spark):
    kept = simhash.one_per_group(make_docs(spark, ODD))
    assert kept.columns == ["doc_id", "text", "lang", "source", "score"]
    ids = {r["doc_id"] for r in kept.collect()}
    assert {0, 4} <= ids and ids.isdisjoint({1, 2, 5})


def test_packed_pieces_give_back_all_tokens(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(packing.tokenized_pieces(make_docs(spark, ODD), RANKS)).collect()
    for i, text in enumerate(ODD):
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    filled = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= packing.SEQUENCE_TOKENS


def test_pipeline_packs_tokens_that_can_be_read(spark, scratch):
    # Made-up documents: clean ones, a copy, and one of symbols only.
    clean = [f"The {w} council met on Monday and agreed to mend the old {w} bridge before winter comes, said Ms Brown of {w}." for w in "north south east west upper lower".split()]
    rows = [(i, t, "en", "a") for i, t in enumerate([*clean, clean[0], "### $$$ ### $$$ " * 30])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 7), 0) for i in range(8)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    texts = set()
    for doc in {r["doc_id"] for r in packed}:
        own = sorted((r for r in packed if r["doc_id"] == doc), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        texts.add(packing.load_encoding(RANKS).decode(ids[:-1]))
    assert texts and texts <= {r[1] for r in rows}


def test_packed_documents_hold_their_tokens(spark):
    packed = packing.pack_documents(make_docs(spark, ["one two three"]), RANKS).collect()
    ids = np.frombuffer(packed[0]["ids"], "<u4").tolist()
    assert packing.load_encoding(RANKS).decode(ids[:-1]) == "one two three" and ids[-1] == packing.END_ID


def test_mix_meets_its_quotas():
    flow = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 50}, {"a": 150, "b": 150})
    assert flow == {("a",): 100, ("a", "b"): 150, ("b",): 50}
    targets = mixing.share_by_weight([10, 1000, 1000], [1, 2, 3])
    assert targets[0] == 30 and math.isclose(sum(targets), 2010)


def test_mix_repeats_documents_and_keeps_columns(spark):
    rows = [(i, "w " * (i % 7 + 1), None, ("a", "b", None)[i % 3], "x") for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    taken = {}
    for r in mixing.remix(docs).collect():
        taken[r["source"]] = taken.get(r["source"], 0) + len(r["text"].split())
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    for source, _, target in mixing.source_targets(sized):
        assert abs(taken[source] - target) <= 0.02 * target


@pytest.mark.parametrize("seed", range(4))
def test_mix_fills_up_behind_a_long_document(spark, seed):
    # Made-up sizes: one document is longer than all that is to be taken.
    sized = spark.createDataFrame([(i, ["a"], 50_000 if i == 0 else 50) for i in range(1001)], "doc_id long, sources array<string>, size long")
    plan = mixing.plan_mix(sized, {"a": 20_000}, seed=seed)
    taken = mixing.with_copies(sized, sized["sources"], plan, seed=seed).agg(F.sum(F.col("copies") * F.col("size"))).first()[0]
    assert abs(taken - 20_000) <= 50


def test_mix_comes_as_near_as_the_best_choice_of_few_documents():
    draw = np.random.default_rng(2)
    for _ in range(50):
        sizes = draw.integers(1, 400, 12).tolist()
        room = int(draw.integers(200, sum(sizes)))
        best = min(abs(room - sum(s)) for n in range(13) for s in itertools.combinations(sizes, n))
        assert abs(room - sum(sizes[at] for at in mixing.fill(sizes, room))) <= best + 0.02 * room


def test_mix_passes_over_what_does_not_fit():
    assert mixing.fill([5, 100, 4, 3, 2], 10) == [0, 3, 4]  # 5 and 4 fit first, but 5, 3 and 2 fill the room
    assert mixing.fill([12, 30], 10) == [0] and mixing.fill([30], 10) == []


def test_licence_lines_are_found(spark):
    # Made-up documents around real notices.
    docs = make_docs(spark, [None, "", "some text\nreleased under the MIT license\nmore", "under the license of nobody", "All rights reserved."])
    found = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(docs).collect()}
    assert found == {(2, "MIT"), (4, "all-rights-reserved")}


def test_repeated_notice_is_found_as_a_whole(spark):
    docs = make_docs(spark, ["All rights reserved. " * 70])  # made up: few distinct bigrams in many words
    found = licenses.scan_licenses(docs).collect()
    assert [r["license"] for r in found] == ["all-rights-reserved"]


def test_notices_are_found_wherever_a_long_passage_is_cut(spark):
    texts = ["word " * n + "Released under the MIT License. " + "word " * 900 for n in range(290, 305)]
    texts.append("Released under the MIT License. All rights reserved. " * 40_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]): r["dice"] for r in licenses.scan_licenses(docs).collect()}
    assert found == {(i, "MIT"): 1.0 for i in range(16)} | {(15, "all-rights-reserved"): 1.0}


def test_licence_notices_inside_longer_lines_are_found(spark):
    # Made-up documents around real notices, each on one line.
    grant = licenses.TEMPLATES["MIT"][2]
    program = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful."
    texts = {
        "Copyright 2024 Acme Corp. All rights reserved.": "all-rights-reserved",
        f"MIT License Copyright (c) 2024 Acme Corp {grant} The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. " + "The software is provided as is. " * 20: "MIT",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0': "Apache-2.0",
        program.format("", 2): "GPL-2.0",
        program.format("", 3): "GPL-3.0",
        program.format("Lesser ", "2.1"): "LGPL-2.1",
        "Copyright 2024 Acme Corp. Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice": "BSD",
    }
    found = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(make_docs(spark, list(texts))).collect()}
    assert found == set(enumerate(texts.values()))


def test_licence_matches_equal_brute_force(spark):
    # Made-up notices: real wordings with words dropped, repeated or broken over two lines.
    def pairs(passage):
        words = re.findall(r"[^\W_]+", passage.lower())
        return set(zip(words, words[1:])) or set(words)

    texts = []
    for wording in itertools.chain(*licenses.TEMPLATES.values()):
        words = wording.split()
        for cut in range(len(words)):
            texts += [" ".join(words[:cut] + words[cut + 1 :]), " ".join(words[:cut]) + "\n" + " ".join(words[cut:]), " ".join(words[cut:])]
    def matches(passages, name):
        others = {tuple(o.split()) for o in licenses.NAMESAKES.get(name, ())}
        mark = {tuple(licenses.MARKS[name].split())} if name in licenses.MARKS else set()
        for a, b in itertools.product(map(pairs, passages), map(pairs, licenses.TEMPLATES[name])):
            if a and not a & others and mark <= a and 2 * len(a & b) / (len(a) + len(b)) >= 0.8:
                return True
        return False

    expected = {(i, name) for i, t in enumerate(texts) for name in licenses.TEMPLATES if matches([t, *t.split("\n")], name)}
    found = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(make_docs(spark, texts)).collect()}
    assert expected <= found and len(expected) > 50
    for i, name in found - expected:  # a part of the text matches, though no whole line does
        words = texts[i].split()
        assert matches([" ".join(words[a:b]) for a, b in itertools.combinations(range(len(words) + 1), 2)], name)


def test_url_rules_match_a_plain_lookup(spark):
    pages = [None, "no scheme", "http://A.Example.com/en/x?q", "https://www.example.com/en/1", "http://x.net/es/", "http://net/fr/a#b", "http://example.com", "http://bcom/en/"]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(pages)], "page_id long, url string, rule string")
    judged = urls.judge_urls(rows, spark.createDataFrame(urls.RULES, "host string, path string, verdict string"))

    def expected(url):
        m = re.match(r"[^:]*://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in urls.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert got == {i: expected(u) for i, u in enumerate(pages)}


def make_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(400, 16))
    points[200:260] = points[0] + rng.normal(scale=0.06, size=(60, 16))
    points[300:320] = points[1]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [None] * 16), (920, [1.0])]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_vector_links_equal_brute_force(spark):
    points, rows = make_vectors(spark)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(1) - 1
    got = {r["vec_id"]: r for r in quantised.near_duplicate_vectors(rows).collect()}
    assert [got[i]["n_links"] for i in range(400)] == linked.tolist()
    assert got[310]["component_id"] == 1 and not got[310]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903, 920))


def test_long_vectors_are_linked_across_a_border(spark):
    # Two far groups make two lists; the last two vectors lie on either side of the border, straight across it.
    points = np.random.default_rng(3).normal(scale=0.01, size=(402, 128))
    points[:200, 0] += 1
    points[200:400, 1] += 1
    points[400, :2], points[401, :2] = (1.14, 0.86), (0.86, 1.14)
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in quantised.near_duplicate_vectors(rows).collect()}
    assert got[400] == got[401] == 1


def test_nearest_neighbours_reach_the_recall(spark):
    points, rows = make_vectors(spark)
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=5).collect()
    best = {(q, i) for q in range(0, 400, 20) for i in [i for i in np.lexsort((range(400), -(points @ points[q]))) if i != q][:5]}
    assert len(found) == len(best)
    assert len(best & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(best)


def test_search_over_many_leaves_settles_ties_by_id():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 24))
    points = centres[rng.integers(0, 40, 5000)] + rng.normal(scale=0.3, size=(5000, 24))
    points[1000:2500] = points[7]  # more copies than a leaf holds
    ids = rng.permutation(5000)
    asked = np.flatnonzero(ids % 20 == 0)
    longest = np.linalg.norm(points, axis=1).max()
    found, scores = neighbours.search(ids, points, ids[asked], points[asked], longest, 20)
    hits = 0
    for q, own, given in zip(asked, found, scores):
        exact = (points * points[q]).sum(1)
        exact[q] = -np.inf
        best = np.lexsort((ids, -exact))[:20]
        hits += len(set(ids[best]) & set(own))
        assert np.allclose(given, [exact[ids == i][0] for i in own]) and (np.diff(given) <= 0).all()
    assert hits >= 0.9 * 20 * len(asked)


def make_labelled(spark):
    # Made-up sentences: shouted junk is of low quality, "grumble" stands for an insult.
    plain = ["the calm river runs past women and men of the village.", "a small boat waits near the old stone bridge."]
    rows = []
    for i in range(120):
        text = f"{plain[i % 2]} number{i % 13} again. " + plain[(i + 1) % 2]
        if i % 5 == 0:
            text = text.upper().replace(" ", "!! ")
        rows.append((i, f"{text} you grumble" if i % 3 == 0 else text, int(i % 5 > 0), int(i % 3 == 0)))
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t, _, _ in rows] + [(999, None, None, None, "x")], DOCS)
    return docs, spark.createDataFrame([(i, q, t) for i, _, q, t in rows], "doc_id long, quality int, toxic int")


def test_classifiers_reject_what_their_labels_mark(spark):
    docs, labels = make_labelled(spark)
    kept = {r["doc_id"] for r in quality.keep_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert kept - {999} == {i for i in range(120) if i % 5}
    civil = toxicity.keep_civil(docs, toxicity.fit_toxicity(docs, labels))
    assert civil.columns == docs.columns
    assert {r["doc_id"] for r in civil.collect()} == {999, *(i for i in range(120) if i % 3)}


def test_quality_scores_follow_the_ratio_of_all_labels(spark):
    # Made-up texts that are all alike, so that a score is the share of good labels: 7 of 8.
    docs = make_docs(spark, [f"a plain line {'too' if i % 2 else 'so'}" for i in range(800)])
    labels = spark.createDataFrame([(i, int(i % 16 > 1)) for i in range(800)], "doc_id long, quality int")
    for most in (50, 4_000):
        scores = quality.with_quality(docs, quality.fit_quality(docs, labels, rows_per_class=most)).select("score").distinct()
        assert all(abs(r["score"] - 7 / 8) < 0.03 for r in scores.collect())


def test_twins_pull_the_weights_of_groups_together():
    # Feature 0 is an insult, 1 a named group, 2 its neutral noun; the group happens to be in toxic texts.
    rows = [(np.array([0, 1]), 1), (np.array([1]), 1), (np.array([2]), 0), (np.array([], int), 0)] * 20
    twins = [(np.array([1]), np.array([2]))] * 40
    free, _ = toxicity.fit_weights(rows, [], 3)
    tied, _ = toxicity.fit_weights(rows, twins, 3)
    assert abs(tied[1] - tied[2]) < 0.2 * abs(free[1] - free[2])


def test_language_of_held_out_texts(spark):
    # Made-up word lists.
    own = {"xx": "kra krolo zkra vrk trk", "yy": "mia ela onia luma ea"}
    rows = [(i, f"{own[k]} {own[k][:i % 9]} " * 8, k, None, "x") for i in range(80) for k in own]
    docs = spark.createDataFrame([*rows, (500, None, None, None, "x"), (501, "12 34", None, None, "x")], DOCS)
    scored = language.with_language(docs, language.fit_language(docs.filter("doc_id < 50"))).collect()
    assert all(r["lang_pred"] == (r["lang"] or "und") and 0 <= r["score"] <= 1 for r in scored)


@pytest.mark.parametrize("texts", [[], [None, None]])
def test_empty_tables_and_null_texts(spark, texts):
    docs = make_docs(spark, texts)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    n = len(texts)
    assert quality.keep_quality(docs, quality.fit_quality(docs, labels)).count() == n
    assert toxicity.keep_civil(docs, toxicity.fit_toxicity(docs, labels)).count() == n
    assert simhash.one_per_group(docs).count() == min(n, 1)
    assert mixing.remix(docs).count() == 0
    assert packing.pack_documents(docs).count() == n
    assert licenses.scan_licenses(docs).count() == 0
    assert language.with_language(docs, language.fit_language(docs)).count() == n
    vectors = spark.createDataFrame([(i, None) for i in range(n)], "vec_id long, embedding array<float>")
    assert quantised.near_duplicate_vectors(vectors).count() == n
    assert neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0).count() == 0
