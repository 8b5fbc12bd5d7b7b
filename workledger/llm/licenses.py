"""Licence notices in documents, by Dice similarity over word bigrams.

Lines and paragraphs are normalised to lower-case words and compared with
licence templates as a whole, and so are windows of a template's length within
them, as notices often stand inside longer lines and full licence texts.
Dice = 2 |A n B| / (|A| + |B|) can only reach a threshold if the sizes are close,
so every template is listed under the sizes that it can match whole passages
with, and under its telling bigrams for windows; one join finds all candidates.
The scan is a plain DataFrame plan that shuffles only passages with a telling
bigram, in pieces, and the matches.

A match must share so many bigrams with its template that it can't lack all of
a few chosen ones. Only passages with such a bigram are split into words, and
windows are laid so that the bigram stands where the template has it.
"""

from __future__ import annotations

import itertools
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_DICE = 0.8
#: Words of a long passage that are searched at a time, which bounds the windows held at once.
PIECE_WORDS = 300

# Usual wordings of public licences and notices. Full texts are known by their title or a sentence of their own.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD": (
        "Licensed under the BSD License.",
        "Released under the BSD License.",
        "governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "GPL-2.0": (
        "Licensed under the GNU General Public License, version 2.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version.",
        "GNU General Public License version 2 as published by",
        "GNU General Public License Version 2, June 1991",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
        "GNU General Public License Version 3, 29 June 2007",
    ),
    "AGPL-3.0": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    "LGPL-2.1": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",
        "GNU Lesser General Public License Version 2.1, February 1999",
    ),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "all-rights-reserved": ("All rights reserved.",),
}

# Bigrams that tell a licence's near namesakes: a passage with one of them, up to a word before
# or two words after it, is not this licence.
NAMESAKES = {
    "GPL-2.0": ("version 3", "lesser general", "library general", "affero general"),
    "GPL-3.0": ("version 2", "lesser general", "library general", "affero general"),
    "AGPL-3.0": ("gnu general", "lesser general"),
    "LGPL-2.1": ("version 3", "gnu general", "affero general"),
    "LGPL-3.0": ("version 2", "gnu general", "affero general"),
    "CC-BY-4.0": ("attribution sharealike", "attribution noncommercial", "attribution noderivatives"),
    "CC-BY-SA-4.0": ("attribution noncommercial", "noncommercial sharealike", "attribution 4"),
    "CC-BY-NC-4.0": ("attribution sharealike", "noncommercial sharealike", "noncommercial noderivatives", "attribution 4"),
}

# Bigrams without which a passage is not this licence, as a line may break off before its version.
MARKS = {"GPL-2.0": "version 2", "LGPL-2.1": "version 2", "LGPL-3.0": "version 3"}


def _bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words; a single word stands for itself."""
    n = F.size(words) - 1
    pairs = F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b))
    return F.when(n < 1, words).otherwise(F.array_distinct(pairs))


def _passages(plain: Column) -> Column:
    """Lines and paragraphs of a normalised text, each on one line."""
    paragraphs = F.transform(F.split(plain, "\n *\n"), lambda p: F.translate(p, "\n", " "))
    return F.array_union(F.split(plain, "\n"), paragraphs)


def _template_words(wording: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", wording.lower()).split()


def _template_pairs(wording: str) -> list[str]:
    words = _template_words(wording)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])} or set(words))


def _sizes(pairs: int, least_dice: float) -> range:
    """Numbers of bigrams with which a passage can match a template of ``pairs`` bigrams."""
    ratio = least_dice / (2 - least_dice)
    return range(math.ceil(pairs * ratio - 1e-9), math.floor(pairs / ratio + 1e-9) + 1)


def telling_bigrams(wording: str, least_dice: float) -> list[str]:
    """Bigrams of which every match of the template has at least one.

    A match shares at least ``m`` of a template's ``n`` bigrams, so it has one
    of any ``n - m + 1``. The longest are taken, as they are rare elsewhere.
    """
    pairs = _template_pairs(wording)
    fewest = min(math.ceil(least_dice * (len(pairs) + size) / 2 - 1e-9) for size in _sizes(len(pairs), least_dice))
    return sorted(pairs, key=len, reverse=True)[: len(pairs) - fewest + 1]


def _telling_pattern(bigrams: list[str]) -> str:
    """Any of the bigrams at the start of words, sorted by first letter so that most words fail at once."""
    # Two words of a paragraph may stand on neighbouring lines.
    letters = itertools.groupby(sorted(bigrams), key=lambda b: b[0])
    own = [f"{first}(?:{'|'.join(b[1:].replace(' ', r' *\n? *') for b in group)})" for first, group in letters]
    return rf"(?<![^ \n])(?:{'|'.join(own)})"


def template_table(spark: SparkSession, templates: dict[str, tuple[str, ...]], least_dice: float) -> DataFrame:
    """Templates by what finds them: ``=`` and a whole passage's number of bigrams, or a telling bigram.

    A window begins ``before`` words ahead of the bigram and has ``span`` words.
    """
    rows = []
    for license_id, wordings in templates.items():
        others, mark = list(NAMESAKES.get(license_id, ())), MARKS.get(license_id)
        for wording in wordings:
            words, pairs = _template_words(wording), _template_pairs(wording)
            rows += [(f"={size}", license_id, pairs, others, mark, 0, 2**30) for size in _sizes(len(pairs), least_dice)]
            telling = set(telling_bigrams(wording, least_dice))
            places = [(" ".join(words[at : at + 2]), at) for at in range(len(words))]
            rows += [(pair, license_id, pairs, others, mark, at, len(words)) for pair, at in places if pair in telling]
    shape = "key string, license string, template array<string>, others array<string>, mark string, before int, span int"
    return spark.createDataFrame(rows, shape)


def _pieces(passage: Column, length: int, telling: str, largest: int) -> Column:
    """A passage of up to ``largest`` bigrams as a whole, and its pieces of ``length`` words, each between its neighbours.

    ``size`` is the whole passage's number of bigrams, and null for pieces,
    whose own words begin at ``start``. Pieces without a telling bigram are left out.
    """

    def row(size: Column, start: Column, text: Column) -> Column:
        return F.struct(size.alias("size"), start.alias("start"), text.alias("text"))

    def between(parts: Column) -> Column:
        def joined(part: Column, i: Column) -> Column:
            text = F.concat_ws(" ", F.get(parts, i - 1), part, F.get(parts, i + 1))
            return row(F.lit(None).cast("int"), F.when(i > 0, length).otherwise(0), text)

        return F.transform(parts, joined)

    whole = F.transform(F.array(F.size(_bigrams(F.split(passage, " +")))), lambda size: row(size, F.lit(0), passage))
    # Cut as text, since a slice of an array costs as much as the whole array.
    parts = F.regexp_extract_all(passage, F.lit(rf"(?:[^ ]++ *+){{1,{length}}}+"), F.lit(0))
    pieces = F.filter(F.flatten(F.transform(F.array(parts), between)), lambda p: p["text"].rlike(telling))
    return F.concat(F.filter(whole, lambda p: p["size"] <= largest), pieces)


def _windows(piece: Column, length: int, telling: list[str], reach: int) -> Column:
    """A whole passage as it is, or the ``reach`` words on either side of each telling bigram of a piece (at word ``at``)."""
    size, start, words = piece["size"], piece["start"], piece["words"]
    pairs = F.transform(words, lambda w, i: F.struct(F.concat_ws(" ", w, F.get(words, i + 1)).alias("key"), i.alias("at")))
    own = F.filter(pairs, lambda p: p["key"].isin(telling) & (p["at"] >= start) & (p["at"] < start + length))
    around = F.transform(
        own,
        lambda p: F.struct(
            p["key"].alias("key"),
            F.least(p["at"], F.lit(reach)).alias("at"),
            F.slice(words, F.greatest(p["at"] - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("words"),
        ),
    )
    whole = F.struct(F.concat(F.lit("="), size.cast("string")).alias("key"), F.lit(0).alias("at"), words.alias("words"))
    return F.when(size.isNotNull(), F.array(whole)).otherwise(around)


def scan_licenses(
    docs: DataFrame, *, templates: dict[str, tuple[str, ...]] = TEMPLATES, least_dice: float = LEAST_DICE
) -> DataFrame:
    """``doc_id``, ``license``, ``dice`` and the ``passage`` that matches best, for each licence found.

    Null and empty texts match nothing. Rows that repeat an id count as one document.
    """
    known = template_table(docs.sparkSession, templates, least_dice)
    wordings = [w for own in templates.values() for w in own]
    bigrams = sorted({b for w in wordings for b in telling_bigrams(w, least_dice)})
    telling, reach = _telling_pattern(bigrams), max(len(_template_words(w)) for w in wordings) + 2
    length, largest = max(PIECE_WORDS, reach), max(_sizes(len(_template_pairs(w)), least_dice)[-1] for w in wordings)
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " ")
    # Bound in a lambda, the normalised text is computed once for lines and paragraphs.
    passages = F.explode(F.flatten(F.transform(F.array(plain), _passages)))
    short = docs.filter(plain.rlike(telling)).select("doc_id", passages.alias("passage")).filter(F.col("passage").rlike(telling))
    pieces = short.select("doc_id", F.posexplode(_pieces(F.trim("passage"), length, telling, largest)).alias("place", "piece"))
    # Few passages get here. A very long one is shared among tasks; their number is given, since
    # adaptive execution would see how well repeated notices compress and put them in one task.
    pieces = pieces.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id", "place")
    split = F.transform(F.array("piece"), lambda p: p.withField("words", F.split(F.trim(p["text"]), " +")))
    parts = F.explode(F.flatten(F.transform(split, lambda p: _windows(p, length, bigrams, reach))))
    # The templates are a fixed list of wordings, so their table is small.
    candidates = pieces.select("doc_id", parts.alias("part")).select("doc_id", "part.*").join(F.broadcast(known), "key")

    def stretch(before: int, after: int) -> Column:
        """The window with so many more words on either side."""
        first = F.col("at") - F.col("before") - before
        return F.slice("words", F.greatest(first, F.lit(0)) + 1, F.col("span") + before + after + F.least(first, F.lit(0)))

    candidates = candidates.filter(~F.arrays_overlap(_bigrams(stretch(1, 2)), "others"))
    windows = candidates.select("doc_id", "license", "template", "mark", stretch(0, 0).alias("window"))
    sized = windows.withColumn("pairs", _bigrams(F.col("window")))
    sized = sized.filter(F.col("mark").isNull() | F.array_contains("pairs", F.col("mark")))
    shared = F.size(F.array_intersect("pairs", "template"))
    scored = sized.withColumn("dice", 2 * shared / (F.size("pairs") + F.size("template")))
    found = scored.filter(F.col("dice") >= least_dice)
    best = found.groupBy("doc_id", "license").agg(F.max(F.struct("dice", F.array_join("window", " ").alias("passage"))).alias("best"))
    return best.select("doc_id", "license", "best.dice", "best.passage")


def scan_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
