"""Licence statements in documents, by a trained paragraph classifier.

A logistic regression over word n-grams, trained on the notices below, gives each line that speaks
of rights a licence family or `unknown`. A family counts only if most words of one of its notices
are there as well. Notices are often wrapped, so a line that names no family alone is read together
with the words around it in its paragraph. Scoring runs on built-in Spark functions alone.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# usual notices of each licence family; `unknown` holds sentences on rights that grant no known licence
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This project is released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "Released under the MIT License.",
        "This software is distributed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software; you can redistribute it under the terms of the GNU General Public License",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Released under the GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Distributed under the LGPL license.",
        "SPDX-License-Identifier: LGPL-2.1-only"],
    "agpl": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "Distributed under the AGPL license.",
        "SPDX-License-Identifier: AGPL-3.0-only"],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License.",
        "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": [
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0"],
    "reserved": [
        "All rights reserved.",
        "Copyright by the author, all rights reserved."],
    "unknown": [
        "He lost his driver license in the public park.",
        "The license plate of the car was covered with mud.",
        "A copyright dispute between the two publishers went to court.",
        "Licensed under custom terms, contact the vendor.",
        "The shop sells licensed merchandise of the club.",
        "The warranty covers the battery for two years.",
        "You need a fishing license to use this pier.",
        "The general public was not admitted, version of events differ."],
}
SPEAKS_OF_RIGHTS = r"(?i)licen[cs]|copyright|rights reserved|spdx|public domain|creative commons|redistribut|hereby granted|\b(?:a|l)?gpl\b|\bcc[ -]?(?:by|0)\b"
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LONGEST = 3
SURE = 0.5
OVERLAP = 0.75
AROUND = 25  # words on each side of a line that can belong to its notice


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _ngrams(words: list[str]) -> set[str]:
    return {" ".join(words[i:i + n]) for n in range(1, LONGEST + 1) for i in range(len(words) - n + 1)}


@lru_cache(maxsize=1)
def train_notices() -> tuple[dict[str, dict[str, float]], float]:
    """Weight of each n-gram for each family, and the factor that calibrates the margins.

    Notices and their halves serve as examples. The factor is the one under which models that
    have not seen a notice's whole text explain it best.
    """
    families = list(NOTICES)
    examples = []
    for k, family in enumerate(families):
        for notice in NOTICES[family]:
            words = _words(notice)
            examples += [(_ngrams(words), k, True), (_ngrams(words[len(words) // 3:]), k, False)]
    names = sorted(set().union(*(e[0] for e in examples)))
    index = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(examples), len(names)))
    for row, (ngrams, _, _) in enumerate(examples):
        x[row, [index[n] for n in ngrams]] = 1
    y, whole = np.eye(len(families))[[e[1] for e in examples]], np.array([e[2] for e in examples])

    def fit(rows: np.ndarray) -> np.ndarray:
        weights = np.zeros((len(names), len(families)))
        for _ in range(400):
            weights -= 0.3 * (x[rows].T @ (_softmax(x[rows] @ weights) - y[rows]) / len(rows) + 1e-3 * weights)
        return weights

    margins = x[whole] @ fit(np.flatnonzero(~whole))
    factors = np.linspace(0.5, 8, 31)
    loss = [-(np.log(_softmax(f * margins) + 1e-9) * y[whole]).sum() for f in factors]
    weights = fit(np.arange(len(examples)))
    return {n: {f: round(float(w), 4) for f, w in zip(families, row, strict=True)} for n, row in zip(names, weights, strict=True)}, float(factors[int(np.argmin(loss))])


def _softmax(values: np.ndarray) -> np.ndarray:
    out = np.exp(values - values.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def _constant(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few known rows, marked for broadcast: its size does not depend on any input."""
    return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))))


def _spans(words: Column) -> Column:
    """All n-grams of an array of words, each once."""
    def of_size(n: int) -> Column:
        spans = F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
        return F.when(F.size(words) >= n, spans).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.flatten(F.array(*map(of_size, range(1, LONGEST + 1)))))


def _words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"))


def _stated(documents: DataFrame) -> DataFrame:
    """Lines that speak of rights, each with its own words and with those around it.

    AROUND lines on a side always hold AROUND words unless the paragraph ends before.
    """
    blank = r"\n[^\S\n]*\n"
    lines = F.col("lines")

    def line_at(line: Column, i: Column) -> Column:
        # both parts keep the line break next to the line, so that a blank neighbour ends them
        before = F.concat(F.array_join(F.slice(lines, F.greatest(i - AROUND + 1, F.lit(1)), F.least(i, F.lit(AROUND))), "\n"), F.lit("\n"))
        after = F.concat(F.lit("\n"), F.array_join(F.slice(lines, i + 2, F.lit(AROUND)), "\n"))
        before = _words_of(F.element_at(F.split(before, blank), -1))
        after = _words_of(F.split(after, blank, 2)[0])
        near = F.concat(F.slice(before, F.greatest(F.size(before) - AROUND + 1, F.lit(1)), F.lit(AROUND)), _words_of(line), F.slice(after, 1, AROUND))
        return F.when(line.rlike(SPEAKS_OF_RIGHTS), F.struct(i.alias("paragraph"), line.alias("text"), F.array(_words_of(line), near).alias("readings")))

    found = documents.where(F.col("text").rlike(SPEAKS_OF_RIGHTS)).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.split("text", "\n").alias("lines"))
    found = found.select("row", "doc_id", F.inline(F.filter(F.transform(lines, line_at), lambda line: line.isNotNull())))
    return found.select("row", "doc_id", "paragraph", "text", F.posexplode("readings").alias("reading", "words"))


def licence_statements(documents: DataFrame) -> DataFrame:
    """Lines that speak of rights, with the licence family that they name.

    `documents` needs doc_id and text. Returns doc_id, paragraph (number of the line, from 0),
    family (`unknown` if no family is likely enough or none of its notices agrees), score (the
    likeliest family's calibrated probability), overlap (share of the nearest notice's words) and
    text (the line). A line that names no family alone takes that of the line with the words around
    it. Null and empty texts and other lines give no rows; rows that repeat a document give its
    lines again.
    """
    spark = documents.sparkSession
    weights, factor = train_notices()
    families = list(NOTICES)
    weighted = _constant(spark, [{"ngram": n, "weights": [w[f] for f in families]} for n, w in weights.items()],
                         "ngram: string, weights: array<double>")
    notices = _constant(spark, [{"family": f, "notices": [sorted(set(_words(n))) for n in ns]} for f, ns in NOTICES.items() if f != "unknown"],
                        "family: string, notices: array<array<string>>")
    sums = [F.coalesce(F.sum(F.col("weights")[k]), F.lit(0.0)).alias(f"w{k}") for k in range(len(families))]
    scored = (_stated(documents).withColumn("ngram", F.explode(_spans(F.col("words")))).join(weighted, "ngram", "left")
              .groupBy("row", "doc_id", "paragraph", "text", "reading").agg(*sums, F.collect_set(F.when(~F.col("ngram").contains(" "), F.col("ngram"))).alias("words")))
    chances = F.array(*[F.exp(F.col(f"w{k}") * factor) for k in range(len(families))])
    best = F.array_max(F.arrays_zip(chances.alias("chance"), F.array(*map(F.lit, families)).alias("family")))
    likely = (scored.withColumn("best", best).withColumn("total", F.aggregate(chances, F.lit(0.0), lambda s, x: s + x))
              .select("row", "doc_id", "paragraph", "text", "reading", "words", F.col("best.family").alias("family"), (F.col("best.chance") / F.col("total")).alias("score")))
    overlap = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, F.col("words"))) / F.size(n)))
    known = (F.col("score") >= SURE) & (F.col("overlap") >= OVERLAP)
    judged = (likely.join(notices, "family", "left").withColumn("overlap", F.coalesce(overlap, F.lit(0.0)))
              .withColumn("family", F.when(known, F.col("family")).otherwise("unknown")))
    # the line alone if it names a family, else the line with the words around it if they do
    first = F.min_by(F.struct("family", "score", "overlap"), F.struct(F.col("family") == "unknown", "reading"))
    return judged.groupBy("row", "doc_id", "paragraph", "text").agg(first.alias("first")).select("doc_id", "paragraph", "first.*", "text")
