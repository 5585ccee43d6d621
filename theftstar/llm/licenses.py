"""Tell under which licence files stand, from their notices and their folders' licence files.

Notices are compared with licence templates by the cosine of their TF-IDF vectors, as
whole runs of words: line ends and comment signs do not count. Few runs come near any
template: one that reaches the threshold must hold one of the heavy terms without which
the template's remaining terms are too light. So a template is compared with all runs
of as many words as it has, but only around its heavy terms.
A file without a notice of its own takes the licence of the nearest folder above it that
has a licence file.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from theftstar.session import work_folder

#: Usual notices, file headers and titles of common licences.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]

THRESHOLD = 0.75

#: Names of files whose licence holds for all files in and below their folder.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)\b[^/]*$"

_SPLIT = "[^a-z0-9]+"


def terms_of(text: Column) -> Column:
    """Lower-case words of a text."""
    return F.array_remove(F.split(F.lower(text), _SPLIT), "")


def document_counts(files: DataFrame, terms: list[str]) -> tuple[int, dict[str, int]]:
    """The number of files, and in how many of them each term occurs."""
    held = F.array_intersect(terms_of(F.coalesce("text", F.lit(""))), F.array(*map(F.lit, terms)))
    found = files.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("term")).groupBy("term").count().collect()
    counts = {r.term: r["count"] for r in found}
    return counts.pop("", 0), counts


class Template:
    """A licence template: its terms by number, from one, and the heavy ones among them."""

    def __init__(self, licence: str, words: list[int], weights: list[float], threshold: float):
        self.licence, self.size = licence, len(words)
        length = math.sqrt(sum((words.count(t) * weights[t]) ** 2 for t in set(words)))
        share = {t: words.count(t) * weights[t] / length for t in set(words)}
        #: What one word of each term adds to the product with this template.
        self.gains = [share.get(t, 0.0) * weights[t] for t in range(len(weights))]
        self.heavy, rest = [], 1.0
        for t in sorted(share, key=lambda t: (-share[t], t)):
            if rest < threshold ** 2:
                break
            self.heavy.append(t)
            rest -= share[t] ** 2


class LicenceMatcher:
    """TF-IDF vectors of templates, with term weights from a corpus of files.

    Words that stand in no template have the number zero and weigh one each.
    """

    def __init__(self, files: DataFrame, templates: list[tuple[str, str]], threshold: float = THRESHOLD):
        split = lambda text: "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()
        self.threshold = threshold
        self.terms = sorted({t for _, text in templates for t in split(text)})
        total, counts = document_counts(files, self.terms)
        self.weights = [1.0] + [1 + math.log((total + 1) / (counts.get(t, 0) + 1)) for t in self.terms]
        number = {t: n for n, t in enumerate(self.terms, 1)}
        self.templates = [Template(name, [number[t] for t in split(text)], self.weights, threshold) for name, text in templates]
        self.heavy = sorted({t for template in self.templates for t in template.heavy})
        self.pattern = rf"(?i)(?<![a-z0-9])({'|'.join(self.terms[t - 1] for t in self.heavy)})(?![a-z0-9])"

    def numbers(self, text: Column) -> Column:
        """The term numbers of a text's words; null where no heavy term stands in it."""
        known = F.array(*map(F.lit, self.terms))
        return F.when(text.rlike(self.pattern), F.transform(terms_of(text), lambda w: F.array_position(known, w).cast("int")))

    def places(self, numbers: Column) -> Column:
        """Where the heavy terms stand, from one."""
        at = F.transform(numbers, lambda t, i: F.struct((i + 1).alias("at"), t.alias("term")))
        return F.filter(at, lambda p: p["term"].isin(self.heavy))

    def _score(self, template: Template, numbers: Column, start: Column) -> Column:
        """The cosine of a template and the words from a start on; null if it is below the threshold."""
        words = F.slice(numbers, start, F.lit(template.size))
        values = lambda numbers: F.array(*map(F.lit, numbers))
        total = lambda value: F.aggregate(words, F.lit(0.0), lambda a, t: a + value(t))
        squares = values([w * w for w in self.weights])
        product = total(lambda t: values(template.gains)[t])
        repeats = lambda t: F.when(t == 0, 1).otherwise(F.size(words) - F.size(F.array_remove(words, t)))
        # Repeated terms only lengthen a vector, so most words are ruled out without counting them.
        near = product * product >= self.threshold ** 2 * (1 - 1e-9) * total(lambda t: squares[t])
        cosine = F.round(product / F.sqrt(total(lambda t: squares[t] * repeats(t))), 9)
        return F.when(near, F.when(cosine >= self.threshold, cosine))

    def best(self, numbers: Column, places: Column) -> Column:
        """The best (score, licence) of a text, or null if no template reaches the threshold."""
        found = []
        for t in self.templates:
            own = F.filter(places, lambda p: p["term"].isin(t.heavy))
            last = F.greatest(F.size(numbers) - t.size + 1, F.lit(1))
            around = lambda p: F.sequence(F.greatest(p["at"] - t.size + 1, F.lit(1)), F.least(p["at"], last))
            starts = F.array_distinct(F.flatten(F.transform(own, around)))
            score = F.array_max(F.transform(starts, lambda s: self._score(t, numbers, s)))
            found.append(F.struct(score.alias("score"), F.lit(t.licence).alias("licence")))
        return F.array_max(F.filter(F.array(*found), lambda f: f["score"].isNotNull()))


def scan_licences(spark: SparkSession, files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The licence of each file (path, text): path, licence, score and source.

    ``source`` is the file's own path if it has a notice, else the folder whose licence
    file it inherits, else null like licence and score. If a folder has several licence
    files, the best match holds, then the first licence by name. A null path lies in no
    folder. Repeated rows each get a row; null and empty texts have no notice.
    """
    path = work_folder(spark, "licences")
    matcher = LicenceMatcher(files, templates, threshold)
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), "")
    numbered = files.select("path", folder.alias("folder"), matcher.numbers(F.col("text")).alias("numbers"))
    placed = numbered.withColumn("places", matcher.places(F.col("numbers")))
    placed.select("path", "folder", matcher.best(F.col("numbers"), F.col("places")).alias("own")).write.parquet(path)
    found = spark.read.schema("path string, folder string, own struct<score: double, licence: string>").parquet(path)
    declared = (found.filter(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE) & F.col("own").isNotNull())
                .groupBy(F.col("folder").alias("above")).agg(F.min(F.struct((-F.col("own.score")).alias("loss"), "own.licence")).alias("rule")))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (found.select("folder").distinct().withColumn("above", F.explode(F.array_distinct(above))).join(declared, "above")
                 .groupBy("folder").agg(F.max(F.struct(F.length("above"), "above", "rule")).alias("near")))
    near = F.col("near.rule")
    return (found.join(inherited, "folder", "left")
            .select("path", F.coalesce("own.licence", near["licence"]).alias("licence"),
                    F.coalesce("own.score", -near["loss"]).alias("score"),
                    F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("source")))
