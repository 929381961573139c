"""Licences of files: from their own notices, or from the nearest folder above that has a licence file."""

from __future__ import annotations

import math
from collections import Counter
from re import findall

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlens.llm.tables import join_hot, saved

# Common notices of widely used licences, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "either version 3 of the GNU General Public License, or (at your option) any later version"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
# A tag names its licence, or an expression of several, itself.
TAG = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]\)*)*)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def _words(text: Column) -> Column:
    return F.split(F.lower(text), "[^a-z0-9]+")


def find_notices(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.7) -> DataFrame:
    """The licence and similarity of the files (``path``, ``text``) that hold a notice.

    An SPDX tag decides. Else each line of a file, the whole of a licence file, and
    each run of words as long as a notice and in line with one of its rarer words,
    across line ends too, is compared with each notice by the cosine of their TF-IDF word vectors. Document frequencies of
    the notices' words come from all files; other words count as the rarest. Only
    passages with a word without which ``threshold`` is out of reach are weighed,
    so none is missed. The best match wins, the first identifier on a tie.
    """
    counts = [Counter(findall("[a-z0-9]+", text.lower())) for _, text in notices]
    terms = sorted(set().union(*counts))
    held = files.select(F.explode(F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, terms)))).alias("term")).groupBy("term").count()
    frequency = {row["term"]: row["count"] for row in held.collect()}  # at most one row for each word of the notices
    n = max(files.count(), 1)
    idf = {term: math.log((1 + n) / (1 + frequency.get(term, 0))) + 0.1 for term in terms}
    rarest = math.log(1 + n) + 0.1
    weights, anchors, places = [], set(), {}
    for (licence, text), own in zip(notices, counts):
        words = findall("[a-z0-9]+", text.lower())
        vector = {term: k * idf[term] for term, k in own.items()}
        norm = math.sqrt(sum(w * w for w in vector.values()))
        weights += [(licence, str(own), term, w / norm) for term, w in vector.items()]
        rest = 1.0
        for term in sorted(vector, key=lambda t: (-vector[t], t)):
            if rest < threshold ** 2:
                break
            anchors.add(term)
            places.setdefault(term, set()).update((at, len(words)) for at, word in enumerate(words) if word == term)
            rest -= (vector[term] / norm) ** 2
    spark = files.sparkSession
    notice_words = F.broadcast(spark.createDataFrame(weights, "license string, notice string, term string, weight double"))
    known = F.create_map(*[F.lit(x) for pair in idf.items() for x in pair])

    lines = F.split("text", "\n")
    passages = F.when(F.col("path").rlike(LICENCE_FILE), F.concat(lines, F.array("text"))).otherwise(lines)
    rare = F.array(*map(F.lit, sorted(anchors)))
    in_lines = files.select("path", F.posexplode(passages).alias("line", "passage")).select("path", "line", _words(F.col("passage")).alias("words")) \
        .where(F.arrays_overlap("words", rare))
    # Runs of words are numbered below zero, lines from zero on.
    around = F.create_map(*[x for term, own in sorted(places.items()) for x in (
        F.lit(term), F.array(*[F.struct(F.lit(at).alias("before"), F.lit(size).alias("size")) for at, size in sorted(own)]))])
    in_text = files.select("path", F.array_remove(_words(F.col("text")), "").alias("all")).where(F.arrays_overlap("all", rare)) \
        .select("path", "all", F.posexplode("all").alias("at", "word")).where(F.col("word").isin(sorted(anchors))) \
        .select("path", "all", "at", F.explode(around[F.col("word")]).alias("run")) \
        .select("path", (F.col("at") - F.col("run.before")).alias("first"), F.col("run.size").alias("size"), "all").select(
            "path", (-1 - F.pmod(F.xxhash64("first", "size"), F.lit(1 << 62))).alias("line"),
            F.slice("all", F.greatest("first", F.lit(0)) + 1, F.col("size") + F.least("first", F.lit(0))).alias("words")) \
        .dropDuplicates(["path", "line"])
    found = in_lines.withColumn("line", F.col("line").cast("long")).union(in_text) \
        .select("path", "line", F.explode("words").alias("term")).where("term <> ''") \
        .groupBy("path", "line", "term").agg((F.count("*") * F.coalesce(known[F.col("term")], F.lit(rarest))).alias("own"))
    found = saved(found, "notice-words")
    norms = found.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("norm"))
    tags = files.select("path", F.regexp_extract("text", TAG, 1).alias("license"), F.lit(1.0).alias("similarity"), F.lit(0).alias("order")).where("license <> ''")
    return found.join(notice_words, "term").groupBy("path", "line", "license", "notice").agg(F.sum(F.col("own") * F.col("weight")).alias("dot")) \
        .join(norms, ["path", "line"]).withColumn("similarity", F.least(F.col("dot") / F.col("norm"), F.lit(1.0))).where(F.col("similarity") >= threshold) \
        .select("path", "license", "similarity", F.lit(1).alias("order")).union(tags) \
        .groupBy("path").agg(F.min_by("license", F.struct("order", -F.round("similarity", 9), "license")).alias("license"), F.max("similarity").alias("similarity"))


def license_files(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Add ``license``, ``similarity`` and ``inherited_from`` to files with ``path`` and ``text``.

    A file without a notice takes the licence of the licence file in its own
    folder or the nearest one above it, which ``inherited_from`` names; without
    one all three are null, as for a null path. Rows that repeat a path share
    what is found under it.
    """
    def folder(path: Column) -> Column:
        return F.regexp_replace(path, "/?[^/]*$", "")

    own = saved(find_notices(files.select("path", "text").where("path IS NOT NULL"), threshold=threshold), "notices")
    licensed = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder(F.col("path")).alias("above")) \
        .agg(F.min_by("license", "path").alias("license"))
    steps = F.split("folder", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/")))
    folders = files.where("path IS NOT NULL").select(folder(F.col("path")).alias("folder")).distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(licensed, "above").groupBy("folder").agg(
        F.max_by("license", F.length("above")).alias("_folder_license"), F.max_by("above", F.length("above")).alias("_from"))
    own = own.groupBy("path").agg(F.first("license").alias("_license"), F.first("similarity").alias("_similarity"))
    found = join_hot(files.drop("text", "license", "similarity", "inherited_from").withColumn("folder", folder(F.col("path"))), nearest, "folder").join(own, "path", "left")
    return found.withColumns({
        "license": F.coalesce("_license", "_folder_license"), "similarity": F.col("_similarity"),
        "inherited_from": F.when(F.col("_license").isNull(), F.col("_from"))}).drop("folder", "_license", "_similarity", "_folder_license", "_from")
