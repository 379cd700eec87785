"""License notices in documents, retrieved by MinHash and verified by containment.

Texts become hashes of five-word shingles; a template of fewer words is one shingle
of its own, compared with every run of as many words. Windows of four shingles, each overlapping the next by half, are compared
with the same windows of the license templates by their smallest hash under many
permutations (bands of one row). A template of a single shingle, the hardest case,
makes up a quarter of its window, so 24 bands find it with a probability of
1 - (3/4)^24 = 99.9 % in each of the two windows that hold it. What is found is then
verified: the share of the template's shingles that the document contains, for every
other license at least one shingle that its template lacks, and at least one with the
version number, if the template names one. So versions of a license, whose notices
differ in a single word, are told apart, also from versions that are not listed.

Everything is expressed in SQL functions. A window without any template shingle can
never share a smallest hash with a template, so documents without one are left out
first; those that lack even the longest word of every shingle need no hashing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitlake.plans.workspace import saved

SHINGLE_WORDS = 5
WINDOW = 4
BANDS = 24
MIN_CONTAINMENT = 0.8

#: Short notices and opening sentences of common licenses, by SPDX name where there is one.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "All rights reserved."),
)
#: What the holder's usual reservation means, unless the text grants a license as well.
RESERVED = "proprietary"


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates as ``license`` and ``text``."""
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in NOTICES))
    return spark.range(1).select(F.explode(rows).alias("t")).select("t.license", "t.text")


def _once(value: Column) -> Column:
    """``value`` as a generated column, which the optimizer does not compute anew for each use."""
    return F.explode(F.array(value))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: str, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of every run of ``size`` words in the column ``words``, in order."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    run = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(size))))
    return F.coalesce(run, F.array().cast("array<bigint>"))


def _numbered(words: str) -> Column:
    """Hashes of the runs that a number is part of."""
    held = F.transform(_runs(words), lambda h, i: F.when(F.exists(F.slice(words, i + 1, SHINGLE_WORDS), lambda w: w.rlike("[0-9]")), h))
    return F.array_compact(held)


def _whole(words: str) -> Column:
    """The hash of all ``words`` together if they are fewer than a shingle has."""
    sizes = range(1, SHINGLE_WORDS)
    return F.coalesce(*(F.when(F.size(words) == n, _runs(words, n)) for n in sizes), F.array().cast("array<bigint>"))


def _longs(values: list[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<bigint>")


def _split(texts: DataFrame, *names: str) -> DataFrame:
    """``texts`` as ``words``; null texts have none."""
    return texts.select(*names, _once(_words(F.coalesce("text", F.lit("")))).alias("words"))


def _hashed(split: DataFrame, short: Column, *names: str) -> DataFrame:
    """``runs``, the shingle hashes of the text, and ``short``, those of runs that make up a short template."""
    hashes = F.struct(_runs("words").alias("runs"), short.alias("short"))
    return split.select(*names, _once(hashes).alias("h")).select(*names, "h.runs", "h.short")


def _anchors(split: DataFrame) -> list[str]:
    """The longest word of every shingle: a text without any of them shares no shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1)))
    shingles = F.transform(starts, lambda i: F.slice("words", i, SHINGLE_WORDS))
    longest = F.transform(shingles, lambda s: F.aggregate(s, F.lit(""), lambda a, w: F.when(F.length(w) > F.length(a), w).otherwise(a)))
    return sorted(r[0] for r in split.select(F.explode(longest)).distinct().collect())


def _bands(hashed: DataFrame, step: int, *names: str) -> DataFrame:
    """A row for every band of every window: the window's smallest hash under that band's permutation."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("runs") - WINDOW + step, F.lit(1)), F.lit(step))
    windows = F.concat(
        F.transform(starts, lambda i: F.slice("runs", i, WINDOW)), F.transform("short", lambda h: F.array(h))
    )
    each = hashed.select(*names, F.explode(windows).alias("window")).filter(F.size("window") > 0)

    def least(band: int) -> Column:
        return F.array_min(F.transform("window", lambda h: F.xxhash64(h, F.lit(band))))

    return each.select(*names, F.posexplode(F.array(*map(least, range(BANDS)))).alias("band", "low"))


def license_notices(docs: DataFrame, templates: DataFrame | None = None, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id``, ``license`` and ``containment`` for each license that a document carries a notice of.

    ``templates`` has ``license`` and ``text``; it is a list of notices, not a table
    that grows with the corpus. Letter case, punctuation and line breaks do not matter.
    ``proprietary`` is reported only for documents without any other license.
    Null and empty texts carry nothing. Other columns are ignored.
    """
    templates = _split(notices(docs.sparkSession) if templates is None else templates, "license")
    anchors = F.array(*map(F.lit, _anchors(templates))).cast("array<string>")
    numbered = _once(_numbered("words")).alias("numbered")
    known = _hashed(templates.select("*", numbered), _whole("words"), "license", "numbered").withColumn("notice", F.xxhash64("license", "runs", "short"))
    wanted = [r[0] for r in known.select(F.explode(F.concat("runs", "short"))).distinct().collect()]
    brief = templates.select(F.size("words").alias("size"), F.explode(_whole("words")).alias("hash")).distinct().collect()
    runs = [_runs("words", n) for n in sorted({r["size"] for r in brief})]
    short = F.array_intersect(F.concat(*runs), _longs([r["hash"] for r in brief])) if runs else _longs([])
    shared = F.arrays_overlap(F.concat("runs", "short"), _longs(wanted))
    texts = _split(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id").filter(F.arrays_overlap("words", anchors))
    hashed = saved(_hashed(texts, short, "doc_id").filter(shared), "shingles")
    found = (
        _bands(hashed, WINDOW // 2, "doc_id")
        .join(F.broadcast(_bands(known, 1, "notice").distinct()), ["band", "low"])
        .select("doc_id", "notice")
        .distinct()
    )
    template = known.select("notice", "license", "numbered", F.array_distinct(F.concat("runs", "short")).alias("parts"))
    others = template.select(F.col("license").alias("other"), F.col("parts").alias("other_parts"))
    own = F.array_except("parts", "other_parts")
    marks = F.collect_set(F.when((F.col("license") != F.col("other")) & (F.size(own) > 0), own)).alias("marks")
    template = template.crossJoin(F.broadcast(others)).groupBy("notice", "license", "numbered", "parts").agg(marks)
    told_apart = F.forall("marks", lambda m: F.arrays_overlap(m, F.concat("runs", "short")))
    same_version = (F.size("numbered") == 0) | F.arrays_overlap("numbered", "runs")
    held = F.size(F.array_intersect(F.concat("runs", "short"), "parts")) / F.size("parts")
    licensed = (
        found.join(F.broadcast(template), "notice")
        .join(hashed, "doc_id")
        .filter(told_apart & same_version)
        .select("doc_id", "license", held.alias("containment"))
        .filter(F.col("containment") >= min_containment)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"))
    )
    granted = F.max(F.col("license") != RESERVED).over(Window.partitionBy("doc_id"))
    return licensed.withColumn("granted", granted).filter((F.col("license") != RESERVED) | ~F.col("granted")).drop("granted")
