"""Repeated runs of lines, found in a suffix array over line ids, and deleted but for their first copy.

Every document is a sequence of line ids (hashes of the trimmed, non-blank lines). Its
suffixes are ranked by distributed prefix doubling: a suffix's rank by its first 2k lines
follows from the ranks, by k lines, of itself and of the suffix k lines further on. Each
step sorts the distinct pairs of ranks over all documents; their places are the new
ranks. Lines and blocks that occur once are left out from then on, as no repeated run
can hold them, so little more than the repeated text is ever sorted.

Suffixes with a common prefix are an interval of that order. A run counts if it has at
least ``min_words`` words, so the order need go no deeper. For each line, the shortest
such run that starts there and the shortest that ends there are looked up: two ranks, of
the blocks at its start and end, name the interval of all suffixes that begin with it.
Together these runs cover every longer repeated run exactly. The interval's first suffix, by
document and line, is the copy that stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.llm.skew import with_class
from fitlake.plans.workspace import saved

MIN_WORDS = 50

LINES = "doc_id long, pos int, at int, rank long, last int, last_at int, first int, first_at int"


def shortest_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For lines of so many ``words``: where the shortest run of ``min_words`` that starts at each ends, and where that which ends there starts.

    -1 if there is none, or if a run is listed at its start already.
    """
    ends = np.cumsum(words, dtype=np.int64)
    starts, here = ends - words, np.arange(len(words))
    last = np.searchsorted(ends, starts + min_words)
    last[last == len(words)] = -1
    first = np.searchsorted(starts, ends - min_words, side="right") - 1
    first[(first >= 0) & (last[first] == here)] = -1
    return last, first


def _lines(min_words: int):
    """Every line of the documents that have ``min_words`` words, with its id as its rank, and the runs that start and end there."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                lines = [(i, s) for i, line in enumerate((text or "").split("\n")) if (s := line.strip())]
                words = np.array([len(s.split()) for _, s in lines], dtype=np.int64)
                if words.sum() < min_words:
                    continue
                at = np.array([i for i, _ in lines])
                ids = np.array([xxhash.xxh3_64_intdigest(s.encode("utf-8", "surrogatepass")) for _, s in lines], dtype=np.uint64)
                last, first = shortest_runs(words, min_words)
                parts.append((np.full(len(at), doc_id), np.arange(len(at)), at, ids.view(np.int64), last, at[last], first, at[first]))
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[]] * 8
            yield pd.DataFrame(dict(zip(("doc_id", "pos", "at", "rank", "last", "last_at", "first", "first_at"), columns, strict=True)))

    return run


def _doubled(ranks: DataFrame, width: int, total: int) -> DataFrame:
    """Ranks (``doc_id``, ``pos``, ``rank``) by twice as many lines as ``width``, of the blocks that occur more than once."""
    ahead = ranks.select("doc_id", (F.col("pos") - width).alias("pos"), F.col("rank").alias("next"))
    pairs = saved(ranks.join(ahead, ["doc_id", "pos"]), "line-pairs")
    repeated = pairs.groupBy("rank", "next").agg(F.count("*").alias("copies")).filter("copies > 1")
    # Ids that rise with the order of rows are ranks, gaps do not matter.
    ordered = repeated.orderBy("rank", "next").withColumn("new", F.monotonically_increasing_id())
    ranked = with_class(pairs, saved(ordered, "line-ranks"), ["rank", "next"], total)
    return saved(ranked.select("doc_id", "pos", F.col("new").alias("rank")), "line-blocks")


def _merged(spans: pd.Series) -> pd.Series:
    """Overlapping and adjacent spans of lines as one."""
    out = []
    for found in spans:
        whole: list[dict] = []
        for first, last in sorted((s["first"], s["last"]) for s in found):
            if whole and first <= whole[-1]["last"] + 1:
                whole[-1]["last"] = max(whole[-1]["last"], last)
            else:
                whole.append({"first": first, "last": last})
        out.append(whole)
    return pd.Series(out)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id`` and ``spans`` (first and last line, from 0) of lines that repeat an earlier run.

    Earlier means in a document with a smaller id, or further up in the same one.
    Documents without such lines have no row, nor have those without an id. Rows with the
    same id must be made one first.
    """
    ids = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    lines = saved(ids.mapInPandas(_lines(min_words), LINES), "lines")
    total = lines.count()
    counts = saved(lines.groupBy("rank").agg(F.count("*").alias("copies")).filter("copies > 1"), "line-ranks")
    suffixes = saved(with_class(lines, counts, ["rank"], total), "suffixes")
    runs = F.array(
        F.struct(F.col("pos").alias("first"), F.col("at").alias("first_at"), "last", "last_at"),
        F.struct("first", "first_at", F.col("pos").alias("last"), F.col("at").alias("last_at")),
    )
    found = suffixes.select("doc_id", F.explode(runs).alias("r")).select("doc_id", "r.*").filter("first >= 0 AND last >= 0")
    size = F.col("last") - F.col("first") + 1
    longest = found.agg(F.max(size)).first()[0] or 0
    blocks = [suffixes.select("doc_id", "pos", "rank")]
    while 2 ** len(blocks) <= longest:
        blocks.append(_doubled(blocks[-1], 2 ** (len(blocks) - 1), total))
    ranks = reduce(DataFrame.union, (b.withColumn("level", F.lit(i)) for i, b in enumerate(blocks)))
    level = F.floor(F.log2(size + 0.5)).cast("int")
    sized = found.withColumn("size", size).withColumn("level", level)
    sized = sized.withColumn("second", F.col("last") + 1 - F.pow(F.lit(2), F.col("level")).cast("int"))
    named = sized.join(ranks.withColumnsRenamed({"pos": "first", "rank": "head"}), ["doc_id", "first", "level"]).join(
        ranks.withColumnsRenamed({"pos": "second", "rank": "tail"}), ["doc_id", "second", "level"]
    )
    named = saved(named.select("size", "head", "tail", "doc_id", "first_at", "last_at"), "line-runs")
    intervals = named.groupBy("size", "head", "tail").agg(F.min(F.struct("doc_id", "first_at")).alias("kept"), F.count("*").alias("copies"))
    copies = with_class(named, saved(intervals.filter("copies > 1"), "intervals"), ["size", "head", "tail"], 2 * total)
    later = copies.filter(F.struct("doc_id", "first_at") > F.col("kept"))
    spans = later.groupBy("doc_id").agg(F.collect_set(F.struct(F.col("first_at").alias("first"), F.col("last_at").alias("last"))).alias("spans"))
    merged = F.pandas_udf(_merged, "array<struct<first:int,last:int>>")
    return spans.select("doc_id", merged("spans").alias("spans"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs cut from ``text``, and ``removed_lines``.

    The first copy of every run stays. A document that only repeats others ends
    with an empty text; null texts stay null. All other columns are unchanged; a
    column of the name ``removed_lines`` is replaced.
    """
    spans = repeated_lines(docs, min_words).select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))
    kept = F.filter(
        F.split("text", "\n"),
        lambda _, i: ~F.exists("_spans", lambda s: (i >= s["first"]) & (i <= s["last"])),
    )
    removed = F.aggregate("_spans", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    return (
        docs.join(spans, F.col("doc_id") == F.col("_doc"), "left")
        .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("removed_lines", F.coalesce(removed, F.lit(0)))
        .drop("_doc", "_spans")
    )
