"""Benchmark passages in a corpus, found by greedy string tiling.

Runs of ``min_match`` words shared with a benchmark item are seeds, found by a
running Karp-Rabin hash over the document's words. Seeds next to each other make
a match; the longest match is marked as a tile, then the longest among what is
still unmarked, and so on. An item leaks if tiles cover enough of its words, in
whatever order they stand in the document.

The benchmark is a stated query set: it is cut into blocks of bounded size, and
each block is sent to every task that reads documents. Only documents are large.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_MATCH = 5
MIN_COVERAGE = 0.6
#: Characters of benchmark text sent to the tasks at once.
BLOCK_CHARS = 16_000_000

_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x100000001B3)


def _rolling(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of each run of ``size`` word numbers."""
    count = max(0, len(ids) - size + 1)
    value = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        value = value * _BASE + ids[i : i + count].astype(np.uint64)
    return value


class Passages:
    """Benchmark items indexed by the hashes of their runs of ``min_match`` words, shorter ones by that of all their words."""

    def __init__(self, items: list[tuple[int, str | None]], min_match: int = MIN_MATCH):
        self.size = min_match
        self.numbers: dict[str, int] = {}
        self.items: list[tuple[int, np.ndarray]] = []
        self.seeds: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = _WORD.findall((text or "").lower())
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], dtype=np.int64)
            if len(ids):
                size = min(min_match, len(ids))
                for at, value in enumerate(_rolling(ids, size).tolist()):
                    self.seeds[size][value].append((len(self.items), at))
                self.items.append((item_id, ids))
        self.hashes = {size: np.array(sorted(seeds), dtype=np.uint64) for size, seeds in self.seeds.items()}

    def leaks(self, text: str | None) -> list[tuple[int, float, int]]:
        """Item id, share of its words under tiles, and longest tile, for each item that shares a seed."""
        words = _WORD.findall((text or "").lower())
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))
        shared = defaultdict(list)
        for size, hashes in self.hashes.items():
            values = _rolling(ids, size)
            near = np.searchsorted(hashes, values)
            hits = np.flatnonzero(hashes[np.minimum(near, len(hashes) - 1)] == values)
            for there in hits.tolist():
                for item, here in self.seeds[size][int(values[there])]:
                    if (self.items[item][1][here : here + size] == ids[there : there + size]).all():
                        shared[item].append((there - here, here))
        return [(self.items[item][0], *self._tile(len(self.items[item][1]), found)) for item, found in shared.items()]

    def _tile(self, length: int, seeds: list[tuple[int, int]]) -> tuple[float, int]:
        """Greedy tiling of an item from seeds, given as (offset of the document to the item, place in the item)."""
        least = min(self.size, length)
        matches: list[list[int]] = []
        for shift, here in sorted(seeds):
            if matches and matches[-1][0] == shift and here <= matches[-1][2]:
                matches[-1][2] = here + least
            else:
                matches.append([shift, here, here + least])
        marked, used, longest = np.zeros(length, dtype=bool), set(), 0
        by_size = defaultdict(list)
        for shift, start, end in matches:
            by_size[end - start].append((shift, start, end))
        while by_size:
            size = max(by_size)
            for shift, start, end in by_size.pop(size):
                free = [i for i in range(start, end) if not marked[i] and i + shift not in used]
                parts = np.split(free, np.flatnonzero(np.diff(free) > 1) + 1) if free else []
                if len(free) == size:
                    marked[start:end] = True
                    used.update(range(start + shift, end + shift))
                    longest = max(longest, size)
                else:  # what is left of it competes again, at its new length
                    for part in parts:
                        if len(part) >= least:
                            by_size[len(part)].append((shift, int(part[0]), int(part[-1]) + 1))
        return float(marked.mean()), longest


def leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``longest_match`` for every item that a document contains.

    Letter case and punctuation do not matter. Null texts contain nothing. Items of
    fewer than ``min_match`` words are found where all their words stand in a row; items
    without words never are. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // block_chars
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def search(block: int) -> DataFrame:
        rows = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        sent = docs.sparkSession.sparkContext.broadcast(rows)

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            passages = Passages(sent.value, min_match)
            for frame in frames:
                found = [
                    (doc_id, *leak)
                    for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True)
                    for leak in passages.leaks(text)
                    if leak[1] >= min_coverage
                ]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "coverage", "longest_match"])

        return texts.mapInPandas(run, "doc_id long, item_id long, coverage double, longest_match int")

    return reduce(DataFrame.union, map(search, range(blocks)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, **limits) -> DataFrame:
    """The documents that contain no benchmark item, unchanged.

    Items of fewer than ``min_match`` words remove nothing: clean texts hold such phrases too.
    """
    leaks = leaked_passages(docs, benchmark, min_match, **limits).filter(F.col("longest_match") >= min_match)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")
