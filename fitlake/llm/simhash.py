"""Near-duplicate documents by SimHash fingerprints and Hamming distance.

A fingerprint has one bit per bit position of the 64-bit shingle hashes: set
if more than half of the document's shingles (repeats included) have it set.
Documents whose fingerprints differ in at most ``radius`` bits are linked, and
each document gets the smallest id it can reach over links.

Links are found with BK-trees: children of a node are keyed by their Hamming
distance to it, and a search follows only edges within the radius. One tree of
all fingerprints would not fit a task, so the 64 bits are cut into
``radius + 2`` blocks. Two fingerprints within the radius agree on at least two
blocks, so a tree for each pair of blocks and their common value finds every
link. Trees travel by shuffle, as fingerprints grow with the corpus and cannot
be broadcast. Equal fingerprints enter a tree once, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.llm.documents import one_row_per_id
from fitlake.llm.skew import with_class
from fitlake.operators.components import components
from fitlake.plans.workspace import saved

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42

#: Row v holds the eight bits of byte v, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of ``text`` as an unsigned number; 0 without any word.

    Only A-Z are lower-cased. Words are runs without ASCII white space; a text
    with fewer words than a shingle has one shingle of all of them.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size)), strict=False))
    count = len(tokens) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=count)
    lanes = hashes.view(np.uint8).reshape(count, 8)
    ones = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every document."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.array([fingerprint(t, words) for t in frame["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "bits": bits.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, bits long")


class BKTree:
    """Numbers indexed by Hamming distance; ``link`` finds those within the radius and adds the new one."""

    def __init__(self, radius: int):
        self.radius = radius
        self.root: tuple[int, int, dict] | None = None

    def link(self, bits: int, name: int) -> list[int]:
        """Names of earlier entries within the radius of ``bits``, which then becomes an entry."""
        entry = (bits, name, {})
        if self.root is None:
            self.root = entry
            return []
        found, todo = [], [self.root]
        while todo:
            other, other_name, children = todo.pop()
            far = (bits ^ other).bit_count()
            if far <= self.radius:
                found.append(other_name)
            for step in range(far - self.radius, far + self.radius + 1):
                if step in children:
                    todo.append(children[step])
        node = self.root
        while True:
            far = (bits ^ node[0]).bit_count()
            if far not in node[2]:
                node[2][far] = entry
                return found
            node = node[2][far]


def _tree_links(radius: int):
    """Links within runs of equal keys of a partition sorted by key: at most one per entry and part it joins."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, first, tree, group = None, None, None, {}

        def top(name: int) -> int:
            while group[name] != name:
                group[name] = name = group[group[name]]
            return name

        for frame in frames:
            links = []
            rows = zip(frame["block"].tolist(), frame["common"].tolist(), frame["bits"].tolist(), frame["rep"].tolist())
            for block, common, bits, rep in rows:
                bits &= 0xFFFFFFFFFFFFFFFF
                if (block, common) != key:
                    key, first, tree = (block, common), (bits, rep), None
                    continue
                if tree is None:
                    tree, group = BKTree(radius), {first[1]: first[1]}
                    tree.link(*first)
                group.setdefault(rep, rep)
                for other in tree.link(bits, rep):
                    if (a := top(other)) != (b := top(rep)):
                        group[max(a, b)] = min(a, b)
                        links.append((a, b))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _blocks(radius: int) -> list[int]:
    """Masks of every pair of the ``radius + 2`` blocks of bits, as signed longs."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(masks, 2)]


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    ``component_id`` is the smallest doc_id reachable over links, the document
    itself included. Null and wordless texts have fingerprint zero and are linked
    like any other. Documents with a null id cannot be named and have no row. An
    empty table gives an empty result; other columns are ignored.
    """
    marks = saved(fingerprints(docs.filter("doc_id IS NOT NULL"), words), "fingerprints")
    reps = marks.groupBy("bits").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"))
    keys = F.array(*(F.struct(F.lit(i).alias("block"), F.col("bits").bitwiseAND(F.lit(m)).alias("common")) for i, m in enumerate(_blocks(radius))))
    sharded = reps.select("bits", "rep", F.explode(keys).alias("k")).select("k.block", "k.common", "bits", "rep")
    links = (
        sharded.repartition("block", "common")
        .sortWithinPartitions("block", "common", "bits")
        .mapInPandas(_tree_links(radius), "a long, b long")
    )
    joined = components(links)
    classes = reps.join(joined, reps.rep == joined.node, "left").select("bits", F.coalesce("component", "rep").alias("component_id"), "copies")
    named = with_class(marks, saved(classes, "fingerprint-groups"), ["bits"], marks.count())
    return named.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents that have the smallest id of their near-duplicate group, unchanged.

    Every id has one row in the result; documents with a null id get one first.
    """
    docs = one_row_per_id(docs)
    kept = near_duplicates(docs, words, radius).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
