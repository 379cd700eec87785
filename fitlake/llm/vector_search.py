"""Approximate nearest neighbours by learned partitions.

A neighbour graph of a bounded sample is cut into parts of equal size with few
links between them, and a small classifier learns which part a vector belongs to.
It places every row of the table in one partition. A second one learns in which parts
the nearest rows of a query are, and routes it to the most probable ones, whose rows
are all compared with it. Only the sample and the first classifiers pass through the
driver.

A sample can tell only so many partitions apart. In larger tables each partition is
split again, by classifiers learned from a sample of its own rows, until partitions
have the wanted size, so that the rows a query is compared with grow far slower than
the table.

Nearness is the inner product, so long vectors count as nearer. For the partitions
each row gets one more coordinate that brings all rows to the same length, and each
query a zero there: inner products stay as they are, and order rows as directions do.

Partitions with more rows or queries than a task should hold, for instance because a
third of all vectors are equal, are split into blocks that are searched side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitlake.llm.softmax import fit_softmax, softmax
from fitlake.plans.workspace import saved

#: Vectors that partitions are learned from, at most, and how many of them one partition needs.
SAMPLE = 8_000
SAMPLE_ROWS = 40
#: Rows a partition should have, and rows (or queries) handled in one task at most.
PARTITION_ROWS = 4_000
BLOCK_ROWS = 10_000
#: A query visits partitions until they hold its neighbours with this probability, and two at least.
COVERED = 0.98
#: Nearest rows of the sample that a query's partitions are learned from.
NEAR = 5
#: Partitions whose numbers of blocks may be broadcast.
FEW_PARTS = 1_000_000


def _neighbours(x: np.ndarray, count: int) -> np.ndarray:
    """Positions of each row's ``count`` nearest other rows by inner product."""
    found = []
    for at in range(0, len(x), 500):
        near = x[at : at + 500] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def _halves(x: np.ndarray, rows: np.ndarray, parts: int, first: int, out: np.ndarray) -> None:
    """Number ``rows`` by parts of equal size, cutting along the direction of largest spread again and again."""
    if parts == 1:
        out[rows] = first
        return
    centred = x[rows] - x[rows].mean(axis=0)
    along = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    left = parts // 2
    order = rows[np.argsort(centred @ along, kind="stable")]
    cut = len(rows) * left // parts
    _halves(x, order[:cut], left, first, out)
    _halves(x, order[cut:], parts - left, first + left, out)


def balanced_parts(x: np.ndarray, parts: int, neighbours: int = 10, sweeps: int = 15, slack: float = 1.1) -> np.ndarray:
    """The part of each row: a balanced partition of the neighbour graph.

    Starts from equal cuts of space, then moves rows to the part that most of their
    neighbours are in, best gains first, as long as it has room.
    """
    part = np.zeros(len(x), dtype=np.int64)
    if parts == 1 or len(x) <= parts * 2:
        return part
    _halves(x, np.arange(len(x)), parts, 0, part)
    graph = _neighbours(x, min(neighbours, len(x) - 1))
    room = int(np.ceil(len(x) / parts * slack))
    for _ in range(sweeps):
        votes = np.zeros((len(x), parts), dtype=np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if not moved:
            break
    return part


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Rows as unit vectors with one more coordinate; ``longest`` is the largest length of any row."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
    return np.hstack([scaled, rest]).astype(np.float32)


def _asked(vectors: np.ndarray) -> np.ndarray:
    """Queries as unit vectors with a zero for the coordinate that rows have more."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([unit, np.zeros((len(unit), 1))]).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) without null, zero, non-finite and odd-length vectors.

    The length that most vectors have counts, the longer one if two are as common.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        "vec_id IS NOT NULL AND embedding IS NOT NULL"
    )
    rows = rows.filter(finite & F.exists("embedding", lambda v: v != 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("embedding") == (sizes["size"] if sizes else 0))


def _routers(vectors: np.ndarray, longest: float, parts: int, near: int = NEAR) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the classifiers of rows and of queries, the constant last, a column for each partition.

    Queries learn from the ``near`` nearest rows of the sample. Where partitions will be
    split again the sample is thin, and only the nearest is as close as those searched for.
    """
    x = _lifted(vectors, longest)
    parts = max(1, min(parts, len(x) // SAMPLE_ROWS))
    if parts == 1:
        return np.zeros((x.shape[1] + 1, 1), np.float32), np.zeros((x.shape[1] + 1, 1), np.float32)
    placing = fit_softmax(x, balanced_parts(x, parts), parts, shrink=1e-4)
    part = (x @ placing[:-1] + placing[-1]).argmax(axis=1)
    queries = _asked(vectors)
    found = np.concatenate([np.argpartition(-(queries[i : i + 500] @ x.T), near - 1, axis=1)[:, :near] for i in range(0, len(x), 500)])
    return placing, fit_softmax(np.repeat(queries, near, axis=0), part[found].ravel(), parts, shrink=1e-4)


def _place(frame: pd.DataFrame, placing: np.ndarray, longest: float) -> np.ndarray:
    """The partition of each row."""
    x = _lifted(np.stack(frame["embedding"].to_numpy()), longest)
    return (x @ placing[:-1] + placing[-1]).argmax(axis=1)


def _route(frame: pd.DataFrame, asking: np.ndarray, covered: float) -> pd.DataFrame:
    """A row for each query and partition to visit, with the partition's probability.

    Those are the most probable ones that together reach ``covered``, and two at least.
    """
    x = _asked(np.stack(frame["embedding"].to_numpy()))
    p = softmax(x @ asking[:-1] + asking[-1])
    order = np.argsort(-p, axis=1, kind="stable")
    sorted_p = np.take_along_axis(p, order, axis=1)
    wanted = np.cumsum(sorted_p, axis=1) - sorted_p < covered
    wanted[:, :2] = True
    at = np.nonzero(wanted)
    return frame.iloc[at[0]].assign(part=order[at], chance=sorted_p[at].astype(float))


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """How many blocks the rows of each ``part`` need."""
    return rows.groupBy("part").agg((1 + F.floor(F.count("*") / BLOCK_ROWS)).cast("int").alias(name))


def _in_block(count: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")


def _each_block(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _split_again(
    placed: DataFrame, asked: DataFrame, longest: float, sample: int, partition_rows: int, levels: int, covered: float
) -> tuple[DataFrame, DataFrame]:
    """Rows and queries in smaller partitions: each is split by classifiers learned from a sample of its rows.

    ``levels`` is how many such splits lead to partitions of the wanted size.
    """
    most = max(1, sample // SAMPLE_ROWS)
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30) * F.col("size") < sample

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        parts = round((frame["size"].iloc[0] / partition_rows) ** (1 / levels))
        placing, asking = _routers(np.stack(frame["embedding"].to_numpy()), longest, min(parts, most), NEAR if levels == 1 else 1)
        return pd.DataFrame({"part": frame["part"].iloc[:1], "placing": [placing.tobytes()], "asking": [asking.tobytes()]})

    routers = saved(placed.join(sizes, "part").filter(drawn).groupBy("part").applyInPandas(learn, "part long, placing binary, asking binary"), "routers")

    def with_routers(rows: DataFrame, run, schema: str) -> DataFrame:
        blocks = _blocks(rows, "blocks")
        dealt = rows.join(blocks, "part").withColumn("block", _in_block("blocks")).drop("blocks")
        sent = routers.join(blocks, "part").withColumn("block", _each_block("blocks"))

        def apply(frame: pd.DataFrame, router: pd.DataFrame) -> pd.DataFrame:
            frame = frame.drop(columns="block")
            if not len(frame) or not len(router):
                return frame.iloc[:0]
            lines = len(frame["embedding"].iloc[0]) + 2
            weights = (np.frombuffer(router[c].iloc[0], np.float32).reshape(lines, -1) for c in ("placing", "asking"))
            return run(frame, *weights)

        return dealt.groupBy("part", "block").cogroup(sent.groupBy("part", "block")).applyInPandas(apply, schema)

    def place(frame: pd.DataFrame, placing: np.ndarray, asking: np.ndarray) -> pd.DataFrame:
        return frame.assign(part=frame["part"] * most + _place(frame, placing, longest))

    def route(frame: pd.DataFrame, placing: np.ndarray, asking: np.ndarray) -> pd.DataFrame:
        outer = frame.reset_index(drop=True)
        inner = _route(outer, asking, covered)
        return inner.assign(part=outer["part"][inner.index] * most + inner["part"], chance=outer["chance"][inner.index] * inner["chance"])

    placed = saved(with_routers(placed, place, "vec_id long, embedding array<double>, part long"), "vectors")
    inner = with_routers(asked, route, "vec_id long, embedding array<double>, part long, chance double")
    likely = Window.partitionBy("vec_id").orderBy(F.desc("chance"), "part")
    inner = inner.withColumn("at", F.row_number().over(likely)).withColumn(
        "before", F.sum("chance").over(likely.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chance")
    )
    return placed, saved(inner.filter((F.col("at") <= 2) | (F.col("before") < covered)).drop("at", "before"), "queries")


def _best(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            ids, x = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy())
            for at in range(0, len(queries), 256):
                block = queries.iloc[at : at + 256]
                q = np.stack(block["embedding"].to_numpy())
                near = q @ x.T
                for query_id, vector, scores in zip(block["vec_id"].to_numpy(), q, near, strict=True):
                    floor = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf
                    found = np.flatnonzero((scores >= floor - 1e-9 * (1 + abs(floor))) & (ids != query_id))
                    # Summed alike for every row, so that equal vectors have equal scores.
                    exact = (x[found] * vector).sum(axis=1)
                    for i in np.lexsort((ids[found], -exact))[:k]:
                        out.append((query_id, ids[found[i]], exact[i]))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return run


def partitioned(
    rows: DataFrame, queries: DataFrame, sample: int = SAMPLE, partition_rows: int = PARTITION_ROWS, covered: float = COVERED
) -> tuple[DataFrame, DataFrame, bool]:
    """``rows`` with the ``part`` each is in, ``queries`` with each ``part`` to visit, and whether parts are few.

    Both tables hold usable vectors, ``rows`` one at least.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v * v))
    total, longest = rows.agg(F.count("*"), F.max(length)).first()
    most = max(1, sample // SAMPLE_ROWS)
    wanted, levels = total / partition_rows, 1
    while most > 1 and most**levels < wanted:
        levels += 1
    taken = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()
    placing, asking = _routers(np.array([r[0] for r in taken], dtype=float), longest, round(wanted ** (1 / levels)), NEAR if levels == 1 else 1)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(part=_place(frame, placing, longest))

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield _route(frame, asking, covered)

    schema = "vec_id long, embedding array<double>, part long"
    placed = saved(rows.mapInPandas(place, schema), "vectors")
    asked = saved(queries.mapInPandas(route, f"{schema}, chance double"), "queries")
    for left in range(levels - 1, 0, -1):
        placed, asked = _split_again(placed, asked, longest, sample, partition_rows, left, covered)
    return placed, asked, most**levels <= FEW_PARTS


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    sample: int = SAMPLE,
    partition_rows: int = PARTITION_ROWS,
    covered: float = COVERED,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest rows found.

    Nearest is the largest inner product, ties to the smaller vec_id; a row with the
    query's own id is no candidate. Both tables have ``vec_id`` and ``embedding``;
    vectors that are null, zero or not finite take no part.
    """
    rows = usable(vectors)
    if rows.isEmpty():
        return rows.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0.0D AS score")
    placed, asked, few = partitioned(rows, usable(queries), sample, partition_rows, covered)
    blocks = _blocks(placed, "row_blocks").join(_blocks(asked, "query_blocks"), "part")
    blocks = F.broadcast(blocks) if few else blocks
    placed = placed.join(blocks, "part").select("vec_id", "embedding", "part", _in_block("row_blocks").alias("r"), _each_block("query_blocks").alias("q"))
    asked = asked.join(blocks, "part").select("vec_id", "embedding", "part", _in_block("query_blocks").alias("q"), _each_block("row_blocks").alias("r"))
    found = (
        asked.groupBy("part", "r", "q")
        .cogroup(placed.groupBy("part", "r", "q"))
        .applyInPandas(_best(k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
