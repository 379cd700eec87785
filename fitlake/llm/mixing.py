"""Sampling rates that bring a corpus to target shares of domains.

Documents belong to domains softly: a classifier learned from a labelled table
gives each document a probability for every domain, so a text in two languages
counts for both. Every document then gets a rate, how often to draw it in a pass
over the corpus, such that the expected words of each domain match the targets.

Rates solve a nonnegative least-squares problem by projected gradient steps. A
step needs the domain totals only, one small sum over the corpus; documents
replay the steps from the list of gradients, so no table is rewritten in between.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.llm.softmax import fit_softmax, softmax
from fitlake.plans.workspace import saved

#: At most this many labelled documents train the classifier.
TRAINING_DOCUMENTS = 6_000
BINS = 1_021
MAX_STEPS = 100
TOLERANCE = 1e-3


def features(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and square roots of the shares of hashed byte pairs with two measures of repetition and case."""
    text = text or ""
    words = text.split()
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    vector = np.zeros(BINS + 2, dtype=np.float32)
    if len(data) > 1:
        pairs = np.bincount((data[:-1].astype(np.int32) * 257 + data[1:]) % BINS, minlength=BINS)
        vector[:BINS] = np.sqrt(pairs / (len(data) - 1))
    if words:
        vector[BINS] = len(set(words)) / len(words) ** 0.9
        vector[BINS + 1] = ((data >= 65) & (data <= 90)).mean()
    return len(words), vector


def _train(docs: DataFrame, labelled: DataFrame, domains: list[str], max_documents: int) -> np.ndarray:
    """The classifier's weights, from at most ``max_documents`` labelled documents chosen by a hash of their id."""
    chosen = (
        labelled.filter(F.col("domain").isin(domains))
        .select(F.col("doc_id").cast("long"), "domain")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "domain")
        .limit(max_documents)
    )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"domain": frame["domain"], "x": [features(t)[1].tobytes() for t in frame["text"]]})

    rows = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("domain", "text")
        .mapInPandas(run, "domain string, x binary")
        .collect()
    )
    if not rows:
        return np.zeros((BINS + 3, len(domains)), np.float32)
    x = np.frombuffer(b"".join(r["x"] for r in rows), dtype=np.float32).reshape(len(rows), -1)
    return fit_softmax(x, np.array([domains.index(r["domain"]) for r in rows]), len(domains))


def memberships(docs: DataFrame, labelled: DataFrame, domains: list[str], max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``words`` and ``shares`` (a probability for each of ``domains``, in order) of every document."""
    weights = _train(docs, labelled, domains, max_documents)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known = [features(t) for t in frame["text"]]
            x = np.array([v for _, v in known], dtype=np.float32).reshape(-1, BINS + 2)
            shares = softmax(x @ weights[:-1] + weights[-1]).astype(float)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "words": [n for n, _ in known], "shares": list(shares)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, words long, shares array<double>")


def _rates(shares: np.ndarray, gradients: list[np.ndarray]) -> np.ndarray:
    """Rates after all steps so far, from one draw of each document at the start."""
    rates = np.ones(len(shares))
    for gradient in gradients:
        rates = np.maximum(0, rates - shares @ gradient)
    return rates


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    max_documents: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """``doc_id``, ``words``, ``shares`` and ``rate`` of every document.

    ``labelled`` has ``doc_id`` and ``domain``; ``targets`` has each domain's
    weight in the mix. The drawn words add up to those of the corpus. Wordless and
    null texts have no part in the totals; they get the rate of their predicted
    domains. Domains that no document belongs to cannot be filled.
    """
    domains = sorted(targets)
    known = saved(memberships(docs, labelled, domains, max_documents), "memberships")
    gradients: list[np.ndarray] = []

    def totals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                shares = np.stack(frame["shares"].to_numpy())
                drawn = (_rates(shares, gradients) * frame["words"].to_numpy()) @ shares
                yield pd.DataFrame({"domain": range(len(domains)), "words": drawn})

    def measured() -> np.ndarray:
        rows = known.mapInPandas(totals, "domain int, words double").groupBy("domain").agg(F.sum("words")).collect()
        return np.array([dict(map(tuple, rows)).get(i, 0.0) for i in range(len(domains))])

    start = now = measured()
    wanted = np.array([targets[d] for d in domains], dtype=float)
    wanted *= start.sum() / wanted.sum()
    # Errors are taken relative to each domain's words, which bounds the curvature by 1: full steps are safe.
    scale = np.maximum(start, 1e-9 * max(start.sum(), 1))
    while len(gradients) < MAX_STEPS and np.abs(now - wanted).max() > TOLERANCE * max(start.sum(), 1):
        gradients.append((now - wanted) / scale)
        now = measured()

    def rate(shares: pd.Series) -> pd.Series:
        return pd.Series(_rates(np.stack(shares.to_numpy()), gradients) if len(shares) else [], dtype=float)

    return known.withColumn("rate", F.pandas_udf(rate, "double")("shares"))
