"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: look-alike letters of other scripts, digits and symbols
written for letters become plain lower-case letters, everything else a space.
The lexicon is learned from labelled documents. A word counts once per document
that brings it in a new company (after another word than before), so copies of
one toxic document do not make all of its words toxic. Where words of a common stem
tell more together than any of them alone, the stem is a term too, written with a
star; so inflected and compound forms never seen before are found. Two-word phrases
that occur in harmless documents only are exceptions and do not count.

A document's score is a logistic function of its strongest term, the sum of its
terms, that sum by length, and its length, fitted on labelled documents that the
lexicon was not learned from.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.plans.workspace import saved

#: Letters of other scripts that look like the Latin letters below them.
LOOKALIKES = (
    "авеіјкморѕстухһԁԛԝαβεικνορτυχ",
    "abeijkmopsctyxhdqwabeiknoptux",
)
#: Digits and symbols commonly written for letters.
DIGITS = ("0134578", "oieastb")
SYMBOLS = {"@": "a", "$": "s", "!": "i"}

#: Phrases in which a term is harmless, whatever was learned.
HARMLESS_PHRASES = ("clown fish", "trash can", "trash bin", "white trash bag", "sore loser rule", "idiot proof")

#: The score of every document if there are no labels to learn from.
UNKNOWN = 0.01

#: Letters of the shortest stem.
MIN_STEM = 4

#: At most this many labelled documents are used to learn from.
TRAINING_DOCUMENTS = 12_000

_PLAIN = {i: " " for i in range(128) if not chr(i).isalnum()}
_PLAIN |= {ord(c): " " for c in "«»“”„‘’‚–—…·¡¿§©®™"}
_PLAIN |= {ord(c): None for c in "\u00ad\u200b\u200c\u200d\ufeff"}
_PLAIN |= str.maketrans(*LOOKALIKES) | str.maketrans(*DIGITS)
_INNER_SYMBOL = re.compile(r"(?<=[^\W\d_])[@$!](?=[^\W\d_])")


def fold(text: str | None) -> str:
    """``text`` as lower-case words with one space before, between and after them."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    if "@" in text or "$" in text or "!" in text:
        text = _INNER_SYMBOL.sub(lambda m: SYMBOLS[m[0]], text)
    return f" {' '.join(text.lower().translate(_PLAIN).split())} "


class Lexicon:
    """Weighted terms and harmless phrases in one Aho-Corasick automaton over folded text."""

    def __init__(self, terms: dict[str, float], phrases: Sequence[str] = ()):
        self.automaton = ahocorasick.Automaton()
        for term, weight in terms.items():
            # A stem ends inside a word; its match is reported one character earlier than that of a word.
            stem = term.endswith("*")
            self.automaton.add_word(f" {term[:-1]}" if stem else f" {term} ", (len(term) - 2 * stem, weight))
        for phrase in phrases:
            self.automaton.add_word(f" {phrase} ", (len(phrase), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """Strongest term, sum of terms, that sum by length, and length on a log scale."""
        folded = fold(text)
        hits, harmless = [], []
        if len(self.automaton):
            for end, (size, weight) in self.automaton.iter(folded):
                (harmless if weight is None else hits).append((end - size, end, weight))
        for start, end, _ in harmless:
            hits = [h for h in hits if h[0] < start or h[1] > end]
        # A word and its stems begin at the same place: the heaviest counts.
        hits = list({h[0]: h for h in sorted(hits, key=lambda h: h[2])}.values())
        words = max(1, folded.count(" ") - 1)
        total = sum(h[2] for h in hits)
        return (
            max((h[2] for h in hits), default=0.0),
            float(np.log1p(total)),
            total / words**0.5,
            float(np.log1p(words)) / 10,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Learned terms (words, and stems ending in a star) with their weights, harmless phrases, and the logistic function's weights (constant last)."""

    terms: dict[str, float]
    phrases: tuple[str, ...]
    weights: tuple[float, ...]


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, shrink: float = 0.5) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.diag([shrink] * (x.shape[1] - 1) + [1e-3])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _companies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's distinct pairs of a word and the word before it."""
    for frame in frames:
        rows = []
        for doc_id, toxic, text in zip(frame["doc_id"], frame["toxic"], frame["text"], strict=True):
            words = fold(text).split()
            rows += [(doc_id, toxic, word, before) for before, word in set(zip(["", *words], words, strict=False))]
        yield pd.DataFrame(rows, columns=["doc_id", "toxic", "word", "before"])


def _with_useful_stems(found: dict[str, float]) -> dict[str, float]:
    """``found`` without stems that weigh no more than a longer term they begin."""
    longer: dict[str, float] = {}
    for term, weight in found.items():
        for size in range(MIN_STEM, len(term.rstrip("*"))):
            stem = f"{term[:size]}*"
            longer[stem] = max(longer.get(stem, 0.0), weight)
    return {t: w for t, w in found.items() if not t.endswith("*") or w > longer.get(t, 0.0)}


def learn(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    min_documents: int = 4,
    min_weight: float = 1.5,
) -> ToxicityModel:
    """A model from ``docs`` and the 0/1 column ``toxic`` of ``labels`` by ``doc_id``.

    Learns from at most ``max_documents`` labelled documents, chosen by a hash of
    their id: three quarters for the lexicon, the rest for the logistic function.
    Words need ``min_documents`` toxic documents of their own, stems twice as many.
    Without labels of both kinds there is nothing to tell apart: every document then
    scores ``UNKNOWN``, as harmless.
    """
    chosen = (
        labels.filter("toxic IS NOT NULL")
        .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4)))
    )
    sample = saved(docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id"), "toxicity")
    pairs = saved(
        sample.filter("part > 0")
        .select("doc_id", "toxic", "text")
        .mapInPandas(_companies, "doc_id long, toxic int, word string, before string")
        .groupBy("word", "before")
        .agg(
            F.min(F.when(F.col("toxic") == 1, F.col("doc_id"))).alias("bad"),
            F.min(F.when(F.col("toxic") == 0, F.col("doc_id"))).alias("good"),
            F.count(F.when(F.col("toxic") == 0, 1)).alias("goods"),
        ),
        "toxicity",
    )
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        return ToxicityModel({}, HARMLESS_PHRASES, (0.0, 0.0, 0.0, 0.0, math.log(UNKNOWN / (1 - UNKNOWN))))
    base = min(max(share, 0.01), 0.99)
    odds = base / (1 - base)
    words = pairs.groupBy("word").agg(F.count_distinct("bad").alias("bad"), F.count_distinct("good").alias("good"))
    sizes = F.when(F.length("word") > MIN_STEM, F.sequence(F.lit(MIN_STEM), F.length("word") - 1))
    stems = F.transform(sizes, lambda n: F.concat(F.substring(F.col("word"), F.lit(1), n), F.lit("*")))
    counted = words.select(F.explode(F.concat(F.array("word"), F.coalesce(stems, F.array().cast("array<string>")))).alias("term"), "bad", "good")
    # Ten imaginary documents with the overall share of toxic ones keep rare words near weight zero.
    weight = F.log((F.sum("bad") + 10 * base) / (F.sum("good") + 10 * (1 - base)) / odds)
    needed = F.when(F.col("term").endswith("*"), 2 * min_documents).otherwise(min_documents)
    terms = _with_useful_stems({
        r["term"]: r["weight"]
        for r in counted.groupBy("term")
        .agg(weight.alias("weight"), F.sum("bad").alias("bads"))
        .filter((F.col("bads") >= needed) & (F.col("weight") >= min_weight))
        .collect()
    })
    found = pairs.filter("bad IS NULL AND before <> ''").filter(F.col("word").isin(list(terms))).filter(F.col("goods") >= 3)
    phrases = tuple(sorted({f"{r['before']} {r['word']}" for r in found.select("before", "word").collect()} | set(HARMLESS_PHRASES)))
    lexicon = Lexicon(terms, phrases)

    def measured(rows: DataFrame) -> np.ndarray:
        held = [(r["toxic"], *lexicon.features(r["text"])) for r in rows.select("toxic", "text").toLocalIterator()]
        return np.array(held, dtype=float).reshape(-1, 5)

    data = measured(sample.filter("part = 0"))
    if len(np.unique(data[:, 0])) < 2:  # so few labels that this part lacks one kind
        data = measured(sample)
    return ToxicityModel(terms, phrases, tuple(_logistic(data[:, 1:], data[:, 0]).tolist()))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``terms`` (matched weight in all) of every document.

    Null and empty texts score as a text without any term. Other columns are ignored.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon, weights = Lexicon(model.terms, model.phrases), np.array(model.weights)
        for frame in frames:
            x = np.array([lexicon.features(t) for t in frame["text"]], dtype=float).reshape(-1, 4)
            value = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": value, "terms": np.expm1(x[:, 1])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, score double, terms double")
