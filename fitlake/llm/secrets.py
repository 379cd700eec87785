"""Credentials left in documents, with false findings removed by a random forest.

Candidates are whatever is assigned to a name like password or token, whole and of any
length, and long runs of letters, digits and key characters with at least one digit.
Their features are length, how the characters follow each other (changes of
kind, and how usual each pair of letters is), how much of them dictionary words
cover, what the document's path says, and how often the neighbouring words stood
beside real secrets. The forest is trained on labelled findings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}")
#: A name that credentials are given by, up to the sign that assigns the value, and how far before that sign it is looked for.
NAME = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|authorization|(?:api|access|private|auth|signing|encryption)[ _-]?key)"""
    r"""[\w-]*(?:\\?["'`])?[ \t]*\Z""",
    re.IGNORECASE,
)
NAME_CHARS = 80
ASSIGNED = re.compile(r"[=:][=>]?[ \t]*(?:(?:[Bb]earer|[Bb]asic)[ \t]+)?")
BEARER = re.compile(r"""[Bb](?:earer|EARER)[ \t]+(?=[^\s"']*[0-9])""")
#: A value in quotes, or up to white space; quotes and separators after it are not part of it.
VALUE = re.compile(r"""(["'`])(?P<quoted>(?:\\.|(?!\1)[^\\\n])+)\1|(?P<bare>[^\s"'`](?:\S*[^\s"'`,;)}\]])?)""")
#: The further words of a line that holds nothing but an assignment, such as a passphrase in a settings file.
MORE_WORDS = re.compile(r"(?:[ \t]+[^\s#=:]+)+(?=[ \t]*(?:#.*)?$)", re.MULTILINE)
#: What may stand on such a line before the name.
LINE_START = re.compile(r"[ \t]*(?:export[ \t]+|-[ \t]+)?[\w.-]*\Z")
CONTEXT = 40
#: At most this many labelled findings are used to learn from.
TRAINING_FINDINGS = 20_000
TREES, DEPTH = 40, 8

#: Parts of paths that hold examples rather than live settings.
EXAMPLE_PATHS = re.compile(r"test|example|sample|fixture|mock|docs?/|readme", re.IGNORECASE)

_WORD = re.compile(r"[^\W\d_]+")
_KINDS = str.maketrans({**{c: "d" for c in "0123456789"}, **{chr(i): "l" for i in range(97, 123)}, **{chr(i): "u" for i in range(65, 91)}})


@dataclass(frozen=True)
class Knowledge:
    """What the features need to know: usual letter pairs, dictionary words, and how secret a neighbour word is."""

    pairs: dict[str, float]
    words: frozenset[str]
    neighbours: dict[str, float]


def _near(before: str | None, after: str | None) -> tuple[str, str]:
    left, right = _WORD.findall((before or "").lower()), _WORD.findall((after or "").lower())
    return (left[-1] if left else "", right[0] if right else "")


def _known(findings: pd.DataFrame) -> Knowledge:
    """Learned from labelled findings: their surroundings are the dictionary."""
    seen = Counter(w for c in ("before", "after") for t in findings[c] for w in _WORD.findall((t or "").lower())[1:-1])
    pairs = Counter(p for w, n in seen.items() for p in zip(w, w[1:], strict=False) for _ in range(min(n, 3)))
    total = sum(pairs.values()) + 1
    beside, secret = Counter(), Counter()
    for before, after, label in zip(findings["before"], findings["after"], findings["is_secret"], strict=True):
        for word in set(_near(before, after)):
            beside[word] += 1
            secret[word] += int(label)
    share = findings["is_secret"].mean() if len(findings) else 0.5
    return Knowledge(
        {a + b: math.log((n + 1) / total) for (a, b), n in pairs.items()},
        frozenset(w for w, n in seen.items() if len(w) > 3 and n > 1),
        {w: (secret[w] + 5 * share) / (n + 5) for w, n in beside.items() if n > 2} | {"*": share},
    )


def _measures(value: str, before: str | None, after: str | None, path: str | None, known: Knowledge) -> list[float]:
    kinds, lower = value.translate(_KINDS), value.lower()
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    usual = [known.pairs.get(lower[i : i + 2], -15.0) for i in range(len(lower) - 1)]
    covered, at = 0, 0
    while at < len(lower) - 3:
        size = next((n for n in range(min(16, len(lower) - at), 3, -1) if lower[at : at + n] in known.words), 0)
        covered += size
        at += size or 1
    left, right = _near(before, after)
    tied = (before or "").rstrip(" \"'")[-1:]
    return [
        float(len(value)),
        changes / len(value),
        sum(usual) / max(1, len(usual)),
        covered / len(value),
        kinds.count("d") / len(value),
        kinds.count("u") / len(value),
        len(set(value)) / len(value),
        float(bool(EXAMPLE_PATHS.search(path or ""))),
        float(tied in ("=", ":")),
        known.neighbours.get(left, known.neighbours["*"]),
        known.neighbours.get(right, known.neighbours["*"]),
    ]


def _spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in ``text``; parts of an assigned word or quoted value are none of their own."""
    names = {m.end(): m.start() for m in BEARER.finditer(text)}
    for sign in ASSIGNED.finditer(text):
        if name := NAME.search(text, max(0, sign.start() - NAME_CHARS), sign.start()):
            names[sign.end()] = name.start()
    found, whole = set(), []
    at = 0
    for after, name_start in sorted(names.items()):
        if after < at or not (value := VALUE.match(text, after)):
            continue
        start, end = value.span("quoted" if value["quoted"] else "bare")
        whole.append((start, end))
        found.add((start, end))
        alone = LINE_START.match(text, text.rfind("\n", 0, name_start) + 1, name_start)
        if value["bare"] and alone and not CANDIDATE.match(text, start) and (more := MORE_WORDS.match(text, end)):
            found.add((start, more.end()))
        at = end
    next_whole = 0
    for run in CANDIDATE.finditer(text):
        while next_whole < len(whole) and whole[next_whole][1] <= run.start():
            next_whole += 1
        if next_whole == len(whole) or not whole[next_whole][0] <= run.start() or run.end() > whole[next_whole][1]:
            found.add(run.span())
    return sorted(found)


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id``, ``start``, ``value``, ``before``, ``after`` and ``path`` of every candidate in whole texts."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (doc_id, start, text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT], where)
                for doc_id, text, where in zip(frame["doc_id"], frame["text"], frame["path"], strict=True)
                for start, end in _spans(text or "")
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "value", "before", "after", "path"])

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.col(path).cast("string").alias("path"))
    return texts.mapInPandas(run, "doc_id long, start int, value string, before string, after string, path string")


def find_secrets(docs: DataFrame, findings: DataFrame, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``start``, ``value`` and ``score`` of every candidate that the forest takes for a secret.

    ``findings`` are labelled candidates: ``value``, ``before``, ``after``, ``path`` and
    ``is_secret`` (0 or 1). With findings of one label only there is nothing to tell
    apart, and all candidates or none are returned. Null texts hold no secret.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled = findings.select(*columns).filter("value <> '' AND is_secret IS NOT NULL")
    taken = labelled.orderBy(F.xxhash64(*columns), *columns).limit(TRAINING_FINDINGS).toPandas()
    known = _known(taken)

    def run(value: pd.Series, before: pd.Series, after: pd.Series, where: pd.Series) -> pd.Series:
        return pd.Series([_measures(*row, known) for row in zip(value, before, after, where, strict=True)], dtype=object)

    measured = array_to_vector(F.pandas_udf(run, "array<double>")("value", "before", "after", "path")).alias("features")
    found = candidates(docs, path)
    if taken["is_secret"].nunique() < 2:
        every = float(taken["is_secret"].max() or 0) if len(taken) else 0.0
        return found.select("doc_id", "start", "value", F.lit(every).alias("score")).filter(F.col("score") >= threshold)
    rows = docs.sparkSession.createDataFrame(taken).select(measured, F.col("is_secret").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(rows)
    scored = forest.transform(found.select("doc_id", "start", "value", measured))
    return scored.select("doc_id", "start", "value", vector_to_array("probability")[1].alias("score")).filter(F.col("score") >= threshold)
