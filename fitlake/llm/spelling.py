"""Spelling variants of words, grouped under the form that is far more common.

Two words are near if they differ by one inserted, deleted or replaced letter. Taken as
multisets of letters, written as binary vectors (the first a, the second a, ...), such
words have a Hamming distance of at most two. PartEnum signatures find all of these
exactly: the letters are dealt into four parts, and two differences leave at least two
parts untouched, so the words agree on one of the six pairs of parts. Near words also
share the first or the last half of the shorter one, which keeps groups of equal
signatures small. Words that share a signature are joined and verified.

Every word keeps a hash of each of its parts, so a pair of words knows the first
signature that it shares and is counted there only. Everything is expressed in SQL functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitlake.plans.workspace import saved

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as common as a word its form must be.
DOMINANCE = 10

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ACCENTED = "".join(map(chr, range(0xC0, 0x100)))
#: Letters from common to rare, dealt out so that each part has a like share of them.
BY_FREQUENCY = "entaiohrsulcdfgbmzwyqxvpkj" + ACCENTED
PARTS = ["".join(c for i, c in enumerate(BY_FREQUENCY) if (i % 8 in (part, 7 - part))) for part in range(4)]
#: The bits of each pair of parts in a number that has 16 bits for every part, as signed longs.
MASKS = [sum(0xFFFF << 16 * part for part in pair) - (1 << 64) * (3 in pair) for pair in combinations(range(4), 2)]


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts: runs of letters up to U+00FF, with A-Z in lower case.

    Words of fewer than ``min_length`` letters or ``min_count`` occurrences are left out.
    """
    # A run shorter than that does not match, and a longer one matches as a whole.
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).groupBy(F.translate("run", UPPER, LOWER).alias("word"))
    return words.agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _half(length: Column) -> Column:
    """How many letters a word of this length shares at its start or end with every near word that is not shorter."""
    return F.floor((length - 1) / 2).cast("int")


def _signatures(words: DataFrame, min_length: int) -> DataFrame:
    """A row for each signature of each word: ``key``, and ``place``, a number for the pair of parts, the half and its size that it is made of.

    ``parts`` has a hash of 16 bits for each part. The shared half is that of the shorter
    word of a pair, which this one or the other may be.
    """
    sorted_letters = F.array_join(F.array_sort(F.split("word", "")), "")
    others = ["".join(c for c in BY_FREQUENCY if c not in part) for part in PARTS]
    hashes = [F.shiftleft(F.hash(F.translate("letters", o, "")).cast("long").bitwiseAND(F.lit(0xFFFF)), 16 * i) for i, o in enumerate(others)]
    parts = words.select("word", "n", F.explode(F.array(sorted_letters)).alias("letters")).select(
        "word", "n", F.explode(F.array(reduce(Column.bitwiseOR, hashes))).alias("parts")
    )
    own, shorter = _half(F.length("word")), _half(F.greatest(F.length("word") - 1, F.lit(min_length)))
    sized = parts.select("*", F.explode(F.array_distinct(F.array(own, shorter))).alias("size"))
    made = []
    for half, shared in enumerate((F.substring(F.col("word"), F.lit(1), F.col("size")), F.right("word", "size"))):
        for pair, mask in enumerate(MASKS):
            key = F.xxhash64(F.lit(pair), F.lit(half), F.col("parts").bitwiseAND(F.lit(mask)), shared)
            made.append(F.struct(key.alias("key"), (12 * F.col("size") + 2 * pair + half).alias("place")))
    return sized.select("word", "n", "parts", F.explode(F.array(*made)).alias("s")).select("word", "n", "parts", "s.*")


def near_words(words: DataFrame, min_length: int = 1) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of ``words`` (``word``, ``n``) that differ by one letter, in both directions.

    No word may be shorter than ``min_length``; knowing that saves signatures.
    """
    signatures = _signatures(words, min_length)
    one, two = signatures.alias("a"), signatures.alias("b")
    size = _half(F.least(F.length("a.word"), F.length("b.word")))
    same_start = F.substring(F.col("a.word"), F.lit(1), size) == F.substring(F.col("b.word"), F.lit(1), size)
    differing = F.col("a.parts").bitwiseXOR(F.col("b.parts"))
    first_pair = F.coalesce(*(F.when(differing.bitwiseAND(F.lit(mask)) == 0, 2 * pair) for pair, mask in enumerate(MASKS)))
    first_place = 12 * size + first_pair + F.when(same_start, 0).otherwise(1)
    pairs = one.join(two, (F.col("a.key") == F.col("b.key")) & (F.col("a.place") == F.col("b.place"))).filter(
        (F.col("a.word") < F.col("b.word")) & (F.col("a.place") == first_place) & (F.levenshtein("a.word", "b.word", 1) == 1)
    )

    def row(word: str, near: str) -> Column:
        return F.struct(F.col(f"{word}.word").alias("word"), F.col(f"{near}.word").alias("near"), F.col(f"{near}.n").alias("near_n"))

    return pairs.select(F.explode(F.array(row("a", "b"), row("b", "a"))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form from each word on.

    Every step doubles how far a word sees. Forms are ever more common, so chains are short.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        roots = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """Every word of the texts with the more common word that it is probably a variant of.

    Returns ``word``; ``form``, its near word that occurs most often (the first by code
    point of equal ones), if ``dominance`` times as often as the word itself; ``root``, the
    last of the forms from there on, or the word; ``n``; ``n_near``, how many words are
    near; and ``form_n``. Null texts have no words, an empty table gives an empty
    result, and other columns are ignored.
    """
    words = saved(word_counts(docs, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = saved(near_words(words, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best), "near-words")
    likely = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    has_form = F.col("form_n") >= dominance * F.col("n")
    formed = likely.select(
        "word", F.when(has_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n"),
    )
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
