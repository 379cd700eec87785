"""Conversation repair, spelling variants and tokens, on made-up rows, each against a plain recomputation."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
import tiktoken

from fitlake.llm import byte_bpe, conversation_repair, queries, spelling

TURNS = "conv_id long, turn long, role string, text string, cost string"


def _plain_repair(turns):
    """Every edit of every turn, and up to one inserted turn at each place."""
    best = None
    legal = {"K": 0, "R": 1, "D": 2}
    for gaps in product((False, True), repeat=len(turns) + 1):
        for edits in product(*("D" if fault in ("blank", "duplicate") else "DKR" for _, fault in turns)):
            cost, roles, audit = 5 * sum(gaps), "", ""
            for i, edit in enumerate([*edits, ""]):
                if gaps[i]:
                    roles, audit = roles + "?", audit + "I"
                if edit:
                    initial, fault = turns[i]
                    cost += legal[edit] + 5 * (edit != "D" and fault == "truncated")
                    audit += edit
                    roles += {"D": "", "K": initial or "-", "R": "?"}[edit]
            rest = roles[1:] if roles.startswith("s") else roles
            fits = len(rest) % 2 == 0 and all(r in ("?", "ua"[i % 2]) for i, r in enumerate(rest)) and (rest or not roles)
            if fits and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


def test_cheapest_repair_equals_trying_all():
    rng = random.Random(5)
    for _ in range(250):
        turns = [(rng.choice(["u", "a", "s", "x", ""]), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 5))]
        assert conversation_repair.cheapest(turns) == _plain_repair(turns), turns


def test_long_conversations_are_repaired():
    rng = random.Random(6)
    turns = [(rng.choice("uuaaas"), rng.choice(["", "", "blank", "truncated"])) for _ in range(20_000)]
    cost, audit = conversation_repair.cheapest(turns)
    assert 0 < cost < 40_000 and len(audit) - audit.count("I") == 20_000


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello.", "x"), (1, 1, "assistant", "Hello.", "x"), (1, 5, "user", "Bye", "x"),
        (2, None, None, None, "x"), (3, None, "user", "What?", "x"), (3, 7, "system", "Be brief.", "x"), (None, 1, "user", "Lost.", "x"),
        (4, 0, "assistant", "Sure!\n", "x"), (5, 0, "user", "Long. " * 200_000, "x"),
    ]
    found = {r["conv_id"]: r for r in conversation_repair.repair(spark.createDataFrame(rows, TURNS)).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    one = found[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"], one["cost"], one["audit"]) == (3, 0, 1, 1, 1, 4, "KKDD")
    assert [tuple(t) for t in one["repaired"]] == [("user", "Hi."), ("assistant", "Hello.")]
    assert (found[2]["blank"], found[2]["gaps"], found[2]["audit"], found[2]["repaired"]) == (1, 0, "D", [])
    assert (found[3]["illegal"], found[3]["audit"], [t["role"] for t in found[3]["repaired"]]) == (1, "KR", ["user", "assistant"])
    assert found[4]["audit"] == "D" and found[5]["cost"] == 2
    assert conversation_repair.repair(spark.createDataFrame([], TURNS)).count() == 0


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    words = ["training", "Trainings", "straßenbahn", "élèves", "élèvess", "bananas", "aaaaaaaa"]
    texts = []
    for _ in range(400):
        word = rng.choice(words)
        for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 2])):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "x", "É", "n"]) + word[at + rng.randint(0, 1) :]
        texts.append(f"{word} " * rng.choice([1, 2, 2, 30]))
    rows = [(i, t, 1) for i, t in enumerate([*texts, None, "", "short words only", "TRAINING " * 3_000])]
    runs = Counter()
    for _, text, _ in rows:
        for run in "".join(c if "a" <= c <= "z" or "A" <= c <= "Z" or "À" <= c <= "ÿ" else " " for c in text or "").split(" "):
            runs["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    counts = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    schema = "doc_id long, text string, n int"
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(rows, schema)).collect()}
    assert found == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[f] for f in form.values() if f)  # some chain has more than one step
    assert spelling.spelling_variants(spark.createDataFrame([], schema)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary()


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_tokens_equal_those_of_a_usual_encoder(vocabulary, reference):
    rng = random.Random(9)
    texts = ["".join(rng.choice("ab etshn'rled01\n\t  éñü漢😀|<>-_=́") for _ in range(rng.randint(0, 60))) for _ in range(1_000)]
    texts += ["a" * 5_000, "-" * 3_001, " " * 999 + "x", "=-" * 2_000, "abcabcd" * 700, "<|endoftext|>", "we'll they'RE"]
    for text in texts:
        ids = vocabulary.encode(text).tolist()
        assert ids == reference.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_joined_halves_equal_the_whole(vocabulary):
    data = ("unbelievable" * 9).encode()
    whole = vocabulary._merged(data)
    for at in range(len(data) + 1):
        assert vocabulary.join(vocabulary._merged(data[:at]), vocabulary._merged(data[at:])) == whole


def test_token_columns(spark, vocabulary, reference):
    rows = [(1, "Hello wörld", 5), (2, None, 5), (3, "", 5), (4, "word " * 300_000, 5), (None, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    tokenizer = byte_bpe.Tokenizer(spark, vocabulary)
    encoded = docs.select("text", tokenizer.encode("text").alias("ids"))
    for row in encoded.select("text", "ids", tokenizer.decode("ids").cast("string").alias("back")).collect():
        assert row["ids"] == reference.encode_ordinary(row["text"] or "") and row["back"] == (row["text"] or "")
    digests = {r["doc_id"]: r["n_tokens"] for r in queries.digests_of_tokens(docs, tokenizer).collect()}
    assert digests == {i: len(reference.encode_ordinary(t or "")) for i, t, _ in rows}
    assert queries.digests_of_tokens(docs.limit(0), tokenizer).count() == 0
