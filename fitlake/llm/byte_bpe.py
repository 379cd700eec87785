"""Byte-level BPE encoding and decoding as a tree reduction.

Texts are cut by the vocabulary's split pattern; each match is encoded on its own.
The encodings of byte strings form a monoid: two halves are encoded recursively and
joined. Joining re-encodes a window around the seam, one token of each side at first
and twice as many each time, until its outermost tokens come out unchanged.

Then nothing outside the window can change. A sequence of tokens is the encoding of
its bytes exactly if each pair of neighbours is the encoding of the pair's bytes: the
first merge across a border would happen in the pair alone, too. Pairs outside the
window are neighbours in one of the halves, and so are those at its two ends.

Decoding joins the bytes of tokens in blocks, and the blocks pair by pair up the tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies of English origin cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encodings of this many matches, parts and pairs of tokens are remembered in a Python process.
REMEMBERED = 600_000
#: The rank of byte strings that are no token.
NO_TOKEN = 1 << 32
#: Tokens whose bytes are joined at once when decoding.
DECODED_BLOCK = 4_096


class _Remembered(dict):
    """Results of ``compute`` by argument; it starts anew when it is full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


class Vocabulary:
    """Token ids by their bytes; a lower id is merged earlier. All 256 bytes must be tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.matches = regex.compile(pattern).findall
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.of_match, self.of_part, self.of_pair = map(_Remembered, (self._match, self._merged, self._window))

    def __reduce__(self):
        return Vocabulary, (self.ranks, self.pattern)

    def _match(self, match: str) -> bytes:
        """The encoding of a match of the split pattern, four bytes a token, which are quick to join."""
        data = match.encode("utf-8", "surrogatepass")
        whole = self.ranks.get(data)
        return np.array(self._reduced(data) if whole is None else (whole,), dtype=np.int32).tobytes()

    def _reduced(self, data: bytes) -> tuple[int, ...]:
        """Halves encoded recursively and joined; short byte strings repeat too often to be cut further."""
        if len(data) <= 5:
            return self.of_part[data]
        half = len(data) // 2
        return self.join(self._reduced(data[:half]), self._reduced(data[half:]))

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two byte strings together, from the encodings of each."""
        if not left or not right:
            return left or right
        seam = left[-1:] + right[:1]
        window, size = self.of_pair[seam], 1
        if window == seam:
            return left + right
        while not (
            (size >= len(left) or window[0] == left[-size]) and (size >= len(right) or window[-1] == right[size - 1])
        ):
            size *= 2
            window = self._window(left[-size:] + right[:size])
        return left[:-size] + window + right[size:]

    def _window(self, tokens: tuple[int, ...]) -> tuple[int, ...]:
        return self._merged(b"".join(map(self.bytes_of.__getitem__, tokens)))

    def _merged(self, data: bytes) -> tuple[int, ...]:
        """The encoding of a few bytes: the pair of lowest rank is merged first, the leftmost of equal ones."""
        rank, parts = self.ranks.get, [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(a + b, NO_TOKEN) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (least := min(pairs)) < NO_TOKEN:
            at = pairs.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], NO_TOKEN)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], NO_TOKEN)
        return tuple(self.ranks[p] for p in parts)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of ``text``; a null text has none."""
        return np.frombuffer(b"".join(map(self.of_match.__getitem__, self.matches(text or ""))), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        ids = list(ids)
        level = [b"".join(map(self.bytes_of.__getitem__, ids[i : i + DECODED_BLOCK])) for i in range(0, len(ids), DECODED_BLOCK)]
        while len(level) > 1:
            level = [b"".join(level[i : i + 2]) for i in range(0, len(level), 2)]
        return level[0] if level else b""


def read_vocabulary(path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """The vocabulary of a rank file: a line for each token, its bytes in base 64 and its rank.

    Without ``path``, it is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)


class Tokenizer:
    """A vocabulary as column functions. It is sent to the executors once; its size does not depend on the data."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self.sent = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column | str) -> Column:
        """Token ids (array of int) of every whole text; none for null and empty ones. Special tokens are ordinary text."""
        sent = self.sent

        def run(texts: pd.Series) -> pd.Series:
            return pd.Series(list(map(sent.value.encode, texts)), dtype=object)

        return F.pandas_udf(run, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes (binary) of every array of token ids; cast them to string to read them. Null arrays give none."""
        sent = self.sent

        def run(arrays: pd.Series) -> pd.Series:
            return pd.Series([b"" if a is None else sent.value.decode(np.asarray(a).tolist()) for a in arrays], dtype=object)

        return F.pandas_udf(run, "binary")(ids)
