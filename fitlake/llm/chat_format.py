"""Conversations as training text with a loss mask, assembled column by column.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>``
and a line break. Control strings inside roles and texts are escaped reversibly:
a backslash is put before the bar of ``<|``, and one more where there are some.

Rows arrive sorted by conversation and turn. For a batch, the lengths of all
segments (headers, texts, ends) give their offsets by a running sum, and numpy
copies the bytes of each into one preallocated buffer, which Arrow takes as the
result column without another copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*)\|")

SCHEMA = "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>"


def _escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column, r"<(\\*)\|", r"<\\\1|")


def _escape_role(column: pa.Array) -> pa.Array:
    """A role must stay on its line: backslashes and line breaks are spelled out."""
    return _escape(pc.replace_substring(pc.replace_substring(column, "\\", "\\\\"), "\n", "\\n"))


def unescape(text: str) -> str:
    """The text that was escaped."""
    return _ESCAPED.sub(r"<\1|", text)


def _unescape_role(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and bytes of a large_string column without nulls."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets[:-1], np.diff(offsets), np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)


def _scatter(out: np.ndarray, places: np.ndarray, column: pa.Array) -> None:
    """Copy value i of ``column`` to ``out`` from ``places[i]`` on, all values at once."""
    starts, lengths, data = _bytes(column)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(places, lengths) + within] = data[np.repeat(starts, lengths) + within]


def assemble(batch: pa.Table, loss_role: str = "assistant") -> pa.RecordBatch:
    """One formatted row per run of equal ``conv_id`` in ``batch`` (conv_id, role, text)."""
    ids = batch["conv_id"].combine_chunks().to_numpy(zero_copy_only=False)
    role, text = (pc.fill_null(batch[c].combine_chunks().cast(pa.large_string()), "") for c in ("role", "text"))
    start, line, nothing = (pa.scalar(s, pa.large_string()) for s in (START, "\n", ""))
    headers = pc.binary_join_element_wise(start, _escape_role(role), line, nothing)
    texts, ends = _escape(text), pa.array([END] * len(ids), pa.large_string())
    parts = (headers, texts, ends)
    lengths = np.column_stack([_bytes(p)[1] for p in parts])
    places = (np.cumsum(lengths) - lengths.ravel()).reshape(-1, 3)
    out = np.empty(lengths.sum(), dtype=np.uint8)
    for i, part in enumerate(parts):
        _scatter(out, places[:, i], part)
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    offsets = np.append(places[first, 0], len(out))
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out))
    # The loss mask counts code points, as the text's readers do.
    chars = np.column_stack([pc.utf8_length(p).to_numpy() for p in parts])
    ahead = (np.cumsum(chars) - chars.ravel()).reshape(-1, 3)
    base = np.repeat(ahead[first, 0], np.diff(np.append(first, len(ids))))
    learned = pc.equal(role, loss_role).to_numpy(zero_copy_only=False)
    spans = np.append(0, np.cumsum(np.add.reduceat(learned.astype(np.int32), first))).astype(np.int32)
    starts = (ahead[:, 1] - base)[learned]
    masks = [pa.ListArray.from_arrays(pa.array(spans), pa.array(v)) for v in (starts, starts + chars[learned, 1])]
    return pa.RecordBatch.from_arrays([pa.array(ids[first]), formatted.cast(pa.string()), *masks], names=["conv_id", "formatted", "loss_starts", "loss_ends"])


def _assembled(loss_role: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            if not len(rows):
                continue
            ids = rows["conv_id"].combine_chunks().to_numpy(zero_copy_only=False)
            last = int(np.flatnonzero(ids == ids[-1])[0])  # the last conversation may go on in the next batch
            if last:
                yield assemble(rows.slice(0, last), loss_role)
            waiting = rows.slice(last)
        if waiting is not None and len(waiting):
            yield assemble(waiting, loss_role)

    return run


def format_conversations(conversations: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted``, ``loss_starts`` and ``loss_ends`` of every conversation.

    Turns are in order of ``turn``, equal ones by role and text, nulls first; null
    roles and texts are empty. The loss mask is given as spans of code points, one
    for each text of ``loss_role``. Rows without conv_id are left out.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text").filter("conv_id IS NOT NULL")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_assembled(loss_role), SCHEMA)
