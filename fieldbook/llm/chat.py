r"""Conversations as training text with turn marks and a loss mask.

A turn reads ``<|im_start|>role\ntext<|im_end|>\n``.  Inside texts and roles
every ``<|`` gets a backslash (``<\|``), and those already written so get one
more, so no text can imitate a mark and the original can be restored.

Whole batches are assembled at once: lengths, running offsets and scatter
indices are arrays, and all bytes go into one preallocated buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
PIECE_SCHEMA = "conv_id long, piece long, formatted string, loss array<struct<start:long,length:long>>"


def escaped(text: Column) -> Column:
    r"""``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: Column) -> Column:
    """A role on one line: backslashes are doubled and line breaks written as ``\\n``."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


def _bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings and where each begins, with the end last."""
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), at


def assemble(role: pa.Array, text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Formatted bytes of all turns, where each turn begins (end last) and where its text begins."""
    parts = [_bytes(role), _bytes(text)]
    marks = [np.frombuffer(m.encode(), np.uint8) for m in (START, "\n", END)]
    sizes = [np.diff(at) for _, at in parts]
    begin = np.append(0, np.cumsum(sizes[0] + sizes[1] + sum(map(len, marks))))
    role_at = begin[:-1] + len(marks[0])
    text_at = role_at + sizes[0] + len(marks[1])
    out = np.empty(begin[-1], np.uint8)
    for mark, at in zip(marks, (begin[:-1], role_at + sizes[0], text_at + sizes[1]), strict=True):
        out[at[:, None] + np.arange(len(mark))] = mark
    for (data, source), size, at in zip(parts, sizes, (role_at, text_at), strict=True):
        out[np.repeat(at - source[:-1], size) + np.arange(source[0], source[-1])] = data[source[0] : source[-1]]
    return out, begin, text_at


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted conversations in order, each in one or more consecutive pieces.

    A conversation that doesn't fit into one batch continues in the next
    piece, so no task holds a whole conversation of any length.  ``loss``
    gives the bytes of ``formatted`` that hold the assistant's texts.  Turns
    are ordered by ``turn``, ties by role and text.  Null roles and texts are
    empty; rows without ``conv_id`` form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", _role_line(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"), (F.col("role") == LEARNED_ROLE).alias("learned"))
    )
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, piece = object(), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, role, text, learned = batch.columns
            out, begin, text_at = assemble(role, text)
            size = np.diff(_bytes(text)[1])
            known, value = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            first = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (known[1:] != known[:-1])))
            edges = np.append(first, len(ids))
            whole = pa.StringArray.from_buffers(len(first), pa.py_buffer(begin[edges].astype(np.int32)), pa.py_buffer(out))
            loss = np.flatnonzero(learned.to_numpy(zero_copy_only=False))
            owner = np.searchsorted(first, loss, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(text_at[loss] - begin[first[owner]]), pa.array(size[loss])], fields=list(span))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(first) + 1)), pa.int32()), spans)
            convs = ids.take(pa.array(first))
            pieces = np.zeros(len(first), np.int64)
            pieces[0] = piece + 1 if convs[0].as_py() == last else 0
            last, piece = convs[-1].as_py(), int(pieces[-1])
            yield pa.RecordBatch.from_arrays([convs, pa.array(pieces), whole, lists], ["conv_id", "piece", "formatted", "loss"])

    return ordered.mapInArrow(run, PIECE_SCHEMA)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of formatted text."""
    turns = (part.removesuffix(END).split("\n", 1) for part in formatted.split(START)[1:])
    return [(_role(role), unescaped(text)) for role, text in turns]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe each one as read back from its formatted text."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, n, chars, loss_chars, all_turns, loss = None, 0, 0, 0, None, None

        def row() -> list:
            return [open_id, n, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

        for batch in batches:
            done = []
            for conv in batch.to_pylist():
                if conv["piece"] == 0:
                    if all_turns:
                        done.append(row())
                    open_id, n, chars, loss_chars, all_turns, loss = conv["conv_id"], 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                data = conv["formatted"].encode()
                chars += len(conv["formatted"])
                for role, text in read_turns(conv["formatted"]):
                    n += 1
                    all_turns.update(f"{role}\n{text}\n".encode())
                for span in conv["loss"]:
                    text = unescaped(data[span["start"] : span["start"] + span["length"]].decode())
                    loss_chars += len(text)
                    loss.update(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
        if all_turns:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row(), kinds, strict=True)], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).mapInArrow(run, schema)
