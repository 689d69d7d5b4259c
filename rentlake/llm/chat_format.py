r"""Chat training text from conversation turns, with a loss mask.

Template of a turn: ``<|im_start|>role\ntext<|im_end|>\n``.  Control strings
of common chat templates inside a text are escaped by one backslash after
their first character (``<|`` becomes ``<\|``); those that already carry
backslashes get one more, so the escape is always undone exactly.

A batch of turns is assembled as columns of bytes: segment lengths give the
offset of every header, text and end mark in one preallocated Arrow buffer,
and numpy copies each kind of segment there in a single step.  Turns stream
through a task in order, so a conversation of any length needs no more memory
than a batch; it is written as successive chunks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.batches import by_bytes
from rentlake.llm.statistics import text_bytes

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"
_ESCAPE = rf"([<\[])(\\*){_CONTROL}"
_UNESCAPE = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
CHUNKS = "conv_id long, chunk long, text string, loss array<struct<begin: long, end: long>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _ESCAPE, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def _role_line(role: str) -> str:
    return escape(pa.array([role.replace("\\", "\\\\").replace("\n", "\\n")]))[0].as_py()


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(line))


def _copy(out: np.ndarray, begins: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> None:
    """Copy successive segments of ``data`` to the places where each begins."""
    before = np.cumsum(lengths) - lengths
    out[np.repeat(begins - before, lengths) + np.arange(len(data))] = data


def format_turns(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, pa.Buffer, np.ndarray]:
    """Turn offsets, the formatted bytes and the offset of every turn's text."""
    coded = roles.dictionary_encode()
    headers = [f"{START}{_role_line(role)}\n".encode() for role in coded.dictionary.to_pylist()]
    codes = coded.indices.to_numpy()
    header_lengths = np.array([len(header) for header in headers], np.int64)[codes]
    offsets, data = text_bytes(escape(texts))
    lengths, end = np.diff(offsets), np.frombuffer(END.encode(), np.uint8)

    turns = np.concatenate(([0], np.cumsum(header_lengths + lengths + len(end))))
    buffer = pa.allocate_buffer(int(turns[-1]))
    out = np.frombuffer(buffer, np.uint8)
    _copy(out, turns[:-1], header_lengths, np.frombuffer(b"".join(headers[code] for code in codes), np.uint8))
    _copy(out, turns[:-1] + header_lengths, lengths, data)
    _copy(out, turns[1:] - len(end), np.full(len(lengths), len(end)), np.tile(end, len(lengths)))
    return turns, buffer, turns[:-1] + header_lengths


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted chunks of every conversation, with the character ranges to train on.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Rows are ordered by turn (NULL first), then role and
    text; repeated rows stay.  A NULL role or text is empty, and rows without
    a ``conv_id`` form one conversation.  Chunks of a conversation follow each
    other in one partition; ``loss`` holds the ranges of assistant texts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = 0
        for batch in by_bytes(batches, "text"):
            begins, buffer, texts = format_turns(batch.column("role"), batch.column("text"))
            trained = pc.equal(batch.column("role"), TRAINED_ROLE).to_numpy(zero_copy_only=False)
            characters = np.concatenate(([0], np.cumsum((np.frombuffer(buffer, np.uint8) & 0xC0) != 0x80)))
            conv_id = pc.fill_null(batch.column("conv_id"), np.iinfo(np.int64).min).to_numpy()
            edges = np.concatenate(([0], np.flatnonzero(conv_id[1:] != conv_id[:-1]) + 1, [len(conv_id)]))
            first = characters[np.repeat(begins[edges[:-1]], np.diff(edges))]
            loss = pa.StructArray.from_arrays(
                [
                    pa.array((characters[texts] - first)[trained]),
                    pa.array((characters[begins[1:] - len(END)] - first)[trained]),
                ],
                ["begin", "end"],
            )
            before = np.concatenate(([0], np.cumsum(trained)))
            formatted = pa.Array.from_buffers(
                pa.string(), len(edges) - 1, [None, pa.py_buffer(begins[edges].astype(np.int32)), buffer]
            )
            arrays = [
                batch.column("conv_id").take(pa.array(edges[:-1])),
                pa.array(np.arange(chunk, chunk + len(edges) - 1)),
                formatted,
                pa.ListArray.from_arrays(pa.array(before[edges], pa.int32()), loss),
            ]
            chunk += len(edges) - 1
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "chunk", "text", "loss"])

    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.drop("turn").mapInArrow(write, CHUNKS)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn of a formatted chunk."""
    for turn in text.split(END)[:-1]:
        role, _, said = turn.removeprefix(START).partition("\n")
        yield _role_of(role), unescape(said)


def conversation_digests(chunks: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, text under the loss mask and length of each.

    ``chunks`` is what ``format_conversations`` returns, in its partitions.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None

        def digest() -> list[pa.Array]:
            n_turns, turns, loss_chars, loss, formatted = state
            row = [current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return [pa.array([value], kind) for value, kind in zip(row, types, strict=True)]

        names = [field.split()[0] for field in DIGESTS.split(", ")]
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    if state:
                        done.append(digest())
                    current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["text"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    text = unescape(row["text"][span["begin"] : span["end"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(row["text"])
            if done:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(column) for column in zip(*done, strict=True)], names)
        if state:
            yield pa.RecordBatch.from_arrays(digest(), names)

    return chunks.mapInArrow(read, DIGESTS)
