"""Helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose strings in ``column`` hold about ``size`` bytes.

    A text longer than that comes alone.  This bounds the memory of numpy
    work that needs several times the bytes of its texts.
    """
    for batch in batches:
        texts = batch.column(column)
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        steps = np.flatnonzero(np.diff((offsets[1:] - offsets[0]) // size)) + 1
        edges = [0, *steps.tolist(), len(texts)]
        for begin, end in zip(edges, edges[1:], strict=False):
            if end > begin:
                yield batch.slice(begin, end - begin)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a folder or file that Spark names by path or URI."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)
