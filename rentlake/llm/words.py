"""Words and word shingles of Arrow text batches, as flat numpy arrays.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
Every helper returns flat values for a whole batch plus the offsets at which
each text begins, so that no per-word Python objects are made.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads close inputs over the whole range."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Offsets (one more than texts) and the words of all texts in order; null texts have none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    words = lists.flatten()
    full = pc.not_equal(words, "")
    kept = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)))
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return kept[ends], words.filter(full)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    coded = words.dictionary_encode()
    if not len(coded):
        return np.zeros(0, np.uint64)
    values = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return values[coded.indices.to_numpy()]


def window_hashes(offsets: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of n successive words, never across texts.

    A text with 1 to n - 1 words has its whole sequence as its one window.
    """
    counts = np.diff(offsets)
    windows = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate(([0], np.cumsum(windows)))
    starts = np.repeat(offsets[:-1] - out_offsets[:-1], windows) + np.arange(out_offsets[-1])
    ends = np.repeat(offsets[1:], windows)
    total = np.zeros(len(starts), np.uint64)
    padded = np.concatenate((hashes, np.zeros(n, np.uint64)))
    for k in range(n):
        word = np.where(starts + k < ends, padded[starts + k], np.uint64(0))
        total = mix(total * _MIX + word + np.uint64(k + 1))
    return out_offsets, total


def distinct_per_text(offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, with their offsets."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    first = np.ones(len(values), bool)
    first[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    counts = np.bincount(text[first], minlength=len(offsets) - 1)
    return np.concatenate(([0], np.cumsum(counts))), values[first]
