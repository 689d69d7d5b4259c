"""Plain statistics of whole texts, computed for an Arrow batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentlake.llm.words import hash_words, split_words, window_hashes

SYMBOLS = "#*$%&|<>"


def _table(members: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in members])


_BYTES = {
    "n_symbols": _table(SYMBOLS),
    "n_pipes": _table("|"),
    "n_shouts": _table("!?"),
    "n_stops": _table(".,;:"),
    "n_digits": _table("0123456789"),
    "n_capitals": _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_space": _table(" \t\n\v\f\r"),
    "n_breaks": _table("\n"),
    "n_inner": (np.arange(256) & 0xC0) == 0x80,  # later bytes of a character
}


def per_text(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's range."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of all texts; the array must hold no nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data


def text_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Offsets, places and text of all ``\\n``-separated lines that hold a word."""
    lists = pc.split_pattern(texts, "\n")
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    lines = lists.flatten()
    full = pc.not_equal(pc.ascii_trim_whitespace(lines), "").to_numpy(zero_copy_only=False)
    places = np.arange(len(lines)) - np.repeat(ends[:-1], np.diff(ends))
    kept = np.concatenate(([0], np.cumsum(full, dtype=np.int64)))
    return kept[ends], places[full], lines.filter(pa.array(full))


def repeated_before(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks each value that equals an earlier one of its text."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, text))  # stable: equal values stay in order
    again = np.zeros(len(hashes), bool)
    same = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    again[order[1:]] = same
    return again


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """One value per text and statistic; null texts count as empty.

    ``n_repeat_words`` counts the words inside any three-word window that the
    text holds at least twice.
    """
    texts = pc.fill_null(texts, "")
    offsets, data = text_bytes(texts)
    found = {name: per_text(offsets, table[data]) for name, table in _BYTES.items()}
    found["n_chars"] = np.diff(offsets) - found.pop("n_inner")
    found["word_chars"] = found["n_chars"] - found["n_space"]

    word_offsets, words = split_words(texts)
    hashes = hash_words(words)
    found["n_words"] = np.diff(word_offsets)
    found["n_new_words"] = found["n_words"] - per_text(word_offsets, repeated_before(word_offsets, hashes))
    twin = np.zeros(len(hashes), bool)
    twin[1:] = hashes[1:] == hashes[:-1]
    twin[word_offsets[:-1][found["n_words"] > 0]] = False
    found["n_twin_words"] = per_text(word_offsets, twin)

    window_offsets, windows = window_hashes(word_offsets, hashes, 3)
    n_windows = np.diff(window_offsets)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), n_windows)
    _, inverse, counts = np.unique(windows + text * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    begins = np.repeat(word_offsets[:-1] - window_offsets[:-1], n_windows) + np.arange(len(windows))
    covered = np.zeros(len(hashes) + 2, bool)
    repeated = begins[counts[inverse] > 1]
    for k in range(3):
        covered[repeated + k] = True
    found["n_repeat_words"] = per_text(word_offsets, covered[: len(hashes)])

    line_offsets, _, lines = text_lines(texts)
    found["n_lines"] = np.diff(line_offsets)
    found["n_dup_lines"] = per_text(line_offsets, repeated_before(line_offsets, hash_words(lines)))
    return found
