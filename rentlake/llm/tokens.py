"""Token ids of whole texts, encoded once per distinct piece of text.

A byte-level BPE tokenizer never lets a token run from a visible character
into following white space, nor from a letter into a following mark or digit,
so a text may be cut there and each piece encoded on its own with the same
result.  Natural text repeats such pieces (mostly single words) many times;
each distinct one goes to the tokenizers library once and its ids are gathered
with numpy for every place it occurs.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 0
# Second-last bytes of the multi-byte white space characters in UTF-8.
_WIDE_SPACE = np.isin(np.arange(256), [0x9A, 0x80, 0x81, 0xC2])
_ASCII_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_ASCII_MARK = np.array([0x21 <= b < 0x7F and not chr(b).isalpha() for b in range(256)])


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE spells each byte as one printable character: printable
    Latin-1 bytes as themselves, the others counted up from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: 0x100 + k for k, b in enumerate(others)}


_SPELLING = _byte_letters()
_SPACE = chr(_SPELLING[0x20])


def _pieces(texts: pa.Array, special: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Pieces of all texts in order, and the number of pieces before each text.

    Strings of special tokens are pieces of their own.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    edges = offsets.astype(np.int64) - first
    cut = np.zeros(len(data) + 1, bool)
    space = np.flatnonzero(_ASCII_SPACE[data])
    space = space[space >= 2]
    before, second = data[space - 1], data[space - 2]
    cut[space] = ((before > 0x20) & (before < 0x80)) | ((before >= 0x80) & ~_WIDE_SPACE[second])
    mark = np.flatnonzero(_ASCII_MARK[data])
    mark = mark[mark >= 2]
    before, second = data[mark - 1], data[mark - 2]
    accented = (second == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    cut[mark] = _ASCII_LETTER[before] | accented
    raw = data.tobytes() if special else b""
    for string in special:
        begin = raw.find(string)
        while begin >= 0:
            end = begin + len(string)
            if np.searchsorted(edges, begin, "right") == np.searchsorted(edges, end, "left"):  # not across two texts
                cut[begin + 1 : end] = False
                cut[[begin, end]] = True
            begin = raw.find(string, end)
    cut[edges] = True
    cut[len(data)] = False
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return np.searchsorted(starts, edges), pieces


class TextEncoder:
    """Encodes Arrow string arrays with a byte-level BPE file of the tokenizers library.

    ``keep`` bounds the remembered pieces of a task; beyond it they are
    forgotten and encoded anew, so memory stays bounded and ids never change.
    Strings of special tokens inside a text have the special token's id, as in the library.
    """

    def __init__(self, path: str, keep: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._model = self._tokenizer.model
        self._keep = keep
        self._forget()

    def _forget(self) -> None:
        self._place: dict[bytes, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._bounds = np.zeros(1 << 14, np.int64)

    def _encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode("utf-8")
        if text.removeprefix(" ").isalpha():  # one word: only the merges are left to apply
            plain = text.replace(" ", _SPACE) if text.isascii() else piece.decode("latin-1").translate(_SPELLING)
            return [token.id for token in self._model.tokenize(plain)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, pieces: list[bytes]) -> None:
        encoded = [self._encode_piece(piece) for piece in pieces]
        known = len(self._place)
        ends = self._bounds[known] + np.cumsum([len(ids) for ids in encoded])
        flat = np.array(list(chain.from_iterable(encoded)), np.uint32)
        while known + len(pieces) >= len(self._bounds):
            self._bounds = np.concatenate((self._bounds, np.zeros_like(self._bounds)))
        while ends[-1] > len(self._ids):
            self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
        self._ids[self._bounds[known] : ends[-1]] = flat
        self._bounds[known + 1 : known + 1 + len(pieces)] = ends
        self._place.update(zip(pieces, range(known, known + len(pieces)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and flat ids of all texts; each text ends with END_ID, null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        before, pieces = _pieces(texts, self._special)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._place) > self._keep:
            self._forget()
        if fresh := [piece for piece in distinct if piece not in self._place]:
            self._learn(fresh)
        place = np.fromiter((self._place[piece] for piece in distinct), np.int64, len(distinct))
        place = place[coded.indices.to_numpy()]
        lengths = self._bounds[place + 1] - self._bounds[place]
        total = np.concatenate(([0], np.cumsum(lengths)))
        ids = self._ids[np.repeat(self._bounds[place] - total[:-1], lengths) + np.arange(total[-1])]
        ends = total[before]
        return ends + np.arange(len(ends)), np.insert(ids, ends[1:], np.uint32(END_ID))


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker, kept between its tasks."""
    return TextEncoder(path)
