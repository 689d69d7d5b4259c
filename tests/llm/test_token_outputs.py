"""Token files and sequence packing, against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rentlake.llm import packing, token_files
from rentlake.llm.batches import file_system
from rentlake.llm.tokens import TextEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: white space of all kinds, marks, a control string, repeats, a long text.
TEXTS = [
    None, "", " ", "a", " a b", "it's  ok\n\n x  y é é　 z  w", "\t\t", "don't <|endoftext|> 12 34!! ..  ",
    "x \x1c y\x85 z \r\n", "ñ   a×, é÷.", "a <|endoftext|> b", "x<|endoftext|><|endoftext|>", "cut <|endof", "text|> off  <|endoftext|>\n y", "same words", "same words", "Long text, with 3 marks! " * 4000,
]


def expected(text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(PATH)
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3 - 2, text, "x") for k, text in enumerate(TEXTS)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3).cache()


def test_encoder_gives_the_library_ids():
    offsets, ids = TextEncoder(PATH, keep=3).encode(pa.array(TEXTS))
    for k, text in enumerate(TEXTS):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == expected(text).tolist()


def test_special_strings_have_their_own_id():
    _, ids = TextEncoder(PATH).encode(pa.array(["a <|endoftext|> b"]))
    assert ids.tolist() == [64, 220, 50256, 275, 0]


def test_token_files_round_trip(spark, docs, tmp_path):
    manifest = token_files.write_token_files(docs, f"file://{tmp_path}/files", PATH)
    rows = token_files.token_digests(manifest, read_bytes=100).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, *range(-2, 3 * len(TEXTS) - 2, 3)]
    start = 0
    for row, text in zip(rows, ["no id", *TEXTS], strict=True):
        ids = expected(text)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
        store, name = file_system(row.file)
        with store.open_input_file(name) as stream:
            assert token_files.TokenFile(stream, stream.size()).tokens(row.frame)[0].tolist() == ids.tolist()


def test_damaged_frame_is_noticed(tmp_path):
    with open(tmp_path / "x.zst", "wb") as stream:
        writer = token_files.TokenFileWriter(stream)
        writer.add(1, np.arange(50))
        writer.finish()
    data = bytearray((tmp_path / "x.zst").read_bytes())
    data[-10] ^= 1  # the stored checksum
    (tmp_path / "x.zst").write_bytes(data)
    with open(tmp_path / "x.zst", "rb") as stream, pytest.raises(ValueError, match="damaged"):
        token_files.TokenFile(stream, len(data)).tokens(0)


def test_plan_uses_every_piece_once_and_fills_exactly():
    rng = np.random.default_rng(3)
    lengths = np.append(rng.integers(1, 65, 3000), [64] * 700)
    histogram = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True), strict=True)}
    plan = packing.plan_sequences(histogram, 64)
    assert all(sum(pattern) <= 64 for pattern, _ in plan)
    used = dict.fromkeys(histogram, 0)
    for pattern, times in plan:
        for length in pattern:
            used[length] += times
    assert used == histogram
    assert sum(times for _, times in plan) <= -(-lengths.sum() // 64) * 1.01
    assert packing.plan_sequences({}, 64) == []


def test_packing_covers_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs, PATH, size=64).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for doc_id, text in [(None, "no id"), *((k * 3 - 2, text) for k, text in enumerate(TEXTS))]:
        ids, start = expected(text), 0
        for k, row in enumerate(sorted(by_doc.pop(doc_id), key=lambda r: r.piece)):
            assert (row.piece, row.start) == (k, start)
            assert row.ids_crc32 == zlib.crc32(ids[start : start + row.length])
            assert row.length == 64 or k == 0
            start += row.length
        assert start == len(ids)
    assert not by_doc
    for own in by_sequence.values():
        offset = 0
        for row in sorted(own, key=lambda r: r.offset):
            assert row.offset == offset
            offset += row.length
        assert offset <= 64


def test_empty_table(spark, docs, tmp_path):
    none = docs.where("false")
    assert packing.pack_documents(none, PATH).count() == 0
    assert token_files.token_digests(token_files.write_token_files(none, f"{tmp_path}/none", PATH)).count() == 0
