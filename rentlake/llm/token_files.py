"""Token ids of documents in seekable zstandard files.

Each document is one independent zstandard frame of little-endian unsigned
32-bit ids.  After the frames come two skippable frames, so that any
zstandard tool can still unpack the file: the ids of its documents, then a
seek table in the public seekable format, which lists the packed and unpacked
size and a checksum of every frame.  A reader fetches the tail of the file
once and then unpacks only the documents it is asked for.

Files hold consecutive ranges of the document order (``doc_id``, NULL first,
repeated ids by a hash of their text).  The manifest is written last, through
Spark's own commit, so it names exactly one whole file for each range even
when tasks were repeated on other executors.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.llm.batches import by_bytes, file_system
from rentlake.llm.tokens import text_encoder
from rentlake.session import scratch_path

DOCUMENT_IDS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
MANIFEST = "part int, file string, n_docs long, n_tokens long"
DIGESTS = "doc_id long, start long, n_tokens long, ids_crc32 long, file string, frame long"
NO_ID = np.iinfo(np.int64).min
_FRAME = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])


def _checksum(data: bytes | memoryview) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file frame by frame; memory holds 20 bytes a document."""

    def __init__(self, stream):
        self._stream = stream
        self._pack = zstandard.ZstdCompressor(level=1)
        self._frames: list[tuple[int, int, int]] = []
        self._doc_ids: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = np.ascontiguousarray(ids, "<u4").tobytes()
        packed = self._pack.compress(data)
        self._stream.write(packed)
        self._frames.append((len(packed), len(data), _checksum(data)))
        self._doc_ids.append(NO_ID if doc_id is None else doc_id)

    def finish(self) -> None:
        doc_ids = np.array(self._doc_ids, "<i8").tobytes()
        self._stream.write(struct.pack("<II", DOCUMENT_IDS_MAGIC, len(doc_ids)) + doc_ids)
        table = np.array(self._frames, _FRAME).tobytes()
        footer = struct.pack("<IBI", len(self._frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._stream.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, stream, size: int):
        self._stream = stream
        stream.seek(size - 9)
        n, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a seekable token file with checksums")
        stream.seek(size - 9 - n * _FRAME.itemsize - 8 - n * 8)
        tail = stream.read(n * 8 + 8 + n * _FRAME.itemsize)
        self.doc_ids = np.frombuffer(tail, "<i8", n)
        self.frames = np.frombuffer(tail, _FRAME, n, n * 8 + 8)
        self._starts = np.concatenate(([0], np.cumsum(self.frames["packed"], dtype=np.int64)))
        self._unpack = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.frames)

    def tokens(self, first: int, last: int | None = None) -> list[np.ndarray]:
        """Ids of documents ``first`` to ``last`` (exclusive; by default one), with one read."""
        last = first + 1 if last is None else last
        self._stream.seek(int(self._starts[first]))
        data = memoryview(self._stream.read(int(self._starts[last] - self._starts[first])))
        found = []
        for k in range(first, last):
            begin = int(self._starts[k] - self._starts[first])
            ids = self._unpack.decompress(data[begin : begin + int(self.frames["packed"][k])])
            if _checksum(ids) != self.frames["checksum"][k]:
                raise ValueError(f"frame {k} is damaged")
            found.append(np.frombuffer(ids, "<u4"))
        return found


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """Encode every whole text and write the files under ``path``; returns the manifest.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL
    text is an empty document.  An empty table gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n_docs, n_tokens, writer = TaskContext.get().partitionId(), 0, 0, None
        encoder = text_encoder(tokenizer)
        store, folder = file_system(path)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in by_bytes(batches, "text"):
            if writer is None:
                store.create_dir(folder, recursive=True)
                stream = store.open_output_stream(f"{folder}/{name}", compression=None)
                writer = TokenFileWriter(stream)
            offsets, ids = encoder.encode(batch.column("text"))
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                writer.add(doc_id, ids[offsets[k] : offsets[k + 1]])
            n_docs += batch.num_rows
            n_tokens += len(ids)
        if writer is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()),
                    "file": [f"{path}/{name}"],
                    "n_docs": [n_docs],
                    "n_tokens": [n_tokens],
                }
            )

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{path}/manifest")


def token_digests(manifest: DataFrame, read_bytes: int = 8_000_000) -> DataFrame:
    """Read every file back: place, length and crc32 of each document's ids.

    ``start`` counts the ids of all documents before it, over all files.  The
    running total is taken over the manifest, one row a file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, name = file_system(row["file"])
            with store.open_input_file(name) as stream:
                file, start = TokenFile(stream, stream.size()), row["first"]
                groups = np.flatnonzero(np.diff(file._starts[1:] // read_bytes)) + 1
                for begin, end in zip([0, *groups], [*groups, len(file)], strict=True):
                    if begin == end:
                        continue
                    tokens = file.tokens(int(begin), int(end))
                    lengths = np.array([len(ids) for ids in tokens], np.int64)
                    doc_ids = file.doc_ids[begin:end]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_ID),
                            "start": start + np.cumsum(lengths) - lengths,
                            "n_tokens": lengths,
                            "ids_crc32": pa.array([zlib.crc32(ids) for ids in tokens], pa.int64()),
                            "file": [row["file"]] * len(tokens),
                            "frame": np.arange(begin, end),
                        }
                    )
                    start += int(lengths.sum())

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return placed.repartition(max(1, manifest.count())).mapInArrow(read, DIGESTS)


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to seekable files and read back one digest row per document."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_digests(write_token_files(docs, scratch_path(spark, "token-files"), tokenizer))
