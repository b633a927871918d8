"""Token ids in binary files from which single documents can be read.

A file is a row of independent zstandard frames, so any zstandard tool can decompress it. Each
frame holds the ids of consecutive documents, as unsigned 16-bit numbers where the vocabulary
allows it, else 32-bit. Two skippable frames end the file: an index (whether the document has an
id, that id, frame, first id in the frame, number of ids, all as 64-bit numbers, column after
column, after one byte for the width of an id), and the seek table of the zstandard seekable format, which gives each
frame's compressed and decompressed size and the low 32 bits of its XXH64. A reader fetches the
two tables from the end, then only the frames that hold the documents it wants.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.files import file_system, write_folder
from strata.llm.tables import stored
from strata.llm.tokens import default_tokenizer, encoder
from strata.session import new_run_dir
from strata.sources.tables import read_source

INDEX_MAGIC = 0x184D2A5D
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80
FRAME_BYTES = 1 << 20
LEVEL = 1
END_ID = 1


def write_file(out, documents: Iterable[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write ``(document id, little-endian 32-bit ids)`` to an open file.

    Returns how many documents and ids it holds.
    """
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    index: list[tuple[bool, int, int, int, int]] = []
    frames: list[tuple[int, int, int]] = []
    held: list[bytes] = []
    size = total = 0

    def flush() -> None:
        nonlocal held, size
        data = np.frombuffer(b"".join(held), "<u4").astype(f"<u{width}").tobytes()
        packed = compressor.compress(data)
        out.write(packed)
        frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        held, size = [], 0

    for doc_id, ids in documents:
        index.append((doc_id is not None, doc_id or 0, len(frames), size, len(ids) // 4))
        held.append(ids)
        size += len(ids) // 4
        total += len(ids) // 4
        if size * width >= FRAME_BYTES:
            flush()
    if held:
        flush()
    columns = bytes([width]) + np.array(index, "<i8").reshape(-1, 5).T.tobytes()
    out.write(struct.pack("<II", INDEX_MAGIC, len(columns)) + columns)
    frames.append((8 + len(columns), 0, 0))
    table = b"".join(struct.pack("<III", *frame) for frame in frames)
    out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + 9) + table
              + struct.pack("<IBI", len(frames), WITH_CHECKSUMS, SEEKABLE_MAGIC))
    return len(index), total


@dataclass
class TokenFile:
    """An open token file: its index, and access to the ids of single documents."""

    source: pa.NativeFile

    def __post_init__(self) -> None:
        end = self.source.size()
        frames, _, magic = struct.unpack("<IBI", self.source.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        table = np.frombuffer(self.source.read_at(12 * frames, end - 9 - 12 * frames), "<u4")
        self.frames = table.reshape(-1, 3).astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.frames[:, 0])))
        index = self.source.read_at(int(self.frames[-1, 0]) - 8, int(self.starts[-2]) + 8)
        self.width = index[0]
        self.has_id, self.doc_id, self.frame, self.first, self.length = np.frombuffer(
            index, "<i8", offset=1).reshape(5, -1)
        self._open: tuple[int, np.ndarray] = (-1, np.empty(0, "<u4"))

    def ids(self, row: int) -> np.ndarray:
        """The ids of the document in ``row`` of the index; only its frame is decompressed."""
        frame = int(self.frame[row])
        if self._open[0] != frame:
            size, plain, checksum = self.frames[frame].tolist()
            packed = self.source.read_at(size, int(self.starts[frame]))
            data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=plain)
            if len(data) != plain or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {frame} fails its checksum")
            self._open = frame, np.frombuffer(data, f"<u{self.width}").astype("<u4")
        first = int(self.first[row])
        return self._open[1][first:first + int(self.length[row])]


def open_token_file(path: str) -> TokenFile:
    store, inner = file_system(path)
    return TokenFile(store.open_input_file(inner))


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str,
                      tokenizer: str | None = None, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Write the ids of every document, each with an end id, in ascending order of document id.

    Returns ``(path, first_id, documents, tokens, start)`` per file; ``start`` counts the ids in
    all files before it. Null ids come first, null texts count as empty, repeated rows are
    written each. A task that is run again writes a new file, and only files of tasks that
    finished are listed.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: list[int | None] = []

        def documents() -> Iterator[tuple[int | None, bytes]]:
            words, end = encoder(path), END_ID.to_bytes(4, "little")
            for batch in batches:
                texts = (text.as_py() for text in batch[1])
                for doc_id, ids in zip(batch[0].to_pylist(), words.encode(texts), strict=True):
                    first[:] = first or [doc_id]
                    yield doc_id, ids + end

        store, inner = write_folder(folder)
        name = f"tokens-{uuid.uuid4().hex}.zst"
        width = 2 if encoder(path).tokenizer.get_vocab_size() <= 1 << 16 else 4
        with store.open_output_stream(f"{inner}/{name}", compression=None) as out:
            count, total = write_file(out, documents(), width)
        if count:
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([f"{folder}/{name}"]), "first_id": pa.array(first, pa.int64()),
                "documents": pa.array([count]), "tokens": pa.array([total])})

    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                           F.col(text_column).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = stored(spark, ordered.mapInArrow(
        write, "path string, first_id long, documents long, tokens long"), "token_files")
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the listed files.

    Files are read on the executors, one frame at a time, and every frame's checksum is tested.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                held = open_token_file(file["path"])
                checks = [zlib.crc32(held.ids(row).tobytes()) for row in range(len(held.doc_id))]
                starts = file["start"] + np.cumsum(held.length) - held.length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held.doc_id, mask=held.has_id == 0), pa.array(starts),
                     pa.array(held.length), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = files.select("path", "start")
    return listed.repartition(max(listed.count(), 1)).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of every document to token files and report what the files hold."""
    folder = f"{new_run_dir(spark, 'tokens')}/files"
    files = write_token_files(spark, read_source(spark, source_dir, "documents"), folder)
    return read_token_files(files)
