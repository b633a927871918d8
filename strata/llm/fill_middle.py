"""Fill-in-the-middle documents, made by rotating blocks in place.

A document is cut at two line ends into prefix, middle and suffix. A model that should learn to
fill gaps sees the middle last: ``psm`` puts prefix, suffix, middle, and ``spm`` suffix, prefix,
middle, each block after its own mark. Both orders are one exchange of neighbouring blocks away
from the marked text, and an exchange is three reversals of one byte array. Reading a document
back finds the marks, makes the opposite exchange and takes the marks out, which gives the text
byte for byte.

The cuts and the form follow from a hash of the document's id, so they stay the same however
Spark spreads the rows and when a task runs again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_source

SEED = 7
RATE = 100
SPM_SHARE = 50

PLAIN, PSM, SPM = "plain", "psm", "spm"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = re.compile(b"|".join([PREFIX, SUFFIX, MIDDLE]))


class Rearranged(NamedTuple):
    """A document's new text with its form; the lengths are in characters."""

    lines: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: bytes


def exchange(data: bytearray, start: int, cut: int, end: int) -> None:
    """Swap ``data[start:cut]`` and ``data[cut:end]`` in place by three reversals."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def line_end(text: bytes, lines: int) -> int:
    """The position after the first ``lines`` lines."""
    at = 0
    for _ in range(lines):
        at = text.find(b"\n", at) + 1 or len(text)
    return at


def characters(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def rearrange(text: bytes, doc_id: int | None, seed: int = SEED, rate: int = RATE,
              spm_share: int = SPM_SHARE) -> Rearranged:
    """Cut a text at two line ends and put its middle last.

    ``rate`` is the percentage of documents to rearrange and ``spm_share`` that of ``spm`` among
    them. An empty text and one that holds a mark already stay as they are.
    """
    lines = text.count(b"\n") + (not text.endswith(b"\n") if text else 0)
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(name.encode()).digest()
    one, two, chosen, order = (int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4))
    if not text or MARKS.search(text) or chosen % 100 >= rate:
        return Rearranged(lines, PLAIN, None, None, text)
    first, second = sorted((one % (lines + 1), two % (lines + 1)))
    middle_at = line_end(text, first)
    suffix_at = middle_at + line_end(text[middle_at:], second - first)
    sizes = characters(text[:middle_at]), characters(text[middle_at:suffix_at])

    data = bytearray(text)
    for place, mark in ((suffix_at, SUFFIX), (middle_at, MIDDLE), (0, PREFIX)):
        data[place:place] = mark
    middle_at += len(PREFIX)
    suffix_at += len(PREFIX) + len(MIDDLE)
    form = SPM if order % 100 < spm_share else PSM
    exchange(data, 0 if form == SPM else middle_at, suffix_at, len(data))
    return Rearranged(lines, form, *sizes, bytes(data))


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` turned into ``output``."""
    if form == PLAIN:
        return output
    data = bytearray(output)
    if form == SPM:
        exchange(data, 0, data.index(PREFIX), len(data))
    else:
        exchange(data, data.index(SUFFIX), data.index(MIDDLE), len(data))
    middle_at = data.index(MIDDLE)
    for place, mark in ((data.index(SUFFIX, middle_at), SUFFIX), (middle_at, MIDDLE), (0, PREFIX)):
        del data[place:place + len(mark)]
    return bytes(data)


def _each(rows: Callable[[pa.RecordBatch], pa.RecordBatch]
          ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            yield rows(batch)
    return batches


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   seed: int = SEED, rate: int = RATE, spm_share: int = SPM_SHARE) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` per row of ``docs``.

    ``n`` counts the text's lines and ``output`` is the new text. A null text counts as empty
    and a null id as an empty name; repeated rows give equal rows. Other columns are not read.
    """
    def rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [rearrange(text.as_py() or b"", doc_id.as_py(), seed, rate, spm_share)
                for doc_id, text in zip(batch[0], batch[1])]
        columns = list(zip(*made)) or [()] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [batch[0], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").cast("binary").alias("text")
    ).mapInArrow(_each(rearranged), "doc_id long, n long, form string, prefix_chars long, "
                                    "middle_chars long, output binary").withColumn(
        "output", F.col("output").cast("string"))


def restored(rearranged: DataFrame) -> DataFrame:
    """``rearranged``, as ``fill_in_middle`` returns it, with the original texts in ``text``."""
    rows = rearranged.withColumn("text", F.col("output").cast("binary"))
    form, text = rows.columns.index("form"), rows.columns.index("text")

    def back(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [restore(output.as_py(), kind.as_py())
                 for output, kind in zip(batch[text], batch[form])]
        return batch.set_column(text, "text", pa.array(texts, pa.binary()))

    return rows.mapInArrow(_each(back), rows.schema).withColumn("text", F.col("text").cast("string"))


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged and restored: its cuts and the digests of both texts."""
    rows = restored(fill_in_middle(read_source(spark, source_dir, "documents")))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"))
