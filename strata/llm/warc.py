"""Web archives (WARC 1.1): writing pages with revisit records, and a reader that salvages.

Every record is a gzip member of its own, as the format advises, so damage to one record leaves
the others readable. The reader tests each record: the member must decompress, start with a
version line and hold as many bytes as its header says, and a stored payload must have the
digest that the header names. Where a test fails, it looks for the next place at which a sound
record starts, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.files import file_system, write_folder
from strata.llm.tables import stored
from strata.session import new_run_dir
from strata.sources.tables import read_source

VERSION = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
LEAST_REVISIT_BYTES = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = re.compile(r"<urn:page:(-?\d*)>")


def record(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str,
           refers_to: int | None) -> bytes:
    """One record; with ``refers_to``, a revisit without the payload.

    The HTTP header of a revisit keeps the length of the payload that it stands for.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


@dataclass
class Found:
    """A record, or with ``problem`` a gap of damaged bytes."""

    start: int
    end: int
    head: dict[str, str]
    block: bytes
    problem: str | None = None


def parse(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """The header, block and length of the record at the start of ``data``; ValueError if unsound."""
    if not data.startswith(VERSION):
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n") + 4
    if body < 4:
        raise ValueError("header without end")
    fields = (line.partition(":") for line in data[:body].decode("utf-8", "replace").split("\r\n")[1:])
    head = {name.strip().lower(): value.strip() for name, _, value in fields if name}
    size = head.get("content-length", "")
    if not size.isdecimal() or data[body + int(size):body + int(size) + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[body:body + int(size)]
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    if head.get("warc-type") == "response" and digest and hashlib.sha1(
            block.partition(b"\r\n\r\n")[2]).hexdigest() != digest:
        raise ValueError("wrong digest")
    return head, block, body + int(size) + 4


class Archive:
    """Records and gaps of one archive file, compressed by record or not at all.

    Holds one record at a time.
    """

    def __init__(self, source: pa.NativeFile):
        self.source, self.size = source, source.size()

    def _at(self, start: int) -> tuple[dict[str, str], bytes, int]:
        """The sound record at ``start`` and where it ends; ValueError if there is none."""
        first = self.source.read_at(CHUNK, start)
        if first.startswith(GZIP_MAGIC):
            unpack, parts, end = zlib.decompressobj(31), [], start
            while not unpack.eof:
                chunk = first if end == start else self.source.read_at(CHUNK, end)
                if not chunk:
                    raise ValueError("cut off")
                try:
                    parts.append(unpack.decompress(chunk))
                except zlib.error as error:
                    raise ValueError("does not decompress") from error
                end += len(chunk) - len(unpack.unused_data)
                if not parts[0].startswith(VERSION[:len(parts[0])]):
                    raise ValueError("no version line")
            data = b"".join(parts)
            head, block, length = parse(data)
            if length != len(data):
                raise ValueError("more than one record in a member")
            return head, block, end
        body = first.find(b"\r\n\r\n") + 4
        size = re.search(rb"\r\ncontent-length:\s*(\d+)\r\n", first[:body].lower())
        if not first.startswith(VERSION) or not size:
            raise ValueError("no record")
        head, block, length = parse(self.source.read_at(body + int(size[1]) + 4, start))
        return head, block, start + length

    def _starts(self, start: int) -> Iterator[int]:
        """Places from ``start`` on where a member or a version line begins."""
        while start < self.size:
            chunk = self.source.read_at(CHUNK + len(VERSION), start)
            for match in re.finditer(rb"\x1f\x8b\x08|WARC/1\.", chunk):
                if match.start() < CHUNK:
                    yield start + match.start()
            start += CHUNK

    def __iter__(self) -> Iterator[Found]:
        at = 0
        while at < self.size:
            try:
                head, block, end = self._at(at)
            except ValueError as error:
                end = self._next_sound(at + 1)
                yield Found(at, end, {}, b"", str(error))
            else:
                yield Found(at, end, head, block)
            at = end

    def _next_sound(self, start: int) -> int:
        for place in self._starts(start):
            try:
                self._at(place)
            except ValueError:
                continue
            return place
        return self.size


def write_archives(pages: DataFrame, folder: str, crawled: str = "1970-01-01T00:00:00Z",
                   id_column: str = "page_id") -> DataFrame:
    """Write a record per row of ``pages (page_id, url, html)``; returns the files' paths.

    Of payloads that are equal and have at least 1000 bytes, that with the largest id is stored,
    and the others become revisit records. A null html is an empty payload. Rows may repeat, but
    of repeated ids only equal ones are told apart from the stored one by their first copy.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"),
                        F.col("url").cast("string").alias("url"), html.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    holders = (rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
               .where("copies > 1").select("digest", "holder"))
    refers_to = F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
    rows = rows.join(holders, "digest", "left").select(
        "page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = write_folder(folder)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        written = 0
        with store.open_output_stream(f"{inner}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, payload, digest, holder in zip(
                        *(column.to_pylist() for column in batch.columns)):
                    out.write(gzip_member(record(page_id, url, crawled, payload, digest, holder)))
                    written += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"] if written else
                                          pa.array([], pa.string())})

    return rows.mapInArrow(write, "path string")


def read_archives(files: DataFrame) -> DataFrame:
    """Every record and every gap of the archives at ``path``.

    Gaps have a ``problem`` and no other values than their place. ``payload_bytes`` and
    ``payload_digest`` describe the full payload, also for revisits.
    """
    schema = ("path string, start long, end long, problem string, page_id long, url string, "
              "payload_bytes long, payload_digest string, record_type string, refers_to long")

    def number(value: str | None) -> int | None:
        match = ID.fullmatch(value or "")
        return int(match[1]) if match and match[1] else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(),
                 pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [part.split()[0] for part in schema.split(", ")]
        for path in (path for batch in batches for path in batch[0].to_pylist()):
            store, inner = file_system(path)
            rows = []
            with store.open_input_file(inner) as source:
                for found in Archive(source):
                    head = found.head
                    size = re.search(rb"\r\nContent-Length: (\d+)", found.block.partition(
                        b"\r\n\r\n")[0])
                    rows.append((path, found.start, found.end, found.problem,
                                 number(head.get("warc-record-id")), head.get("warc-target-uri"),
                                 int(size[1]) if size else None,
                                 head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 head.get("warc-type"), number(head.get("warc-refers-to"))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 10,
                                                                kinds)], names)

    listed = files.select("path")
    return listed.repartition(max(listed.count(), 1)).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and return what each record holds."""
    folder = f"{new_run_dir(spark, 'archives')}/files"
    files = stored(spark, write_archives(read_source(spark, source_dir, "pages"), folder),
                   "archive_files")
    return read_archives(files).where("problem is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
