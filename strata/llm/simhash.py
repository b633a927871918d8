"""SimHash near-duplicate groups, found with covering locality-sensitive hashing.

A document's fingerprint has 64 bits: bit i is 1 if more than half of its word shingles have
bit i set in their XXH64. Near copies differ in few bits. To find all fingerprints within a
radius r, each one is filed under 2^(r+1)-1 masked copies of itself. The masks come from a
linear code: every bit position carries a non-zero vector of r+1 bits, and mask v keeps the
positions whose vector has an odd overlap with v. Any r positions leave some mask v that
keeps none of them, so two fingerprints that differ in at most r bits agree under that mask
and meet for certain. Each mask still keeps about half of the bits, so few others meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.graph import connected_components, local_roots
from strata.llm.tables import block_pairs, stored
from strata.sources.tables import read_source

BITS = 64
HASH_SEED = 42
SMALL_BUCKET = 64
ROWS_PER_BLOCK = 1024
ROWS_AT_ONCE = 64
SIEVE_WORDS = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a whole text.

    A-Z count as lower case, words are separated by ASCII white space, and repeated shingles
    count each time. A shorter text is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[i:j], HASH_SEED) for i, j in spans),
                         "<u8", last)
    ones = np.zeros(BITS, np.uint64)
    for part in range(0, last, 65536):
        octets = hashes[part:part + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_key, bits)`` per row of ``docs``.

    ``bits`` is the fingerprint as a signed long, ``text_key`` a hash that equal texts share.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch[2]),
                               np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(bits.view(np.int64))],
                                             ["doc_id", "text_key", "bits"])

    text = F.col(text_column).cast("string")
    ids = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                      F.xxhash64(text).alias("text_key"), text.alias("text"))
    return ids.mapInArrow(hashed, "doc_id long, text_key long, bits long")


def covering_masks(radius: int) -> list[int]:
    """The 2^(radius+1)-1 bit masks, as signed longs, that cover every difference of ``radius``."""
    codes = 2 ** (radius + 1) - 1
    positions = np.random.default_rng(HASH_SEED).permutation(np.arange(BITS) % codes + 1)
    masks = []
    for v in range(1, codes + 1):
        kept = np.bitwise_count(positions & v) % 2 == 1
        masks.append(int(np.packbits(kept, bitorder="little").view("<i8")[0]))
    return masks


def near_roots(bits: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first one that links within ``radius`` bits lead to.

    Some rows at a time are compared with all, so memory does not grow with the number of pairs.
    """
    every = root = np.arange(len(bits))
    for start in range(0, len(bits), ROWS_AT_ONCE):
        part = bits[start:start + ROWS_AT_ONCE, None]
        a, b = np.nonzero(np.bitwise_count(part ^ bits[None, :]) <= radius)
        root = local_roots(np.concatenate([a + start, every]), np.concatenate([b, root]), len(bits))
    return root


def linked_fingerprints(spark: SparkSession, distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between the ``node`` ids of ``distinct (node, bits)`` that connect
    exactly the fingerprints within ``radius`` bits.

    Buckets of up to 64 fingerprints are joined with themselves. Larger ones are compared in
    pairs of blocks, which yield only enough links to hold each group together.
    """
    filed = distinct.select("node", "bits", F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.col("bits").bitwiseAND(F.lit(mask)).alias("key"))
        for table, mask in enumerate(covering_masks(radius))])).alias("bucket")
    ).select("node", "bits", "bucket.*")
    sizes = filed.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(spark, filed.join(sizes, ["table", "key"]), "buckets")

    small = shared.where(F.col("size") <= SMALL_BUCKET).drop("size")
    other = small.select("table", "key", F.col("node").alias("b"), F.col("bits").alias("other"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= radius
    pairs = (small.join(other, ["table", "key"]).where((F.col("node") > F.col("b")) & near)
             .select(F.col("node").alias("a"), "b"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        bits, nodes = rows["bits"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        root = near_roots(bits, radius)
        tied = root != np.arange(len(bits))
        return pd.DataFrame({"a": nodes[tied], "b": nodes[root[tied]]})

    large = block_pairs(shared.where(F.col("size") > SMALL_BUCKET), ["table", "key"], "size",
                        "node", ROWS_PER_BLOCK)
    return pairs.union(large.groupBy("table", "key", "block_a", "block_b")
                       .applyInPandas(compare, "a long, b long"))


def grouped_fingerprints(spark: SparkSession, docs: DataFrame, id_column: str, text_column: str,
                         shingle_words: int, radius: int) -> DataFrame:
    """``fingerprints`` with ``first``: the ``(no_id, doc_id, text_key)`` that leads the row's group.

    The smallest id leads; a document without one does so only where no member has an id.
    """
    hashed = stored(spark, fingerprints(docs, id_column, text_column, shingle_words), "hashes")
    distinct = stored(spark, hashed.groupBy("bits").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")), "distinct")
    groups = stored(spark, connected_components(spark, linked_fingerprints(
        spark, distinct.select(F.col("bits").alias("node"), "bits"), radius)), "groups")
    linked = distinct.join(groups, F.col("bits") == F.col("node"))
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    leaders = groups.join(leaders, "component").select(F.col("node").alias("bits"), "leader")
    led = distinct.join(leaders, "bits", "left").select(
        "bits", F.coalesce("leader", "first").alias("first"))
    return hashed.join(led, "bits")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text", shingle_words: int = 3,
                          radius: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id reachable over links. Texts that are null or have no
    words share fingerprint 0 and link like any other. Rows may repeat. Documents without an id
    link too; a group in which no member has an id has a null ``component_id``.
    """
    return grouped_fingerprints(spark, docs, id_column, text_column, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def sieved(rows: DataFrame, listed: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``maybe_listed``, which is false only where ``listed`` lacks the row's ``keys``.

    The hash of each listed key sets one bit of a bitmap, kept as words of 64 bits. Of these there
    are at most ``SIEVE_WORDS``, so the bitmap can be broadcast however long the list is; a very
    long list only leaves more rows in doubt.
    """
    key = F.xxhash64(*keys)
    word, bit = F.pmod(key, F.lit(SIEVE_WORDS)), F.shiftrightunsigned(key, 58).cast("int")
    bitmap = (listed.select(word.alias("word"), bit.alias("bit"))
              .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bitmap")))
    return (rows.withColumns({"word": word, "bit": bit}).join(F.broadcast(bitmap), "word", "left")
            .withColumn("maybe_listed", F.coalesce(F.getbit("bitmap", F.col("bit")) == 1, F.lit(False)))
            .drop("word", "bit", "bitmap"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` with one document left of every near-duplicate group: that with the smallest id.

    Of repeated rows one stays. An id that stands for several texts is judged text by text, and
    documents without an id are judged like others. Texts are joined to the list of rows to drop
    or to thin out only if they may be on it; all others are kept without a shuffle.
    """
    rows = grouped_fingerprints(spark, docs, "doc_id", "text", shingle_words=3, radius=3)
    leads = (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
             & (F.col("text_key") == F.col("first.text_key")))
    marked = stored(spark, rows.groupBy("doc_id", "text_key").agg(
        F.min(leads).alias("leads"), F.count("*").alias("copies"))
        .where("not leads or copies > 1").drop("copies"), "marked")
    keyed = sieved(docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                               F.xxhash64(F.col("text").cast("string")).alias("text_key")),
                   marked, ["doc_id", "text_key"])
    found = keyed.where("maybe_listed").join(
        marked, keyed["doc_id"].eqNullSafe(marked["doc_id"])
        & (keyed["text_key"] == marked["text_key"]), "left")
    repeated = found.where("leads").select("row.*").dropDuplicates(["doc_id", "text"])
    return (keyed.where("not maybe_listed").select("row.*")
            .union(found.where("leads is null").select("row.*")).union(repeated))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark, read_source(spark, source_dir, "documents"))
