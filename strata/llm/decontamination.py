"""Benchmark passages in documents, found by spaced-seed hashing.

A seed is a mask over up to 13 consecutive words of which 6 count and the others are ignored, so a
passage is still found when words at ignored places were replaced. Every window of the benchmark
is hashed under each mask, and so is every window of every document. The masks are chosen so that
every passage of 13 words or more with four of five words equal agrees under one of them. Where
two hashes agree, document and item are laid side by side at that place, and the stretch in which
at least four of five words agree is measured around the hit.

A benchmark is small beside a corpus. Its hashes travel to the tasks in blocks of bounded size,
and documents are read once per block, without a shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import keep_rows
from strata.sources.tables import read_source

MASKS = ("1101111", "11010001011", "1110001000101")
EQUAL_PER_OTHER = 4
LEAST_WORDS = 13
WORDS_PER_BLOCK = 500_000
FILTER_BITS = 24
WORD = re.compile(r"\w+")


class SeedIndex:
    """The hashed windows of a block of benchmark items."""

    def __init__(self, items: Sequence[tuple[int | None, str | None]]):
        self.numbers: dict[str, int] = {}
        self.items = []
        hashes, owners, places = [], [], []
        for item_id, text in items:
            words = WORD.findall((text or "").lower())
            codes = np.array([self.numbers.setdefault(word, len(self.numbers) + 1)
                              for word in words], np.int64)
            for found in window_hashes(codes):
                hashes.append(found)
                owners.append(np.full(len(found), len(self.items)))
                places.append(np.arange(len(found)))
            self.items.append((item_id, codes))
        every = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.owners = np.concatenate(owners)[order] if owners else np.empty(0, int)
        self.places = np.concatenate(places)[order] if places else np.empty(0, int)
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, text: str | None) -> Iterator[tuple[int | None, int, int, int]]:
        """``(item id, first word, words, equal words)`` of each item's longest overlap."""
        codes = np.array([self.numbers.get(word, 0) for word in WORD.findall((text or "").lower())],
                         np.int64)
        sides: dict[int, set[int]] = defaultdict(set)
        for found in window_hashes(codes):
            likely = np.flatnonzero(self.present[found >> np.uint64(64 - FILTER_BITS)])
            first = np.searchsorted(self.hashes, found[likely], side="left")
            last = np.searchsorted(self.hashes, found[likely], side="right")
            for place, low, high in zip(likely[last > first], first[last > first],
                                        last[last > first]):
                for k in range(low, high):
                    sides[int(self.owners[k])].add(int(place - self.places[k]))
        for owner, shifts in sides.items():
            item_id, item = self.items[owner]
            found = [place for shift in shifts if (place := overlap(codes, item, shift))]
            if found:
                yield item_id, *max(found, key=lambda place: (place[2], -place[0]))


def window_hashes(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, the hash of the window that starts at every word; code 0 is a word that
    no item has."""
    for mask in MASKS:
        count = max(len(codes) - len(mask) + 1, 0)
        mixed = np.full(count, int(mask, 2), np.uint64)
        for k in (k for k, bit in enumerate(mask) if bit == "1"):
            mixed = (mixed ^ codes[k:k + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        yield mixed


def overlap(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The best stretch with the item's first word at ``shift``: start, words, equal words.

    A stretch gains one point per equal word and loses four per other one, so four of five words
    agree in any that loses nothing. The one with most points is best. Where it has fewer than
    ``LEAST_WORDS``, the longest that loses nothing counts instead: a changed word near an end
    costs more than the few equal words beyond it bring. None if that is too short as well.
    """
    low, high = max(shift, 0), min(shift + len(item), len(document))
    equal = document[low:high] == item[low - shift:high - shift]
    points = np.concatenate(([0], np.cumsum(np.where(equal, 1, -EQUAL_PER_OTHER))))
    lowest = np.minimum.accumulate(points)
    end = int(np.argmax(points - lowest))
    start = int(np.argmin(points[:end + 1]))
    if end - start < LEAST_WORDS:
        starts = np.searchsorted(-lowest, -points)
        end = int(np.argmax(np.arange(len(points)) - starts))
        start = int(starts[end])
    if end - start < LEAST_WORDS:
        return None
    return low + start, end - start, int(equal[start:end].sum())


def benchmark_blocks(benchmark: DataFrame) -> Iterator[SeedIndex]:
    """Indexes over all items, each of about ``WORDS_PER_BLOCK`` words."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    words = items.agg(F.sum(F.size(F.split("text", r"\W+")))).first()[0] or 0
    blocks = max(-(-words // WORDS_PER_BLOCK), 1)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield SeedIndex([tuple(row) for row in rows])


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(doc_id, item_id, first_word, words, equal_words)`` per document and item it quotes.

    An overlap has 13 words or more, at least four of five equal. Null and empty texts, and items
    of fewer words, match nothing. Repeated rows are reported each.
    """
    ids = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                      F.col(text_column).cast("string").alias("text"))

    def against(index: SeedIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *found) for doc_id, text in zip(batch[0].to_pylist(), batch[1])
                        for found in index.matches(text.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 5)],
                    ["doc_id", "item_id", "first_word", "words", "equal_words"])

        return ids.mapInArrow(search, "doc_id long, item_id long, first_word long, words long, "
                                      "equal_words long")

    return reduce(DataFrame.union, map(against, benchmark_blocks(benchmark)))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the place of the quotation."""
    return contaminated(read_source(spark, source_dir, "documents"),
                        read_source(spark, source_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without those that quote a benchmark item."""
    def clean(index: SeedIndex, texts: Sequence[str | None]) -> list[bool]:
        return [next(index.matches(text), None) is None for text in texts]

    for index in benchmark_blocks(read_source(spark, source_dir, "benchmark")):
        docs = keep_rows(docs, partial(clean, index))
    return docs
