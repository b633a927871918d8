"""Best-fit packing of tokenised documents into fixed-length training sequences.

Only the number of pieces of every length decides how full the sequences get, and there are at
most as many lengths as a sequence has tokens. So Spark counts the lengths, the plan is made
from that small table whatever the size of the corpus, and every piece then looks up its place.

The plan follows the linear grouping scheme. Long pieces, by descending length, are dealt into
groups of equal cardinality, and each counts as long as the longest of its group. For these few
sizes a linear programme finds how often each way to fill a sequence is used. Then the actual
pieces take the places of their group, and the short pieces, with the few that rounding left
over, go wherever they leave the least room. Sequences that still have room are emptied and
packed once more by best fit, if that needs fewer.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.llm.tokens import default_tokenizer, encoder
from strata.sources.tables import read_source

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUPS = 200
LONG_SHARE = 0.34

#: (length, how many of it) in descending order.
Runs = list[tuple[int, int]]
#: (how many sequences, the runs that each one holds)
Filled = tuple[int, Runs]


def document_pieces(docs: DataFrame, capacity: int, tokenizer: str,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of every document: its ids and an end id, cut only if longer than ``capacity``.

    ``task`` and ``nth`` number the pieces of one length: ``nth`` counts them within the task
    that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = encoder(tokenizer), np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch[1])
            for doc_id, ids in zip(batch[0].to_pylist(), words.encode(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task,
                                 int(seen[length])))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), KINDS)], NAMES)

    NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
    KINDS = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, nth long")


def equal_groups(lengths: Runs, groups: int) -> list[Runs]:
    """Deal runs into at most ``groups`` consecutive groups of equal cardinality."""
    total = sum(count for _, count in lengths)
    size = -(-total // groups) if total else 1
    dealt: list[Runs] = [[]]
    room = size
    for length, count in lengths:
        while count:
            if not room:
                dealt.append([])
                room = size
            part = min(count, room)
            dealt[-1].append((length, part))
            count, room = count - part, room - part
    return [group for group in dealt if group]


def best_filling(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put in one sequence for the greatest total worth."""
    value, choice = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        more, chosen = value.copy(), np.full(capacity + 1, -1)
        for k, size in enumerate(sizes):
            with_it = value[:-size] + worth[k]
            better = with_it > more[size:] + 1e-12
            more[size:][better], chosen[size:][better] = with_it[better], k
        choice.append(chosen)
        value = more
    counts, room = np.zeros(len(sizes)), capacity
    for chosen in reversed(choice):
        if (k := chosen[room]) >= 0:
            counts[k] += 1
            room -= sizes[k]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray,
                   capacity: int) -> list[tuple[int, np.ndarray]]:
    """Whole numbers of sequences by configuration (how many of each size it holds).

    Solves the linear programme for the fewest sequences by column generation, then rounds
    down; the places lost in rounding are at most a few per size.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(50 * len(sizes)):
        column = best_filling(sizes, worth := np.linalg.solve(basis.T, np.ones(len(sizes))), capacity)
        if worth @ column <= 1 + 1e-7:
            break
        used, enters = np.linalg.solve(basis, demand), np.linalg.solve(basis, column)
        ratio = np.where(enters > 1e-9, used / np.where(enters > 1e-9, enters, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    used = np.floor(np.linalg.solve(basis, demand) + 1e-6).astype(int)
    return [(int(n), basis[:, k].round().astype(int)) for k, n in enumerate(used) if n > 0]


def take(pool: Runs, count: int) -> Runs:
    """Remove the first ``count`` pieces from ``pool`` and return them."""
    taken: Runs = []
    while count and pool:
        length, there = pool[0]
        part = min(count, there)
        taken.append((length, part))
        count -= part
        if part == there:
            pool.pop(0)
        else:
            pool[0] = (length, there - part)
    return taken


def substitute(copies: int, slots: list[Runs]) -> Iterator[Filled]:
    """Sequences with actual pieces: slot k of the ``copies`` takes the pieces of ``slots[k]``."""
    while copies:
        same = min(run[0][1] for run in slots)
        yield same, [(take(run, same)[0][0], 1) for run in slots]
        copies -= same


def best_fit(filled: list[Filled], lengths: Runs, capacity: int) -> list[Filled]:
    """Put each piece, longest first, where it leaves the least room; many alike at a time."""
    by_room: dict[int, list[Filled]] = {}
    rooms: list[int] = []

    def put(copies: int, runs: Runs) -> None:
        room = capacity - sum(length * count for length, count in runs)
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append((copies, runs))

    for copies, runs in filled:
        put(copies, runs)
    for length, count in sorted(lengths, reverse=True):
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, count)
                put(count // each, [(length, each)])
                count %= each
                continue
            room = rooms[at]
            copies, runs = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            each = min(room // length, count)
            some = min(copies, count // each)
            put(some, [*runs, (length, each)])
            if copies > some:
                put(copies - some, runs)
            count -= some * each
    return [one for alike in by_room.values() for one in alike]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Filled]:
    """Sequences that hold ``counts[length]`` pieces of every length."""
    lengths = sorted(((length, n) for length, n in counts.items() if n), reverse=True)
    long = [run for run in lengths if run[0] > capacity * LONG_SHARE]
    rest = lengths[len(long):]
    filled: list[Filled] = []
    if long:
        groups = equal_groups(long, GROUPS)
        merged: dict[int, Runs] = {}
        for group in groups:
            merged.setdefault(group[0][0], []).extend(group)
        sizes = np.array(list(merged))
        demand = np.array([sum(n for _, n in group) for group in merged.values()], float)
        pools = list(merged.values())
        for copies, places in configurations(sizes, demand, capacity):
            slots = [take(pools[k], copies) for k in np.repeat(np.arange(len(sizes)), places)]
            filled.extend(substitute(copies, slots))
        rest = [run for pool in pools for run in pool] + rest
    return repacked(best_fit(filled, rest, capacity), capacity)


def repacked(filled: list[Filled], capacity: int) -> list[Filled]:
    """Empty the sequences with most room, and some full ones, and pack their pieces anew.

    More full ones are mixed in for as long as the total room would still save a sequence.
    """
    def room(one: Filled) -> int:
        return capacity - sum(length * count for length, count in one[1])

    total = sum(copies for copies, _ in filled)
    mixed = 2 * sum(one[0] for one in filled if room(one))
    while sum(one[0] * room(one) for one in filled) >= capacity and mixed <= total:
        filled = sorted(filled, key=room, reverse=True)
        until = int(np.searchsorted(np.cumsum([copies for copies, _ in filled]), mixed)) + 1
        held = Counter()
        for copies, runs in filled[:until]:
            for length, n in runs:
                held[length] += n * copies
        again = best_fit([], list(held.items()), capacity)
        if sum(copies for copies, _ in again) < sum(copies for copies, _ in filled[:until]):
            filled = again + filled[until:]
        mixed *= 2
    return filled


def places(plan: list[Filled]) -> np.ndarray:
    """Rows (length, first rank, repeats, first sequence, offset), by length and rank.

    Pieces of one length have ranks from 0. From ``first rank`` on, each ``repeats`` of them lie
    one after the other from ``offset`` in the next sequence.
    """
    rows, ranks, sequence = [], {}, 0
    for copies, runs in plan:
        offset = 0
        for length, repeats in runs:
            first = ranks.get(length, 0)
            rows.append((length, first, repeats, sequence, offset))
            ranks[length] = first + copies * repeats
            offset += length * repeats
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(spark: SparkSession, docs: DataFrame, capacity: int = SEQUENCE_TOKENS,
                   tokenizer: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pack every document of ``docs`` into sequences of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` per piece. A null
    or empty text is a piece of one end id. Rows that repeat are packed each; ids may be null.
    The plan that tasks receive grows with ``capacity``, not with the corpus.
    """
    pieces = stored(spark, document_pieces(docs, capacity, tokenizer or default_tokenizer(),
                                           id_column, text_column), "pieces")
    made = pieces.groupBy("length", "task").agg(F.count("*").alias("made"))
    made = stored(spark, made, "lengths")
    counts = {row[0]: row[1] for row in made.groupBy("length").agg(F.sum("made")).collect()}
    table = places(plan_sequences(counts, capacity))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    before = made.select("length", "task", F.coalesce(F.sum("made").over(earlier),
                                                      F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("before") + F.col("nth")).alias("rank"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = 1 << 48
        first = table[:, 0] * shift + table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = table[np.searchsorted(first, length * shift + rank, side="right") - 1]
            copy, within = np.divmod(rank - row[:, 1], row[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 3] + copy), pa.array(row[:, 4] + within * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(placed, "doc_id long, piece int, start long, length long, "
                                     "ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(spark, read_source(spark, source_dir, "documents"))


def pack_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The places of ``docs`` in training sequences of 2048 tokens."""
    return pack_documents(spark, docs)
