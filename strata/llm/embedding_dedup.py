"""Near-duplicate vectors, found with an inverted multi-index.

Each vector is split into two halves, and each half has its own codebook, learned by k-means. A
cell of the index is a pair of codewords, so two small codebooks make a fine grid. Equal vectors
count as one with a weight. Every vector is filed under its nearest cell alone, and looks for
others in the cells that a multi-sequence traversal of the two sorted distance lists visits first.
How fine the grid is and how many cells are visited follow from the target recall, whichever way
takes the least work. Vectors that meet in a cell are compared by their cosine in double precision,
a block at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.graph import connected_components, local_roots
from strata.llm.tables import sampled, stored
from strata.sources.tables import read_source

LEAST_COSINE = 0.9
TARGET_RECALL = 0.98
SAMPLE_VECTORS = 20_000
ROWS_PER_CELL = 150
MAX_CODEWORDS = 1024
ROWS_PER_BLOCK = 32_768
ROWS_AT_ONCE = 64

#: Comparisons that take as long as sending one more copy of a vector to a cell.
COPY_COST = 10_000


def unit_rows(vectors: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and the positions in ``vectors`` that have one.

    Vectors that are null, of another width, zero, or hold a null or non-finite component have
    none.
    """
    fit = [k for k, vector in enumerate(vectors) if vector is not None and len(vector) == width]
    rows = np.array([vectors[k] for k in fit], np.float64).reshape(len(fit), width)
    rows[~np.isfinite(rows).all(axis=1)] = 0
    largest = np.abs(rows).max(axis=1, initial=0)
    good = largest > 0
    rows = rows[good] / largest[good, None]
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), np.array(fit, int)[good]


def k_means(points: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    centres = points[random.choice(len(points), count, replace=False)]
    for _ in range(8):
        nearest = (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        for k in range(count):
            if (own := nearest == k).any():
                centres[k] = points[own].mean(axis=0)
    return centres


@dataclass
class MultiIndex:
    """Two codebooks, and in how many cells of their grid a vector looks for others."""

    halves: tuple[np.ndarray, np.ndarray]
    visits: int

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The numbers of the ``visits`` nearest cells of each unit vector, the nearest first."""
        size = len(self.halves[0])
        cut = self.halves[0].shape[1]
        order, far = [], []
        for half, centres in zip((vectors[:, :cut], vectors[:, cut:]), self.halves):
            apart = np.square(centres).sum(axis=1) - 2 * half @ centres.T
            order.append(apart.argsort(axis=1))
            far.append(np.take_along_axis(apart, order[-1], axis=1))
        # The traversal can only reach (i, j) after the (i+1)(j+1)-1 cells before it.
        i, j = np.array([(i, j) for i in range(min(size, self.visits))
                         for j in range(min(size, self.visits // (i + 1)))]).T
        nearest = (far[0][:, i] + far[1][:, j]).argsort(axis=1, kind="stable")[:, :self.visits]
        first = np.take_along_axis(order[0], i[nearest], axis=1)
        return first * size + np.take_along_axis(order[1], j[nearest], axis=1)


def meet(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether either of two vectors visits the cell under which the other is filed."""
    return (one[:, :1] == other).any(axis=1) | (other[:, :1] == one).any(axis=1)


def work(vectors: int, cells: int, visits: int) -> float:
    """What finding the neighbours of one vector takes, in comparisons.

    It meets the vectors filed under the cells it visits, and is copied once for each of their
    blocks; a filed vector is copied once for each block of visiting ones.
    """
    filed = vectors / cells
    copies = visits * np.ceil(filed / ROWS_PER_BLOCK) + np.ceil(visits * filed / ROWS_PER_BLOCK)
    return visits * filed + copies * COPY_COST


def build_index(sample: np.ndarray, vectors: int, least_cosine: float) -> MultiIndex:
    """An index for so many ``vectors``, learned from unit vectors among them.

    For each fineness of the grid, the number of visits is the smallest at which ``TARGET_RECALL``
    of the vectors set aside from learning meet a made-up neighbour whose cosine is exactly
    ``least_cosine``; the vectors that shaped the codebooks would meet more often than others. The
    index with the least work, in copies and comparisons, is taken: grids get finer until that no
    longer helps. The coarsest has one cell, in which every two vectors meet.
    """
    random = np.random.default_rng(0)
    cut = sample.shape[1] // 2
    sample = sample[random.permutation(len(sample))]
    aside = min(2000, len(sample) // 2)
    probe, learn = sample[:aside], sample[aside:]
    across = random.normal(size=probe.shape)
    across -= (across * probe).sum(axis=1, keepdims=True) * probe
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-12)
    near = least_cosine * probe + np.sqrt(1 - least_cosine ** 2) * across

    best = MultiIndex((sample[:1, :cut], sample[:1, cut:]), 1)
    least = work(vectors, 1, 1)
    finest = int(np.clip(np.sqrt(vectors / ROWS_PER_CELL), 1, min(MAX_CODEWORDS, len(learn))))
    sizes = [finest >> k for k in range(finest.bit_length()) if finest >> k > 1 and aside]
    worse = 0
    while sizes and worse < 2:
        size, worse = sizes.pop(), worse + 1
        index = MultiIndex((k_means(learn[:, :cut], size, random),
                            k_means(learn[:, cut:], size, random)), 1)
        while index.visits <= size ** 2 and work(vectors, size ** 2, index.visits) < least:
            if meet(index.cells(probe), index.cells(near)).mean() >= TARGET_RECALL:
                best, least, worse = index, work(vectors, size ** 2, index.visits), 0
                break
            index.visits += max(index.visits // 4, 1)
    return best


def compared(rows: pd.DataFrame, least_cosine: float, kind: str) -> pd.DataFrame:
    """Links between the vectors filed under a cell and those that visit it.

    Per vector, how many rows it is linked with, and one vector to hold its group. Where two
    vectors visit each other's cells, their link counts once, when the smaller one visits.
    """
    def side(filed: bool) -> tuple[np.ndarray, ...]:
        part = rows[rows["filed"] == filed]
        width = len(part["vector"].iloc[0]) // np.dtype(kind).itemsize if len(part) else 0
        vectors = np.frombuffer(b"".join(part["vector"]), kind).reshape(len(part), width)
        return (unit_rows(list(vectors), width)[0], part["node"].to_numpy(),
                part["weight"].to_numpy(), np.array(part["cells"].tolist()))

    seekers, seeking, seeker_weight, seeker_cells = side(False)
    others, filed, other_weight, other_cells = side(True)
    nodes = np.concatenate((seeking, filed))
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for at in range(0, len(seekers) if len(others) else 0, ROWS_AT_ONCE):
        a, b = np.nonzero(seekers[at:at + ROWS_AT_ONCE] @ others.T >= least_cosine)
        a += at
        apart = seeking[a] != filed[b]
        a, b = a[apart], b[apart]
        twice = (other_cells[b] == seeker_cells[a, :1]).any(axis=1) & (seeking[a] > filed[b])
        a, b = a[~twice], b[~twice]
        np.add.at(links, a, other_weight[b])
        np.add.at(links, len(seeking) + b, seeker_weight[a])
        root = local_roots(np.concatenate((np.arange(len(nodes)), a)),
                           np.concatenate((root, len(seeking) + b)), len(nodes))
    linked = links > 0
    return pd.DataFrame({"node": nodes[linked], "links": links[linked],
                         "tied_to": nodes[root[linked]]})


def filed_vectors(rows: DataFrame, index: MultiIndex, width: int, kind: str) -> DataFrame:
    """``(vec_id, vector, same, cells)`` of the usable rows of ``rows (vec_id, vector)``.

    ``same`` is a digest that equal vectors share. Vectors of another width than ``width`` meet in
    a cell of their own.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch[1].to_pylist()
            for size in {len(vector) for vector in vectors if vector}:
                units, fit = unit_rows(vectors, size)
                if not len(units):
                    continue
                cells = index.cells(units) if size == width else np.full((len(units), 1), -size)
                raw = [np.array(vectors[k], kind).tobytes() for k in fit]
                yield pa.RecordBatch.from_arrays(
                    [batch[0].take(pa.array(fit)), pa.array(raw),
                     pa.array([hashlib.md5(one).digest() for one in raw]),
                     pa.array(cells.tolist(), pa.list_(pa.int64()))],
                    ["vec_id", "vector", "same", "cells"])

    return rows.mapInArrow(file, "vec_id long, vector binary, same binary, cells array<long>")


def in_blocks(distinct: DataFrame) -> DataFrame:
    """Every vector beside those filed under the cells it visits, in blocks of bounded size.

    The filed and the visiting vectors of a cell are dealt into blocks each, and every two blocks
    meet once. Most cells have one block of each.
    """
    home = distinct.select("*", F.col("cells")[0].alias("cell"), F.lit(True).alias("filed"))
    visits = distinct.select("*", F.explode("cells").alias("cell"), F.lit(False).alias("filed"))
    blocks = F.ceil(F.count("*") / ROWS_PER_BLOCK).cast("int")
    sizes = (home.groupBy("cell").agg(blocks.alias("filed_blocks"))
             .join(visits.groupBy("cell").agg(blocks.alias("visit_blocks")), "cell"))
    own = F.when(F.col("filed"), F.col("filed_blocks")).otherwise(F.col("visit_blocks"))
    other = F.when(F.col("filed"), F.col("visit_blocks")).otherwise(F.col("filed_blocks"))
    return (home.unionByName(visits).join(F.broadcast(sizes), "cell")
            .withColumn("own", F.pmod(F.xxhash64("node"), own))
            .withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
            .select("node", "weight", "vector", "filed", "cell",
                    F.when(F.col("filed"), F.col("own")).otherwise(F.col("other")).alias("block"),
                    F.when(F.col("filed"), F.col("other")).otherwise(F.col("own")).alias("visit"),
                    F.when(F.col("filed"), F.col("cells")).otherwise(F.slice("cells", 1, 1))
                    .alias("cells")))


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame,
                           least_cosine: float = LEAST_COSINE, id_column: str = "vec_id",
                           vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``vectors``.

    Vectors are linked when their cosine is at least ``least_cosine``. Null and zero vectors and
    those with null or non-finite components link with nothing, and vectors of different widths
    not with each other. Ids must differ; rows with a null id link with nothing.
    """
    single = vectors.schema[vector_column].dataType == T.ArrayType(T.FloatType())
    kind = "<f4" if single else "<f8"
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    usable = rows.where("vec_id is not null and size(vector) > 0")
    sample = [row[0] for row in sampled(usable, "vec_id", SAMPLE_VECTORS).select("vector").collect()]
    widths = [len(vector) for vector in sample]
    width = max(set(widths), key=widths.count) if widths else 0
    units, _ = unit_rows(sample, width)
    index = (build_index(units, usable.count(), least_cosine) if len(units)
             else MultiIndex((np.zeros((1, width // 2)), np.zeros((1, width - width // 2))), 1))

    filed = stored(spark, filed_vectors(usable, index, width, kind), "vectors")
    distinct = stored(spark, filed.groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight"),
        F.first("vector").alias("vector"), F.first("cells").alias("cells")), "distinct")
    links = stored(spark, in_blocks(distinct.drop("same")).groupBy("cell", "block", "visit").applyInPandas(
        lambda part: compared(part, least_cosine, kind), "node long, links long, tied_to long"),
        "vector_links")
    groups = connected_components(spark, links.select(F.col("node").alias("a"),
                                                      F.col("tied_to").alias("b")))
    counted = (distinct.select("same", "node", "weight")
               .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(groups, "node", "left")
               .select("same", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component")))
    found = filed.select("vec_id", "same").join(counted, "same").drop("same")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every stored embedding."""
    return near_duplicate_vectors(spark, read_source(spark, source_dir, "embeddings"))
