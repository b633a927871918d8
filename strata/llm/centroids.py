"""k-means over integer vectors, with the nearest centroid found by the threshold algorithm.

For every dimension the centroids are sorted by their value there. From a vector's value the
search walks outward in all these lists at once, always to the next nearest centroid, and works
out the full distance of every centroid it meets. The gaps at the frontiers, squared and summed,
are the least distance that a centroid not met yet can have. Once that sum is larger than the
best distance, no other centroid can win or tie.

Vectors are turned into integers first, so distances, sums and means are exact: the result does
not depend on how Spark spreads the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored
from strata.sources.tables import read_source

DIMENSIONS = 64
CENTROIDS = 16
ROUNDS = 3
SCALE = 64
SEED = 1
ROWS_AT_ONCE = 1024

#: Components up to here keep squared distances within 64 bits.
LARGEST = 2 ** 27


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and its squared distance; ties take the first.

    Both arrays hold integers, one vector a row; there must be a centroid.
    """
    count, size = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    ranked = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(size)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    found = np.zeros(len(vectors), np.int64)
    met = np.zeros((len(vectors), count), bool)
    above = (ranked[None] < vectors[:, None]).sum(axis=1)
    below = above - 1
    open_rows = np.arange(len(vectors))
    for _ in range(count):
        values, low, high = vectors[open_rows], below[open_rows], above[open_rows]
        gap_low = np.where(low >= 0, values - ranked[np.maximum(low, 0), dims], 2 * LARGEST + 1)
        gap_high = np.where(high < count, ranked[np.minimum(high, count - 1), dims] - values,
                            2 * LARGEST + 1)
        down = gap_low <= gap_high
        reached = order[np.where(down, low, high), dims]
        below[open_rows] = low - down
        above[open_rows] = high + ~down
        frontier = (np.minimum(gap_low, gap_high) ** 2).sum(axis=1)

        seen = np.zeros((len(open_rows), count), bool)
        np.put_along_axis(seen, reached, True, axis=1)
        rows, numbers = np.nonzero(seen & ~met[open_rows])
        met[open_rows] |= seen
        distances = np.full(seen.shape, np.iinfo(np.int64).max)
        distances[rows, numbers] = ((values[rows] - centroids[numbers]) ** 2).sum(axis=1)
        number = distances.argmin(axis=1)
        distance = distances[np.arange(len(open_rows)), number]
        better = (distance < best[open_rows]) | (
            (distance == best[open_rows]) & (number < found[open_rows]))
        best[open_rows[better]], found[open_rows[better]] = distance[better], number[better]
        open_rows = open_rows[frontier <= best[open_rows]]
        if not len(open_rows):
            break
    return found, best


def usable(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has ``dimensions`` components, all of them numbers and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def whole_numbers(rows: DataFrame, id_column: str, vector_column: str,
                  dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)`` of the usable rows, every component x turned into floor(scale * x).

    Components of more than 2^27 after scaling end the job with an error.
    """
    vector = F.col(vector_column).cast("array<double>")
    scaled = F.transform(vector, lambda x: F.floor(x * F.lit(float(scale))))
    too_large = F.exists(vector, lambda x: F.abs(x) * F.lit(float(scale)) >= F.lit(float(LARGEST)))
    checked = F.when(too_large, F.raise_error(F.lit(
        f"a vector has a component of {LARGEST // scale} or more"))).otherwise(scaled)
    return rows.where(usable(vector, dimensions)).select(
        F.col(id_column).cast("long").alias("vec_id"), checked.alias("vector"))


def first_centroids(vectors: DataFrame, count: int = CENTROIDS, seed: int = SEED) -> np.ndarray:
    """The ``count`` vectors whose ids have the smallest hashes, or all if there are fewer."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    rows = vectors.orderBy(F.sha2(name, 256), "vector").limit(count).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def searched(batches: Iterator[pa.RecordBatch], centroids: np.ndarray
             ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """The ids and vectors of some rows at a time, with their nearest centroids and distances."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            values = part[1].flatten().to_numpy().reshape(len(part), -1)
            yield part[0], values, *nearest(values, centroids)


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)``: the nearest centroid of every vector."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, numbers, distances in searched(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(numbers, pa.int32()), pa.array(distances)],
                ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(search, "vec_id long, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its members, rounded down; those without members stay.

    A task adds up the vectors of each cluster that it meets, and Spark adds the tasks' sums, so
    only one row per centroid and dimension reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, values, numbers, _ in searched(batches, centroids):
            np.add.at(totals, numbers, values)
            members += np.bincount(numbers, minlength=len(members))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(members)), pa.int32()), pa.array(members),
             pa.array(totals.tolist(), pa.list_(pa.int64()))], ["cluster", "members", "totals"])

    sums = (vectors.mapInArrow(add, "cluster int, members long, totals array<long>")
            .select("cluster", "members", F.posexplode("totals").alias("place", "total"))
            .groupBy("cluster", "place").agg(F.sum("total").alias("total"),
                                             F.sum("members").alias("members")))
    result = centroids.copy()
    for row in sums.where("members > 0").collect():
        result[row["cluster"], row["place"]] = row["total"] // row["members"]
    return result


def clusters(spark: SparkSession, rows: DataFrame, id_column: str = "vec_id",
             vector_column: str = "embedding", dimensions: int = DIMENSIONS,
             count: int = CENTROIDS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = SEED
             ) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` per usable vector of ``rows``, and the final centroids.

    Vectors that are null, of another width, or hold a null or non-finite component are left
    out. Repeated rows each count. With fewer than ``count`` vectors each is a centroid at first.
    """
    vectors = stored(spark, whole_numbers(rows, id_column, vector_column, dimensions, scale),
                     "vectors")
    centroids = first_centroids(vectors, count, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    return assigned(vectors, centroids), centroids


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every vector, with the inertia and the digest of its centroid."""
    found, centroids = clusters(spark, read_source(spark, source_dir, "embeddings"))
    found = stored(spark, found, "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in
               found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = spark.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), ",".join(map(str, centroid)))
         for number, centroid in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("centroid", 256).alias("centroid_sha256"))
