"""Small helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_dir

TEXTS_AT_ONCE = 500


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Later steps then read finished files instead of repeating the work that made them, also
    after an executor is lost.
    """
    path = f"{new_run_dir(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the id, written as text, leaves ``fold`` when divided by ``folds``.

    A null id counts as the empty text.
    """
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return (F.crc32(text.cast("binary")) % folds) == fold


def block_pairs(rows: DataFrame, keys: list[str], size: str, spread_by: str,
                rows_per_block: int) -> DataFrame:
    """Deal each group of ``keys`` into blocks and repeat its rows once per pair of blocks.

    ``size`` holds the number of rows of the row's group. Every two rows of a group meet in
    exactly one pair (``block_a`` <= ``block_b``), except that rows of one block also meet
    again beside every other block. A pair holds about two blocks, however large the group.
    """
    blocks = F.ceil(F.col(size) / rows_per_block).cast("int")
    own = F.pmod(F.xxhash64(spread_by), blocks).cast("int")
    return (rows.withColumn("own_block", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("block_a", F.least("own_block", "other"))
            .withColumn("block_b", F.greatest("own_block", "other"))
            .drop("other", size))


def sampled(rows: DataFrame, id_column: str, count: int) -> DataFrame:
    """About ``count`` rows, or all if there are fewer, chosen by a hash of the id."""
    share = count / max(rows.count(), 1)
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 40)) < int(share * (1 << 40)))


def keep_rows(docs: DataFrame, wanted: Callable[[list[str | None]], np.ndarray],
              text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text ``wanted`` accepts, with all columns, without a shuffle.

    Some texts at a time are judged, so that a task holds few of them as Python strings.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = part.column(part.schema.get_field_index(text_column)).to_pylist()
                yield part.filter(pa.array(np.asarray(wanted(texts), bool)))

    return docs.mapInArrow(keep, docs.schema)
