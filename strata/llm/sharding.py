"""Shard placement through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in its own order, drawn from its name. The
shards take turns claiming their next free slot until the table is full, so each gets an almost
equal part, and when a shard is added or removed few other slots change hands. A row's key picks
a slot, and the table, whose size is fixed, says which shard holds the row.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_dir
from strata.sources.tables import read_source

SLOTS = 65537
SHARDS = 256


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For every slot, the position in ``shards`` of the shard that holds it.

    ``slots`` must be a prime larger than the number of shards.
    """
    if not shards or len(shards) >= slots:
        raise ValueError("the table needs at least one shard and more slots than shards")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    at = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner, left = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            left -= 1
            if not left:
                return owner


def place(rows: DataFrame, key_column: str, shards: Sequence[str],
          slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``; both replace columns of these names.

    Rows with equal keys share a shard, and so do all rows with a null key.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))],
        "slot long, shard string")
    slot = F.pmod(F.xxhash64(key_column), F.lit(slots))
    others = [name for name in rows.columns if name not in ("slot", "shard")]
    return (rows.withColumn("slot", slot).drop("shard")
            .join(F.broadcast(table), "slot").select(*others, "slot", "shard"))


def write_shards(rows: DataFrame, key_column: str, shards: Sequence[str], folder: str) -> None:
    """Write ``rows`` as Parquet with one folder per shard.

    Spark gathers each shard's rows, splits large shards over several tasks and files, and lets
    one task write several small ones, so neither a hot key nor the number of shards matters.
    """
    (place(rows, key_column, shards).hint("rebalance", "shard")
     .write.partitionBy("shard").parquet(folder))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the shards in ``folder``, with the ``shard`` that holds each."""
    return spark.read.parquet(folder)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents into 256 shards; returns where each is found, and its text's CRC-32."""
    folder = f"{new_run_dir(spark, 'shards')}/documents"
    write_shards(read_source(spark, source_dir, "documents"), "doc_id",
                 [f"shard-{k:05d}" for k in range(SHARDS)], folder)
    return read_shards(spark, folder).select(
        "doc_id", "source", "n_chars", "slot", "shard",
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
