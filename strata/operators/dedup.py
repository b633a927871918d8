"""First row per key.

Raw loads repeat rows: exact copies inside one load, unchanged re-sends in a later load
and corrected re-sends. ``keep_first`` keeps, for every key, the row that sorts first by
an explicit, total ordering, so the winner never depends on partitioning or file order.

The plan is one hash shuffle on the key. Spark runs a partial ``WindowGroupLimit`` before
that shuffle, so a hot key (for example the NULL key or an id sent thousands of times)
leaves every map task as a single row and never piles up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "_copy_rank"


def ascending_nulls_last(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Sort expressions for the listed columns that exist in ``df``."""
    present = set(df.columns)
    return [F.col(c).asc_nulls_last() for c in columns if c in present]


def rank_copies(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Add ``_copy_rank``: 1 for the first row of every key, 2 for the next, and so on.

    NULL keys form one group, as in SQL window partitions.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(RANK, F.row_number().over(window))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key under ``order_by``; other columns are unchanged."""
    return rank_copies(df, keys, order_by).where(F.col(RANK) == 1).drop(RANK)



def order_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """A struct that sorts rows like ``columns`` ascending with NULLs last, for
    ``min_by`` and ``max_by`` aggregations."""
    fields = []
    for i, name in enumerate(c for c in columns if c in df.columns):
        fields += [F.col(name).isNull().alias(f"n{i}"), F.col(name).alias(f"v{i}")]
    return F.struct(*fields)


def drop_seen(rows: DataFrame, key: str, seen: DataFrame, seen_key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is not among ``seen``'s keys; NULL matches NULL.

    ``seen`` is first narrowed to the keys that occur in ``rows``, with a semi join whose
    build side is the distinct keys of ``rows``: Spark broadcasts that side when its
    measured size allows, so a small batch checked against a large history scans the
    history without shuffling it. The anti join then meets two small sides.
    """
    probe = rows.select(F.col(key).alias("_probe")).distinct()
    history = seen.select(F.col(seen_key).alias("_seen"))
    hits = history.join(probe, history["_seen"].eqNullSafe(probe["_probe"]), "left_semi").distinct()
    return rows.join(hits, rows[key].eqNullSafe(hits["_seen"]), "left_anti")
