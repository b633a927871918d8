"""Current-state tables, one row per key, from loads that correct each other.

A load's rows are first reduced to one winner per key (the load's own tie order). The row of the
latest load that holds a key is its current one, and the versions seen for the key add up. Both
steps are aggregations with map-side partial combining, so a key repeated many times leaves every
map task as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import dedup

VERSIONS = "n_versoes"


def load_winners(rows: DataFrame, keys: Sequence[str], ties: Sequence[str],
                 columns: Sequence[Column]) -> DataFrame:
    """One row per value of ``keys``, the first of them not NULL: the row that sorts first by
    ``ties`` (ascending, NULLs last), projected to ``columns``, with the number of its rows."""
    winners = (rows.where(F.col(keys[0]).isNotNull()).groupBy(*keys)
               .agg(F.min_by(F.struct(*columns), dedup.order_key(rows, ties)).alias("_row"),
                    F.count("*").alias(VERSIONS)))
    return winners.select("_row.*", VERSIONS)


def latest(winners: DataFrame, key: str, time_col: str) -> DataFrame:
    """The row of each key with the greatest ``time_col``, and its versions over all rows."""
    values = [c for c in winners.columns if c not in (key, VERSIONS)]
    merged = winners.groupBy(key).agg(F.max_by(F.struct(*values), time_col).alias("_row"),
                                      F.sum(VERSIONS).alias(VERSIONS))
    return merged.select(key, "_row.*", F.col(VERSIONS).cast("bigint").alias(VERSIONS))
