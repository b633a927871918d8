"""Joins of a fact to its dimensions, and of stored tables by their number of rows.

In ``enrich`` no broadcast is forced. Spark broadcasts a side only when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` (from file statistics at planning, and again
from real shuffle sizes under adaptive execution); otherwise it sort-merges, and adaptive
execution splits a skewed fact partition (one heavy customer) into several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that may be sent to every task: narrow ones take about a hundred bytes each there.
FEW_ROWS = 250_000


def enrich(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str],
           output: Sequence[str]) -> DataFrame:
    """Many-to-one left join that adds ``columns`` of ``dim``; orphans keep NULLs.

    A key repeated in ``dim`` repeats the fact row, which the uniqueness checks report.
    ``output`` fixes the column order, since the join moves the key first.
    """
    return fact.join(dim.select(key, *columns), on=key, how="left").select(*output)


def few(rows: DataFrame) -> bool:
    """Whether a stored table may be sent to every task.

    Spark judges it by its compressed files, which can be a fiftieth of what the rows take in memory.
    Counting rows reads little more than the footers of the files.
    """
    return rows.count() <= FEW_ROWS


def join_stored(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The inner join of two stored tables; a side is broadcast only if it has few rows."""
    if few(right):
        return left.join(F.broadcast(right), key)
    if few(left):
        return F.broadcast(left).join(right, key)
    return left.join(right.hint("merge"), key)


def without_partner(rows: DataFrame, others: DataFrame, key: str,
                    load: str | None = None) -> DataFrame:
    """The rows whose ``key`` no row of the stored table ``others`` has.

    With ``load``, a column of both, only others of the same or an earlier load count.
    """
    keys = others.select(F.col(key).alias("_key"), *([F.col(load).alias("_since")] if load else []))
    found = F.col(key) == F.col("_key")
    if load:
        found &= F.col("_since") <= F.col(load)
    return rows.join(F.broadcast(keys) if few(keys) else keys.hint("merge"), found, "left_anti")
