"""Declarative data checks.

A check returns its violations as a DataFrame; no rows means it passes. The four column
checks are declared as data (``Check``) so a suite can run many of them with few passes:
all not-null and accepted-value checks of one table share a single aggregation, and only
uniqueness and relationships need a shuffle on the checked column.

Every check aggregates with partial (map-side) combining before its shuffle, so a value
held by a third of the rows reaches its reducer as one partial count per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
RECONCILIATION = "reconciliation"


@dataclass(frozen=True)
class Check:
    """One declared check on ``table.column``.

    ``values`` is the domain of an accepted-values check; ``parent`` and ``parent_column``
    name the referenced table of a relationship.
    """

    kind: str
    table: str
    column: str
    values: tuple = field(default=())
    parent: str | None = None
    parent_column: str | None = None


def as_text(col: Column) -> Column:
    """A value as text; integers in plain decimal."""
    return col.cast("string")


def not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``table_name``, ``column_name``, ``n_null``, ``passed``.

    All columns of the table are counted in one aggregation, then unpivoted.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}")
                      for i, c in enumerate(columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null"))
             for i, c in enumerate(columns)]
    return counts.select(F.inline(F.array(*pairs))).select(
        F.lit(table).alias("table_name"), "column_name",
        F.col("n_null").cast("bigint").alias("n_null"),
        (F.col("n_null") == 0).alias("passed"))


def unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by two or more rows: ``value``, ``n_records``."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count("*").alias("n_records"))
            .where(F.col("n_records") > 1))


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each non-NULL value outside ``values`` (exact match): ``value`` as text, ``n_records``."""
    col = F.col(column)
    return (df.where(col.isNotNull() & ~col.isin(list(values)))
            .groupBy(as_text(col).alias("value"))
            .agg(F.count("*").alias("n_records")))


def relationships(child: DataFrame, column: str, parent: DataFrame,
                  parent_column: str) -> DataFrame:
    """Each non-NULL child value with no parent row: ``value``, ``n_records``.

    Both tables are counted per value in one aggregation, so that a task keeps one entry per
    value and neither sorts nor joins.
    """
    rows = child.select(F.col(column).alias("value"), F.lit(1).alias("child")).unionByName(
        parent.select(F.col(parent_column).alias("value"), F.lit(0).alias("child")))
    counts = rows.where("value IS NOT NULL").groupBy("value").agg(
        F.sum("child").alias("n_records"), F.min("child").alias("orphan"))
    return counts.where("orphan = 1").select(
        F.col("value").cast(child.schema[column].dataType).alias("value"), "n_records")


def reconcile(source: DataFrame, key: str, outputs: Sequence[DataFrame]) -> DataFrame:
    """One row (``n_origem``, ``n_processado``) when distinct non-NULL source keys differ
    from the rows of all outputs together; no row when they agree."""
    n_origem = source.agg(F.count_distinct(F.col(key))).scalar()
    n_processado = reduce(lambda a, b: a + b, [o.agg(F.count("*")).scalar() for o in outputs])
    spark = source.sparkSession
    return (spark.range(1)
            .select(n_origem.cast("bigint").alias("n_origem"),
                    n_processado.cast("bigint").alias("n_processado"))
            .where(F.col("n_origem") != F.col("n_processado")))


def out_of_range(df: DataFrame, column: str, low, high, keys: Sequence[str]) -> DataFrame:
    """Distinct ``keys`` and ``column`` pairs where the value is outside ``[low, high]``,
    with ``n_records``; NULL values are not checked."""
    col = F.col(column)
    return (df.where(col.isNotNull() & ~col.between(low, high))
            .groupBy(*keys, column).agg(F.count("*").alias("n_records")))
