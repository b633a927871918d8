"""Tables as they were after every load, from one pass over all loads.

Rows carry the load that brought them (``_desde``) and the load that took them away again
(``_ate``, NULL while they stay). What a table held after any load is then a matter of counting
rows that came and rows that went, so no table is built again for every load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SINCE, UNTIL = "_desde", "_ate"

#: The load of a change, and the rows it added (positive) or removed (negative).
LOAD, DELTA = "_carga", "_linhas"


def left_join(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The left join of two growing tables with the time in which each of its rows existed.

    Both sides have ``_desde`` and never lose rows. A left row without a partner leaves the join
    when the first one arrives.
    """
    known = right.where(F.col(key).isNotNull())
    pairs = left.join(known.select(key, *columns, F.col(SINCE).alias("_right")), key).select(
        *left.columns, *columns, F.greatest(SINCE, "_right").alias("_both"))
    first = known.groupBy(key).agg(F.min(SINCE).alias(UNTIL))
    alone = left.join(first, key, "left").where(
        F.col(UNTIL).isNull() | (F.col(SINCE) < F.col(UNTIL)))
    return pairs.withColumn(SINCE, F.col("_both")).drop("_both").unionByName(
        alone, allowMissingColumns=True)


def changes(rows: DataFrame) -> DataFrame:
    """``rows`` once for the load that brought them and once for the load that took them away."""
    since = F.struct(F.col(SINCE).alias(LOAD), F.lit(1).alias(DELTA))
    until = (F.struct(F.col(UNTIL).alias(LOAD), F.lit(-1).alias(DELTA))
             if UNTIL in rows.columns else None)
    found = F.array(*[one for one in (since, until) if one is not None])
    return rows.select("*", F.inline(found)).where(F.col(LOAD).isNotNull()).drop(SINCE, UNTIL)


def values_held(changed: DataFrame, column: str, least: int) -> DataFrame:
    """Per load, how many more values of ``column`` than before have at least ``least`` rows.

    NULL is not a value. A value held by very many rows is one row per load in its window.
    """
    per_load = (changed.where(F.col(column).isNotNull()).groupBy(column, LOAD)
                .agg(F.sum(DELTA).alias("rows")))
    held = F.sum("rows").over(Window.partitionBy(column).orderBy(LOAD))
    more = (held >= least).cast("int") - (held - F.col("rows") >= least).cast("int")
    return per_load.select(LOAD, more.alias("more")).groupBy(LOAD).agg(F.sum("more").alias(DELTA))


def without_parent(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Per load, how many more rows of ``child`` than before have a key that no parent has."""
    counted = child.where(F.col(column).isNotNull()).groupBy(
        column, SINCE, *[c for c in (UNTIL,) if c in child.columns]).agg(F.count("*").alias("rows"))
    first = parent.groupBy(F.col(parent_column).alias(column)).agg(F.min(SINCE).alias("_parent"))
    until = F.least(UNTIL, "_parent") if UNTIL in child.columns else F.col("_parent")
    orphans = (counted.join(first, column, "left").withColumn(UNTIL, until)
               .where(F.col(UNTIL).isNull() | (F.col(SINCE) < F.col(UNTIL))))
    return changes(orphans).groupBy(LOAD).agg(F.sum(F.col(DELTA) * F.col("rows")).alias(DELTA))
