"""The state that held at an instant.

The versions of a key are gathered into one row, so the join is many-to-one: rows are never
repeated, however often a key changed, and a key with very many rows is split over several tasks
by adaptive execution. A key has one version per change, which keeps the gathered rows small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATES = "_states"


def as_of(rows: DataFrame, versions: DataFrame, key: str, instant: Column, valid_from: str,
          columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``valid_from`` and ``columns`` of the version that held at ``instant``.

    A version holds from ``valid_from`` until the next one of its key. An instant before the first
    version takes the first. Rows without a version, or with a NULL key, get NULLs.
    """
    states = versions.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(valid_from, *columns))).alias(STATES))
    begun = F.filter(STATES, lambda state: state[valid_from] <= instant)
    state = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at(STATES, F.lit(1)))
    return (rows.join(states, key, "left").withColumn(STATES, state)
            .select(*rows.columns, *[F.col(STATES)[c].alias(c) for c in (valid_from, *columns)]))
