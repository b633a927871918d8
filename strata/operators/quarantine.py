"""Quarantine split: tag every row once as trusted or rejected, with a reason.

A rule is a name and a boolean ``Column``. The first rule that holds names the reason;
a row that no rule matches is trusted. Both sides come from the same tagged rows, so
every input row lands on exactly one side and a lost row cannot hide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]

SIDE = "lado"
REASON = "motivo_rejeicao"
TRUSTED = "confiavel"
REJECTED = "rejeitada"


def rejection_reason(rules: Sequence[Rule]) -> Column:
    """The name of the first rule that holds, else NULL."""
    reason = None
    for name, predicate in rules:
        reason = (F.when(predicate, F.lit(name)) if reason is None
                  else reason.when(predicate, F.lit(name)))
    return reason if reason is not None else F.lit(None).cast("string")


def tag(df: DataFrame, rules: Sequence[Rule], reason_col: str = REASON,
        side_col: str = SIDE) -> DataFrame:
    """Add the reason and the side (``confiavel`` or ``rejeitada``) to every row."""
    tagged = df.withColumn(reason_col, rejection_reason(rules))
    return tagged.withColumn(
        side_col,
        F.when(F.col(reason_col).isNull(), F.lit(TRUSTED)).otherwise(F.lit(REJECTED)),
    )


def trusted_side(tagged: DataFrame, side_col: str = SIDE) -> DataFrame:
    return tagged.where(F.col(side_col) == TRUSTED)


def rejected_side(tagged: DataFrame, side_col: str = SIDE) -> DataFrame:
    return tagged.where(F.col(side_col) == REJECTED)
