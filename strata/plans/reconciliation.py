"""Transactions that cleaning lost, invented, repeated or altered, by id.

Equal totals can hide errors that cancel out, such as one lost and one invented row. Here every
id is accounted for, and only ranges of ids whose sums differ are read in detail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cents
from strata.operators.key_differences import SIDE, differing_rows

INVENTED, LOST, REPEATED, ALTERED = "inventada", "perdida", "repetida", "alterada"


def transaction_differences(expected: DataFrame, processed: DataFrame) -> DataFrame:
    """One row per id of ``processed`` or ``expected`` that departs from its expected row.

    ``expected`` holds each source id once, NULL being one, with the amount to find. ``diferenca``
    is the processed amount less the expected one, exact in cents; no amount counts as 0.
    """
    rows = differing_rows(expected, processed, "id_transacao", ["valor"])
    due, done = F.col(SIDE) == 1, F.col(SIDE) == -1
    amount = F.coalesce(cents("valor"), F.lit(0))
    ids = rows.groupBy("id_transacao").agg(
        F.count_if(due).alias("n_esperado"), F.count_if(done).alias("n_processado"),
        F.max(F.when(due, F.col("valor"))).alias("esperado"),
        F.max(F.when(done, F.col("valor"))).alias("processado"),
        F.sum(F.when(done, amount).otherwise(-amount)).cast("decimal(38,2)").alias("diferenca"))
    situation = (F.when(F.col("n_esperado") == 0, INVENTED).when(F.col("n_processado") == 0, LOST)
                 .when(F.col("n_processado") > 1, REPEATED)
                 .when(~F.col("esperado").eqNullSafe(F.col("processado")), ALTERED))
    return ids.withColumn("situacao", situation).where("situacao IS NOT NULL").select(
        "id_transacao", "situacao", "n_processado", "diferenca")
