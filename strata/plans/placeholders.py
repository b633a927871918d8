"""Placeholder amounts that nobody has listed.

People type the same invented amount again and again where the real one is unknown. Such an amount
occurs far more often than the amounts around it, whatever its size or digits. The count of every
amount is compared with the rows near it, in blocks of neighbouring amounts that have a bounded
number of distinct values each, so no task grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import cents
from strata.plans import layers

# In cents: how far neighbours reach, and the width of a block.
REACH = 5_000
BLOCK = 1 << 20

LEAST_ROWS = 10
TIMES_EXPECTED = 20


def frequent_amounts(transactions: DataFrame, reach: int = REACH, least_rows: int = LEAST_ROWS,
                     times_expected: int = TIMES_EXPECTED) -> DataFrame:
    """Amounts held by at least ``least_rows`` rows and ``times_expected`` times as many as expected.

    ``esperado`` is the average number of rows of the other amounts up to ``reach`` cents away.
    ``n_clientes`` counts the customers with such a row, as few may mean a standing payment.
    """
    rows = transactions.where("valor IS NOT NULL").select(
        (cents("valor") * 100).cast("long").alias("cents"), "id_cliente")
    amounts = rows.groupBy("cents").agg(F.count("*").alias("n_transacoes"))

    def block(of: Column) -> Column:
        return F.floor(of / BLOCK)

    place = F.col("cents")
    spread = amounts.withColumn("block", F.explode(F.array_distinct(F.array(
        block(place - reach), block(place), block(place + reach)))))
    around = Window.partitionBy("block").orderBy("cents").rangeBetween(-reach, reach)
    compared = (spread.withColumn("near", F.sum("n_transacoes").over(around) - F.col("n_transacoes"))
                .where(F.col("block") == block(place)))
    found = compared.where(
        (F.col("n_transacoes") >= least_rows)
        & (F.col("n_transacoes") * (2 * reach) >= F.col("near") * times_expected))
    customers = (rows.join(found.select("cents"), "cents", "left_semi").where("id_cliente IS NOT NULL")
                 .distinct().groupBy("cents").agg(F.count("*").alias("n_clientes")))
    return found.join(customers, "cents", "left").select(
        (place / 100).alias("valor"), "n_transacoes", (F.col("near") / (2 * reach)).alias("esperado"),
        F.coalesce("n_clientes", F.lit(0)).alias("n_clientes"))


def find_placeholder_amounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholder amounts among the deduplicated transactions, trusted and rejected."""
    return frequent_amounts(layers.quarantine_split_job(spark, source_dir))
