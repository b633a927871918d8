"""Amount rules applied on arrival and re-applied to stored Bronze.

``flag_amounts`` labels known bad amounts without dropping a row, ``sentinels_to_null``
turns placeholder amounts into NULL (the source system's rule is that missing means NULL),
``quarantine_with_rules`` rebuilds both transaction sides from stored Bronze with another
placeholder list, and ``quarantine_trend`` follows the rejection rate load by load.
All are narrow projections or one aggregation; none rereads the sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import quarantine
from strata.plans import banking, layers
from strata.session import new_run_dir
from strata.sources.tables import read_source

# Arrival flags, first match wins.
ZERO_AMOUNT = "valor_zero"
NEGATIVE_AMOUNT = "valor_negativo"

# The wider placeholder list: the documented 999999 and the other repeated-digit
# placeholders found in the sheets.
WIDE_SENTINELS = [999999.0, 99999.0, 99999.99, 111111.0, 888888.0, 9999999.0]

TREND_THRESHOLD = 0.2

RAW_COLUMNS = ["id_transacao", "id_cliente", "valor", "tipo", "dt_transacao", "descricao",
               "_ingested_at", "_source_file"]


def arrival_rules(amount: str = "valor") -> list[quarantine.Rule]:
    """NULL, the 999999 placeholder, zero and negative amounts, in that order."""
    col = F.col(amount)
    return banking.transaction_rules((banking.SENTINEL,), amount) + [
        (ZERO_AMOUNT, col == 0), (NEGATIVE_AMOUNT, col < 0)]


def flag_amounts(raw: DataFrame) -> DataFrame:
    """Every raw row, unchanged, with ``flag``: the first arrival rule that holds."""
    return raw.select(*RAW_COLUMNS,
                      quarantine.rejection_reason(arrival_rules()).alias("flag"))


def sentinels_to_null(raw: DataFrame,
                      sentinels: Sequence[float] = (banking.SENTINEL,)) -> DataFrame:
    """Every raw row with placeholder amounts replaced by NULL; ``valor_original`` keeps
    the input amount. Applying it twice changes nothing more."""
    amount = F.col("valor")
    placeholder = amount.isin([float(s) for s in sentinels])
    return raw.select(
        "id_transacao", "id_cliente",
        F.when(placeholder, F.lit(None).cast("double")).otherwise(amount).alias("valor"),
        amount.alias("valor_original"),
        "tipo", "dt_transacao", "descricao", "_ingested_at", "_source_file")


def load_rejection_rates(raw: DataFrame,
                         sentinels: Sequence[float] = (banking.SENTINEL,)) -> DataFrame:
    """Kept rows and rejected rows per load (``_ingested_at`` of the kept row)."""
    tagged = quarantine.tag(banking.kept_transactions(raw), banking.transaction_rules(sentinels))
    return (tagged.groupBy("_ingested_at")
            .agg(F.count("*").alias("n_total"),
                 F.count_if(F.col(quarantine.SIDE) == quarantine.REJECTED)
                 .alias("n_rejeitadas")))


def quarantine_trend(raw: DataFrame, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Per load: kept rows, rejections, their rate, and an alert when the rate grows by
    more than ``threshold`` over the previous load.

    The window runs over one row per load, after the aggregation.
    """
    rates = load_rejection_rates(raw).withColumn(
        "taxa", F.col("n_rejeitadas").cast("double") / F.col("n_total").cast("double"))
    previous = F.lag("taxa").over(Window.orderBy("_ingested_at"))
    return rates.select(
        "_ingested_at", "n_total", "n_rejeitadas", "taxa",
        F.coalesce(F.col("taxa") > previous * F.lit(1.0 + threshold), F.lit(False))
        .alias("alerta"))


# Jobs over a folder of delivered tables.

def ingest_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flag_amounts(read_source(spark, source_dir, "transacoes"))


def sentinels_to_null_job(spark: SparkSession, source_dir: str,
                          sentinels: Sequence[float] = (banking.SENTINEL,)) -> DataFrame:
    return sentinels_to_null(read_source(spark, source_dir, "transacoes"), sentinels)


def quarantine_with_rules_job(spark: SparkSession, source_dir: str,
                              sentinels: Sequence[float] = tuple(WIDE_SENTINELS)) -> DataFrame:
    """Both transaction sides rebuilt with ``sentinels``; returns the quarantine."""
    wh = layers.warehouse(spark, new_run_dir(spark, "quarantine-rules"))
    split = layers.write_transaction_split(read_source(spark, source_dir, "transacoes"), wh,
                                           sentinels)
    return split["stg_transacoes_rejeitadas"]


def quarantine_trend_job(spark: SparkSession, source_dir: str,
                         threshold: float = TREND_THRESHOLD) -> DataFrame:
    return quarantine_trend(read_source(spark, source_dir, "transacoes"), threshold)
