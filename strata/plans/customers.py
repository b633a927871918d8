"""Customers over time: their current state, their history, their segment when a transaction
happened, and overdue bills by segment.

Customers and card bills are sent again when they are corrected. The current state of a customer
is the row of its latest load; the history keeps every state with the period in which it held.
Each customer has at most one row per load, so windows per customer stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import money_sum, ratio
from strata.operators import dedup, quarantine
from strata.operators.as_of import as_of
from strata.plans import banking
from strata.sources.tables import read_source

CUSTOMER_TIES = ["segmento", "score_credito"]
CARD_TIES = ["valor_fatura", "dias_atraso"]


def _latest(raw: DataFrame, ties: list[str]) -> DataFrame:
    """The raw row of the latest load per non-NULL customer id; ``ties`` decide inside a load."""
    order = [F.col("_ingested_at").desc(), *dedup.ascending_nulls_last(raw, ties)]
    return dedup.keep_first(raw.where(F.col("id_cliente").isNotNull()), ["id_cliente"], order)


def current_customers(raw: DataFrame) -> DataFrame:
    """One typed and normalised row per customer, from its latest load."""
    return banking.silver_customers(_latest(raw, CUSTOMER_TIES))


def current_cards(raw: DataFrame) -> DataFrame:
    """One typed row per card holder, from the latest load."""
    return banking.silver_cards(_latest(raw, CARD_TIES))


def customer_history(raw: DataFrame) -> DataFrame:
    """Every version of a customer's segment and score with its period of validity.

    A load gives a customer one state. A state equal to the one before starts no version; a
    return to an older state does. The last version is open (``valido_ate`` NULL).
    """
    order = dedup.ascending_nulls_last(raw, CUSTOMER_TIES)
    states = banking.silver_customers(dedup.keep_first(
        raw.where(F.col("id_cliente").isNotNull()), ["id_cliente", "_ingested_at"], order))
    by_customer = Window.partitionBy("id_cliente").orderBy("_ingested_at")
    state = F.struct("segmento", "score_credito")
    previous = F.lag(state).over(by_customer)
    versions = states.withColumn("_same", state.eqNullSafe(previous)).where(~F.col("_same"))
    return versions.select(
        "id_cliente", "segmento", "score_credito", F.col("_ingested_at").alias("valido_de"),
        F.lead("_ingested_at").over(by_customer).alias("valido_ate"))


def segment_at_event(raw_transactions: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Each trusted transaction with the segment that its customer had when it happened.

    Without an event time, the load time decides. Transactions before the customer's first version
    take that one; ``valido_de`` tells which version was used.
    """
    trusted = quarantine.trusted_side(
        banking.tag_kept(banking.kept_transactions(raw_transactions), also=["dt_transacao"]))
    found = as_of(trusted, customer_history(raw_customers), "id_cliente",
                  F.coalesce("dt_transacao", "_ingested_at"), "valido_de", ["segmento"])
    return found.select("id_transacao", "id_cliente", "segmento", "valor", "tipo", "dt_transacao",
                        "valido_de")


def overdue_by_segment(raw_customers: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Current customers with a card, by segment and days overdue, and their bills.

    ``participacao`` is the share of the segment's customers; the window runs over one row per
    segment and number of days.
    """
    both = current_customers(raw_customers).select("id_cliente", "segmento").join(
        current_cards(raw_cards).select("id_cliente", "valor_fatura", "dias_atraso"), "id_cliente")
    groups = both.groupBy("segmento", "dias_atraso").agg(
        F.count("*").alias("n_clientes"), money_sum("valor_fatura").alias("bills"))
    in_segment = F.sum("n_clientes").over(Window.partitionBy("segmento"))
    return groups.select(
        "segmento", "dias_atraso", "n_clientes",
        F.coalesce("bills", F.lit(0)).cast("decimal(38,2)").alias("valor_fatura"),
        ratio(F.col("n_clientes"), in_segment).alias("participacao"))


# Jobs over a folder of delivered tables.

def customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_history(read_source(spark, source_dir, "clientes"))


def fact_segment_at_event_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_at_event(read_source(spark, source_dir, "transacoes"),
                            read_source(spark, source_dir, "clientes"))


def overdue_by_segment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return overdue_by_segment(read_source(spark, source_dir, "clientes"),
                              read_source(spark, source_dir, "cartao"))
