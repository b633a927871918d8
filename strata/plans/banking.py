"""Silver and Gold models of the banking data.

Bronze holds three raw sheets: customers (``clientes``), card bills (``cartao``) and
transactions (``transacoes``), each with the lineage columns ``_ingested_at`` and
``_source_file``. Silver types and normalises them; transactions are also deduplicated
and split into trusted rows and a quarantine with a reason. Gold joins the segment onto
each trusted transaction and the card bill onto each customer.

Order matters and is kept on purpose: dedup first (a NULL first copy hides a good later
copy), then the quarantine rules, then the casts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import normalize_label, to_double, to_int
from strata.operators import dedup, quarantine
from strata.operators.joins import enrich

# The placeholder amount the source system writes for "unknown".
SENTINEL = 999999.0

# Reason names of the transaction quarantine.
NULL_AMOUNT = "valor_nulo"
SENTINEL_PREFIX = "valor_sentinela_"

# Clean label domains.
SEGMENTS = ["pj", "varejo", "alta_renda"]
TRANSACTION_TYPES = ["credito", "debito"]
DAYS_OVERDUE = [0, 5, 10, 30, 60]

# Dedup of raw transactions: first by load time, then by every payload column, all
# ascending with NULLs last, so the kept copy is the same whatever the partitioning.
TRANSACTION_ORDER = ["_ingested_at", "_source_file", "valor", "id_cliente", "tipo",
                     "dt_transacao", "descricao"]

CUSTOMER_COLUMNS = ["id_cliente", "segmento", "score_credito", "_ingested_at"]
CARD_COLUMNS = ["id_cliente", "valor_fatura", "dias_atraso", "_ingested_at"]
TRUSTED_COLUMNS = ["id_transacao", "id_cliente", "valor", "tipo", "_ingested_at"]
QUARANTINE_COLUMNS = ["id_transacao", "id_cliente", "valor", "tipo", "motivo_rejeicao",
                      "_ingested_at"]
TAGGED_COLUMNS = ["id_transacao", "id_cliente", "valor", "tipo", "lado", "motivo_rejeicao",
                  "_ingested_at"]
FACT_COLUMNS = ["id_transacao", "id_cliente", "segmento", "valor", "tipo"]
DIM_COLUMNS = ["id_cliente", "segmento", "score_credito", "valor_fatura", "dias_atraso"]

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("id_cliente", T.IntegerType()), T.StructField("segmento", T.StringType()),
    T.StructField("score_credito", T.IntegerType()),
    T.StructField("_ingested_at", T.TimestampType())])
CARD_SCHEMA = T.StructType([
    T.StructField("id_cliente", T.IntegerType()), T.StructField("valor_fatura", T.DoubleType()),
    T.StructField("dias_atraso", T.IntegerType()),
    T.StructField("_ingested_at", T.TimestampType())])
TRUSTED_SCHEMA = T.StructType([
    T.StructField("id_transacao", T.IntegerType()), T.StructField("id_cliente", T.IntegerType()),
    T.StructField("valor", T.DoubleType()), T.StructField("tipo", T.StringType()),
    T.StructField("_ingested_at", T.TimestampType())])
QUARANTINE_SCHEMA = T.StructType([
    *TRUSTED_SCHEMA.fields[:4], T.StructField("motivo_rejeicao", T.StringType()),
    TRUSTED_SCHEMA.fields[4]])
TAGGED_SCHEMA = T.StructType([
    *TRUSTED_SCHEMA.fields[:4], T.StructField("lado", T.StringType()),
    T.StructField("motivo_rejeicao", T.StringType()), TRUSTED_SCHEMA.fields[4]])
FACT_SCHEMA = T.StructType([
    T.StructField("id_transacao", T.IntegerType()), T.StructField("id_cliente", T.IntegerType()),
    T.StructField("segmento", T.StringType()), T.StructField("valor", T.DoubleType()),
    T.StructField("tipo", T.StringType())])
DIM_SCHEMA = T.StructType([
    T.StructField("id_cliente", T.IntegerType()), T.StructField("segmento", T.StringType()),
    T.StructField("score_credito", T.IntegerType()),
    T.StructField("valor_fatura", T.DoubleType()), T.StructField("dias_atraso", T.IntegerType())])


def _type_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def amount_name(value: float) -> str:
    """An amount in plain decimal without trailing zeros: 999999.0 gives ``999999``."""
    return format(Decimal(repr(float(value))).normalize(), "f")


def transaction_rules(sentinels: Sequence[float] = (SENTINEL,),
                      amount: str = "valor") -> list[quarantine.Rule]:
    """Quarantine rules: NULL amount first, then each placeholder amount, exactly."""
    rules: list[quarantine.Rule] = [(NULL_AMOUNT, F.col(amount).isNull())]
    for value in sentinels:
        rules.append((SENTINEL_PREFIX + amount_name(value),
                      F.col(amount) == F.lit(float(value))))
    return rules


def rejection_free(sentinels: Sequence[float] = (SENTINEL,)) -> Column:
    """True when no quarantine rule holds for the row."""
    return quarantine.rejection_reason(transaction_rules(sentinels)).isNull()


def kept_transactions(bronze: DataFrame) -> DataFrame:
    """One raw row per ``id_transacao`` (all NULL ids form one key), raw columns kept."""
    return dedup.keep_first(bronze, ["id_transacao"],
                            dedup.ascending_nulls_last(bronze, TRANSACTION_ORDER))


def tagged_transactions(bronze: DataFrame,
                        sentinels: Sequence[float] = (SENTINEL,)) -> DataFrame:
    """Every kept transaction, typed, with its side (``lado``) and reason.

    ``valor`` is the raw amount on both sides; only the trusted side is ever summed. The event
    time and the memo would break only ties between rows that are equal here, so they are
    dropped before the dedup shuffles the rows.
    """
    lean = bronze.drop("dt_transacao", "descricao")
    order = [name for name in TRANSACTION_ORDER if name in lean.columns]
    kept = dedup.keep_first(lean, ["id_transacao"], dedup.ascending_nulls_last(lean, order))
    return tag_kept(kept, sentinels)


def tag_kept(kept: DataFrame, sentinels: Sequence[float] = (SENTINEL,),
             also: Sequence[str] = ()) -> DataFrame:
    """Tag and type deduplicated raw transactions (see ``tagged_transactions``).

    ``also`` names raw columns to keep as they are.
    """
    tagged = quarantine.tag(kept, transaction_rules(sentinels))
    return tagged.select(
        to_int("id_transacao", _type_of(kept, "id_transacao")).alias("id_transacao"),
        to_int("id_cliente", _type_of(kept, "id_cliente")).alias("id_cliente"),
        to_double("valor").alias("valor"),
        normalize_label("tipo").alias("tipo"),
        F.col("lado"),
        F.col("motivo_rejeicao"),
        F.col("_ingested_at").cast("timestamp").alias("_ingested_at"),
        *also,
    )


def silver_transactions(bronze: DataFrame, sentinels: Sequence[float] = (SENTINEL,)) -> DataFrame:
    """``stg_transacoes``: deduplicated, trusted, typed and normalised."""
    return quarantine.trusted_side(tagged_transactions(bronze, sentinels)).select(*TRUSTED_COLUMNS)


def silver_quarantine(bronze: DataFrame, sentinels: Sequence[float] = (SENTINEL,)) -> DataFrame:
    """``stg_transacoes_rejeitadas``: kept rows with a NULL or placeholder amount."""
    return quarantine.rejected_side(tagged_transactions(bronze, sentinels)).select(
        *QUARANTINE_COLUMNS)


def silver_customers(bronze: DataFrame) -> DataFrame:
    """``stg_clientes``: every raw customer row, typed, with a normalised segment."""
    return bronze.select(
        to_int("id_cliente", _type_of(bronze, "id_cliente")).alias("id_cliente"),
        normalize_label("segmento").alias("segmento"),
        to_int("score_credito", _type_of(bronze, "score_credito")).alias("score_credito"),
        F.col("_ingested_at").cast("timestamp").alias("_ingested_at"),
    )


def silver_cards(bronze: DataFrame) -> DataFrame:
    """``stg_cartao``: every raw card bill row, typed."""
    return bronze.select(
        to_int("id_cliente", _type_of(bronze, "id_cliente")).alias("id_cliente"),
        to_double("valor_fatura").alias("valor_fatura"),
        to_int("dias_atraso", _type_of(bronze, "dias_atraso")).alias("dias_atraso"),
        F.col("_ingested_at").cast("timestamp").alias("_ingested_at"),
    )


def fact_transactions(trusted: DataFrame, customers: DataFrame) -> DataFrame:
    """``fct_transacoes``: trusted transactions with the customer's segment.

    A left join: unknown and NULL customers keep a NULL segment, and a customer listed
    twice repeats its transactions, which the uniqueness check then reports.
    """
    return enrich(trusted, customers, "id_cliente", ["segmento"], FACT_COLUMNS)


def dim_customers(customers: DataFrame, cards: DataFrame) -> DataFrame:
    """``dim_clientes``: customer attributes with the card bill and days overdue."""
    return customers.join(cards.select("id_cliente", "valor_fatura", "dias_atraso"),
                          on="id_cliente", how="left").select(*DIM_COLUMNS)

