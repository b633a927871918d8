"""How much bad data distorted the totals.

These reports measure the effect of cleaning on revenue: raw against trusted totals,
the removed amount split by cause, the repeated ids, the largest rows, the placeholder
amounts and the distribution of amounts. Revenue is the plain sum of ``valor`` in exact
cents, whatever ``tipo`` says.

Every report aggregates before it combines: totals are one-row aggregates used as scalar
subqueries, and per-load or per-customer figures are aggregated on each side before a
join of small results, so a heavy key is folded by map-side partial aggregation instead
of being shuffled whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import money_sum, plain_decimal, ratio
from strata.operators import dedup
from strata.plans import banking
from strata.sources.tables import read_source

MONEY = "decimal(38,2)"

# Causes of removal, in report order.
CAUSES = ["duplicata", "sentinela_999999", "valor_nulo"]

# Amounts at or above this floor are checked for placeholders.
LARGE_FLOOR = 50000.0

# A placeholder repeats one digit, with at least five digits before the point
# (99999, 99999.99, 111111, 888888, 999999, 9999999).
REPEATED_DIGITS = r"^(\d)\1{4,}(\.\1+)?$"

PERCENTILES = [0.5, 0.9, 0.99, 0.999]


def _zero() -> Column:
    """Zero as a money decimal."""
    return F.lit(0).cast(MONEY)


def _scalar(df: DataFrame, expr: Column) -> Column:
    """A one-row aggregate as a scalar subquery."""
    return df.agg(expr).scalar()


def raw_totals(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count("*").alias("n_bruto"), money_sum("valor").alias("receita_bruta"))


def trusted_totals(trusted: DataFrame) -> DataFrame:
    return trusted.agg(F.count("*").alias("n_confiavel"),
                       money_sum("valor").alias("receita_confiavel"))


def revenue_impact(raw: DataFrame) -> DataFrame:
    """One row: raw and trusted rows and revenue, their difference and the inflation."""
    trusted = banking.silver_transactions(raw)
    r = raw_totals(raw)
    t = trusted_totals(trusted)
    bruta = F.coalesce(_scalar(r, F.first("receita_bruta")), _zero())
    confiavel = F.coalesce(_scalar(t, F.first("receita_confiavel")), _zero())
    distorcao = (bruta - confiavel).cast(MONEY)
    spark = raw.sparkSession
    return spark.range(1).select(
        _scalar(r, F.first("n_bruto")).alias("n_bruto"),
        bruta.alias("receita_bruta"),
        _scalar(t, F.first("n_confiavel")).alias("n_confiavel"),
        confiavel.alias("receita_confiavel"),
        distorcao.alias("distorcao"),
        F.when(confiavel != 0, ratio(distorcao, confiavel)).alias("inflacao"),
    )


def average_ticket(raw: DataFrame) -> DataFrame:
    """One row: trusted rows, trusted revenue and their mean."""
    t = trusted_totals(banking.silver_transactions(raw))
    return t.select(
        "n_confiavel",
        F.coalesce("receita_confiavel", _zero()).alias("receita_confiavel"),
        F.when(F.col("n_confiavel") > 0,
               ratio(F.col("receita_confiavel"), F.col("n_confiavel"))).alias("ticket_medio"),
    )


def distortion_by_cause(raw: DataFrame) -> DataFrame:
    """Rows and amount removed, as duplicate copies, the sentinel and NULL amounts.

    Copies are counted as all rows minus kept rows, so the surplus rows themselves are
    never shuffled; a repeated sentinel counts as a duplicate.
    """
    kept = banking.kept_transactions(raw)
    r = raw_totals(raw)
    k = kept.agg(
        F.count("*").alias("n_kept"),
        money_sum("valor").alias("kept_sum"),
        F.count_if(F.col("valor") == banking.SENTINEL).alias("n_sentinel"),
        money_sum(F.when(F.col("valor") == banking.SENTINEL, F.col("valor"))).alias("sentinel_sum"),
        F.count_if(F.col("valor").isNull()).alias("n_null"),
    )
    n_raw = _scalar(r, F.first("n_bruto"))
    raw_sum = F.coalesce(_scalar(r, F.first("receita_bruta")), _zero())
    n_kept = _scalar(k, F.first("n_kept"))
    kept_sum = F.coalesce(_scalar(k, F.first("kept_sum")), _zero())
    rows = F.array(
        F.struct(F.lit(CAUSES[0]).alias("causa"), (n_raw - n_kept).alias("n_linhas"),
                 (raw_sum - kept_sum).cast(MONEY).alias("valor_removido")),
        F.struct(F.lit(CAUSES[1]).alias("causa"),
                 _scalar(k, F.first("n_sentinel")).alias("n_linhas"),
                 F.coalesce(_scalar(k, F.first("sentinel_sum")), _zero()).alias("valor_removido")),
        F.struct(F.lit(CAUSES[2]).alias("causa"), _scalar(k, F.first("n_null")).alias("n_linhas"),
                 _zero().alias("valor_removido")),
    )
    return raw.sparkSession.range(1).select(F.inline(rows))


def duplicate_report(raw: DataFrame) -> DataFrame:
    """One row per repeated id: copies, surplus, double-counted amount, identical copies.

    Ids are counted first, from the id column alone, and only rows of repeated ids go on to the
    grouped aggregation that compares their payloads. The kept copy is the minimum of the dedup
    ordering key; copies are identical when the smallest and the largest payload agree, NULL
    equal to NULL.
    """
    repeated = (raw.where(F.col("id_transacao").isNotNull()).groupBy("id_transacao")
                .agg(F.count("*").alias("n")).where("n >= 2").select("id_transacao"))
    raw = raw.join(repeated, "id_transacao", "left_semi").unionByName(
        raw.where(F.col("id_transacao").isNull()))
    payload = F.struct(*[F.col(c) for c in
                         ["id_cliente", "valor", "tipo", "dt_transacao", "descricao"]
                         if c in raw.columns])
    order_key = dedup.order_key(raw, banking.TRANSACTION_ORDER)
    grouped = raw.groupBy("id_transacao").agg(
        F.count("*").alias("n_copias"),
        money_sum("valor").alias("group_sum"),
        F.min_by(F.col("valor"), order_key).alias("kept_valor"),
        F.min(payload).alias("payload_min"),
        F.max(payload).alias("payload_max"),
        F.count_distinct("_ingested_at").alias("n_cargas"),
    )
    kept_cents = F.coalesce(F.col("kept_valor").cast(MONEY), _zero())
    return grouped.where(F.col("n_copias") >= 2).select(
        F.col("id_transacao").cast("bigint").alias("id_transacao"),
        "n_copias",
        (F.col("n_copias") - 1).alias("n_excedentes"),
        (F.coalesce("group_sum", _zero()) - kept_cents).cast(MONEY).alias("valor_duplicado"),
        F.col("payload_min").eqNullSafe(F.col("payload_max")).alias("identicas"),
        "n_cargas",
    )


def top_contributors(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest raw rows with their share of raw revenue and ticket multiple.

    Planned as a top-k (each task keeps its own k best, then one merge), never a sort of
    the whole table.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    r = raw_totals(raw)
    ticket = average_ticket(raw)
    bruta = _scalar(r, F.first("receita_bruta"))
    ticket_medio = _scalar(ticket, F.first("ticket_medio"))
    top = (raw.where(F.col("valor").isNotNull())
           .orderBy(F.col("valor").desc(), F.col("id_transacao").asc_nulls_last(),
                    F.col("_ingested_at").asc_nulls_last(), F.col("_source_file").asc_nulls_last())
           .limit(k))
    rank = F.row_number().over(Window.orderBy(
        F.col("valor").desc(), F.col("id_transacao").asc_nulls_last(),
        F.col("_ingested_at").asc_nulls_last(), F.col("_source_file").asc_nulls_last()))
    return top.select(
        rank.cast("int").alias("posicao"),
        F.col("id_transacao").cast("bigint").alias("id_transacao"),
        F.col("id_cliente").cast("bigint").alias("id_cliente"),
        "valor", "_ingested_at",
        ratio(F.col("valor"), bruta).alias("participacao"),
        ratio(F.col("valor"), ticket_medio).alias("multiplo_ticket"),
    )


def is_placeholder(amount: Column) -> Column:
    """True when the amount repeats one digit with at least five digits before the point."""
    return plain_decimal(amount).rlike(REPEATED_DIGITS)


def large_value_classes(raw: DataFrame, floor: float = LARGE_FLOOR) -> DataFrame:
    """Amounts at or above ``floor`` labelled ``placeholder`` or ``legitimate``."""
    large = raw.where(F.col("valor") >= F.lit(float(floor)))
    labelled = large.withColumn(
        "classe", F.when(is_placeholder(F.col("valor")), F.lit("placeholder"))
        .otherwise(F.lit("legitimate")))
    return labelled.groupBy("classe").agg(
        F.count("*").alias("n_linhas"),
        money_sum("valor").alias("valor_total"),
        F.count_distinct("valor").alias("n_valores"),
        F.min("valor").alias("valor_min"),
        F.max("valor").alias("valor_max"),
    )


def revenue_impact_by_load(raw: DataFrame) -> DataFrame:
    """Raw against trusted rows and revenue for every load (``_ingested_at``)."""
    per_load_raw = raw.groupBy("_ingested_at").agg(
        F.count("*").alias("n_bruto"), money_sum("valor").alias("receita_bruta"))
    per_load_trusted = banking.silver_transactions(raw).groupBy("_ingested_at").agg(
        F.count("*").alias("n_confiavel"), money_sum("valor").alias("receita_confiavel"))
    joined = per_load_raw.join(per_load_trusted, on="_ingested_at", how="left")
    bruta = F.coalesce("receita_bruta", _zero())
    confiavel = F.coalesce("receita_confiavel", _zero())
    return joined.select(
        "_ingested_at", "n_bruto", bruta.alias("receita_bruta"),
        F.coalesce("n_confiavel", F.lit(0).cast("bigint")).alias("n_confiavel"),
        confiavel.alias("receita_confiavel"),
        (bruta - confiavel).cast(MONEY).alias("distorcao"),
    )


def amount_percentiles(raw: DataFrame, percentiles: Sequence[float] = PERCENTILES,
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of raw and trusted amounts, with exact counts.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so no task ever
    holds the whole column; with ``accuracy`` 10000 the rank error is at most 1/10000 of
    the count, and every value returned is an amount of the base.
    """
    ps = F.array(*[F.lit(float(p)) for p in percentiles])

    def one(base: str, df: DataFrame) -> DataFrame:
        stats = df.where(F.col("valor").isNotNull()).agg(
            F.percentile_approx("valor", ps, accuracy).alias("values"),
            F.count("valor").alias("n"))
        return stats.select(
            F.lit(base).alias("base"),
            F.inline(F.arrays_zip(ps.alias("p"), F.col("values").alias("valor"))),
            "n")

    trusted = banking.silver_transactions(raw)
    return one("bruto", raw.select("valor")).unionByName(one("confiavel", trusted)).select(
        "base", "p", "valor", "n")


def customer_revenue(trusted: DataFrame, customers: DataFrame, dim: DataFrame) -> DataFrame:
    """Per customer id of the dimension: fact rows and their revenue.

    The fact repeats a trusted transaction once per customer row with its id, so the
    trusted rows are aggregated per customer first and multiplied by the number of
    customer rows; the heavy customer never crosses the network as raw rows.
    """
    per_customer = trusted.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
        F.count("*").alias("n"), money_sum("valor").alias("s"))
    copies = customers.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
        F.count("*").alias("m"))
    ids = dim.where(F.col("id_cliente").isNotNull()).select("id_cliente").distinct()
    joined = ids.join(per_customer, "id_cliente", "left").join(copies, "id_cliente", "left")
    m = F.coalesce("m", F.lit(0))
    return joined.select(
        "id_cliente",
        (F.coalesce("n", F.lit(0)) * m).cast("bigint").alias("n_transacoes"),
        (F.coalesce("s", _zero()) * m).cast(MONEY).alias("receita"),
    )


def segment_revenue(trusted: DataFrame, customers: DataFrame) -> DataFrame:
    """Per segment of the fact: rows, revenue and average ticket.

    Equal to grouping the fact, computed from trusted totals per customer joined to the
    customer rows: each matching customer row contributes its customer's totals, and
    trusted rows without a customer fall in the NULL segment.
    """
    per_customer = trusted.groupBy("id_cliente").agg(
        F.count("*").alias("n"), money_sum("valor").alias("s"))
    segments = customers.select("id_cliente", "segmento")
    joined = per_customer.join(segments, "id_cliente", "left")
    out = joined.groupBy("segmento").agg(
        F.sum("n").cast("bigint").alias("n_transacoes"),
        F.coalesce(F.sum("s"), _zero()).cast(MONEY).alias("receita"))
    return out.select("segmento", "n_transacoes", "receita",
                      ratio(F.col("receita"), F.col("n_transacoes")).alias("ticket_medio"))


def quarantine_recovery(raw: DataFrame) -> DataFrame:
    """Quarantined transactions with the first usable amount that the source sent for their id.

    A usable copy has a non-NULL amount that is no placeholder. Rows with a NULL id are
    unrelated to each other, so that id has no copies. Amounts are never estimated.
    """
    rejected = banking.silver_quarantine(raw).select("id_transacao", "motivo_rejeicao")
    usable = raw.where(F.col("id_transacao").isNotNull()
                       & banking.rejection_free()).drop("dt_transacao", "descricao")
    copies = usable.join(rejected.select("id_transacao"), "id_transacao", "left_semi")
    first = dedup.keep_first(copies, ["id_transacao"],
                             dedup.ascending_nulls_last(copies, banking.TRANSACTION_ORDER))
    counts = copies.groupBy("id_transacao").agg(F.count("*").alias("n_copias_validas"))
    found = banking.tag_kept(first).join(counts, "id_transacao")
    return rejected.join(found.drop("motivo_rejeicao"), "id_transacao", "left").select(
        "id_transacao", "motivo_rejeicao",
        F.coalesce("n_copias_validas", F.lit(0)).cast("bigint").alias("n_copias_validas"),
        F.col("valor").alias("valor_recuperado"), "id_cliente", "tipo", "_ingested_at")


def late_rows_by_load(raw: DataFrame) -> DataFrame:
    """Per load, its late rows and their trusted revenue.

    A load carries the calendar month before the one it arrives in; a row is late when its event
    lies before that month. ``receita_do_mes`` is the trusted revenue of that month's events,
    whichever load brought them.
    """
    month = F.add_months(F.trunc("_ingested_at", "month"), -1)
    late = F.coalesce(F.col("dt_transacao") < month.cast("timestamp"), F.lit(False))
    per_load = raw.groupBy("_ingested_at").agg(
        F.count("*").alias("n_linhas"), F.count_if(late).alias("n_atrasadas"))
    trusted = banking.kept_transactions(raw.drop("descricao")).where(banking.rejection_free())
    by_load = trusted.groupBy("_ingested_at").agg(
        money_sum("valor").alias("all_rows"),
        money_sum(F.when(late, F.col("valor"))).alias("late_rows"))
    by_month = trusted.groupBy(F.trunc("dt_transacao", "month").alias("_month")).agg(
        money_sum("valor").alias("month_rows"))
    joined = (per_load.withColumn("_month", month)
              .join(by_load, "_ingested_at", "left").join(by_month, "_month", "left"))

    def money(name: str) -> Column:
        return F.coalesce(name, _zero()).cast(MONEY)

    return joined.select(
        "_ingested_at", "n_linhas", "n_atrasadas", money("all_rows").alias("receita_confiavel"),
        money("late_rows").alias("receita_atrasada"), money("month_rows").alias("receita_do_mes"))


def quarantine_by_customer(raw: DataFrame) -> DataFrame:
    """Per customer and rejection reason: quarantined rows and their amount in exact cents.

    Shows which customers carry the bad rows; a NULL customer is its own group. One grouped
    aggregation over the quarantine, combined map-side before the shuffle.
    """
    rejected = banking.silver_quarantine(raw)
    return rejected.groupBy("id_cliente", "motivo_rejeicao").agg(
        F.count("*").alias("n_linhas"),
        F.coalesce(money_sum("valor"), _zero()).alias("valor_total"))


# Jobs over a folder of delivered tables.

def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "transacoes")


def revenue_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_impact(_raw(spark, source_dir))


def distortion_by_cause_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distortion_by_cause(_raw(spark, source_dir))


def duplicate_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_report(_raw(spark, source_dir))


def average_ticket_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_ticket(_raw(spark, source_dir))


def top_contributors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_contributors(_raw(spark, source_dir), k=10)


def large_value_classes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return large_value_classes(_raw(spark, source_dir))


def revenue_impact_by_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_impact_by_load(_raw(spark, source_dir))


def amount_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_percentiles(_raw(spark, source_dir))


def customer_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    customers = banking.silver_customers(read_source(spark, source_dir, "clientes"))
    cards = banking.silver_cards(read_source(spark, source_dir, "cartao"))
    dim = banking.dim_customers(customers, cards)
    return customer_revenue(banking.silver_transactions(raw), customers, dim)


def segment_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = banking.silver_customers(read_source(spark, source_dir, "clientes"))
    return segment_revenue(banking.silver_transactions(_raw(spark, source_dir)), customers)


def quarantine_by_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_by_customer(_raw(spark, source_dir))


def quarantine_recovery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_recovery(read_source(spark, source_dir, "transacoes"))


def late_rows_by_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_rows_by_load(read_source(spark, source_dir, "transacoes"))
