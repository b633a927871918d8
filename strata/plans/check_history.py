"""The declared checks after every load, to see which load broke one and which mended it.

The built tables are kept with the loads in which their rows came and went. From these, every
check counts how its failures changed with each load; their running sums are its failures. All
loads together cost about as much as one run of the check suite.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import checks, over_time, quarantine
from strata.operators.over_time import DELTA, LOAD, SINCE
from strata.plans import banking, layers, quality
from strata.session import new_run_dir
from strata.sources.tables import SILVER, read_or_empty

CHECK = ["table_name", "column_name", "check_name"]
RESULTS = T.StructType([
    T.StructField("_ingested_at", T.TimestampType()),
    *[T.StructField(name, T.StringType()) for name in CHECK],
    T.StructField("failures", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("variacao", T.LongType())])


def tables_over_time(bronze: dict[str, DataFrame], wh) -> dict[str, DataFrame]:
    """The six built tables with the loads in which each row came and went."""
    def arriving(rows: DataFrame) -> DataFrame:
        return rows.withColumnRenamed("_ingested_at", SINCE)

    customers = arriving(banking.silver_customers(bronze["clientes"]))
    cards = arriving(banking.silver_cards(bronze["cartao"]))
    tagged = wh.write(arriving(banking.tagged_transactions(bronze["transacoes"])), SILVER,
                      "transacoes_no_tempo")
    trusted = quarantine.trusted_side(tagged).drop("lado", "motivo_rejeicao")
    return {
        "stg_clientes": customers, "stg_cartao": cards, "stg_transacoes": trusted,
        "stg_transacoes_rejeitadas": quarantine.rejected_side(tagged).drop("lado"),
        "fct_transacoes": wh.write(
            over_time.left_join(trusted, customers, "id_cliente", ["segmento"]), "gold",
            "fct_transacoes_no_tempo"),
        "dim_clientes": over_time.left_join(customers, cards, "id_cliente",
                                            ["valor_fatura", "dias_atraso"]),
    }


def _of(check: tuple[str, str, str], per_load: DataFrame) -> DataFrame:
    return per_load.select(*[F.lit(part).alias(name) for name, part in zip(CHECK, check)], LOAD,
                           F.col(DELTA).cast("long").alias(DELTA))


def _nulls(table: str, changed: DataFrame) -> DataFrame | None:
    """How the NULLs of all checked columns of a table changed, in one aggregation."""
    columns = [c for t, c in quality.NOT_NULL_CHECKS if t == table]
    if not columns:
        return None
    counts = changed.groupBy(LOAD).agg(*[
        F.sum(F.when(F.col(c).isNull(), F.col(DELTA)).otherwise(0)).alias(c) for c in columns])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(checks.NOT_NULL).alias("check_name"), F.col(LOAD),
                     F.col(c).alias(DELTA)) for c in columns]
    return counts.select(F.inline(F.array(*rows)))


def failure_changes(tables: dict[str, DataFrame]) -> DataFrame:
    """How the failures of every declared check changed with each load; unchanged ones may miss."""
    changed = {name: over_time.changes(rows) for name, rows in tables.items()}
    parts = [part for name in tables if (part := _nulls(name, changed[name])) is not None]
    for check in quality.CHECKS:
        name = (check.table, check.column, check.kind)
        rows = changed[check.table]
        if check.kind == checks.UNIQUE:
            parts.append(_of(name, over_time.values_held(rows, check.column, 2)))
        elif check.kind == checks.ACCEPTED_VALUES:
            outside = rows.where(~F.col(check.column).isin(list(check.values)))
            parts.append(_of(name, over_time.values_held(outside, check.column, 1)))
        elif check.kind == checks.RELATIONSHIPS:
            parts.append(_of(name, over_time.without_parent(
                tables[check.table], check.column, tables[check.parent], check.parent_column)))
    return reduce(DataFrame.unionByName, parts)


def reconciliation_changes(raw: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """After each load with transactions, whether distinct source ids and stored rows differ."""
    first = (raw.where("id_transacao IS NOT NULL").groupBy("id_transacao")
             .agg(F.min("_ingested_at").alias(LOAD)).groupBy(LOAD).agg(F.count("*").alias("n")))
    stored = [tables[t].groupBy(F.col(SINCE).alias(LOAD)).agg((-F.count("*")).alias("n"))
              for t in quality.RECONCILED_TABLES]
    by_load = Window.orderBy(LOAD)
    gaps = reduce(DataFrame.unionByName, stored, first).groupBy(LOAD).agg(F.sum("n").alias("n"))
    gap = gaps.select(LOAD, F.sum("n").over(by_load).alias("gap"), "n")
    failed = (F.col("gap") != 0).cast("int") - (F.col("gap") - F.col("n") != 0).cast("int")
    return _of((*quality.RECONCILED, checks.RECONCILIATION), gap.select(LOAD, failed.alias(DELTA)))


def checks_by_load(bronze: dict[str, DataFrame], root: str) -> DataFrame:
    """The result of every check after each load of the raw tables, stored under ``root``.

    Results of loads stored before stay as they are; only those of new loads are added. The
    windows run over one row per load and check.
    """
    spark = bronze["transacoes"].sparkSession
    path = f"{root.rstrip('/')}/verificacoes_por_carga"
    stored = read_or_empty(spark, path, RESULTS)
    loads = reduce(DataFrame.unionByName, [df.select("_ingested_at") for df in bronze.values()]
                   ).distinct()
    new = loads.join(stored.select("_ingested_at").distinct(), "_ingested_at", "left_anti")
    if new.isEmpty():
        return stored
    tables = tables_over_time(bronze, layers.warehouse(spark, new_run_dir(spark, "tables-over-time")))
    found = failure_changes(tables).unionByName(reconciliation_changes(bronze["transacoes"], tables))
    declared = [(c.table, c.column, c.kind) for c in quality.CHECKS]
    declared.append((*quality.RECONCILED, checks.RECONCILIATION))
    every = loads.select(F.col("_ingested_at").alias(LOAD), F.inline(F.array(*[
        F.struct(*[F.lit(part).alias(name) for name, part in zip(CHECK, check)])
        for check in declared])))
    change = F.coalesce(DELTA, F.lit(0))
    failures = F.sum(change).over(Window.partitionBy(*CHECK).orderBy(LOAD))
    results = every.join(found, [LOAD, *CHECK], "left").select(
        F.col(LOAD).alias("_ingested_at"), *CHECK, failures.alias("failures"),
        F.when(failures == 0, "pass").otherwise("fail").alias("status"), change.alias("variacao"))
    results.join(new, "_ingested_at", "left_semi").coalesce(1).write.mode("append").parquet(path)
    return read_or_empty(spark, path, RESULTS)


def check_suite_by_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks_by_load(layers.read_bronze(spark, source_dir), new_run_dir(spark, "check-history"))
