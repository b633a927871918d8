"""What every load, and a change of rules, added to the published fact table or removed from it.

Applications apply the changes since the version they know instead of rereading the table. The
changes are all that is stored: adding them up to a version gives that version exactly.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import over_time
from strata.operators.over_time import DELTA, LOAD, SINCE
from strata.plans import banking, layers
from strata.session import new_run_dir
from strata.sources.catalog import Catalog, new_version
from strata.sources.tables import GOLD, SILVER

ADDED, REMOVED = "adicionada", "removida"
CHANGES = "fct_transacoes_mudancas"


def usable_first(raw: DataFrame) -> DataFrame:
    """Raw transactions whose amount is neither NULL nor 0 nor the placeholder.

    Rejected before the dedup, a bad first copy no longer hides a usable later one.
    """
    return raw.where((F.col("valor") != 0) & (F.col("valor") != banking.SENTINEL))


def fact_changes(raw_transactions: DataFrame, raw_customers: DataFrame,
                 changed_rule=usable_first) -> DataFrame:
    """Each version of the fact against the one before: rows that occur more or less often.

    Every load of either table makes a version, numbered from 1, and ``changed_rule`` applied to
    all raw transactions makes the last.
    """
    spark = raw_transactions.sparkSession
    wh = layers.warehouse(spark, new_run_dir(spark, "fact-changes"))
    customers = banking.silver_customers(raw_customers).withColumnRenamed("_ingested_at", SINCE)
    trusted = wh.write(banking.silver_transactions(raw_transactions).withColumnRenamed(
        "_ingested_at", SINCE), SILVER, "stg_transacoes")
    versions = raw_transactions.select("_ingested_at").union(
        raw_customers.select("_ingested_at")).distinct().select(
        F.col("_ingested_at").alias(LOAD),
        F.row_number().over(Window.orderBy("_ingested_at")).alias("versao"))
    by_load = over_time.changes(
        over_time.left_join(trusted, customers, "id_cliente", ["segmento"])).join(versions, LOAD)
    last = F.lit(versions.count() + 1).alias("versao")
    before = banking.fact_transactions(trusted, customers)
    after = banking.fact_transactions(
        banking.silver_transactions(changed_rule(raw_transactions)), customers)

    def counted(rows: DataFrame, version: Column, delta: Column) -> DataFrame:
        return rows.groupBy(version, *banking.FACT_COLUMNS).agg(F.sum(delta).alias(DELTA))

    by_rule = counted(after.withColumn(DELTA, F.lit(1)).unionByName(
        before.withColumn(DELTA, F.lit(-1))), last, F.col(DELTA))
    changed = counted(by_load, F.col("versao"), F.col(DELTA)).unionByName(by_rule)
    return changed.where(F.col(DELTA) != 0).select(
        "versao", F.when(F.col(DELTA) > 0, ADDED).otherwise(REMOVED).alias("operacao"),
        *banking.FACT_COLUMNS, F.abs(DELTA).alias("n_linhas"))


def fact_version(changes: DataFrame, version: int) -> DataFrame:
    """The fact table as it was in ``version``, from the changes up to it."""
    signed = F.when(F.col("operacao") == ADDED, F.col("n_linhas")).otherwise(-F.col("n_linhas"))
    rows = (changes.where(F.col("versao") <= version).groupBy(*banking.FACT_COLUMNS)
            .agg(F.sum(signed).cast("int").alias("n")).where("n > 0"))
    return rows.select(*banking.FACT_COLUMNS,
                       F.explode(F.array_repeat(F.lit(0), F.col("n"))).alias("copy")).drop("copy")


def publish_changes(raw_transactions: DataFrame, raw_customers: DataFrame, root: str) -> DataFrame:
    """Store the changes of every version, one folder each, and publish them and the newest fact."""
    spark = raw_transactions.sparkSession
    version = new_version()
    staging = layers.warehouse(spark, f"{root.rstrip('/')}/staging/{version}")
    changes = staging.write(fact_changes(raw_transactions, raw_customers), GOLD, CHANGES,
                            partition_by=["versao"]).select("versao", "operacao",
                                                            *banking.FACT_COLUMNS, "n_linhas")
    newest = changes.agg(F.max("versao")).first()[0] or 0
    fact = staging.write(fact_version(changes, newest), GOLD, "fct_transacoes")
    Catalog(spark, root).publish({
        CHANGES: (staging.path(GOLD, CHANGES), changes.schema),
        "fct_transacoes": (staging.path(GOLD, "fct_transacoes"), fact.schema)}, version)
    return changes


def gold_change_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = layers.read_bronze(spark, source_dir)
    return publish_changes(bronze["transacoes"], bronze["clientes"], new_run_dir(spark, "change-feed"))
