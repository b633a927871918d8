"""Gold tables kept current load by load, without rebuilding them.

A customer may arrive after its transactions, and a card bill after its customer. Both Gold
tables are therefore incremental left joins: a late partner completes the rows stored before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import quarantine
from strata.operators.incremental_join import IncrementalLeftJoin
from strata.plans import banking, layers
from strata.plans.incremental import LOAD, IncrementalTransactions, load_id, load_instants
from strata.session import new_run_dir
from strata.sources.tables import read_or_empty

LOG_SCHEMA = T.StructType([T.StructField(LOAD, T.StringType())])


class IncrementalGold:
    """``fct_transacoes`` and ``dim_clientes`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.transactions = IncrementalTransactions(spark, self.root)
        self.log_path = f"{self.root}/gold/loads"

    def applied(self) -> list[str]:
        """The names of the loads in Gold, in order."""
        return sorted(r[0] for r in
                      read_or_empty(self.spark, self.log_path, LOG_SCHEMA).distinct().collect())

    def _silver(self, table: str) -> DataFrame:
        schema = T.StructType([*layers.SCHEMAS[table].fields, *LOG_SCHEMA.fields])
        return read_or_empty(self.spark, f"{self.root}/silver/{table}", schema).drop("_ingested_at")

    def _joins(self) -> tuple[IncrementalLeftJoin, IncrementalLeftJoin]:
        customers = self._silver("stg_clientes")
        trusted = quarantine.trusted_side(self.transactions.tagged()).select(
            "id_transacao", "id_cliente", "valor", "tipo", LOAD)
        return (IncrementalLeftJoin(self.spark, f"{self.root}/gold/fct_transacoes", trusted,
                                    customers.drop("score_credito"), "id_cliente", LOAD),
                IncrementalLeftJoin(self.spark, f"{self.root}/gold/dim_clientes", customers,
                                    self._silver("stg_cartao"), "id_cliente", LOAD))

    def run(self, bronze: dict[str, DataFrame]) -> None:
        """Apply every load of the raw tables that Gold does not hold yet.

        Each load's rows are stored as its own part of Gold, all parts in one pass. The loads are
        recorded once their parts are written, so a stopped run starts again at the first of them.
        """
        done = self.applied()
        loads = {name: load_instants(df) for name, df in bronze.items()}
        instants = sorted(set().union(*loads.values()))
        pending = [i for i in instants if load_id(i) not in done]
        if not pending:
            return
        if done and done[-1] > load_id(pending[0]):
            raise ValueError(f"load {load_id(pending[0])} is older than {done[-1]}, which is "
                             "applied already; rebuild the tables in a new folder")
        self.transactions.run(bronze["transacoes"], loads["transacoes"])
        name = F.date_format("_ingested_at", "yyyyMMdd'T'HHmmssSSSSSS")
        for table, rows in [("stg_clientes", banking.silver_customers(bronze["clientes"])),
                            ("stg_cartao", banking.silver_cards(bronze["cartao"]))]:
            (rows.where(F.col("_ingested_at") >= F.lit(pending[0])).withColumn(LOAD, name)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(LOAD).parquet(f"{self.root}/silver/{table}"))
        names = [load_id(i) for i in pending]
        for join in self._joins():
            join.apply(names[-1], first=names[0])
        self.spark.createDataFrame([(name,) for name in names], LOG_SCHEMA).coalesce(1).write.mode(
            "append").parquet(self.log_path)

    def _read(self, join: int, columns: list[str]) -> DataFrame:
        done = self.applied()
        return self._joins()[join].read(done[-1] if done else "").select(*columns)

    def fact(self) -> DataFrame:
        """``fct_transacoes`` after the last applied load."""
        return self._read(0, banking.FACT_COLUMNS)

    def dim(self) -> DataFrame:
        """``dim_clientes`` after the last applied load."""
        return self._read(1, banking.DIM_COLUMNS)


def incremental_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the delivered loads one at a time; returns the fact table."""
    gold = IncrementalGold(spark, new_run_dir(spark, "incremental-gold"))
    gold.run(layers.read_bronze(spark, source_dir))
    return gold.fact()
