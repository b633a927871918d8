"""Publishing clean Gold tables, and keeping a bounded number of versions.

``publish_clean_gold`` sets aside every row that would fail a declared check, builds Gold from the
rest, runs the checks and publishes both Gold tables together. ``VersionedTables`` keeps one
readable version of all Silver and Gold tables per load and deletes the oldest ones it wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import banking, customers, incremental, layers, quality, serving
from strata.session import new_run_dir
from strata.sources.catalog import Catalog, new_version
from strata.sources.tables import GOLD, SILVER

FAILED = "verificacao"
REJECTED_ROWS = "linhas_rejeitadas"

VERSION_COLUMNS = "table_name string, versao timestamp, n_rows bigint, mantida boolean"


def first_failure(*rules: tuple[str, Column]) -> Column:
    """The name of the first check that does not hold (false or NULL), else NULL."""
    return F.coalesce(*[F.when(~F.coalesce(holds, F.lit(False)), F.lit(name))
                        for name, holds in rules])


def _with_customer(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """``rows`` with ``_known``: true when the customer is an accepted one."""
    ids = accepted.select("id_cliente", F.lit(True).alias("_known"))
    return rows.join(ids, "id_cliente", "left")


def publish_clean_gold(bronze: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish Gold from the rows that pass every declared check; returns the published fact.

    All other rows are stored, as JSON with the check they fail, and published beside Gold.
    """
    spark = bronze["transacoes"].sparkSession
    version = new_version()
    staging = layers.warehouse(spark, f"{root.rstrip('/')}/staging/{version}")

    def checked(rows: DataFrame, table: str, *rules: tuple[str, Column]) -> DataFrame:
        return staging.write(rows.withColumn(FAILED, first_failure(*rules)).drop("_known"),
                             SILVER, f"{table}_verificada")

    def accepted(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(FAILED).isNull()).drop(FAILED)

    all_customers = checked(
        customers.current_customers(bronze["clientes"]), "stg_clientes",
        ("segmento not_null", F.col("segmento").isNotNull()),
        ("segmento accepted_values", F.col("segmento").isin(banking.SEGMENTS)),
        ("score_credito not_null", F.col("score_credito").isNotNull()))
    good_customers = accepted(all_customers)
    all_cards = checked(
        _with_customer(customers.current_cards(bronze["cartao"]), good_customers), "stg_cartao",
        ("id_cliente relationships", F.col("_known")),
        ("dias_atraso not_null", F.col("dias_atraso").isNotNull()),
        ("dias_atraso accepted_values", F.col("dias_atraso").isin(banking.DAYS_OVERDUE)))
    all_transactions = checked(
        _with_customer(banking.silver_transactions(bronze["transacoes"]), good_customers),
        "stg_transacoes",
        ("id_transacao not_null", F.col("id_transacao").isNotNull()),
        ("id_cliente relationships", F.col("_known")),
        ("tipo not_null", F.col("tipo").isNotNull()),
        ("tipo accepted_values", F.col("tipo").isin(banking.TRANSACTION_TYPES)))

    gold = layers.build_gold({"stg_clientes": good_customers, "stg_cartao": accepted(all_cards),
                              "stg_transacoes": accepted(all_transactions)}, staging,
                             for_lookups=True)
    failing = [r for r in quality.run_table_checks(gold).collect() if r["status"] != "pass"]
    if failing:
        raise ValueError(f"clean Gold fails its checks, nothing was published: {failing}")

    rejected = reduce(DataFrame.unionByName, [
        rows.where(F.col(FAILED).isNotNull()).select(
            F.lit(table).alias("table_name"), FAILED,
            F.to_json(F.struct(*[c for c in rows.columns if c != FAILED]),
                      {"ignoreNullFields": "false"}).alias("linha"))
        for table, rows in [("stg_clientes", all_customers), ("stg_cartao", all_cards),
                            ("stg_transacoes", all_transactions)]])
    rejected = staging.write(rejected, SILVER, REJECTED_ROWS)
    tables = {name: (staging.path(GOLD, name), layers.SCHEMAS[name]) for name in gold}
    tables[REJECTED_ROWS] = (staging.path(SILVER, REJECTED_ROWS), rejected.schema)
    Catalog(spark, root).publish(tables, version)
    return serving.published(spark, root, "fct_transacoes")


class VersionedTables:
    """Versions of the six built tables under ``root``, one per load instant.

    Only versions that this object wrote are ever deleted, and only after a newer one is
    published, so readers always find the newest.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int):
        if keep < 1:
            raise ValueError(f"keep must be 1 or more, got {keep}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self.counts: dict[dt.datetime, dict[str, int]] = {}
        self.folders: dict[dt.datetime, str] = {}

    def add(self, bronze: dict[str, DataFrame], instant: dt.datetime,
            tagged: DataFrame | None = None) -> None:
        """Build and publish the version made of all Bronze rows up to ``instant``.

        The kept copy of a transaction is its earliest, so a version holds those of the tagged
        transactions of all loads that had come by then. ``tagged`` gives them to several versions.
        """
        version = incremental.load_id(instant)
        folder = f"{self.root}/versions/{new_version()}"
        wh = layers.warehouse(self.spark, folder)
        come = F.col("_ingested_at") <= F.lit(instant)
        built = layers.build_layers({name: df.where(come) for name, df in bronze.items()}, wh,
                                    tagged=None if tagged is None else tagged.where(come))
        self.counts[instant] = {r["table_name"]: r["n_rows"]
                                for r in layers.row_counts(built).collect()}
        self.folders[instant] = folder
        Catalog(self.spark, self.root).publish(
            {name: (wh.path(layers.LAYER_OF[name], name), layers.SCHEMAS[name]) for name in built},
            version)

    def expire(self) -> None:
        """Delete the data of all but the newest versions."""
        for instant in sorted(self.folders)[:-self.keep]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop(instant))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def read(self, table: str, instant: dt.datetime) -> DataFrame:
        """A kept version of ``table``; raises ``KeyError`` when it has expired."""
        return layers.warehouse(self.spark, self.folders[instant]).read(
            layers.LAYER_OF[table], table, layers.SCHEMAS[table])

    def versions(self) -> DataFrame:
        """One row per table and version ever built, with whether it can still be read."""
        rows = [(table, instant, n, instant in self.folders)
                for instant, tables in self.counts.items() for table, n in tables.items()]
        return self.spark.createDataFrame(rows, VERSION_COLUMNS)


def keep_versions(bronze: dict[str, DataFrame], root: str, keep: int = 2) -> VersionedTables:
    """Build a version per load instant of any Bronze table, keeping the newest ``keep``.

    Transactions are deduplicated once for all versions and kept on disk until the last is built.
    """
    instants = reduce(DataFrame.unionByName, [df.select("_ingested_at") for df in bronze.values()])
    tables = VersionedTables(instants.sparkSession, root, keep)
    tagged = banking.tagged_transactions(bronze["transacoes"]).persist(StorageLevel.DISK_ONLY)
    try:
        for instant in incremental.load_instants(instants):
            tables.add(bronze, instant, tagged)
            tables.expire()
    finally:
        tagged.unpersist()
    return tables


# Jobs over a folder of delivered tables, used as stored Bronze.

def publish_clean_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_clean_gold(layers.read_bronze(spark, source_dir),
                              new_run_dir(spark, "clean-gold"))


def version_retention_job(spark: SparkSession, source_dir: str, keep: int = 2) -> DataFrame:
    return keep_versions(layers.read_bronze(spark, source_dir), new_run_dir(spark, "versions"),
                         keep).versions()
