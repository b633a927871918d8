"""Applying loads one at a time.

A load is the set of rows sharing one ``_ingested_at``. ``IncrementalTransactions``
appends each load to Bronze history and adds only keys no earlier load held to both
transaction sides, so after the last load the sides equal a full rebuild. Earlier keys come from
a store split by ranges of ids, of which a load reads only those that its own ids fall in. Loads
that wait together look up their keys together.
Every load is written to partitions named after it with dynamic partition overwrite, and a load is
recorded as applied only after its data is written: rerunning a load rewrites the same
partitions instead of adding copies, and a stopped run resumes at the first load not
recorded.

``CurrentRows`` keeps the customer and card tables: a load adds one row per key it holds, and the
current state is the latest of them.

Spark's driver loops over the load instants only (a handful of rows); every load's work is a
distributed job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import normalize_label, to_int
from strata.operators import quarantine, seen_keys, upsert
from strata.plans import banking
from strata.session import new_run_dir
from strata.sources.tables import read_or_empty, read_source

LOAD = "carga"

TAGGED_SCHEMA = T.StructType([*banking.TAGGED_SCHEMA.fields, T.StructField(LOAD, T.StringType())])

LOG_SCHEMA = T.StructType([
    T.StructField(LOAD, T.StringType()),
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("n_origem", T.LongType()),
    T.StructField("n_processado", T.LongType()),
])

CUSTOMER_TIES = ["segmento", "score_credito"]
CARD_TIES = ["valor_fatura", "dias_atraso"]


def load_id(instant: dt.datetime) -> str:
    """A fixed-width name of a load instant, so names sort like instants."""
    return instant.strftime("%Y%m%dT%H%M%S%f")


def load_name() -> Column:
    """The name of a row's load, as ``load_id`` gives it."""
    return F.date_format("_ingested_at", "yyyyMMdd'T'HHmmssSSSSSS")


def load_instants(df: DataFrame) -> list[dt.datetime]:
    """The distinct ``_ingested_at`` values in ascending order."""
    return [r[0] for r in df.select("_ingested_at").distinct().orderBy("_ingested_at").collect()]


def _write_partition(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD).parquet(path))


class IncrementalTransactions:
    """Transaction tables under ``root`` built load by load."""

    def __init__(self, spark: SparkSession, root: str, sentinels=(banking.SENTINEL,),
                 range_size: int = seen_keys.RANGE_SIZE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sentinels = tuple(sentinels)
        self.bronze_path = f"{self.root}/bronze/transacoes"
        self.tagged_path = f"{self.root}/silver/transacoes_tagged"
        self.log_path = f"{self.root}/loads"
        self.keys = seen_keys.SeenKeys(spark, f"{self.root}/silver/transacoes_chaves", LOAD,
                                       T.StringType(), range_size)

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_path, LOG_SCHEMA)

    def applied(self) -> set[str]:
        return {r[0] for r in self.log().select(LOAD).distinct().collect()}

    def tagged(self) -> DataFrame:
        """Both sides of every stored load, with the load's name."""
        return read_or_empty(self.spark, self.tagged_path, TAGGED_SCHEMA)

    def new_rows(self, kept: DataFrame, new_keys: DataFrame) -> DataFrame:
        """Kept rows whose key no earlier load held; the NULL key is a key."""
        return seen_keys.held_by(kept, "_key", new_keys)

    def apply(self, raw: DataFrame, instant: dt.datetime) -> None:
        """Apply the rows of one load; a load already recorded is left as it is.

        Loads must come in order: a later one may have kept rows whose first copy is in this one.
        """
        self._apply_all(raw.where(F.col("_ingested_at") == F.lit(instant)), [instant])

    def run(self, raw: DataFrame, instants: list[dt.datetime] | None = None) -> None:
        """Apply every load of ``raw`` not yet recorded, in load order.

        ``instants`` are the load instants of ``raw`` where the caller has read them already.
        """
        self._apply_all(raw, load_instants(raw) if instants is None else instants)

    def _apply_all(self, raw: DataFrame, instants: list[dt.datetime]) -> None:
        """Split ``raw`` into Bronze partitions in one pass, then apply one partition at a time."""
        done = self.applied()
        pending = [i for i in instants if load_id(i) not in done]
        if not pending:
            return
        if done and max(done) > load_id(pending[0]):
            raise ValueError(f"load {load_id(pending[0])} is older than {max(done)}, which is "
                             "applied already; rebuild the tables in a new folder")
        rows = raw.where(F.col("_ingested_at") >= F.lit(pending[0]))
        _write_partition(rows.withColumn(LOAD, load_name()), self.bronze_path)
        bronze = self.spark.read.schema(
            T.StructType([*raw.schema.fields, T.StructField(LOAD, T.StringType())])
        ).parquet(self.bronze_path)
        names = [load_id(i) for i in pending]
        self._add_keys(bronze.where(F.col(LOAD).isin(names)), names[0])
        new = self.keys.stored().where(F.col(LOAD).isin(names) & F.col("chave").isNotNull())
        sources = dict(new.groupBy(LOAD).count().collect())
        for instant, load in zip(pending, names):
            self._apply_stored(bronze, instant, sources.get(load, 0))

    def _add_keys(self, loads: DataFrame, first: str) -> None:
        """Store the new keys of ``loads``, each for the first load that holds it."""
        key = to_int("id_transacao", loads.schema["id_transacao"].dataType).cast("long")
        own = loads.groupBy(key.alias("chave")).agg(F.min("_ingested_at").alias("_ingested_at"))
        self.keys.add_loads(own.select("chave", load_name().alias(LOAD)), first)

    def _apply_stored(self, bronze: DataFrame, instant: dt.datetime, source: int) -> None:
        """Add the new keys of one Bronze partition to both sides and record the load.

        The log sets ``source``, the number of ids that are new in the raw rows, against the rows
        that were stored; the NULL id stands for no source row.
        """
        name = load_id(instant)
        # Event time and memo break only ties between rows that are equal on both sides.
        load = bronze.where(F.col(LOAD) == name).drop(LOAD, "dt_transacao", "descricao")
        key = to_int("id_transacao", load.schema["id_transacao"].dataType).alias("_key")
        kept = banking.kept_transactions(load).select("*", key)
        new = self.new_rows(kept, self.keys.brought_by(name))
        tagged = banking.tag_kept(new.drop("_key"), self.sentinels)
        _write_partition(tagged.withColumn(LOAD, F.lit(name)), self.tagged_path)
        stored = self.tagged().where(F.col(LOAD) == name).count()
        self.spark.createDataFrame([(name, instant, source, stored)], LOG_SCHEMA).coalesce(
            1).write.mode("append").parquet(self.log_path)

    def trusted(self) -> DataFrame:
        return quarantine.trusted_side(self.tagged()).select(
            *banking.TRUSTED_COLUMNS)

    def rejected(self) -> DataFrame:
        return quarantine.rejected_side(self.tagged()).select(
            *banking.QUARANTINE_COLUMNS)

    def reconciliation(self) -> DataFrame:
        return self.log().select("_ingested_at", "n_origem", "n_processado",
                                 (F.col("n_origem") == F.col("n_processado")).alias("passed"))


class CurrentRows:
    """One current row per key under ``root``; a later load replaces what an earlier one said.

    A load writes only its own rows, one per key, in a partition named after it. The state is the
    latest row of each key, with the number of raw rows that held the key.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, ties: list[str],
                 schema: T.StructType):
        self.spark, self.path, self.key, self.ties = spark, root.rstrip("/"), key, ties
        self.schema = T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])

    def add(self, raw: DataFrame, columns: list[Column]) -> None:
        """Add every load of ``raw``, all in one pass; loads added before are replaced."""
        winners = upsert.load_winners(raw, [self.key, "_ingested_at"], self.ties, columns)
        name = F.date_format("_ingested_at", "yyyyMMdd'T'HHmmssSSSSSS")
        _write_partition(winners.withColumn(LOAD, name), self.path)

    def read(self) -> DataFrame:
        return upsert.latest(read_or_empty(self.spark, self.path, self.schema).drop(LOAD),
                             self.key, "_ingested_at")


CUSTOMER_STATE = T.StructType([*banking.CUSTOMER_SCHEMA.fields,
                               T.StructField(upsert.VERSIONS, T.LongType())])
CARD_STATE = T.StructType([*banking.CARD_SCHEMA.fields,
                           T.StructField(upsert.VERSIONS, T.LongType())])


def customer_upsert(raw: DataFrame, root: str) -> DataFrame:
    """One current row per customer id, from its latest load."""
    columns = [to_int("id_cliente", raw.schema["id_cliente"].dataType).alias("id_cliente"),
               normalize_label("segmento").alias("segmento"),
               to_int("score_credito", raw.schema["score_credito"].dataType).alias("score_credito"),
               F.col("_ingested_at").cast("timestamp").alias("_ingested_at")]
    table = CurrentRows(raw.sparkSession, root, "id_cliente", CUSTOMER_TIES, CUSTOMER_STATE)
    table.add(raw, columns)
    return table.read()


def card_upsert(raw: DataFrame, root: str) -> DataFrame:
    """One current row per card holder, from the latest load."""
    columns = [to_int("id_cliente", raw.schema["id_cliente"].dataType).alias("id_cliente"),
               F.col("valor_fatura").cast("double").alias("valor_fatura"),
               to_int("dias_atraso", raw.schema["dias_atraso"].dataType).alias("dias_atraso"),
               F.col("_ingested_at").cast("timestamp").alias("_ingested_at")]
    table = CurrentRows(raw.sparkSession, root, "id_cliente", CARD_TIES, CARD_STATE)
    table.add(raw, columns)
    return table.read()


# Jobs over a folder of delivered tables.

def incremental_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = IncrementalTransactions(spark, new_run_dir(spark, "incremental-load"))
    tables.run(read_source(spark, source_dir, "transacoes"))
    return tables.trusted()


def load_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = IncrementalTransactions(spark, new_run_dir(spark, "load-reconciliation"))
    tables.run(read_source(spark, source_dir, "transacoes"))
    return tables.reconciliation()


def customer_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_upsert(read_source(spark, source_dir, "clientes"),
                           new_run_dir(spark, "customer-upsert"))


def card_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_upsert(read_source(spark, source_dir, "cartao"),
                       new_run_dir(spark, "card-upsert"))
