"""Reading the Gold tables: listings, lookups, nested customer documents and JSON export.

The functions take a Gold table: ``published`` gives the stored version that readers see. It is
ordered by customer, and a filter on ``id_cliente`` reaches the Parquet scan, so a lookup reads only
the row groups whose range and Bloom filter can hold the customer. The jobs over raw tables keep Gold as a plan, so a page or a row is
returned without writing whole tables. A limit is part of these queries' meaning (a page of
rows), never a way to skip work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans import banking, layers
from strata.session import new_run_dir
from strata.sources.catalog import Catalog
from strata.sources.tables import GOLD

DEFAULT_LIMIT = 100

# Spread of one customer's transactions over partial lists before they are joined into
# its document, so a customer holding a large share of all rows is gathered by many
# tasks instead of one.
DOCUMENT_SPREAD = 64

# Transactions in one chunk of a customer document, and the groups in which the transactions of
# one customer are numbered. A group is one sort task's share of the heaviest customer.
CHUNK_SIZE = 100
CHUNK_GROUPS = 4096

TRANSACTION_ITEM = ["id_transacao", "valor", "tipo"]


def published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The published version of a Gold table in the warehouse at ``root``."""
    found = Catalog(spark, root).read(table)
    if found is None:
        raise LookupError(f"{table} has no published version in {root}")
    return found


def _checked_limit(limit: int) -> int:
    if limit < 0:
        raise ValueError(f"limit must be 0 or more, got {limit}")
    return limit


def list_rows(table: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """At most ``limit`` rows of ``table``, columns unchanged."""
    return table.limit(_checked_limit(limit))


def list_by_segment(fact: DataFrame, segment: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """At most ``limit`` fact rows whose segment equals ``segment`` exactly.

    The argument is not normalised; an empty segment means no filter.
    """
    _checked_limit(limit)
    rows = fact.where(F.col("segmento") == F.lit(segment)) if segment else fact
    return rows.limit(limit)


def lookup_customer(dim: DataFrame, customer_id: int) -> DataFrame:
    """One dimension row with ``id_cliente`` equal to the id, or no row."""
    return dim.where(F.col("id_cliente") == F.lit(customer_id)).limit(1)


def customer_transactions(fact: DataFrame, customer_id: int) -> DataFrame:
    """Every fact row of one customer, repeats kept."""
    return fact.where(F.col("id_cliente") == F.lit(customer_id)).select(*TRANSACTION_ITEM)


def customer_documents(dim: DataFrame, fact: DataFrame,
                       spread: int = DOCUMENT_SPREAD) -> DataFrame:
    """One row per non-NULL customer id of ``dim``: the customer and its transactions.

    Transactions are first gathered into partial lists per customer and salt (a hash of
    the transaction id), so the shuffle of a heavy customer is spread over ``spread``
    tasks; the partial lists are then joined per customer. The dimension side is reduced
    to one row per id before the join, so each customer has exactly one document.
    """
    item = F.struct(*[F.col(c) for c in TRANSACTION_ITEM])
    salt = F.pmod(F.xxhash64("id_transacao", "valor", "tipo"), F.lit(spread))
    partial = (fact.where(F.col("id_cliente").isNotNull())
               .groupBy("id_cliente", salt.alias("_salt"))
               .agg(F.collect_list(item).alias("_part")))
    lists = (partial.groupBy("id_cliente")
             .agg(F.flatten(F.collect_list("_part")).alias("transacoes")))
    customers = (dim.where(F.col("id_cliente").isNotNull())
                 .groupBy("id_cliente")
                 .agg(F.first(F.struct(*[F.col(c) for c in banking.DIM_COLUMNS]))
                      .alias("cliente")))
    empty = F.array().cast(lists.schema["transacoes"].dataType)
    return (customers.join(lists, on="id_cliente", how="left")
            .select("id_cliente", "cliente",
                    F.coalesce(F.col("transacoes"), empty).alias("transacoes")))


def customer_document_chunks(dim: DataFrame, fact: DataFrame,
                             size: int = CHUNK_SIZE) -> DataFrame:
    """Customer documents in chunks of ``size`` transactions, the last holding the rest.

    No row or task grows with a customer: rows are numbered inside salted groups (a hash of the
    transaction), the groups' counts give each group its offset in the customer, and the chunk
    number follows from both. A customer without transactions has one empty chunk.
    """
    if size < 1:
        raise ValueError(f"size must be 1 or more, got {size}")
    rows = (fact.where(F.col("id_cliente").isNotNull())
            .select("id_cliente", *TRANSACTION_ITEM)
            .withColumn("_salt", F.pmod(F.xxhash64(*TRANSACTION_ITEM), F.lit(CHUNK_GROUPS))))
    counts = rows.groupBy("id_cliente", "_salt").agg(F.count("*").alias("_n"))
    by_customer = Window.partitionBy("id_cliente")
    offsets = counts.select(
        "id_cliente", "_salt",
        (F.sum("_n").over(by_customer.orderBy("_salt")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(by_customer).alias("_total"))
    in_group = Window.partitionBy("id_cliente", "_salt").orderBy(*TRANSACTION_ITEM)
    numbered = rows.withColumn("_row", F.row_number().over(in_group)).join(
        offsets, ["id_cliente", "_salt"])
    part = F.floor((F.col("_before") + F.col("_row") - 1) / size) + 1
    chunks = numbered.groupBy("id_cliente", part.cast("int").alias("parte")).agg(
        F.ceil(F.first("_total") / size).cast("int").alias("n_partes"),
        F.collect_list(F.struct(*TRANSACTION_ITEM)).alias("transacoes"))
    customers = (dim.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente")
                 .agg(F.min(F.struct(*banking.DIM_COLUMNS)).alias("cliente")))
    empty = F.array().cast(chunks.schema["transacoes"].dataType)
    return customers.join(chunks, "id_cliente", "left").select(
        "id_cliente", F.coalesce("parte", F.lit(1)).alias("parte"),
        F.coalesce("n_partes", F.lit(1)).alias("n_partes"),
        F.coalesce(F.size("transacoes"), F.lit(0)).alias("n_transacoes"), "cliente",
        F.coalesce("transacoes", empty).alias("transacoes"))


def export_json(fact: DataFrame, path: str) -> DataFrame:
    """Write every fact row as one JSON object per line, NULLs as ``null``; returns the
    written lines as ``json``."""
    fact.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    spark = fact.sparkSession
    return spark.read.text(path).select(F.col("value").alias("json"))


# Jobs over a folder of delivered tables.

def list_transactions_job(spark: SparkSession, source_dir: str,
                          limit: int = DEFAULT_LIMIT) -> DataFrame:
    return list_rows(layers.gold_fact(spark, source_dir), limit)


def list_transactions_by_segment_job(spark: SparkSession, source_dir: str,
                                     segment: str = "varejo",
                                     limit: int = DEFAULT_LIMIT) -> DataFrame:
    return list_by_segment(layers.gold_fact(spark, source_dir), segment, limit)


def list_customers_job(spark: SparkSession, source_dir: str,
                       limit: int = DEFAULT_LIMIT) -> DataFrame:
    return list_rows(layers.gold_dim(spark, source_dir), limit)


def customer_lookup_job(spark: SparkSession, source_dir: str,
                        customer_id: int = 100007) -> DataFrame:
    return lookup_customer(layers.gold_dim(spark, source_dir), customer_id)


def customer_transactions_job(spark: SparkSession, source_dir: str,
                              customer_id: int = 100007) -> DataFrame:
    return customer_transactions(layers.gold_fact(spark, source_dir),
                                 customer_id)


def customer_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = layers.warehouse(spark, new_run_dir(spark, "customer-documents"))
    built = layers.build_layers(layers.read_bronze(spark, source_dir), wh)
    return customer_documents(built["dim_clientes"], built["fct_transacoes"])


def customer_document_chunks_job(spark: SparkSession, source_dir: str,
                                 size: int = CHUNK_SIZE) -> DataFrame:
    wh = layers.warehouse(spark, new_run_dir(spark, "customer-document-chunks"))
    built = layers.build_layers(layers.read_bronze(spark, source_dir), wh)
    return customer_document_chunks(built["dim_clientes"], built["fct_transacoes"], size)


def export_json_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = layers.gold_fact_transactions_job(spark, source_dir)
    path = f"{new_run_dir(spark, 'export-json')}/{GOLD}/fct_transacoes_json"
    return export_json(fact, path)
