"""Building and storing the layers.

``build_layers`` writes the four Silver and two Gold tables in dependency order; Gold
reads the stored Silver tables. The transaction split is written once, partitioned by
side, so both quarantine sides come from a single dedup shuffle and a single write.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import banking
from strata.session import new_run_dir
from strata.sources.catalog import Catalog, new_version
from strata.sources.tables import BRONZE, GOLD, SILVER, Warehouse, read_source

BRONZE_TABLES = ["clientes", "cartao", "transacoes"]
SILVER_TABLES = ["stg_clientes", "stg_cartao", "stg_transacoes", "stg_transacoes_rejeitadas"]
GOLD_TABLES = ["fct_transacoes", "dim_clientes"]
BUILT_TABLES = SILVER_TABLES + GOLD_TABLES
LAYER_OF = {**{t: BRONZE for t in BRONZE_TABLES}, **{t: SILVER for t in SILVER_TABLES},
            **{t: GOLD for t in GOLD_TABLES}}

# Both transaction sides are partitions of one tagged dataset.
TAGGED = "transacoes_tagged"
SPLIT_ALIASES = {
    "stg_transacoes": f"{TAGGED}/lado=confiavel",
    "stg_transacoes_rejeitadas": f"{TAGGED}/lado=rejeitada",
}
SCHEMAS = {
    "stg_clientes": banking.CUSTOMER_SCHEMA,
    "stg_cartao": banking.CARD_SCHEMA,
    "stg_transacoes": banking.TRUSTED_SCHEMA,
    "stg_transacoes_rejeitadas": banking.QUARANTINE_SCHEMA,
    "fct_transacoes": banking.FACT_SCHEMA,
    "dim_clientes": banking.DIM_SCHEMA,
}

# Order of the published Gold tables, so that readers find a customer quickly.
LOOKUP_KEYS = {"fct_transacoes": ["id_cliente", "id_transacao"], "dim_clientes": ["id_cliente"]}

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("n_rows", T.LongType())])


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The banking warehouse at ``root``."""
    return Warehouse(spark, root, SPLIT_ALIASES)


def read_bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The delivered raw tables, used as stored Bronze."""
    return {name: read_source(spark, source_dir, name) for name in BRONZE_TABLES}


def read_built(wh: Warehouse) -> dict[str, DataFrame]:
    """The six stored Silver and Gold tables."""
    return {name: wh.read(LAYER_OF[name], name, SCHEMAS[name]) for name in BUILT_TABLES}


def write_transaction_split(bronze: DataFrame, wh: Warehouse,
                            sentinels: Sequence[float] = (banking.SENTINEL,),
                            tagged: DataFrame | None = None) -> dict[str, DataFrame]:
    """Tag the kept transactions once and write both sides in one job.

    ``tagged`` are these transactions where the caller has them already.
    """
    if tagged is None:
        tagged = banking.tagged_transactions(bronze, sentinels)
    wh.write(tagged, SILVER, TAGGED, partition_by=["lado"])
    return {
        "stg_transacoes": wh.read(SILVER, "stg_transacoes", banking.TRUSTED_SCHEMA)
        .select(*banking.TRUSTED_COLUMNS),
        "stg_transacoes_rejeitadas": wh.read(SILVER, "stg_transacoes_rejeitadas",
                                             banking.QUARANTINE_SCHEMA)
        .select(*banking.QUARANTINE_COLUMNS),
    }


def build_silver(bronze: dict[str, DataFrame], wh: Warehouse,
                 sentinels: Sequence[float] = (banking.SENTINEL,),
                 tagged: DataFrame | None = None) -> dict[str, DataFrame]:
    built = {
        "stg_clientes": wh.write(banking.silver_customers(bronze["clientes"]), SILVER,
                                 "stg_clientes"),
        "stg_cartao": wh.write(banking.silver_cards(bronze["cartao"]), SILVER, "stg_cartao"),
    }
    built.update(write_transaction_split(bronze["transacoes"], wh, sentinels, tagged))
    return built


def build_gold(silver: dict[str, DataFrame], wh: Warehouse,
               for_lookups: bool = False) -> dict[str, DataFrame]:
    """Write both Gold tables; ``for_lookups`` orders them by customer, which costs a shuffle."""
    gold = {"fct_transacoes": banking.fact_transactions(silver["stg_transacoes"],
                                                        silver["stg_clientes"]),
            "dim_clientes": banking.dim_customers(silver["stg_clientes"], silver["stg_cartao"])}
    return {name: wh.write_clustered(rows, GOLD, name, LOOKUP_KEYS[name]) if for_lookups
            else wh.write(rows, GOLD, name) for name, rows in gold.items()}


def build_layers(bronze: dict[str, DataFrame], wh: Warehouse,
                 sentinels: Sequence[float] = (banking.SENTINEL,),
                 for_lookups: bool = False,
                 tagged: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write Silver then Gold from ``bronze``; returns the six stored tables."""
    silver = build_silver(bronze, wh, sentinels, tagged)
    return {**silver, **build_gold(silver, wh, for_lookups)}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``n_rows``."""
    parts = [df.groupBy().agg(F.count("*").alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def refresh_bronze(bronze: dict[str, DataFrame], root: str,
                   version: str | None = None) -> dict[str, DataFrame]:
    """Replace the Bronze tables under ``root`` with the given rows, unchanged.

    The tables are staged in a folder of their own and published together with one
    catalog append, so readers never see some tables replaced and others not; a refresh
    replaces and never appends.
    """
    spark = next(iter(bronze.values())).sparkSession
    version = version or new_version()
    staging = warehouse(spark, f"{root.rstrip('/')}/staging/{version}")
    stored = {name: staging.write(df, BRONZE, name) for name, df in bronze.items()}
    Catalog(spark, root).publish(
        {name: (staging.path(BRONZE, name), df.schema) for name, df in stored.items()}, version)
    return stored


# Jobs over a folder of delivered tables.

def silver_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, new_run_dir(spark, "silver-customers"))
    return wh.write(banking.silver_customers(read_source(spark, source_dir, "clientes")),
                    SILVER, "stg_clientes")


def silver_cards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, new_run_dir(spark, "silver-cards"))
    return wh.write(banking.silver_cards(read_source(spark, source_dir, "cartao")),
                    SILVER, "stg_cartao")


def silver_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, new_run_dir(spark, "silver-transactions"))
    return write_transaction_split(read_source(spark, source_dir, "transacoes"),
                                   wh)["stg_transacoes"]


def silver_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, new_run_dir(spark, "silver-quarantine"))
    return write_transaction_split(read_source(spark, source_dir, "transacoes"),
                                   wh)["stg_transacoes_rejeitadas"]


def quarantine_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both transaction sides from one tagging, read back with their side."""
    wh = warehouse(spark, new_run_dir(spark, "quarantine-split"))
    write_transaction_split(read_source(spark, source_dir, "transacoes"), wh)
    return wh.read(SILVER, TAGGED, banking.TAGGED_SCHEMA).select(*banking.TAGGED_COLUMNS)


def gold_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Gold fact over the delivered tables as a plan; nothing is written."""
    return banking.fact_transactions(
        banking.silver_transactions(read_source(spark, source_dir, "transacoes")),
        banking.silver_customers(read_source(spark, source_dir, "clientes")))


def gold_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Gold customer dimension over the delivered tables as a plan; nothing is written."""
    return banking.dim_customers(
        banking.silver_customers(read_source(spark, source_dir, "clientes")),
        banking.silver_cards(read_source(spark, source_dir, "cartao")))


def gold_fact_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, new_run_dir(spark, "gold-fact"))
    bronze = read_bronze(spark, source_dir)
    customers = wh.write(banking.silver_customers(bronze["clientes"]), SILVER, "stg_clientes")
    trusted = write_transaction_split(bronze["transacoes"], wh)["stg_transacoes"]
    return wh.write(banking.fact_transactions(trusted, customers), GOLD, "fct_transacoes")


def gold_dim_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse(spark, new_run_dir(spark, "gold-dim"))
    bronze = read_bronze(spark, source_dir)
    customers = wh.write(banking.silver_customers(bronze["clientes"]), SILVER, "stg_clientes")
    cards = wh.write(banking.silver_cards(bronze["cartao"]), SILVER, "stg_cartao")
    return wh.write(banking.dim_customers(customers, cards), GOLD, "dim_clientes")


def full_rebuild_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all six tables from stored Bronze; returns stored row counts."""
    wh = warehouse(spark, new_run_dir(spark, "full-rebuild"))
    built = build_layers(read_bronze(spark, source_dir), wh)
    return row_counts(built)


def bronze_full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the delivered rows as Bronze by full replacement and count what was stored."""
    root = new_run_dir(spark, "bronze-refresh")
    return row_counts(refresh_bronze(read_bronze(spark, source_dir), root))
