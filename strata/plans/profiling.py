"""Looking at the raw data through the cleaning rules.

``kept_copies`` shows the dedup on its own: the one raw row kept per transaction id, all
raw columns unchanged, so the ordering rule can be checked without the quarantine and
the casts. ``label_spellings`` lists every raw segment and type label with its
normalised form and row count, to see which spellings collapse into one label and which
stay outside the clean domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import normalize_label
from strata.plans import banking
from strata.sources.tables import read_source

# Raw label columns: table, column.
LABELS = [("clientes", "segmento"), ("transacoes", "tipo")]
DOMAINS = {"segmento": banking.SEGMENTS, "tipo": banking.TRANSACTION_TYPES}


def kept_copies(raw: DataFrame) -> DataFrame:
    """The kept raw row of every transaction id (all NULL ids form one key)."""
    return banking.kept_transactions(raw)


def label_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, column and distinct raw label: the normalised label, whether
    it is in the clean domain, and the rows holding the raw label. NULL is a label."""
    parts = []
    for table, column in LABELS:
        counted = tables[table].groupBy(F.col(column).alias("rotulo")).agg(
            F.count("*").alias("n_linhas"))
        normalised = normalize_label("rotulo")
        parts.append(counted.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rotulo",
            normalised.alias("rotulo_normalizado"),
            F.coalesce(normalised.isin(DOMAINS[column]), F.lit(False)).alias("no_dominio"),
            "n_linhas"))
    return parts[0].unionByName(parts[1])


def dedup_keep_first_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kept_copies(read_source(spark, source_dir, "transacoes"))


def normalize_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_spellings({t: read_source(spark, source_dir, t) for t, _ in LABELS})
