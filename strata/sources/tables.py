"""Source tables and the layered warehouse.

Bronze, Silver and Gold tables are Parquet folders under one root: ``{root}/{layer}/{name}``.
Every write fully replaces its table and the job reads the stored table back, so what a
caller sees is what was committed, and later steps read stored data rather than
recomputing the whole lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A delivered table ``{source_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder; a folder that was never written reads as no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_clustered(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write ``df`` ordered by ``keys``, so that a lookup by the first key reads few row groups.

    Files hold ranges of the keys and are sorted inside. A value of the first key with very many
    rows is spread over several files by the other keys. Bloom filters tell which row groups do not
    hold a value that lies in their range.
    """
    enabled = "parquet.bloom.filter.enabled"
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("overwrite")
     .option(f"{enabled}#{keys[0]}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
     .parquet(path))


class Warehouse:
    """Tables of one warehouse root, addressed by layer and name."""

    def __init__(self, spark: SparkSession, root: str, aliases: dict[str, str] | None = None):
        """``aliases`` maps a table name to a folder relative to its layer, for tables
        stored as one partition of a dataset written once (both quarantine sides)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.aliases = dict(aliases or {})

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{self.aliases.get(name, name)}"

    def write(self, df: DataFrame, layer: str, name: str,
              partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table with ``df`` and return the stored rows."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.path(layer, name)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_clustered(self, df: DataFrame, layer: str, name: str,
                        keys: Sequence[str]) -> DataFrame:
        """As ``write``, for a table that is looked up by the first of ``keys``."""
        path = self.path(layer, name)
        write_clustered(df, path, keys)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, df: DataFrame, layer: str, name: str,
               partition_by: Sequence[str] = ()) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.path(layer, name)
        if schema is not None:
            return read_or_empty(self.spark, path, schema)
        return self.spark.read.parquet(path)
