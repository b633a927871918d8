"""Workbooks dropped into a folder in two steps, and lookups in published tables."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.plans import layers, publication, serving
from strata.session import new_run_dir


def drop(rows, folder):
    os.makedirs(folder, exist_ok=True)
    for row in rows:
        path = f"{folder}/{row['nome_arquivo']}"
        with open(path, "wb") as out:
            out.write(row["conteudo"])
        os.utime(path, (row["modificado_em"].timestamp(),) * 2)


def test_a_lookup_reads_few_row_groups_of_published_gold(spark, data_dir):
    root = new_run_dir(spark, "clustered-gold")
    # So small a table would otherwise become a single file.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        fact = publication.publish_clean_gold(layers.read_bronze(spark, f"{data_dir}/sf0.01"), root)
    finally:
        spark.conf.set(merging, "true")
    ids = sorted(r[0] for r in fact.select("id_cliente").distinct().collect())
    customer = ids[len(ids) // 2]
    holds, groups = 0, 0
    for path in glob.glob(f"{root.removeprefix('file:')}/staging/*/gold/fct_transacoes/*.parquet"):
        file = pq.ParquetFile(path)
        column = file.schema_arrow.get_field_index("id_cliente")
        for k in range(file.metadata.num_row_groups):
            chunk = file.metadata.row_group(k).column(column)
            groups += 1
            holds += chunk.statistics.min <= customer <= chunk.statistics.max
    assert groups >= 5 and holds <= 2, (holds, groups)
    found = serving.customer_transactions(fact, customer)
    assert found.count() == fact.where(F.col("id_cliente") + 0 == customer).count() > 0
