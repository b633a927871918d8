"""Load-by-load builds against the whole-table results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from strata.plans import customers, incremental
from strata.plans.reference_sql import reference_sql
from strata.session import new_run_dir
from tests.compare import assert_same_rows, multiset

JAN, FEB = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)

JOBS = {
    "customer_upsert": incremental.customer_upsert_job,
    "card_upsert": incremental.card_upsert_job,
    "load_reconciliation": incremental.load_reconciliation_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, name, scale):
    source = f"{data_dir}/{scale}"
    assert_same_rows(JOBS[name](spark, source), source, reference_sql(name))


def test_reapplying_and_resuming_change_nothing(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{source}/transacoes.parquet")
    instants = incremental.load_instants(raw)
    tables = incremental.IncrementalTransactions(spark, new_run_dir(spark, "resume-test"))
    # A run that stops after two loads, then a load applied again, then the rest.
    for instant in instants[:2]:
        tables.apply(raw, instant)
    tables.apply(raw, instants[1])
    tables.run(raw)
    assert tables.log().count() == len(instants)
    assert_same_rows(tables.trusted(), source, reference_sql("silver_transactions"))
    bronze_rows = spark.read.parquet(tables.bronze_path).count()
    assert bronze_rows == raw.count()


def test_upsert_matches_after_each_prefix_of_loads(spark, data_dir):
    """Merging loads one at a time equals the whole-table rule over the same loads."""
    raw = spark.read.parquet(f"{data_dir}/odd/clientes.parquet")
    instants = incremental.load_instants(raw)
    prefix = raw.where(F.col("_ingested_at") <= F.lit(instants[len(instants) // 2]))
    merged = incremental.customer_upsert(prefix, new_run_dir(spark, "upsert-prefix"))
    assert multiset(merged.drop("n_versoes").collect()) == \
        multiset(customers.current_customers(prefix).collect())


def test_later_loads_added_on_their_own(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/cartao.parquet")
    middle = incremental.load_instants(raw)[1]
    root = new_run_dir(spark, "upsert-later")
    incremental.card_upsert(raw.where(F.col("_ingested_at") <= F.lit(middle)), root)
    merged = incremental.card_upsert(raw.where(F.col("_ingested_at") > F.lit(middle)), root)
    assert_same_rows(merged, f"{data_dir}/odd", reference_sql("card_upsert"))


def test_upsert_values(spark):
    rows = [(1, "PJ ", 500.0, JAN), (1, "varejo", 610.0, FEB), (1, "pj", None, FEB),
            (2, None, 400.5, JAN), (2, None, 400.5, JAN), (None, "pj", 1.0, JAN)]
    raw = spark.createDataFrame(
        rows, "id_cliente long, segmento string, score_credito double, _ingested_at timestamp")
    got = incremental.customer_upsert(raw, new_run_dir(spark, "upsert-values")).collect()
    assert sorted(map(tuple, got)) == [(1, "pj", None, FEB, 3), (2, None, 400, JAN, 2)]


def test_empty_table_gives_empty_sides(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/transacoes.parquet").where("false")
    tables = incremental.IncrementalTransactions(spark, new_run_dir(spark, "incr-empty"))
    tables.run(raw)
    assert tables.trusted().count() == tables.rejected().count() == 0


def test_reconciliation_notices_lost_rows(spark, data_dir, monkeypatch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/transacoes.parquet")
    tables = incremental.IncrementalTransactions(spark, new_run_dir(spark, "lossy-test"))
    monkeypatch.setattr(tables, "new_rows", lambda kept, new: kept.where("_key % 2 = 0"))
    first, second = incremental.load_instants(raw)[:2]
    tables.apply(raw, second)
    row = tables.log().first()
    assert row.n_processado < row.n_origem
    with pytest.raises(ValueError, match="older"):
        tables.apply(raw, first)
