"""Plan shapes the jobs rely on at scale, and results when one key holds a third of the rows.

The hot-key rows are made up for the test: one transaction id and one customer repeated
across a third of the input.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from strata.operators import checks
from strata.operators.key_differences import differing_rows
from strata.plans import banking, layers, serving
from strata.session import new_run_dir
from tests.compare import plan_text


def test_dedup_limits_each_key_before_the_shuffle(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/transacoes.parquet")
    plan = plan_text(banking.kept_transactions(raw))
    exchange = plan.rindex("Exchange hashpartitioning(id_transacao")
    partial = plan.rindex("WindowGroupLimit")
    assert partial > exchange, plan


def test_lookup_filter_reaches_the_scan(spark, data_dir):
    dim = layers.gold_dim_customers_job(spark, f"{data_dir}/sf0.001")
    plan = plan_text(serving.lookup_customer(dim, 100007))
    assert "PushedFilters: [IsNotNull(id_cliente), EqualTo(id_cliente,100007)]" in plan


def hot_key_rows(spark, n: int = 3000):
    load = dt.datetime(2024, 2, 1, 3, 15, 7)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append((7 if hot else 1000 + i, 100007 if hot or i % 5 == 0 else i,
                     None if i % 11 == 0 else float(i % 97) + 0.25,
                     "credito" if i % 2 else " DEBITO", load + dt.timedelta(seconds=i),
                     f"memo {i}", load + dt.timedelta(days=i % 2), f"f{i % 4}.xlsx"))
    return spark.createDataFrame(
        rows, "id_transacao bigint, id_cliente bigint, valor double, tipo string, "
              "dt_transacao timestamp, descricao string, _ingested_at timestamp, "
              "_source_file string")


def test_hot_key_dedup_keeps_one_row(spark):
    raw = hot_key_rows(spark).repartition(8)
    kept = banking.kept_transactions(raw).collect()
    assert len(kept) == len({r["id_transacao"] for r in raw.collect()})
    hot = [r for r in kept if r["id_transacao"] == 7]
    rows = raw.where("id_transacao = 7").collect()
    first = min(rows, key=lambda r: (r["_ingested_at"], r["_source_file"],
                                     r["valor"] is None, r["valor"] or 0.0))
    assert hot[0]["_ingested_at"] == first["_ingested_at"]
    assert hot[0]["_source_file"] == first["_source_file"]


def test_hot_customer_document_is_whole(spark):
    raw = hot_key_rows(spark).repartition(8)
    customers = spark.createDataFrame(
        [(100007, "pj", 700.0, dt.datetime(2024, 2, 1)), (5, "varejo", 500.0, dt.datetime(2024, 2, 1))],
        "id_cliente bigint, segmento string, score_credito double, _ingested_at timestamp")
    cards = spark.createDataFrame([], "id_cliente bigint, valor_fatura double, dias_atraso bigint, "
                                      "_ingested_at timestamp")
    wh = layers.warehouse(spark, new_run_dir(spark, "hot-customer"))
    built = layers.build_layers({"clientes": customers, "cartao": cards, "transacoes": raw}, wh)
    docs = {d["id_cliente"]: d for d in
            serving.customer_documents(built["dim_clientes"], built["fct_transacoes"],
                                       spread=16).collect()}
    fact = built["fct_transacoes"].where(F.col("id_cliente") == 100007).collect()
    got = Counter((t["id_transacao"], t["valor"], t["tipo"]) for t in docs[100007]["transacoes"])
    assert got == Counter((r["id_transacao"], r["valor"], r["tipo"]) for r in fact)
    assert docs[5]["transacoes"] == []


def test_orphans_are_found_without_a_join(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (1,), (4,), (None,)], "parent bigint")
    orphans = checks.relationships(child, "id", parent, "parent")
    assert "Join" not in plan_text(orphans)
    assert sorted(map(tuple, orphans.collect())) == [(2, 2), (3, 1)]
    assert orphans.schema["value"].dataType == child.schema["id"].dataType


def test_rows_of_differing_ranges_are_not_sorted(spark):
    rows = spark.range(1000).select("id", F.lit(1).alias("v"))
    plan = plan_text(differing_rows(rows, rows.where("id <> 7"), "id", ["v"]))
    assert "ShuffledHashJoin" in plan
