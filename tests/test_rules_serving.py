"""Amount rules and the Gold read queries."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from strata.plans import layers, rules, serving
from strata.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, multiset

WITH_SQL = {
    "ingest_flags": rules.ingest_flags_job,
    "sentinels_to_null": rules.sentinels_to_null_job,
    "quarantine_with_rules": rules.quarantine_with_rules_job,
    "quarantine_trend": rules.quarantine_trend_job,
    "customer_transactions": serving.customer_transactions_job,
}


@pytest.mark.parametrize("name", sorted(WITH_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, name, scale):
    source = f"{data_dir}/{scale}"
    assert_same_rows(WITH_SQL[name](spark, source), source, reference_sql(name))


def test_sentinels_to_null_is_idempotent(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/transacoes.parquet")
    once = rules.sentinels_to_null(raw, [999999.0])
    twice = rules.sentinels_to_null(once.drop("valor_original"), [999999.0])
    assert multiset(once.select("valor").collect()) == multiset(twice.select("valor").collect())


@pytest.mark.parametrize("limit", [0, 7, 100, 10**9])
def test_listings_return_fact_rows_up_to_limit(spark, data_dir, limit):
    source = f"{data_dir}/sf0.001"
    fact = Counter(layers.gold_fact_transactions_job(spark, source).collect())
    got = Counter(serving.list_transactions_job(spark, source, limit).collect())
    assert sum(got.values()) == min(limit, sum(fact.values()))
    assert not got - fact
    by_seg = serving.list_transactions_by_segment_job(spark, source, "varejo", limit).collect()
    varejo = sum(n for r, n in fact.items() if r["segmento"] == "varejo")
    assert len(by_seg) == min(limit, varejo)
    assert all(r["segmento"] == "varejo" for r in by_seg)
    dim = Counter(layers.gold_dim_customers_job(spark, source).collect())
    listed = Counter(serving.list_customers_job(spark, source, limit).collect())
    assert sum(listed.values()) == min(limit, sum(dim.values())) and not listed - dim


def test_segment_argument_is_not_normalised(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    assert serving.list_transactions_by_segment_job(spark, source, "PJ").count() == 0
    fact_rows = layers.gold_fact_transactions_job(spark, source).count()
    assert serving.list_transactions_by_segment_job(spark, source, "", 10**9).count() == fact_rows


def test_negative_limit_is_an_error(spark, data_dir):
    with pytest.raises(ValueError):
        serving.list_transactions_job(spark, f"{data_dir}/sf0.001", -1)


@pytest.mark.parametrize("customer_id, found", [(100007, True), (-5, False)])
def test_customer_lookup(spark, data_dir, customer_id, found):
    source = f"{data_dir}/odd"
    rows = serving.customer_lookup_job(spark, source, customer_id).collect()
    dim = layers.gold_dim_customers_job(spark, source).collect()
    matching = [r for r in dim if r["id_cliente"] == customer_id]
    assert len(rows) == (1 if matching else 0)
    assert bool(matching) == found or not found
    if rows:
        assert rows[0] in matching


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_customer_documents_against_brute_force(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    docs = serving.customer_documents_job(spark, source).collect()
    dim = layers.gold_dim_customers_job(spark, source).collect()
    fact = layers.gold_fact_transactions_job(spark, source).collect()
    ids = {r["id_cliente"] for r in dim if r["id_cliente"] is not None}
    assert sorted(d["id_cliente"] for d in docs) == sorted(ids)
    want: dict[int, Counter] = {i: Counter() for i in ids}
    for r in fact:
        if r["id_cliente"] in want:
            want[r["id_cliente"]][(r["id_transacao"], r["valor"], r["tipo"])] += 1
    for d in docs:
        assert d["transacoes"] is not None
        got = Counter((t["id_transacao"], t["valor"], t["tipo"]) for t in d["transacoes"])
        assert got == want[d["id_cliente"]]
        assert d["cliente"] in [r for r in dim if r["id_cliente"] == d["id_cliente"]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_json_export_round_trip(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    lines = [r["json"] for r in serving.export_json_records_job(spark, source).collect()]
    fact = layers.gold_fact_transactions_job(spark, source).collect()
    parsed = [json.loads(line) for line in lines]
    assert all(set(p) == {"id_transacao", "id_cliente", "segmento", "valor", "tipo"}
               for p in parsed)
    key = ("id_transacao", "id_cliente", "segmento", "valor", "tipo")
    assert Counter(tuple(p[k] for k in key) for p in parsed) == \
        Counter(tuple(r[k] for k in key) for r in fact)


def test_document_chunks_hold_every_transaction_of_a_heavy_customer(spark):
    dim = spark.createDataFrame([(1, "pj", 5, 1.0, 0), (1, "pj", 5, 1.0, 0), (2, None, None, None, None),
                                 (None, "pj", 1, None, None)], layers.SCHEMAS["dim_clientes"])
    fact = spark.range(1007).selectExpr(
        "cast(id / 2 as int) id_transacao", "1 id_cliente", "'pj' segmento", "1D valor", "'debito' tipo")
    rows = serving.customer_document_chunks(
        dim, fact.union(fact.selectExpr("id_transacao", "9", "segmento", "valor", "tipo")), 50).collect()
    heavy = sorted((r for r in rows if r["id_cliente"] == 1), key=lambda r: r["parte"])
    assert [r["parte"] for r in heavy] == list(range(1, 22))
    assert [r["n_transacoes"] for r in heavy] == [50] * 20 + [7]
    assert {r["n_partes"] for r in heavy} == {21}
    assert sorted(t["id_transacao"] for r in heavy for t in r["transacoes"]) == \
        sorted(k // 2 for k in range(1007))
    assert [tuple(r)[:4] + (r["transacoes"],) for r in rows if r["id_cliente"] != 1] == [
        (2, 1, 1, 0, [])]
