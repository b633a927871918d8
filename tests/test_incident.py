"""Incident reports against their reference SQL, plus the checks SQL cannot state."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import customers, incident

JAN, FEB, MAR = [dt.datetime(2024, month, 1) for month in (1, 2, 3)]
RAW = ("id_transacao long, id_cliente long, valor double, tipo string, dt_transacao timestamp, "
       "descricao string, _ingested_at timestamp, _source_file string")

WITH_SQL = ["revenue_impact", "average_ticket", "distortion_by_cause", "duplicate_report",
            "large_value_classes", "revenue_impact_by_load", "segment_revenue",
            "customer_revenue", "quarantine_by_customer"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_causes_add_up_to_distortion(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    causes = incident.distortion_by_cause_job(spark, source)
    total = causes.agg(F.sum("valor_removido")).first()[0]
    impact = incident.revenue_impact_job(spark, source).first()
    assert total == impact["distorcao"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_contributors_against_sorted_rows(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    top = incident.top_contributors_job(spark, source).orderBy("posicao").collect()
    raw = spark.read.parquet(f"{source}/transacoes.parquet").where("valor IS NOT NULL")
    want = sorted((r["valor"] for r in raw.select("valor").collect()), reverse=True)[:10]
    assert [r["posicao"] for r in top] == list(range(1, len(want) + 1))
    assert [r["valor"] for r in top] == want
    impact = incident.revenue_impact_job(spark, source).first()
    assert top[0]["participacao"] == pytest.approx(want[0] / float(impact["receita_bruta"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_are_amounts_within_rank_error(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    got = incident.amount_percentiles_job(spark, source).collect()
    raw = spark.read.parquet(f"{source}/transacoes.parquet")
    amounts = sorted(r[0] for r in raw.where("valor IS NOT NULL").select("valor").collect())
    n = len(amounts)
    for row in (r for r in got if r["base"] == "bruto"):
        assert row["n"] == n
        assert row["valor"] in set(amounts)
        lo = amounts.index(row["valor"]) + 1
        hi = n - amounts[::-1].index(row["valor"])
        target = row["p"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_totals_of_a_known_month(spark):
    """1,020 rows with 20 repeats, 20 NULL amounts and one placeholder, summed by hand."""
    amounts = {k: 2600.0 for k in range(1, 20)} | {20: 2620.45, 41: 50000.0, 42: 250000.0}
    amounts |= {k: None for k in range(21, 41)} | {k: 2644.0 for k in range(43, 1000)}
    amounts |= {622: 999999.0, 1000: 2432.48}
    rows = [*amounts.items(), *[(k, amounts[k]) for k in range(1, 21)]]
    raw = spark.createDataFrame(
        [(k, 264, v, "credito", None, None, JAN, "a.xlsx") for k, v in rows], RAW)
    impact = incident.revenue_impact(raw).first()
    assert (impact["n_bruto"], impact["n_confiavel"]) == (1020, 979)
    assert impact["receita_bruta"] == Decimal("3934136.38")
    assert impact["receita_confiavel"] == Decimal("2882116.93")
    assert impact["distorcao"] == Decimal("1052019.45")
    causes = {r["causa"]: (r["n_linhas"], r["valor_removido"])
              for r in incident.distortion_by_cause(raw).collect()}
    assert causes == {"duplicata": (20, Decimal("52020.45")), "valor_nulo": (20, Decimal(0)),
                      "sentinela_999999": (1, Decimal("999999.00"))}
    assert incident.average_ticket(raw).first()["ticket_medio"] == pytest.approx(2943.94, abs=0.005)
    top = incident.top_contributors(raw, 2).orderBy("posicao").collect()
    assert top[0]["participacao"] == pytest.approx(0.2542, abs=5e-5)
    assert top[0]["multiplo_ticket"] == pytest.approx(999999 / 2943.94, rel=1e-5)


def test_recovered_amounts(spark):
    rows = [(1, 7, None, "pix", None, None, JAN, "a"), (1, 7, 5.0, " PIX", None, None, MAR, "a"),
            (1, 8, 4.0, "debito", None, None, FEB, "a"), (1, 8, 999999.0, "x", None, None, FEB, "a"),
            (2, 7, 999999.0, "debito", None, None, JAN, "a"),
            (3, 7, 1.0, "debito", None, None, JAN, "a"), (3, 7, None, "x", None, None, FEB, "a"),
            (None, 7, None, "x", None, None, JAN, "a"), (None, 7, 9.0, "x", None, None, FEB, "a")]
    got = {r[0]: tuple(r)[1:] for r in
           incident.quarantine_recovery(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {1: ("valor_nulo", 2, 4.0, 8, "debito", FEB),
                   2: ("valor_sentinela_999999", 0, None, None, None, None),
                   None: ("valor_nulo", 0, None, None, None, None)}


def test_late_rows(spark):
    """The February load carries January, the March load February."""
    day = dt.datetime
    rows = [(1, 7, 10.0, "x", day(2024, 1, 1), None, FEB, "a"),
            (2, 7, 20.0, "x", day(2023, 12, 31, 23, 59), None, FEB, "a"),
            (3, 7, 30.5, "x", day(2024, 1, 31), None, MAR, "a"),
            (1, 7, 10.0, "x", day(2024, 1, 1), None, MAR, "a"),
            (4, 7, None, "x", day(2024, 1, 5), None, MAR, "a"),
            (5, 7, 2.0, "x", None, None, MAR, "a")]
    got = {r[0]: tuple(r)[1:] for r in
           incident.late_rows_by_load(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {FEB: (2, 1, Decimal(30), Decimal(20), Decimal("40.5")),
                   MAR: (4, 3, Decimal("32.5"), Decimal("30.5"), Decimal(0))}


def test_customer_history_and_overdue_bills(spark):
    people = spark.createDataFrame(
        [(1, "pj", 500.0, JAN), (1, " PJ", 500.2, FEB), (1, "varejo", 500.0, MAR),
         (2, "pj", None, JAN), (2, None, None, FEB), (2, "pj", None, MAR),
         (3, "varejo", 1.0, JAN), (3, "pj", 2.0, JAN), (None, "pj", 2.0, JAN)],
        "id_cliente long, segmento string, score_credito double, _ingested_at timestamp")
    assert sorted(map(tuple, customers.customer_history(people).collect()),
                  key=lambda r: (r[0], r[3])) == [
        (1, "pj", 500, JAN, MAR), (1, "varejo", 500, MAR, None),
        (2, "pj", None, JAN, FEB), (2, None, None, FEB, MAR), (2, "pj", None, MAR, None),
        (3, "pj", 2, JAN, None)]
    cards = spark.createDataFrame(
        [(1, 9.0, 5, JAN), (2, None, 0, JAN), (3, 4.25, 0, JAN), (3, 1.5, 30, FEB), (9, 1.0, 0, JAN)],
        "id_cliente long, valor_fatura double, dias_atraso long, _ingested_at timestamp")
    assert set(map(tuple, customers.overdue_by_segment(people, cards).collect())) == {
        ("varejo", 5, 1, Decimal(9), 1.0), ("pj", 0, 1, Decimal(0), 0.5),
        ("pj", 30, 1, Decimal("1.5"), 0.5)}
