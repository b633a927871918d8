"""Data checks against their reference SQL, the check suite and the quality gate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import banking, layers, publication, quality, serving
from strata.plans.reference_sql import reference_sql
from strata.session import new_run_dir
from tests.compare import assert_same_rows, duckdb_rows, multiset

def bronze_tables(spark, clientes, cartao, transacoes, when=dt.datetime(2024, 1, 1)):
    """The three raw tables from rows without lineage."""
    def table(rows, columns):
        return spark.createDataFrame([(*r, when, "a.xlsx") for r in rows],
                                     f"{columns}, _ingested_at timestamp, _source_file string")
    return {
        "clientes": table(clientes, "id_cliente long, segmento string, score_credito double"),
        "cartao": table(cartao, "id_cliente long, valor_fatura double, dias_atraso long"),
        "transacoes": table(transacoes,
                            "id_transacao long, id_cliente long, valor double, tipo string"),
    }


WITH_SQL = ["check_not_null", "check_unique", "check_accepted_values", "check_relationships",
            "check_reconciliation", "check_range"]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_check_matches_sql(spark, data_dir, name, scale):
    source = f"{data_dir}/{scale}"
    job = getattr(quality, f"{name}_job")
    assert_same_rows(job(spark, source), source, reference_sql(name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suite_agrees_with_single_checks(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    suite = {(r["table_name"], r["column_name"], r["check_name"]): r
             for r in quality.check_suite_job(spark, source).collect()}
    assert len(suite) == 31
    _, nulls = duckdb_rows(source, reference_sql("check_not_null"))
    for table, column, n_null, _passed in nulls:
        assert suite[(table, column, "not_null")]["failures"] == n_null
    _, dups = duckdb_rows(source, reference_sql("check_unique"))
    for table, column in quality.UNIQUE_CHECKS:
        n = sum(1 for r in dups if r[0] == table and r[1] == column)
        assert suite[(table, column, "unique")]["failures"] == n
    _, outside = duckdb_rows(source, reference_sql("check_accepted_values"))
    for table, column, _values in quality.ACCEPTED_CHECKS:
        n = sum(1 for r in outside if r[0] == table and r[1] == column)
        assert suite[(table, column, "accepted_values")]["failures"] == n
    _, orphans = duckdb_rows(source, reference_sql("check_relationships"))
    for child, column, parent, _pc in quality.RELATIONSHIP_CHECKS:
        n = sum(r[3] for r in orphans if r[0] == child and r[1] == parent)
        assert suite[(child, column, "relationships")]["failures"] == n
    _, recon = duckdb_rows(source, reference_sql("check_reconciliation"))
    assert suite[("stg_transacoes", "id_transacao", "reconciliation")]["failures"] == len(recon)
    for row in suite.values():
        assert row["status"] == ("pass" if row["failures"] == 0 else "fail")


def test_gate_blocks_downstream_of_a_failure():
    status = quality.gate({"stg_clientes"})
    assert status["stg_clientes"] == "blocked"
    assert status["fct_transacoes"] == "blocked"
    assert status["dim_clientes"] == "blocked"
    assert status["stg_cartao"] == "published"
    assert status["stg_transacoes"] == "published"


def test_empty_bronze_builds_empty_tables_that_pass(spark):
    status, results = quality.quality_gate(spark, bronze_tables(spark, [], [], []),
                                           new_run_dir(spark, "gate-empty"))
    assert set(status.values()) == {"published"}
    assert {r["failures"] for r in results.collect()} == {0}


def test_only_the_newest_versions_stay_readable(spark):
    loads = [bronze_tables(spark, [(k, "pj", 1.0)], [], [(k, k, 2.0, "debito")],
                           dt.datetime(2024, k, 1)) for k in (1, 2, 3)]
    bronze = {name: loads[0][name].union(loads[1][name]).union(loads[2][name])
              for name in layers.BRONZE_TABLES}
    root = new_run_dir(spark, "retention-test")
    tables = publication.keep_versions(bronze, root, keep=2)
    got = {(r["table_name"], r["versao"].month): (r["n_rows"], r["mantida"])
           for r in tables.versions().collect()}
    assert len(got) == 18
    assert [got["fct_transacoes", k] for k in (1, 2, 3)] == [(1, False), (2, True), (3, True)]
    assert got["stg_cartao", 3] == (0, True)
    assert tables.read("fct_transacoes", dt.datetime(2024, 2, 1)).count() == 2
    assert serving.published(spark, root, "fct_transacoes").count() == 3
    with pytest.raises(KeyError):
        tables.read("fct_transacoes", dt.datetime(2024, 1, 1))


def test_versions_share_one_deduplication_and_equal_rebuilds(spark, monkeypatch):
    """With missing and repeated ids, and later copies that differ from the first."""
    instants = [dt.datetime(2024, k, 1) for k in (1, 2)]
    loads = [bronze_tables(spark, [(1, "pj", 1.0)], [], [(1, 1, None, "debito"), (None, 1, 3.0, "debito"),
                                                         (2, 2, 5.0, "debito"), (2, 2, 4.0, "debito")], instants[0]),
             bronze_tables(spark, [(1, "varejo", 2.0), (None, "pj", 1.0)], [(1, 2.0, 5)],
                           [(1, 1, 9.0, "debito"), (None, 2, 1.0, None), (2, 2, 1.0, "credito"),
                            (3, None, 7.0, "debito"), (4, 1, 999999.0, "debito")], instants[1])]
    bronze = {name: loads[0][name].union(loads[1][name]) for name in layers.BRONZE_TABLES}
    rebuilt = [layers.build_layers({name: df.where(F.col("_ingested_at") <= F.lit(instant))
                                    for name, df in bronze.items()},
                                   layers.warehouse(spark, new_run_dir(spark, "version-rebuilt")))
               for instant in instants]
    calls = []
    tagged = banking.tagged_transactions
    monkeypatch.setattr(banking, "tagged_transactions", lambda *a: (calls.append(a), tagged(*a))[1])
    versions = publication.keep_versions(bronze, new_run_dir(spark, "version-test"))
    assert len(calls) == 1
    for instant, tables in zip(instants, rebuilt):
        for name, rows in tables.items():
            assert multiset(versions.read(name, instant).collect()) == multiset(rows.collect()), name
