"""Tables, checks and changes per load against rebuilds from the same loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import over_time
from strata.operators.as_of import as_of
from strata.operators.key_differences import SIDE, differing_rows
from strata.plans import (banking, change_feed, check_history, customers, layers, placeholders,
                          quality)
from strata.plans.reference_sql import reference_sql
from strata.session import new_run_dir
from tests.compare import assert_same_rows, multiset


@pytest.mark.parametrize("job", [customers.fact_segment_at_event_job,
                                 placeholders.find_placeholder_amounts_job])
def test_job_matches_sql(spark, data_dir, job):
    source = f"{data_dir}/odd"
    assert_same_rows(job(spark, source), source, reference_sql(job.__name__.removesuffix("_job")))


def test_checks_and_facts_of_a_load_equal_a_rebuild(spark, data_dir):
    bronze = layers.read_bronze(spark, f"{data_dir}/odd")
    changes = change_feed.gold_change_feed_job(spark, f"{data_dir}/odd").cache()
    root = new_run_dir(spark, "check-history-test")
    results = check_history.checks_by_load(bronze, root).collect()
    instants = sorted({row["_ingested_at"] for row in results})
    assert len(results) == 31 * len(instants)
    for version in (2, len(instants)):
        seen = {name: df.where(F.col("_ingested_at") <= F.lit(instants[version - 1]))
                for name, df in bronze.items()}
        built = layers.build_layers(seen, layers.warehouse(spark, new_run_dir(spark, "rebuilt")))
        suite = quality.run_checks(built, seen["transacoes"])
        assert multiset(suite.collect()) == multiset(
            tuple(row)[1:6] for row in results if row["_ingested_at"] == instants[version - 1])
        assert multiset(change_feed.fact_version(changes, version).collect()) == \
            multiset(built["fct_transacoes"].collect())
    ruled = banking.fact_transactions(
        banking.silver_transactions(change_feed.usable_first(bronze["transacoes"])),
        banking.silver_customers(bronze["clientes"]))
    assert multiset(change_feed.fact_version(changes, len(instants) + 1).collect()) == \
        multiset(ruled.collect())
    # Results that are stored already stay as they are.
    assert multiset(check_history.checks_by_load(bronze, root).collect()) == multiset(results)


def test_left_rows_wait_for_their_first_partner(spark):
    left = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (2, "c", 1), (None, "d", 1)],
                                 f"k int, l string, {over_time.SINCE} int")
    right = spark.createDataFrame([(1, "x", 2), (1, "y", 4), (None, "z", 1)],
                                  f"k int, r string, {over_time.SINCE} int")
    rows = over_time.left_join(left, right, "k", ["r"]).select(
        "l", "r", over_time.SINCE, over_time.UNTIL).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("a", None, 1, 2), ("a", "x", 2, None), ("a", "y", 4, None), ("b", "x", 3, None),
        ("b", "y", 4, None), ("c", None, 1, None), ("d", None, 1, None)], key=str)


def test_state_at_an_instant(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    versions = spark.createDataFrame([(1, day[2], "one"), (1, day[4], None), (1, day[6], "three"),
                                      (None, day[0], "none")], "k int, since timestamp, s string")
    rows = spark.createDataFrame([(1, day[0]), (1, day[2]), (1, day[4]), (1, day[8]), (2, day[3]),
                                  (None, day[3])], "k int, at timestamp")
    found = as_of(rows, versions, "k", F.col("at"), "since", ["s"]).collect()
    assert {(r.k, r.at): (r.since, r.s) for r in found} == {
        (1, day[0]): (day[2], "one"), (1, day[2]): (day[2], "one"), (1, day[4]): (day[4], None),
        (1, day[8]): (day[6], "three"), (2, day[3]): (None, None), (None, day[3]): (None, None)}


def test_one_lost_and_one_extra_key_are_found_in_their_ranges(spark):
    expected = spark.range(100_000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    actual = expected.where("k <> 500").union(spark.createDataFrame([(70_000, 3)], "k long, v long"))
    rows = differing_rows(expected, actual.repartition(3), "k", ["v"])
    assert rows.count() < 2 * 2 * 256 + 2
    odd = rows.groupBy("k", "v").agg(F.sum(SIDE).alias("n")).where("n <> 0").collect()
    assert {(r.k, r.n) for r in odd} == {(500, 1), (70_000, -1)}
    assert differing_rows(expected, expected, "k", ["v"]).count() == 0


def test_planted_placeholders_are_named_and_ordinary_amounts_are_not(spark):
    # The amounts are made up: two that many rows repeat among others spread evenly.
    ordinary = spark.range(60_000).select(
        ((F.xxhash64("id") % 30_000_000).try_cast("double") / 100).alias("valor"), F.col("id") % 900)
    planted = spark.range(400).select(F.when(F.col("id") % 2 == 0, 7777.77).otherwise(999999.0),
                                      F.col("id") % 3)
    standing = spark.createDataFrame([(None, 1), (1_234_567.0, None)], "valor double, id_cliente long")
    rows = ordinary.union(planted).toDF("valor", "id_cliente").union(standing)
    found = placeholders.frequent_amounts(rows).collect()
    assert {(r.valor, r.n_transacoes, r.n_clientes) for r in found} == {
        (7777.77, 200, 3), (999999.0, 200, 3)}
