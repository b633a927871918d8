"""Gold kept load by load against a rebuild from the same loads."""

from __future__ import annotations

from pyspark.sql import functions as F
from strata.plans import banking, layers
from strata.plans.incremental import load_instants
from strata.plans.incremental_gold import IncrementalGold
from strata.session import new_run_dir
from tests.compare import multiset


def test_gold_equals_a_rebuild_after_a_stop_and_at_the_end(spark, data_dir):
    bronze = layers.read_bronze(spark, f"{data_dir}/odd")
    root = new_run_dir(spark, "incremental-gold-test")
    instants = load_instants(bronze["transacoes"])
    for last in (instants[len(instants) // 2], instants[-1], instants[-1]):
        seen = {name: df.where(F.col("_ingested_at") <= F.lit(last)) for name, df in bronze.items()}
        gold = IncrementalGold(spark, root)
        gold.run(seen)
        customers = banking.silver_customers(seen["clientes"])
        fact = banking.fact_transactions(banking.silver_transactions(seen["transacoes"]), customers)
        dim = banking.dim_customers(customers, banking.silver_cards(seen["cartao"]))
        assert multiset(gold.fact().collect()) == multiset(fact.collect())
        assert multiset(gold.dim().collect()) == multiset(dim.collect())
