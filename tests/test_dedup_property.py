"""Dedup and the quarantine split against a brute-force version, on random small inputs.

The rows are generated for the test: few ids (NULL included) so keys repeat, amounts
drawn from a handful of values with NULL and the 999999 placeholder, two loads and two
files, so every tie-break column gets used.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import banking

LOADS = [dt.datetime(2024, 2, 1, 3, 15, 7), dt.datetime(2024, 3, 1, 3, 15, 7)]
SCHEMA = ("id_transacao bigint, id_cliente bigint, valor double, tipo string, "
          "dt_transacao timestamp, descricao string, _ingested_at timestamp, _source_file string")

row = st.tuples(
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from([None, 10, 11]),
    st.sampled_from([None, 0.0, -5.5, 12.25, 999999.0, 99999.99]),
    st.sampled_from([None, "credito", " DEBITO", " pix"]),
    st.sampled_from([None, LOADS[0]]),
    st.sampled_from([None, "a", "b"]),
    st.sampled_from(LOADS),
    st.sampled_from(["f1.xlsx", "f2.xlsx"]),
)


def _key(r):
    """Ascending with NULLs last over the dedup order."""
    order = [r[6], r[7], r[2], r[1], r[3], r[4], r[5]]
    return tuple((v is None, v if v is not None else 0) if not isinstance(v, str)
                 else (False, v) for v in order)


def brute_force(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    kept = [min(g, key=_key) for g in groups.values()]
    return sorted(kept, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=25))
def test_dedup_and_split(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = sorted((tuple(r) for r in banking.kept_transactions(df).collect()), key=repr)
    want = brute_force(rows)
    assert kept == want
    tagged = banking.tagged_transactions(df).collect()
    assert len(tagged) == len(want)
    for r in tagged:
        rejected = r["valor"] is None or r["valor"] == 999999.0
        assert (r["lado"] == "rejeitada") == rejected
        assert r["motivo_rejeicao"] == (None if not rejected else
                                        "valor_nulo" if r["valor"] is None
                                        else "valor_sentinela_999999")
