"""Dedup on its own and the label spellings, against their reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import profiling
from strata.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows

JOBS = {"dedup_keep_first": profiling.dedup_keep_first_job,
        "normalize_labels": profiling.normalize_labels_job}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, name, scale):
    source = f"{data_dir}/{scale}"
    assert_same_rows(JOBS[name](spark, source), source, reference_sql(name))
