"""From raw documents to packed training sequences.

Each stage reads the documents that the stage before it kept, and its result is stored before
the next one starts: toxic documents go, then those in no known language, then all but one of
each group of near duplicates, then those that quote a benchmark. The rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, language, packing, simhash, toxicity
from strata.llm.tables import stored
from strata.sources.tables import read_source

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("language", language.keep_identified),
    ("near_duplicates", simhash.keep_one_per_group),
    ("decontamination", decontamination.drop_contaminated),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns their places in sequences."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
