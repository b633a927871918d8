"""What each stage of the corpus pipeline keeps and drops, on made-up documents."""

import numpy as np
import pytest

from strata.llm import decontamination, language, packing, simhash, toxicity
from strata.llm.tables import keep_rows

INSULT = "What a worthless idiot you are, everybody knows it"
PASSAGE = " ".join(f"quoted{k}" for k in range(30))


def made_texts(count, seed):
    words = ["lorum", "dapel", "minto", "kerub", "sanda", "pelto", "virum", "oskal", "tande", "ruvil"]
    random = np.random.default_rng(seed)
    return [" ".join(random.choice(words, 60)) for _ in range(count)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark, as the stages expect them beside the documents."""
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(k, 0) for k in range(40)] + [(100, 1)], "doc_id long, toxic int"
                          ).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string"
                          ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "xx") for k, text in enumerate(made_texts(40, 1))]
    rows += [(100, INSULT, "xx"), (101, "1234 5678", "xx"), (102, rows[3][1], "xx"),
             (103, f"{rows[4][1]} {PASSAGE} {rows[5][1]}", "xx")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)


@pytest.mark.parametrize(("stage", "dropped"), [
    (toxicity.drop_toxic, {100}), (language.keep_identified, {101}),
    (simhash.keep_one_per_group, {102}), (decontamination.drop_contaminated, {103})])
def test_a_stage_drops_what_it_should_and_nothing_else(spark, docs, folder, stage, dropped):
    if stage is language.keep_identified:
        docs = docs.where("doc_id not in (100, 103)")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    before, after = ({tuple(row) for row in rows.collect()} for rows in (docs, kept))
    assert after <= before and {row[0] for row in before - after} == dropped


@pytest.mark.parametrize("stage", [
    toxicity.drop_toxic, language.keep_identified, simhash.keep_one_per_group,
    decontamination.drop_contaminated, packing.pack_stage])
def test_a_stage_takes_no_documents(spark, docs, folder, stage):
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_texts_are_judged_some_at_a_time(spark):
    docs = spark.range(0, 1200, 1, 1).selectExpr("id as doc_id", "string(id) as text")
    kept = keep_rows(docs, lambda texts: [len(texts) <= 500 and text != "7" for text in texts])
    assert [row.doc_id for row in kept.collect()] == [k for k in range(1200) if k != 7]


def test_packing_places_every_document(spark, docs, folder):
    packed = packing.pack_stage(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
