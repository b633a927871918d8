"""Near-duplicate documents and vectors against a comparison of all pairs."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import embedding_dedup, simhash


def smallest_reachable(ids, linked):
    """For each id, the smallest one that links lead to."""
    found = {}
    for first in sorted(ids):
        if first in found:
            continue
        todo = [first]
        while todo:
            one = todo.pop()
            if one not in found:
                found[one] = first
                todo += [other for other in ids if linked(one, other)]
    return found


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(1)
    words = np.array([f"w{k}" for k in range(400)])
    made = [None, "", "one", "one", "ONE two", " \t "]
    for _ in range(12):
        base = random.choice(words, 300)
        made.append(" ".join(base))
        for _ in range(4):
            near = base.copy()
            near[random.integers(300)] = "changed"
            made.append(" ".join(near))
    return made


def test_documents_group_as_all_pairs_of_fingerprints_do(spark, texts):
    docs = spark.createDataFrame([(k, text, 0) for k, text in enumerate(texts)],
                                 "doc_id long, text string, bits int")
    bits = [simhash.fingerprint(text) for text in texts]
    expected = smallest_reachable(range(len(texts)),
                                  lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    rows = simhash.near_duplicate_groups(spark, docs).collect()
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert {row.doc_id: row.fingerprint for row in rows} == {
        k: f"{one:016x}" for k, one in enumerate(bits)}
    kept = simhash.keep_one_per_group(spark, docs.union(docs), "").collect()
    assert sorted(row.doc_id for row in kept) == sorted(set(expected.values()))


def test_documents_without_an_id_group_like_others(spark, monkeypatch):
    values = {"a": 0b0, "b": 0b111, "c": 0b111111, "d": 0xFF00, "e": 0xFF01, "f": 0xFF0000}
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle_words: values[text])
    docs = spark.createDataFrame(
        [(7, "a", 1), (None, "b", 2), (5, "c", 3), (None, "d", 4), (None, "e", 5), (None, "e", 6),
         (7, "f", 7), (7, "f", 8)], "doc_id long, text string, leads int")
    rows = simhash.near_duplicate_groups(spark, docs).collect()
    assert sorted((int(row.fingerprint, 16), row.component_id) for row in rows if
                  row.component_id) == [(0b0, 5), (0b111, 5), (0b111111, 5)] + [(0xFF0000, 7)] * 2
    kept = simhash.keep_one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted(row.text for row in kept.collect())
    assert texts in (["c", "d", "f"], ["c", "e", "f"])
    assert simhash.keep_one_per_group(spark, docs.where("false"), "").count() == 0


def test_documents_without_near_copies_are_kept_where_they_are(spark):
    random = np.random.default_rng(9)
    words = np.array([f"w{k}" for k in range(400)])
    rows = [(k, " ".join(random.choice(words, 50))) for k in range(80)]
    rows = [(k, rows[1][1] if k % 20 == 0 else text) for k, text in rows]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = simhash.keep_one_per_group(spark, docs, "").withColumn(
            "part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(row.doc_id for row in kept) == [k for k in range(80) if k not in (1, 20, 40, 60)]
    places = {(row.doc_id // 20, row.part) for row in kept if row.doc_id}
    assert len(places) == len({part for _, part in places}) == 4


def test_a_full_sieve_leaves_rows_in_doubt_but_loses_none(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("nullif(id, 7) as doc_id", "id % 50 as text_key")
    listed = rows.where("doc_id is null or doc_id % 10 = 0")
    doubted = simhash.sieved(rows, listed, ["doc_id", "text_key"]).where("maybe_listed")
    assert listed.exceptAll(doubted.drop("maybe_listed")).count() == 0 and doubted.count() < 310
    monkeypatch.setattr(simhash, "SIEVE_WORDS", 1)
    doubted = simhash.sieved(rows, listed, ["doc_id", "text_key"]).where("maybe_listed")
    assert listed.exceptAll(doubted.drop("maybe_listed")).count() == 0 and doubted.count() > 2000
    docs = spark.createDataFrame([(k, f"text {k % 90} of many") for k in range(180)],
                                 "doc_id long, text string")
    kept = simhash.keep_one_per_group(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == list(range(90))


def test_masks_cover_every_difference_within_the_radius():
    masks = [mask % (1 << 64) for mask in simhash.covering_masks(3)]
    random = np.random.default_rng(2)
    for _ in range(500):
        apart = sum(1 << int(bit) for bit in random.choice(64, 3, replace=False))
        assert any(mask & apart == 0 for mask in masks)


def test_large_groups_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SMALL_BUCKET", 4)
    monkeypatch.setattr(simhash, "ROWS_PER_BLOCK", 8)
    values = [0] + [1 << k for k in range(40)]
    rows = spark.createDataFrame([(k, value) for k, value in enumerate(values)],
                                 "node long, bits long")
    links = simhash.linked_fingerprints(spark, rows, 3)
    groups = simhash.connected_components(spark, links).collect()
    assert {row.component for row in groups} == {0} and len(groups) == len(values)


def test_a_block_of_near_copies_takes_little_memory():
    random = np.random.default_rng(5)
    near = np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, (2, 2000), np.uint64), axis=0)
    bits = np.concatenate([near, random.integers(0, 1 << 63, 48, np.uint64)])
    tracemalloc.start()
    root = simhash.near_roots(bits, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3)
    assert (root == simhash.local_roots(a, b, len(bits))).all()
    assert len(set(root[:2000])) == 1 and peak < 20_000_000


def test_vectors_link_as_all_pairs_do(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(30, 16))
    vectors = (np.repeat(centres, 8, axis=0) + random.normal(0, 0.22, (240, 16))).tolist()
    vectors += [vectors[0]] * 3 + [[0.0] * 16, [float("nan")] * 16, None, [1.0, None] + [0.0] * 14]
    table = spark.createDataFrame([(k, vector, "x") for k, vector in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, cells string")
    usable = np.array(vectors[:243])
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    near = usable @ usable.T >= 0.9
    np.fill_diagonal(near, False)
    rows = {row.vec_id: row for row in embedding_dedup.near_duplicate_vectors(spark, table).collect()}
    assert len(rows) == len(vectors)
    found = sum(row.n_links for row in rows.values())
    assert 0.95 * near.sum() <= found <= near.sum()
    for k in range(243, len(vectors)):
        assert (rows[k].n_links, rows[k].component_id, rows[k].kept) == (0, k, True)
    assert all(rows[k].n_links <= near[k].sum() for k in range(243))
    assert rows[240].component_id == rows[0].component_id == 0
    assert embedding_dedup.near_duplicate_vectors(spark, table.where("false")).count() == 0


@pytest.mark.parametrize(("width", "least_cosine"), [(64, 0.9), (256, 0.9), (64, 0.3)])
def test_index_of_many_cells_reaches_its_recall(width, least_cosine):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(6000, width))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors[5000:] + random.normal(0, 0.45 / width ** 0.5, (1000, width))
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    index = embedding_dedup.build_index(vectors[:5000], 50_000_000, least_cosine)
    a, b = np.nonzero(vectors[5000:] @ near.T >= least_cosine)
    found = embedding_dedup.meet(index.cells(vectors[5000:])[a], index.cells(near)[b])
    assert len(found) > 500 and np.mean(found) >= 0.95
    assert least_cosine < 0.9 or len(index.halves[0]) ** 2 > 500


def test_vectors_in_many_cells_link_as_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_CELL", 5)
    monkeypatch.setattr(embedding_dedup, "COPY_COST", 1)
    random = np.random.default_rng(7)
    vectors = np.repeat(random.normal(size=(1000, 64)), 3, axis=0) + random.normal(0, 0.3, (3000, 64))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())),
                                  "vec_id long, embedding array<double>")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= 0.9
    np.fill_diagonal(near, False)
    rows = embedding_dedup.near_duplicate_vectors(spark, table).collect()
    assert all(row.n_links <= near[row.vec_id].sum() for row in rows)
    assert sum(row.n_links for row in rows) >= 0.95 * near.sum() > 0


def test_equal_vectors_are_compared_once_and_widths_apart(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_BLOCK", 3)
    random = np.random.default_rng(8)
    base = random.normal(size=8)
    near = [(base + random.normal(0, 0.05, 8)).tolist() for _ in range(9)]
    rows = [base.tolist()] * 700 + near + [[1.0, 2.0]] * 3 + [[2.0, 4.1], [5.0], [-1.0], [7.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = sorted(embedding_dedup.near_duplicate_vectors(spark, table).collect())
    assert [row.n_links for row in found] == [708] * 709 + [3] * 4 + [1, 0, 1]
    assert [row.component_id for row in found] == [0] * 709 + [709] * 4 + [713, 714, 713]
