"""Token ids, token files and packed sequences against the tokenizer itself."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import packing, token_store
from strata.llm.tokens import default_tokenizer, encoder

#: Made-up texts that mix letters, marks, scripts and odd spaces.
TEXTS = ["", None, " ", "Plain words, and more words.", "straße!! Ünï&& x***", "a\tb  c\r\nd",
         "İI Σας don't _y_", "日本語 text", "\x00a\x01", "word$$$ word", "ab " * 3000, "x" * 5000,
         "Plain words, and more words."]


def expected_ids(text, end):
    ids = encoder(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, text, -1) for k, text in enumerate(TEXTS)],
                                 "doc_id long, text string, length int").repartition(3)


def test_remembered_words_give_the_ids_of_the_whole_text():
    for _ in range(2):
        for text, ids in zip(TEXTS, encoder(default_tokenizer()).encode(TEXTS), strict=True):
            assert ids == expected_ids(text, 0)[:-1].tobytes(), text


def test_token_files_give_back_every_document(spark, docs, tmp_path):
    files = token_store.write_token_files(spark, docs, str(tmp_path / "ids"))
    rows = sorted(token_store.read_token_files(files).collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = expected_ids(text, token_store.END_ID)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_negative_and_missing_ids_come_back(spark, tmp_path):
    docs = spark.createDataFrame([(-1, "a b"), (None, "c"), (0, None), (-1, "d")],
                                 "doc_id long, text string")
    files = token_store.write_token_files(spark, docs, str(tmp_path / "odd"))
    rows = token_store.read_token_files(files).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, -1, -1, 0]


def test_a_damaged_frame_fails_its_checksum(tmp_path):
    path = tmp_path / "one.zst"
    with open(path, "wb") as out:
        token_store.write_file(out, [(1, expected_ids("some words", 1).tobytes())], 2)
    data = bytearray(path.read_bytes())
    assert token_store.open_token_file(str(path)).ids(0).tolist() == expected_ids(
        "some words", 1).tolist()
    data[-25] ^= 1
    path.write_bytes(data)
    with pytest.raises(ValueError):
        token_store.open_token_file(str(path)).ids(0)


def test_sequences_hold_every_piece_without_gaps(spark, docs):
    rows = packing.pack_documents(spark, docs, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(TEXTS):
        ids = expected_ids(text, packing.END_ID)
        own = sorted(pieces[doc_id], key=lambda row: row.piece)
        assert [row.start for row in own] == list(range(0, len(ids), 256))
        for row in own:
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length])
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 256
    tokens = sum(row.length for row in rows)
    assert len(sequences) <= -(-tokens // 256) + 1


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    assert packing.pack_documents(spark, none).count() == 0
    files = token_store.write_token_files(spark, none, str(tmp_path / "none"))
    assert token_store.read_token_files(files).count() == 0


@pytest.mark.parametrize("capacity", [64, 100])
def test_plans_use_close_to_the_fewest_sequences(capacity):
    random = np.random.default_rng(3)
    lengths, counts = np.unique(random.integers(1, capacity + 1, 5000), return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), capacity)
    held = defaultdict(int)
    for copies, runs in plan:
        assert sum(length * n for length, n in runs) <= capacity
        for length, n in runs:
            held[length] += copies * n
    assert held == dict(zip(lengths.tolist(), counts.tolist()))
    assert sum(copies for copies, _ in plan) <= 1.02 * (lengths * counts).sum() / capacity + 1
