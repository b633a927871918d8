"""Web archives, text classifiers, benchmark passages, shards and preference pairs."""

import os
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm import decontamination, language, preferences, sharding, toxicity, warc


def test_a_damaged_archive_gives_back_all_sound_records(spark, tmp_path):
    pages = spark.createDataFrame(
        [(k, "http://x/", html, 1) for k, html in enumerate(["a" * 2000, "a" * 2000, "short", "short",
                                                             None, "", "b" * 3000])],
        "page_id long, url string, html string, digest int").coalesce(1)
    written = warc.write_archives(pages, str(tmp_path / "warc")).collect()
    files = spark.createDataFrame(written, "path string")
    rows = warc.read_archives(files).collect()
    found = {row.page_id: (row.record_type, row.refers_to, row.payload_bytes) for row in rows}
    assert found == {0: ("revisit", 1, 2000), 1: ("response", None, 2000), 2: ("response", None, 5),
                     3: ("response", None, 5), 4: ("response", None, 0), 5: ("response", None, 0),
                     6: ("response", None, 3000)}
    # Deliberately corrupt the middle of one record.
    hit = next(row for row in rows if row.page_id == 2)
    with open(hit.path, "r+b") as archive:
        archive.seek((hit.start + hit.end) // 2)
        archive.write(b"\x00\x00\x00\x00")
    again = warc.read_archives(files).collect()
    assert {row.page_id for row in again if not row.problem} == set(found) - {2}
    assert [(row.start, row.end) for row in again if row.problem] == [(hit.start, hit.end)]


def test_toxicity_learns_an_insult_and_respects_denial():
    # Made-up sentences with a made-up insult.
    toxic = [f"Word{k} and you are a grobbler today" for k in range(30)]
    clean = [f"Word{k} and you are a gardener today" for k in range(30)]
    model = toxicity.train(toxic + clean, [1] * 30 + [0] * 30)
    assert model.score("Hey, you grobbler!") >= toxicity.TOXIC_FROM > model.score("Hello gardener")
    assert model.score(None) == model.score("") == 0


# Made-up sentences that say the same word of abuse, or the same threat, in different contexts.
@pytest.mark.parametrize(("text", "context"), [
    ("You are an idiot", "aimed"), ("Idiots like you", "aimed"), ("Du bist ein Idiot", "aimed"),
    ("You are not clever, you idiot", "aimed"), ("What an idiot", "plain"),
    ("He is not an idiot", "denied"), ("Er ist kein Idiot", "denied"),
    ('She wrote: "he is an idiot"', "quoted"), ("I will kill you", "threat"),
    ("Je vais te tuer", "threat"), ("I would never hurt you", "denied"),
    ("He said he was killing you", "quoted")])
def test_the_context_of_an_insult_or_threat_decides(text, context):
    model = toxicity.train([], [])
    assert [[found for found, _ in clause] for clause in model.matches(text)] == [[context]]
    assert (model.score(text) >= toxicity.TOXIC_FROM) == (context not in toxicity.EXCUSED)
    assert (model.score(f"{text}. " * 5000) >= toxicity.TOXIC_FROM) == (
        context not in toxicity.EXCUSED)


def test_violence_against_no_reader_is_no_threat():
    assert toxicity.train([], []).score("They killed the process and hurt nobody") == 0


def test_toxicity_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = (toxicity.document_toxicity(spark, f"{data_dir}/sf0.1").where("held_out")
            .join(labels.where("toxic is not null"), "doc_id").toPandas())
    right = rows["predicted"] == rows["toxic"]
    assert right.mean() > 0.95 and right[rows["toxic"] == 1].mean() > 0.7


def test_toxicity_learns_from_a_bounded_sample_whatever_the_ids(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id % 1000 as doc_id", "'some text' as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as toxic")
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: toxic)
    assert sorted(toxicity.train_on(docs, labels, per_label=20)) == [0] * 20 + [1] * 20
    assert toxicity.train_on(docs.where("false"), labels.where("false")) == []


def test_languages_of_unseen_texts(spark):
    random = np.random.default_rng(5)
    words = {"xx": ["lorum", "dapel", "minto", "kerub"], "yy": ["schtag", "wurzen", "ploth", "grind"]}
    made = [(k, " ".join(random.choice(words[name], 12)), name)
            for k, name in enumerate(["xx", "yy"] * 100)]
    model = language.train([row[1] for row in made[:150]], [row[2] for row in made[:150]])
    docs = spark.createDataFrame(made[150:] + [(900, None, None), (901, "123 ...", "xx")],
                                 "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in language.identify(docs, model).collect()}
    assert all(found[k].lang_pred == name for k, _, name in made[150:])
    assert all((found[k].lang_pred, found[k].accepted) == ("und", False) for k in (900, 901))


def test_texts_in_a_language_left_out_of_training_are_rejected(spark, data_dir):
    docs = (spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
            .where("text is not null and lang is not null").orderBy("doc_id").limit(3000).toPandas())
    learn, held = docs[docs.index % 4 > 0], docs[docs.index % 4 == 0]
    for left_out in sorted(set(docs["lang"])):
        known = learn[learn["lang"] != left_out]
        model = language.train(known["text"].tolist(), known["lang"].tolist())
        accepted = model.judge(held["text"].tolist())[2]
        assert accepted[held["lang"] != left_out].mean() >= 0.99
        assert accepted[held["lang"] == left_out].mean() < 0.5


def test_a_very_long_text_is_judged_as_a_whole():
    model = language.train(["lorum dapel minto"] * 20 + ["schtag wurzen ploth"] * 20,
                           ["xx"] * 20 + ["yy"] * 20)
    text = "lorum " * 100_000 + "schtag wurzen " * 100_000
    totals = model.totals([text, "lorum", "schtag wurzen"])
    assert np.allclose(totals[0], 100_000 * (totals[1] + totals[2]), rtol=1e-3)
    assert model.judge([text])[0] == ["yy"]


@pytest.mark.parametrize("doc_id", ["null", "7"])
def test_training_sample_is_bounded_whatever_the_ids(spark, monkeypatch, doc_id):
    docs = spark.range(2000).selectExpr(f"cast({doc_id} as long) as doc_id", "'some text' as text",
                                        "if(id % 2 = 0, 'xx', 'yy') as lang")
    monkeypatch.setattr(language, "train", lambda texts, languages: languages)
    languages = language.train_on(docs, documents=100)
    assert 50 < len(languages) <= 100 and set(languages) == {"xx", "yy"}


def test_passages_are_found_despite_replaced_words(spark):
    words = [f"word{k}" for k in range(40)]
    changed = words.copy()
    changed[20] = "other"
    docs = spark.createDataFrame(
        [(1, "start " + " ".join(changed) + " end"), (2, "nothing of the kind " * 20), (3, None),
         (4, " ".join(words[:10]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words)), (8, None)], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert [tuple(row) for row in found] == [(1, 7, 1, 40, 39)]


@pytest.mark.parametrize(("length", "changed"), [(15, [3]), (20, [3, 16]), (15, [1, 7, 13]),
                                                 (13, [0]), (13, [12])])
def test_short_passages_are_found_with_words_changed_near_their_ends(length, changed):
    item = [f"word{k}" for k in range(length)]
    quoted = ["other" if k in changed else word for k, word in enumerate(item)]
    index = decontamination.SeedIndex([(7, " ".join(item))])
    found = list(index.matches("start " + " ".join(quoted) + " end"))
    assert found == [(7, 1, length, length - len(changed))]
    assert not list(index.matches(" ".join(item[:12])))


def test_seeds_hit_every_passage_that_agrees_enough():
    # A longer passage holds one of 13 to 25 words that agrees as well.
    for length in range(13, 26):
        changed = np.array([sum(1 << k for k in places)
                            for places in combinations(range(length), length // 5)])
        hit = np.zeros(len(changed), bool)
        for mask in decontamination.MASKS:
            for at in range(length - len(mask) + 1):
                hit |= changed & (int(mask[::-1], 2) << at) == 0
        assert hit.all()


def test_shards_are_even_and_stable(spark):
    names = [f"s{k}" for k in range(10)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert set(np.bincount(before)) <= {100, 101}
    assert np.mean([a != b for a, b in zip(before, after) if a != 9]) < 0.25
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "id long, shard string")
    placed = sharding.place(rows, "id", names).collect()
    assert len(placed) == 3 and len({row.shard for row in placed if row.id == 1}) == 1
    with pytest.raises(ValueError):
        sharding.lookup_table(["a", "a"])


def test_written_shards_hold_every_row_in_its_place(spark, tmp_path):
    names = [f"s{k}" for k in range(5)]
    rows = spark.range(3000).selectExpr("if(id < 1000, 7, id) as id", "repeat('x', 50) as text",
                                        "'old' as shard").union(
        spark.createDataFrame([(None, None, "old")], "id long, text string, shard string"))
    sharding.write_shards(rows, "id", names, str(tmp_path / "shards"))
    found = sharding.read_shards(spark, str(tmp_path / "shards"))
    columns = ["id", "text", "slot", "shard"]
    expected = sharding.place(rows, "id", names).select(columns)
    assert found.select(columns).exceptAll(expected).isEmpty() and found.count() == 3001
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 5


def test_preference_pairs_share_their_prompt(spark):
    # Made-up chat turns.
    chosen = [("user", "Hi"), ("assistant", "Hello, how can I help?")]
    rejected = [("user", "Hi"), ("assistant", "No.")]
    pairs = spark.createDataFrame([(1, chosen, rejected), (2, None, []), (3, chosen, chosen)],
                                  "id long, chosen array<struct<role:string,text:string>>, "
                                  "rejected array<struct<role:string,text:string>>")
    rows = {row.pair_id: row for row in preferences.format_pairs(pairs, "id").collect()}
    assert (rows[1].shared_turns, rows[2].shared_turns, rows[3].shared_turns) == (1, 0, 2)
    assert rows[1].prompt.endswith("<|turn|>assistant\n")
    assert rows[1].rejected.text == "No.<|end|>\n" and set(rows[1].rejected.mask) == {1}
    assert rows[3].chosen.ids == [] and rows[2].prompt == ""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"],
                                                 preferences.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    for row in rows.values():
        for text, ids in ((row.prompt, row.prompt_ids), (row.chosen.text, row.chosen.ids)):
            assert tokenizer.decode(ids, skip_special_tokens=False) == text
        assert row.prompt_ids == tokenizer.encode(row.prompt, add_special_tokens=False).ids
        assert len(row.chosen.ids) == len(row.chosen.mask)
    assert preferences.format_pairs(pairs.where("false"), "id").count() == 0


def test_preference_texts_are_encoded_some_at_a_time(monkeypatch):
    # Made-up chat turns.
    turns = [[{"role": "user", "text": f"{k} " * 50}] for k in range(40)]
    batch = pa.RecordBatch.from_pylist([
        {"pair_id": k, "shared_turns": 0, "prompt": [], "chosen": turn, "rejected": []}
        for k, turn in enumerate(turns)])
    monkeypatch.setattr(preferences, "CHARS_AT_ONCE", 500)
    found = list(preferences.portions(iter([batch, batch.slice(0, 0), batch])))
    assert [row["pair_id"] for rows in found for row, *_ in rows] == [*range(40)] * 2
    assert max(map(len, found)) <= 5
