"""Fill-in-the-middle texts, clusters of vectors and personal data against plain versions."""

import hashlib
import re

import numpy as np
import pytest

from strata.llm import centroids, fill_middle, personal_data

#: Texts made up for the tests; numbers and addresses in them belong to nobody.
TEXTS = [None, "", "\n", "one line", "a\nb\nc\n", "é\nü\n\n中文\nlast", "has <M> inside\nand more", "<\nS>\n<",
         "word " * 40_000, "line\n" * 20_000 + "end"]


def plainly_rearranged(text, doc_id, spm_share=50):
    """The same cuts and orders, put together from whole strings."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    one, two, _, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in
                              ((0, first), (first, second), (second, None)))
    if order % 100 < spm_share:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    rows = [(k, text, "x") for k, text in enumerate(TEXTS * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fill_middle.restored(fill_middle.fill_in_middle(docs)).collect()
    assert len(made) == len(rows) and {row.form for row in made} == {"plain", "psm", "spm"}
    for row in made:
        text = rows[row.doc_id][1]
        assert tuple(row)[1:6] == plainly_rearranged(text, row.doc_id)
        assert row.text == (text or "")
    assert fill_middle.restored(fill_middle.fill_in_middle(docs.where("false"))).count() == 0


def test_share_of_rearranged_texts():
    forms = [fill_middle.rearrange(b"a\nb\n", k, rate=30, spm_share=0).form for k in range(2000)]
    assert set(forms) == {"plain", "psm"} and 0.25 < forms.count("psm") / 2000 < 0.35
    assert fill_middle.rearrange(b"a\nb\n", None).lines == 2


@pytest.mark.parametrize("spread", [1, 40])
def test_nearest_centroid_equals_all_distances(spread):
    random = np.random.default_rng(3)
    vectors = random.integers(-spread, spread + 1, (3000, 5))
    centres = random.integers(-spread, spread + 1, (12, 5))
    distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    numbers, best = centroids.nearest(vectors, centres)
    assert (numbers == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def plain_clusters(vectors, ids, count, rounds):
    order = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"1:{ids[k]}".encode()).hexdigest())
    centres = vectors[order[:count]]
    for _ in range(rounds):
        nearest = ((vectors[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([vectors[nearest == k].sum(axis=0) // (nearest == k).sum()
                            if (nearest == k).any() else centre for k, centre in enumerate(centres)])
    distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1), centres


def test_clusters_equal_a_plain_version(spark):
    random = np.random.default_rng(5)
    values = random.normal(size=(400, 6)).astype(np.float32).round(2)
    values[300:] = values[0]
    odd = [None, [], [1.0] * 5, [float("nan")] + [0.0] * 5, [None] + [0.0] * 5, [float("inf")] * 6]
    rows = [(k, vector, "x") for k, vector in enumerate([*values.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")
    found, centres = centroids.clusters(spark, table.repartition(5), dimensions=6, count=7)
    whole = np.floor(values.astype(float) * 64).astype(int)
    numbers, distances, expected = plain_clusters(whole, range(400), 7, 3)
    assert (centres == expected).all()
    assert sorted(map(tuple, found.collect())) == list(zip(range(400), numbers, distances))
    few, centres = centroids.clusters(spark, table.limit(3), dimensions=6, count=7)
    assert few.count() == len(centres) == 3
    assert centroids.clusters(spark, table.where("false"))[0].count() == 0


def plainly_matched(text):
    """The patterns as they are defined, from left to right."""
    def parts(match):
        return re.findall("[0-9]+", match)

    def luhn(digits):
        ones = [int(d) for d in digits[::-1]]
        return sum(ones[::2] + [2 * d - 9 * (d > 4) for d in ones[1::2]]) % 10 == 0

    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in parts(m))),
        (r"[0-9]([\x20-]?[0-9])+",
         lambda m: 12 <= len("".join(parts(m))) <= 19 and luhn("".join(parts(m)))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len("".join(parts(m))) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if holds(m[0]))


def test_patterns_find_what_their_definitions_say():
    random = np.random.default_rng(8)
    pieces = ["@", "a", "b.c", ".", "-", "+", "1", "12", "255", "256", " ", "(", ")", "é", "\n", "x@y.z",
              "4111 1111 1111 1111", "4111111111111112", "+1 (415) 555-2671", "10.0.0.1", "000001"]
    for _ in range(4000):
        text = "".join(random.choice(pieces, random.integers(1, 14)))
        assert personal_data.matched(text) == plainly_matched(text), text


@pytest.fixture(scope="module")
def documents():
    random = np.random.default_rng(9)
    made = []
    for k in range(600):
        digits = "".join(map(str, random.integers(0, 10, 15)))
        card = next(digits + str(d) for d in range(10) if personal_data.luhn(digits + str(d)))
        a, b, c = random.integers(100, 999, 3)
        made.append([f"call +1 ({a}) {b}-{c}{k % 10} now", f"paid with {card}.", f"order {digits}1 sent",
                     f"write to anna.{a}@mail.example.com today", f"from {a % 256}.{b % 256}.1.7 at",
                     f"in 20{k % 90 + 10} we saw {a} of {b}"][k % 6])
    return made


def test_field_adds_other_spellings_and_keeps_the_patterns(spark, documents):
    # All contacts and numbers here are made up for the test.
    extra = ["ring (415) 555-2671 or write", "card 4111.1111.1111.1111 ok", "in 2019 we sold 1200 of 4500",
             None, "", "version 10.2.3 build 4096", "1 " * 30_000]
    rows = [(k, text, "x") for k, text in enumerate(documents + extra)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    model = personal_data.train_on(docs)
    found = {row.doc_id: row for row in personal_data.personal_data(docs, model).collect()}
    for k, text, _ in rows:
        base = [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in found[k].base]
        assert base == plainly_matched(text or "") and set(found[k].base) <= set(found[k].spans)
    added = [[(s.kind, extra[k][s.start:s.end]) for s in found[len(documents) + k].spans]
             for k in range(len(extra))]
    assert added == [[("phone", "(415) 555-2671")], [("card", "4111.1111.1111.1111")], [], [], [], [], []]
    alone = [model.best(text, a, b) for text in documents for a, b in personal_data.stretches(text)]
    right = [spans for text in documents if (spans := plainly_matched(text))]
    assert sum(map(len, alone)) <= 1.05 * len(right) and sum(map(len, alone)) >= 0.95 * len(right)
    assert personal_data.personal_data(docs.where("false"), personal_data.train_on(
        docs.where("false"))).count() == 0
