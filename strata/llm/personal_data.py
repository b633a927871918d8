"""Personal data in whole texts: fixed patterns, and a semi-Markov field that adds to them.

Patterns find e-mail and IP addresses, card numbers and international phone numbers exactly as
they are defined. People also write them in other ways, such as phone numbers without a country
code. For these a semi-Markov conditional random field scores whole spans: features look at all
of a candidate at once (its groups of digits, its check sum, what stands around it), and dynamic
programming over spans of bounded length chooses the best boundaries and kinds of a stretch of
text together.

The field learns from a bounded sample of the texts themselves. What the patterns find there are
the positive cases, also written in other ways; other numbers and a card number with a wrong
check sum are the negative ones. Spans that the patterns found always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_source

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = len(KINDS)

# The patterns, in forms whose time grows with the text's length alone.
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

#: Words with a digit or @, joined by single spaces: only they can hold personal data.
STRETCH = re.compile(r"[0-9@]\S*(?: \S*?[0-9@]\S*)*")
REACH_BACK = 64
PIECE = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
MAX_PIECES = 16
LEAST_DIGITS = 4

SAMPLE_DOCUMENTS = 20_000
SAMPLE_STRETCHES = 600
LONGEST_STRETCH = 100
NEVER_MET = [-3.0] * OUTSIDE
LEAST_EPOCHS, LEAST_STEPS = 10, 8_000
RATE = 0.3
DECAY = 1e-3


class Span(NamedTuple):
    """A part of a text, in characters, its end excluded."""

    start: int
    kind: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the check sum of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def addresses(text: str) -> Iterator[Span]:
    """E-mail addresses. Each ``@`` with a host is found first, then the name before it."""
    done = 0
    for host in MAIL_HOST.finditer(text):
        before = text[done:host.start()]
        name = len(before) - len(before.rstrip(MAILBOX))
        if name:
            yield Span(host.start() - name, 0, host.end())
        done = host.end() if name else host.start() + 1


def matched(text: str) -> list[Span]:
    """What the patterns find, by start and kind; kinds may overlap each other."""
    found = list(addresses(text)) if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255
               for part in (part.lstrip("0") for part in m[0].split("."))):
            found.append(Span(m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(len, DIGITS.findall(m[0]))) <= 15:
                found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


def features(text: str, start: int, end: int) -> list[str]:
    """What the field sees of the candidate ``text[start:end]`` and its neighbours."""
    span = text[start:end]
    groups = DIGITS.findall(span)
    digits = "".join(groups)
    letters = any(map(str.isalpha, span))
    marks = "".join(sorted({c for c in span if not c.isalnum()}))
    after, before = text[end:end + 2], text[max(start - 2, 0):start]
    seen = [f"marks {marks}", f"first {span[0] if not span[0].isalnum() else 'a'}",
            f"last {span[-1] if not span[-1].isalnum() else 'a'}"]
    if "@" in span:
        host = span.rpartition("@")[2]
        seen.append(f"address {'.' in host.strip('.')} {span.count('@')}")
    elif letters:
        seen.append("letters")
    else:
        seen += [f"digits {len(digits)}", f"groups {','.join(str(len(g)) for g in groups)}"]
        if len(digits) >= 12:
            seen.append(f"sum {luhn(digits)}")
        if marks == "." and len(groups) == 4:
            seen.append(f"octets {all(len(g) < 4 and int(g) < 256 for g in groups)}")
    if span.count("(") != span.count(")"):
        seen.append("open bracket")
    if before and (before[-1].isalnum() or before[-1] in "+(@" or
                   (before[-1] in ".-_%" and before[0].isalnum())):
        seen.append("goes on before")
    if after and (after[0].isalnum() or (after[0] in "@.-_" and after[-1].isalnum())):
        seen.append("goes on after")
    return seen


class Pieces:
    """Words, numbers and marks of a stretch of text: what spans are made of."""

    def __init__(self, text: str, start: int, end: int):
        places = [m.span() for m in PIECE.finditer(text, start, end)]
        self.offsets = [a for a, _ in places] + [end]
        self.solid = [not text[a].isspace() for a, _ in places]
        self.weight = np.cumsum([0] + [
            LEAST_DIGITS if text[a] == "@" else sum(map(str.isdigit, text[a:b]))
            for a, b in places]).tolist()

    def __len__(self) -> int:
        return len(self.solid)

    def starts(self, end: int) -> list[int]:
        """Where candidates that end before piece ``end`` may start.

        They have up to 16 pieces, hold an ``@`` or four digits, and have no space at either end.
        """
        if not self.solid[end - 1]:
            return []
        return [i for i in range(max(end - MAX_PIECES, 0), end)
                if self.solid[i] and self.weight[end] - self.weight[i] >= LEAST_DIGITS]


@dataclass
class SpanField:
    """Weights of features per kind, and of one kind after another (outside comes last)."""

    weights: dict[str, list[float]] = field(default_factory=dict)
    after: list[list[float]] = field(
        default_factory=lambda: [[0.0] * (OUTSIDE + 1) for _ in range(OUTSIDE + 1)])

    def score(self, seen: list[str]) -> list[float]:
        """The score of one candidate as each kind; features never met speak against all."""
        return [sum(column) for column in zip(*[self.weights.get(f, NEVER_MET) for f in seen])]

    def best(self, text: str, start: int, end: int) -> list[Span]:
        """The likeliest way to divide a stretch of text into spans and what is outside them.

        What comes before and after the stretch is outside.
        """
        pieces = Pieces(text, start, end)
        if pieces.weight[-1] < LEAST_DIGITS:
            return []
        offsets, states = pieces.offsets, range(OUTSIDE + 1)
        total = [-np.inf] * OUTSIDE + [0.0]
        reached: list[list[tuple[float, int]]] = []
        steps: list[list[tuple[int, int] | None]] = [[]]
        for j in range(1, len(pieces) + 1):
            reached.append([max((total[p] + self.after[p][s], p) for p in states) for s in states])
            total, came = [-np.inf] * OUTSIDE, [None] * OUTSIDE
            for i in pieces.starts(j):
                score = self.score(features(text, offsets[i], offsets[j]))
                for kind, (value, previous) in enumerate(reached[i][:OUTSIDE]):
                    if value + score[kind] > total[kind]:
                        total[kind], came[kind] = value + score[kind], (i, previous)
            value, previous = reached[j - 1][OUTSIDE]
            total.append(value)
            steps.append([*came, (j - 1, previous)])
        spans, j = [], len(pieces)
        state = max(states, key=lambda s: total[s] + self.after[s][OUTSIDE])
        while j:
            i, previous = steps[j][state]
            if state != OUTSIDE:
                spans.append(Span(offsets[i], state, offsets[j]))
            j, state = i, previous
        return spans[::-1]


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text that can hold personal data: words with a digit or ``@``."""
    done = 0
    for m in STRETCH.finditer(text):
        before = text[max(done, m.start() - REACH_BACK):m.start()]
        start = m.start() - len(before.split(" ")[-1].split("\n")[-1].split("\t")[-1])
        done = m.end()
        yield start, done


def all_spans(text: str, model: SpanField) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and that together with the field's spans that overlap none of it."""
    base = matched(text)
    taken = np.zeros(0, int)
    if base:
        taken = np.array([[s.start, s.end] for s in base])
    added = []
    for start, end in stretches(text):
        inside = taken[(taken[:, 0] < end) & (taken[:, 1] > start)].tolist() if len(taken) else []
        for span in model.best(text, start, end):
            if all(span.end <= a or span.start >= b for a, b in inside):
                added.append(span)
    return base, sorted(base + added)


# Learning.

class Example(NamedTuple):
    """The candidates in a stretch of text, as pieces and features, and the kinds of the true ones."""

    size: int
    spans: list[tuple[int, int]]
    seen: list[list[str]]
    truth: dict[tuple[int, int], int]


def rewritten(text: str, span: Span) -> Iterator[tuple[str, Span | None]]:
    """Other ways to write a phone or card number, and a card number that is wrong."""
    groups = DIGITS.findall(text[span.start:span.end])

    def put(new: str, kind: int | None = span.kind) -> tuple[str, Span | None]:
        place = None if kind is None else Span(span.start, kind, span.start + len(new))
        return text[:span.start] + new + text[span.end:], place

    if KINDS[span.kind] == "phone" and len(groups) > 2 and sum(map(len, groups[1:])) > 8:
        yield put(f"({groups[1]}) {'-'.join(groups[2:])}")
        yield from (put(mark.join(groups[1:])) for mark in "-. ")
    if KINDS[span.kind] == "card":
        digits = "".join(groups)
        wrong = digits[:-1] + str((int(digits[-1]) + 5) % 10)
        for number, kind in ((digits, span.kind), (wrong, None)):
            fours = [number[k:k + 4] for k in range(0, len(number), 4)]
            yield from (put(mark.join(fours), kind) for mark in ("", " ", "-", "."))


def examples(texts: Iterable[str]) -> Iterator[Example]:
    """Each text as the patterns read it, and again with its numbers written in other ways."""
    for text in texts:
        base = matched(text)
        cases = [(text, base)]
        if len(base) == 1:
            cases += [(new, [] if span is None else [span]) for new, span in rewritten(text, base[0])]
        for new, known in cases:
            pieces = Pieces(new, 0, len(new))
            places = {offset: k for k, offset in enumerate(pieces.offsets)}
            truth = {(places.get(s.start), places.get(s.end)): s.kind for s in known}
            spans = [(i, j) for j in range(1, len(pieces) + 1) for i in pieces.starts(j)]
            if spans and truth.keys() <= set(spans):
                seen = [features(new, pieces.offsets[i], pieces.offsets[j]) for i, j in spans]
                yield Example(len(pieces), spans, seen, truth)


def train(texts: Iterable[str], seed: int = 0) -> SpanField:
    """Fit the weights by stochastic gradient ascent on the chance of the right division."""
    cases = list(examples(texts))
    names = {f: k for k, f in enumerate(sorted({f for case in cases for one in case.seen
                                                for f in one}))}
    weights = np.zeros((len(names), OUTSIDE))
    after = np.zeros((OUTSIDE + 1, OUTSIDE + 1))
    rows = [[np.array([names[f] for f in one]) for one in case.seen] for case in cases]
    random = np.random.default_rng(seed)
    epochs = max(LEAST_EPOCHS, LEAST_STEPS // max(len(cases), 1))
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        for k in random.permutation(len(cases)):
            case, used = cases[k], rows[k]
            scores = np.array([weights[one].sum(axis=0) for one in used])
            error, turns = missing(case, scores, after)
            for one, change in zip(used, error):
                weights[one] += rate * change
            after += rate * turns
        weights *= 1 - DECAY
    return SpanField({f: weights[k].tolist() for f, k in names.items()}, after.tolist())


def missing(case: Example, scores: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """True minus expected use of each candidate per kind, and of each turn between kinds.

    The expectations come from sums over all divisions, forwards and backwards.
    """
    spans, size = case.spans, case.size
    table = np.full((size, size + 1, OUTSIDE + 1), -np.inf)
    table[range(size), range(1, size + 1), OUTSIDE] = 0
    first, last = np.array(spans).T
    table[first, last, :OUTSIDE] = scores
    forward = np.full((size + 1, OUTSIDE + 1), -np.inf)
    forward[0, OUTSIDE] = 0
    reached = np.empty((size, OUTSIDE + 1))
    for j in range(1, size + 1):
        reached[j - 1] = np.logaddexp.reduce(forward[j - 1][:, None] + after, axis=0)
        forward[j] = np.logaddexp.reduce(reached[:j] + table[:j, j], axis=0)
    backward = np.empty((size + 1, OUTSIDE + 1))
    backward[size] = after[:, OUTSIDE]
    leaving = np.empty((size, OUTSIDE + 1))
    for i in range(size - 1, -1, -1):
        leaving[i] = np.logaddexp.reduce(table[i, i + 1:] + backward[i + 1:], axis=0)
        backward[i] = np.logaddexp.reduce(after + leaving[i], axis=1)
    whole = np.logaddexp.reduce(forward[size] + backward[size])
    error = -np.exp(reached[first] + table[first, last] + backward[last] - whole)[:, :OUTSIDE]
    turns = -np.exp(forward[:-1, :, None] + after + leaving[:, None] - whole).sum(axis=0)
    turns[:, OUTSIDE] -= np.exp(forward[size] + backward[size] - whole)
    at, state = 0, OUTSIDE
    starts = {i: (j, kind) for (i, j), kind in case.truth.items()}
    while at < size:
        end, kind = starts.get(at, (at + 1, OUTSIDE))
        turns[state, kind] += 1
        at, state = end, kind
    turns[state, OUTSIDE] += 1
    for k, span in enumerate(spans):
        if span in case.truth:
            error[k, case.truth[span]] += 1
    return error, turns


def shape(text: str) -> str:
    """A text with all words and all digits made equal, and the kinds that the patterns find."""
    alike = re.sub("[0-9]", "0", re.sub(r"[^\W\d_]+", "a", text))
    return " ".join([alike, *(KINDS[span.kind] for span in matched(text))])


def train_on(docs: DataFrame, text_column: str = "text", documents: int = SAMPLE_DOCUMENTS,
             count: int = SAMPLE_STRETCHES) -> SpanField:
    """A field from at most ``count`` stretches of text out of about ``documents`` rows.

    Stretches of one shape count once. The sample follows
    from the texts' hashes, so it is the same in every run.
    """
    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sorted({text[a:b] for text in batch[0].to_pylist() for a, b in stretches(text)
                            if b - a <= LONGEST_STRETCH})
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array(map(shape, found), pa.string())],
                ["part", "shape"])

    share = min(documents / max(docs.count(), 1), 1.0)
    text = F.col(text_column).cast("string")
    drawn = docs.select(text.alias("text")).where(
        F.col("text").isNotNull()
        & (F.pmod(F.xxhash64("text"), F.lit(1 << 40)) <= int(share * (1 << 40))))
    rows = (drawn.mapInArrow(shapes, "part string, shape string").groupBy("shape")
            .agg(F.count("*").alias("seen"), F.min("part").alias("part"))
            .orderBy(F.desc("seen"), "shape").limit(count).collect())
    return train([row["part"] for row in rows])


# Documents.

SPANS = "array<struct<start:long,kind:string,end:long>>"
FOUND = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))


def personal_data(docs: DataFrame, model: SpanField, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(doc_id, base, spans)`` per row of ``docs``: what the patterns find, and all spans.

    Both are ordered by start, then by kind; places are in characters. A null or empty text has
    none. Repeated rows give equal rows, and other columns are not read.
    """
    def rows(found: Sequence[list[Span]]) -> pa.Array:
        return pa.array([[{"start": s.start, "kind": KINDS[s.kind], "end": s.end} for s in spans]
                         for spans in found], FOUND)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [all_spans(text.as_py() or "", model) for text in batch[1]]
            yield pa.RecordBatch.from_arrays(
                [batch[0], rows([base for base, _ in pairs]), rows([both for _, both in pairs])],
                ["doc_id", "base", "spans"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
        find, f"doc_id long, base {SPANS}, spans {SPANS}")


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def counted(spans: str, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document. The counts are of what the patterns find."""
    docs = read_source(spark, source_dir, "documents")
    counts = [counted("base", kind).alias(f"n_{kind}") for kind in KINDS]
    return personal_data(docs, train_on(docs)).select(
        "doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"))
