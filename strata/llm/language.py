"""Language identification: averaged subword embeddings with a linear softmax.

A text is the average of the embeddings of its subwords: runs of 2 to 4 bytes of UTF-8 that
start and end within one word, its borders included, hashed into a fixed number of buckets. A
linear layer and a softmax turn the average into language probabilities. Both layers learn
together by stochastic gradient descent on a bounded sample of labelled texts. Texts set aside
from that sample then fix a temperature, so that a score of 0.9 is right about nine times in ten.

The softmax must name one of the learned languages even for a text in none of them. Such a text
shows by its subwords: few of them are common in the language it is taken for. The share below
which a prediction is rejected is calibrated on the texts set aside, each language in turn
playing the part of an unknown one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import in_fold, keep_rows
from strata.sources.tables import read_source

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 6_000
BUCKETS = 1 << 16
DIMENSIONS = 16
EPOCHS = 8
RATE = 2.0
SUBWORD_BYTES = (2, 3, 4)
CHARS_AT_ONCE = 500_000
COMMON_IN = 0.003
BENEFIT = 20
REJECTED_SHARE = 0.002
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The words of a text in lower case, with one space before and after each."""
    return f" {NOT_LETTERS.sub(' ', (text or '').lower()).strip()} "


def subwords(line: bytes) -> Iterator[np.ndarray]:
    """For each length, the bucket of the subword that starts at every byte of ``line``.

    Bucket ``BUCKETS`` stands for runs that would reach into another word.
    """
    data = np.frombuffer(line, np.uint8)
    space = data == 32
    for size in SUBWORD_BYTES:
        ends = max(len(data) - size + 1, 0)
        mixed, across = data[:ends].astype(np.uint32), np.zeros(ends, bool)
        for k in range(1, size):
            mixed = (mixed ^ np.uint32(size)) * np.uint32(16777619) ^ data[k:k + ends]
            if k < size - 1:
                across |= space[k:k + ends]
        buckets = ((mixed * np.uint32(2654435769)) >> np.uint32(16)).astype(np.int64)
        buckets[across | (space[:ends] & space[size - 1:size - 1 + ends])] = BUCKETS
        yield buckets


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray
    """Per bucket, its part of the score of each language, whether it is common in each, and 1."""
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0
    """The least share of subwords that must be common in the predicted language."""

    def totals(self, texts: Sequence[str | None]) -> np.ndarray:
        """The sum of ``table`` over the subwords of whole texts, a row each."""
        sums = np.zeros((len(texts), self.table.shape[1]))
        lines, owners, size = [], [], 0
        for row, text in enumerate(texts):
            line = letters(text).encode("utf-8", "replace")
            for at in range(0, len(line), CHARS_AT_ONCE):
                part = line[at:at + CHARS_AT_ONCE]
                lines.append(part)
                owners.append(row)
                size += len(part)
                if size >= CHARS_AT_ONCE:
                    self._add(sums, lines, owners)
                    lines, owners, size = [], [], 0
        self._add(sums, lines, owners)
        return sums

    def _add(self, sums: np.ndarray, lines: list[bytes], owners: list[int]) -> None:
        if not lines:
            return
        starts = np.cumsum([0, *map(len, lines[:-1])])
        for buckets in subwords(b"".join(lines) + b" " * max(SUBWORD_BYTES)):
            np.add.at(sums, owners, np.add.reduceat(self.table[buckets], starts, axis=0))

    def logits(self, totals: np.ndarray) -> np.ndarray:
        return totals[:, :len(self.languages)] / np.maximum(totals[:, -1:], 1) + self.bias

    def familiar(self, totals: np.ndarray) -> np.ndarray:
        """The share of subwords that are common in each language.

        As many as ``BENEFIT`` more count as common, so that a short text is not rejected for
        one rare word.
        """
        return (totals[:, len(self.languages):-1] + BENEFIT) / (totals[:, -1:] + BENEFIT)

    def judge(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its probability, and whether to accept it."""
        totals = self.totals(texts)
        seen = totals[:, -1] > 0
        chances = softmax(self.logits(totals) / self.temperature)
        best = chances.argmax(axis=1)
        names = [self.languages[k] if any_seen else UNKNOWN for k, any_seen in zip(best, seen)]
        familiar = self.familiar(totals)[np.arange(len(texts)), best]
        return (names, np.where(seen, chances.max(axis=1), 0.0),
                seen & (familiar >= self.reject_below))


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(texts: Sequence[str], languages: Sequence[str], seed: int = 0) -> LanguageModel:
    """Fit the embeddings, the softmax, the temperature and the rejection limit."""
    names = sorted(set(languages))
    bags, labels, used = [], [], []
    for text, language in zip(texts, languages, strict=True):
        line = letters(text).encode("utf-8", "replace")
        found = np.concatenate(list(subwords(line)))
        buckets, counts = np.unique(found[found < BUCKETS], return_counts=True)
        if len(buckets):
            bags.append((buckets, (counts / counts.sum()).astype(np.float32)))
            labels.append(names.index(language))
            used.append(text)
    random = np.random.default_rng(seed)
    order = random.permutation(len(bags))
    aside = order[:len(bags) // 5]
    learn = order[len(aside):]
    embedding = random.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    output = random.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    steps, total = 0, max(EPOCHS * len(learn), 1)
    for _ in range(EPOCHS):
        for k in random.permutation(learn):
            rate = RATE * (1 - steps / total)
            steps += 1
            buckets, shares = bags[k]
            average = shares @ embedding[buckets]
            error = softmax(average @ output + bias)
            error[labels[k]] -= 1
            back = output @ error
            output -= rate * np.outer(average, error)
            bias -= 0.1 * rate * error
            embedding[buckets] -= (rate * len(buckets) ** 0.5) * shares[:, None] * back
    common = np.zeros((BUCKETS + 1, len(names)), np.float32)
    for k in learn:
        common[bags[k][0], labels[k]] += 1
    texts_each = np.bincount(np.array(labels, int)[learn], minlength=len(names))
    table = np.hstack([embedding @ output, common >= np.maximum(COMMON_IN * texts_each, 1),
                       np.ones((BUCKETS + 1, 1))]).astype(np.float32)
    table[BUCKETS] = 0
    model = LanguageModel(names, table, bias)
    if len(aside):
        calibrate(model, [used[k] for k in aside], np.array(labels)[aside])
    return model


def calibrate(model: LanguageModel, texts: Sequence[str], labels: np.ndarray) -> None:
    """Set the temperature of least log loss, and the share of common subwords to ask for.

    That share rejects about two texts in a thousand of the learned languages. Where texts taken
    for a language not their own stay clear of it, it moves a quarter of the way towards them.
    """
    totals, rows = model.totals(texts), np.arange(len(texts))
    logits, familiar = model.logits(totals), model.familiar(totals)

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[rows, labels] + 1e-9).mean()

    model.temperature = min(np.geomspace(0.2, 5, 40).tolist(), key=loss)
    own = np.quantile(familiar[rows, logits.argmax(axis=1)], REJECTED_SHARE)
    model.reject_below = float(own)
    if len(model.languages) > 1:
        others = logits.copy()
        others[rows, labels] = -np.inf
        foreign = np.quantile(familiar[rows, others.argmax(axis=1)], 0.9)
        model.reject_below = float(own - max(own - foreign, 0) / 4)


def train_on(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
             documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """A model from about ``documents`` rows of ``docs`` with a text and a language, never more.

    Rows are drawn one by one, whatever their ids.
    """
    usable = docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    share = min(documents / max(usable.count(), 1), 1.0)
    rows = (usable.select(text_column, language_column).sample(share, seed=0).limit(documents)
            .toPandas())
    if rows.empty:
        return LanguageModel([UNKNOWN], np.ones((BUCKETS + 1, 3), np.float32), np.zeros(1))
    return train(rows[text_column].tolist(), rows[language_column].tolist())


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, accepted)`` per row of ``docs``, from the whole text.

    Texts that are null or have no letters give ``und`` and 0, and are not accepted. Neither are
    texts with too few subwords of the language they are taken for. Repeated rows are judged each.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, accepted = model.judge(batch[1].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_source(spark, source_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    found = identify(docs, train_on(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without those in no known language, or without letters."""
    model = train_on(docs)
    return keep_rows(docs, lambda texts: model.judge(texts)[2])
