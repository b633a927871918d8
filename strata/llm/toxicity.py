"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read a clause word by word, and each remembers one thing for a few words: a
negation, someone else's speech, a person spoken of or to, an insult, a threat. Composed, they
form one machine that says in which context every insult or threat stands. The context decides
how much it counts: fully if aimed at someone, hardly if it is denied or only reported.

Insults differ between corpora, so the grammar starts from a short list and learns more from
labelled texts: word beginnings that cover, one after the other, the most toxic documents not
yet covered while hardly occurring in others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import in_fold, keep_rows
from strata.sources.tables import read_source

TOXIC_FROM = 0.3
SAMPLE_PER_LABEL = 4_000
MAX_TERMS = 300
NEAR_WORDS = 4
REPORTED_WORDS = 12

WORD = re.compile(r"[^\W_]+")
WORD_OR_PAUSE = re.compile(r"[^\W_]+|,")
CLAUSE_MARKS = ".!?;\n"
CLAUSE_END = re.compile(f"[{CLAUSE_MARKS}]")

#: General insults in English, French, German and Spanish; labels add to and correct them.
INSULTS = """idiot moron loser scum worthless pathetic stupid disgusting imbecile
crétin imbécile connard ordure dummkopf trottel arschloch abschaum idiota imbécil estúpido
escoria""".split()
#: Endings that an insult may take.
ENDINGS = ("s", "es", "e", "en", "n", "er")
#: Beginnings of words for violence, in any inflection.
THREATS = tuple("kill hurt destroy murder tuer frapper umbring töte matar golpear".split())
READERS = "you tu toi vous dir ihr ti usted ustedes".split()
#: Pronouns for the reader that may stand before the verb they are the object of.
OBJECTS = "te dich euch os".split()
OTHERS = "he she they him her them il elle ils elles er sie du tú él ella ellos".split()
NEGATIONS = "not never no nobody isn aren don won pas jamais ni nicht nie kein keine nunca".split()
REPORTS = """said says say called calls wrote writes quote reported dit dirent écrit sagte sagt
schrieb nannte dijo dice escribió llamó""".split()

SYMBOLS = ("word", "insult", "threat", "reader", "object", "other", "negation", "report",
           "pause")
CLASSES = {word: symbol for symbol, words in zip(
    SYMBOLS[3:], (READERS, OBJECTS, OTHERS, NEGATIONS, REPORTS, [","])) for word in words}

#: How much a certain insult or a threat counts in each context.
WEIGHTS = {"aimed": 0.95, "threat": 0.9, "plain": 0.8, "quoted": 0.2, "denied": 0.1}
EXCUSED = ("quoted", "denied")


@dataclass(frozen=True)
class Transducer:
    """A machine that reads symbols and, for each, writes what it remembers about it."""

    start: int
    arcs: dict[tuple[int, str], tuple[int, frozenset[str]]]

    def compose(self, other: Transducer) -> Transducer:
        """The machine that runs both and writes what either one does."""
        pairs, arcs = {(self.start, other.start): 0}, {}
        waiting = list(pairs)
        while waiting:
            one, two = pair = waiting.pop()
            for symbol in SYMBOLS:
                next_one, says_one = self.arcs[one, symbol]
                next_two, says_two = other.arcs[two, symbol]
                after = next_one, next_two
                if after not in pairs:
                    pairs[after] = len(pairs)
                    waiting.append(after)
                arcs[pairs[pair], symbol] = pairs[after], says_one | says_two
        return Transducer(0, arcs)


def remember(triggers: str, note: str, words: int, over: str, until: str = "") -> Transducer:
    """Writes ``note`` for the symbols ``over`` within ``words`` words after one of ``triggers``.

    A symbol in ``until`` ends the memory early. All three are lists separated by spaces.
    """
    arcs = {}
    for left in range(words + 1):
        for symbol in SYMBOLS:
            after = max(left - 1, 0)
            if symbol in triggers.split():
                after = words
            elif symbol in until.split():
                after = 0
            noted = left and symbol in over.split()
            arcs[left, symbol] = after, frozenset([note] if noted else [])
    return Transducer(0, arcs)


GRAMMAR = (remember("report", "quoted", REPORTED_WORDS, "insult threat")
           .compose(remember("negation", "denied", NEAR_WORDS, "insult threat", until="pause"))
           .compose(remember("reader object other", "aimed", NEAR_WORDS, "insult"))
           .compose(remember("insult", "insulted", NEAR_WORDS, "reader object", until="pause"))
           .compose(remember("object", "threatened", NEAR_WORDS, "threat"))
           .compose(remember("threat", "threatened", NEAR_WORDS, "reader object")))


@dataclass
class ToxicityModel:
    """Insults with their share of toxic documents."""

    terms: dict[str, float]
    """Word beginnings; one that ends in a space stands for a whole word and its inflections."""

    def __post_init__(self) -> None:
        self.finder = ahocorasick.Automaton()
        for term in [*self.terms, *THREATS]:
            self.finder.add_word(term.rstrip(), len(term.rstrip()))
        self.finder.make_automaton()

    def __reduce__(self):
        return ToxicityModel, (self.terms,)

    def insult(self, word: str) -> float:
        """The share of toxic documents among those with this word, 0 if it is no insult."""
        best = max(self.terms.get(f"{word.removesuffix(ending)} ", 0.0)
                   for ending in ("", *ENDINGS))
        for size in range(MIN_PREFIX, min(len(word), MAX_PREFIX) + 1):
            best = max(best, self.terms.get(word[:size], 0.0))
        return best

    def matches(self, text: str | None) -> Iterator[list[tuple[str, float]]]:
        """Per clause with an insult or threat, the context and certainty of each."""
        text = (text or "").lower()
        done = 0
        for last, length in self.finder.iter(text):
            first = last - length + 1
            if first < done or (first and (text[first - 1].isalnum())):
                continue
            before = max(text.rfind(mark, done, first) for mark in CLAUSE_MARKS) + 1
            end = CLAUSE_END.search(text, last + 1)
            stop = end.start() if end else len(text)
            found = self.read(text[max(before, done):stop])
            done = stop
            if found:
                yield found

    def read(self, clause: str) -> list[tuple[str, float]]:
        """Run the grammar over one clause.

        A word for violence is a threat if the reader is its object. Naming the reader after an
        insult aims the insult.
        """
        state, found = GRAMMAR.start, []
        threat = last_insult = None
        for match in WORD_OR_PAUSE.finditer(clause):
            word = match.group()
            certain = self.insult(word)
            symbol = ("insult" if certain else "threat" if word.startswith(THREATS)
                      else CLASSES.get(word, "word"))
            state, notes = GRAMMAR.arcs[state, symbol]
            excuse = next((excuse for excuse in EXCUSED if excuse in notes), None)
            if symbol == "insult":
                last_insult = len(found)
                found.append((excuse or ("aimed" if "aimed" in notes else "plain"), certain))
            elif symbol == "threat":
                threat = excuse or "threat"
            if "threatened" in notes:
                found.append((threat, 1.0))
            if "insulted" in notes and found[last_insult][0] == "plain":
                found[last_insult] = "aimed", found[last_insult][1]
        return found

    def score(self, text: str | None) -> float:
        """The chance, from 0 to 1, that a whole text is toxic; 0 for an empty one.

        Clauses add up, but those that only deny or report count no more than the worst of them.
        """
        clean, excused = 1.0, 0.0
        for clause in self.matches(text):
            weight, context = max((WEIGHTS[context] * certain, context)
                                  for context, certain in clause)
            if context in EXCUSED:
                excused = max(excused, weight)
            else:
                clean *= 1 - weight
        return 1 - clean * (1 - excused)


MIN_PREFIX, MAX_PREFIX = 4, 9


def word_terms(text: str) -> set[str]:
    """Every word of a text, ended by a space, and every beginning of 4 to 9 letters."""
    words = set(WORD.findall(text.lower()))
    return ({f"{word} " for word in words if len(word) >= MIN_PREFIX - 1}
            | {word[:size] for size in range(MIN_PREFIX, MAX_PREFIX + 1)
               for word in words if len(word) >= size})


def learn_terms(toxic: Sequence[str], clean: Sequence[str]) -> dict[str, float]:
    """Terms that cover the toxic texts, each with its share of toxic ones among its texts.

    Takes, again and again, the term that occurs in most toxic texts not covered so far, less
    those of the clean texts it occurs in. Longer terms win ties. Repeated texts count once.
    """
    toxic, clean = sorted(set(toxic)), sorted(set(clean))
    counts = Counter(term for text in toxic for term in word_terms(text))
    counts = Counter({term: count for term, count in counts.items() if count > 1})
    elsewhere = Counter()
    for text in clean:
        elsewhere.update(word_terms(text) & counts.keys())
    balance = len(toxic) / max(len(clean), 1)
    cost = {term: 3 * elsewhere[term] * max(balance, 0.2) for term in counts}
    within: dict[str, set[int]] = {term: set() for term, count in counts.items()
                                   if count > cost[term] + 1}
    for k, text in enumerate(toxic):
        for term in word_terms(text) & within.keys():
            within[term].add(k)
    terms: dict[str, float] = {}
    for word in INSULTS:
        share = (len(within.get(f"{word} ", ())) + 2) / (
            len(within.get(f"{word} ", ())) + elsewhere[f"{word} "] + 2)
        if share > 0.5:
            terms[f"{word} "] = share
    covered = set().union(*(within.get(term, set()) for term in terms))
    while len(terms) < MAX_TERMS and within:
        gain, _, term = max((len(found - covered) - cost[term], len(term), term)
                            for term, found in within.items())
        if gain < 2:
            break
        found = within.pop(term)
        terms[term] = len(found) / (len(found) + elsewhere[term] + 0.1)
        covered |= found
        within = {other: rest for other, rest in within.items() if not rest <= covered}
    return terms


def train(texts: Sequence[str | None], toxic: Sequence[int]) -> ToxicityModel:
    """Learn the insults from labelled texts; null and empty ones teach nothing."""
    labelled = [(text, label) for text, label in zip(texts, toxic, strict=True) if text]
    return ToxicityModel(learn_terms([text for text, label in labelled if label],
                                     [text for text, label in labelled if not label]))


def train_on(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """A model from at most ``per_label`` documents with label 1 and as many with label 0.

    Other labels are ignored. Of rows that repeat an id, one counts.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sample = reduce(DataFrame.union, [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        for label in (0, 1)])
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).toPandas())
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def scored(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)`` per row of ``docs``; null and empty texts score 0.

    Repeated rows are scored each, and a null id stays null.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(text.as_py()) for text in batch[1]])
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_source(spark, source_dir, "documents")
    labels = read_source(spark, source_dir, "labels")
    held_out = in_fold("doc_id", 4, 2)
    model = train_on(docs, labels.where(~held_out))
    return scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without those that score as toxic."""
    model = train_on(docs, read_source(spark, source_dir, "labels"))
    return keep_rows(docs, lambda texts: np.array([model.score(t) < TOXIC_FROM for t in texts]))
