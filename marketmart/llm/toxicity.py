"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon is a trie of terms, and of word beginnings, that set labelled toxic
documents apart. A Levenshtein automaton of each unknown word is run over the
trie, so one walk finds every term within a small edit distance. Hits are
weighted by their context: inside quotation marks or next to a reporting word
they count as quoted, and close hits support each other. A logistic regression
turns the sums into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.language_id import fold
from marketmart.session import shared_dir
from marketmart.sources.tables import read_table

# The lexicon and the regression are learned from at most about this many labelled
# documents of each class, taken by a hash of their ids.
TRAINING_DOCUMENTS = 3000

# A term must occur in this many toxic training documents and this share of them, this
# many times as often as in clean ones, and the lexicon keeps the strongest terms.
TERM_DOCUMENTS = 3
TERM_SHARE = 0.01
TERM_LIFT = 15.0
TERMS = 1000

SHORTEST_STEM = 4

# Part of a term's weight that a misspelling of it has.
MISSPELLED = 0.5
CONTEXT_WORDS = 12
TOXIC_FROM = 0.7

# Words that announce somebody else's words.
REPORTING = frozenset("said says called calls wrote quote quoted word term slur insult".split())

QUOTES = "\"“”„«»‹›"
EDGES = re.compile(r"^[\W_]+|[\W_]+$")

REMEMBERED_WORDS = 500_000


def core(token: str) -> str:
    """The token without punctuation at its ends."""
    return token if token.isalpha() else EDGES.sub("", token)


@dataclass
class Lexicon:
    """Terms with their weights, and a trie of all words whose misspellings count.

    A term ending in * stands for a word's beginning. It covers the exact forms of
    a word, but no misspelled one, so the trie needs each form.
    """

    weights: dict[str, float]
    forms: dict[str, float]
    ordinary: frozenset = frozenset()  # words that clean documents use, though they resemble terms
    trie: dict = field(default_factory=dict)
    known: set = field(default_factory=set)
    hits: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.stems = {t[:-1]: w for t, w in self.weights.items() if t.endswith("*")}
        self.words = {t: w for t, w in self.weights.items() if not t.endswith("*")}
        for term in (t for t in self.forms if len(t) > 4):
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        # One edit leaves the first or the second half of a term as it is. Of each half:
        # the lengths of its terms, as bits.
        self.starts, self.ends = {}, {}
        for term in (t for t in self.forms if len(t) > 4):
            half = len(term) // 2
            for side, part in ((self.starts, term[:half]), (self.ends, term[half:])):
                side[part] = side.get(part, 0) | 1 << len(term)
        self.start_sizes = sorted({len(t) for t in self.starts})
        self.end_sizes = sorted({len(t) for t in self.ends})
        self.stem_sizes = sorted({len(t) for t in self.stems})

    def exact(self, word: str) -> float:
        found = self.words.get(word, 0.0)
        for n in self.stem_sizes:
            if word[:n] in self.stems:
                found = max(found, self.stems[word[:n]])
        return found

    def _may_be_misspelled(self, word: str) -> bool:
        lengths = 7 << len(word) - 1
        for n in self.start_sizes:
            if self.starts.get(word[:n], 0) & lengths:
                return True
        for n in self.end_sizes:
            if self.ends.get(word[-n:], 0) & lengths:
                return True
        return False

    def misspelled(self, word: str) -> float:
        """Weight of the strongest term of five letters or more within one edit."""
        if len(word) < 4 or not self._may_be_misspelled(word):
            return 0.0
        best = 0.0
        # The automaton's state after a trie prefix is the row of its distances to the word's prefixes.
        waiting = [(self.trie, tuple(range(len(word) + 1)))]
        while waiting:
            node, state = waiting.pop()
            for letter, below in node.items():
                if letter == "":
                    if state[-1] <= 1:
                        best = max(best, self.forms[below])
                    continue
                row = [state[0] + 1]
                for i, own in enumerate(word):
                    row.append(min(row[i] + 1, state[i + 1] + 1, state[i] + (own != letter)))
                if min(row) <= 1:
                    waiting.append((below, tuple(row)))
        return best

    def look_up(self, tokens: set[str]) -> set[str]:
        """Those of ``tokens`` that are terms or misspelled terms; their weights are in ``hits``."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.hits.clear()
        new = tokens - self.known
        for token in new:
            word = core(token)
            exact = self.exact(word)
            other = 0.0 if exact or word in self.ordinary else MISSPELLED * self.misspelled(word)
            if exact or other:
                self.hits[token] = (exact, other)
        self.known |= new
        return tokens & self.hits.keys()

    def features(self, text: str | None) -> list[float]:
        """Weighted hits: used as abuse, quoted, and supported by near hits; then their density."""
        tokens = (text or "").lower().split()
        hits = self.look_up(set(tokens))
        if not hits:
            return [0.0] * 4
        abuse = quoted = near = 0.0
        last, open_quote = -CONTEXT_WORDS, False
        places = 0
        for at, token in enumerate(tokens):
            marks = 0 if token.isalpha() else sum(map(token.count, QUOTES))
            if token in hits:
                weight = sum(self.hits[token])
                if open_quote or marks or not REPORTING.isdisjoint(map(core, tokens[max(0, at - 3):at])):
                    quoted += weight
                else:
                    abuse += weight
                    if at - last < CONTEXT_WORDS:
                        near += weight
                    last = at
                places += 1
            open_quote ^= marks % 2 == 1
        return [float(np.log1p(x)) for x in (abuse, quoted, near)] + [places / len(tokens)]


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    coefficients: np.ndarray  # intercept first

    def score(self, texts: list[str | None]) -> np.ndarray:
        rows = np.array([[1.0, *self.lexicon.features(t)] for t in texts]).reshape(len(texts), 5)
        return 1 / (1 + np.exp(-np.clip(rows @ self.coefficients, -30, 30)))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Training documents of each class that have a term, summed over the partition."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.text, batch.toxic):
            words = {core(t) for t in set((text or "").lower().split())}
            terms = {w for w in words if 2 < len(w) <= 40}
            terms |= {w[:n] + "*" for w in words for n in range(SHORTEST_STEM, min(len(w), 12))}
            counts[int(toxic)].update(terms)
    terms = [*(counts[0].keys() | counts[1].keys())]
    for low in range(0, len(terms), 100_000):
        part = terms[low:low + 100_000]
        yield pd.DataFrame({"term": part, "clean": [counts[0][t] for t in part],
                            "toxic": [counts[1][t] for t in part]})


def _closed(terms: pd.DataFrame) -> dict[str, float]:
    """Terms without those that say the same as another.

    A beginning goes when one longer term makes up nearly all of it, and a term
    goes when a beginning that stays covers it.
    """
    explained: dict[str, int] = {}
    kept: dict[str, float] = {}
    ordered = sorted(zip(terms.term, terms.toxic, terms.weight),
                     key=lambda t: (-len(t[0].rstrip("*")), t[0].endswith("*"), t[0]))
    for term, toxic, weight in ordered:
        stem = term.rstrip("*")
        if term.endswith("*") and explained.get(stem, 0) >= 0.9 * toxic:
            continue
        kept[term] = weight
        for n in range(SHORTEST_STEM, len(stem) + (not term.endswith("*"))):
            explained[stem[:n]] = max(explained.get(stem[:n], 0), toxic)
    return {t: w for t, w in kept.items()
            if not any(t[:n] + "*" in kept for n in range(SHORTEST_STEM, len(t.rstrip("*"))))}


def _fit_logistic(rows: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Newton's method with a small ridge on everything but the intercept."""
    beta, ridge = np.zeros(rows.shape[1]), np.diag([1e-6] + [0.05] * (rows.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, rows.T @ (target - p) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Only the bounded number of documents given above is used; their terms are
    counted on the executors, and the driver gets the strongest terms and five
    numbers per document. Without toxic labels every score is near 0.
    """
    labels = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, TRAINING_DOCUMENTS / max(1, sizes.get(1, 0))).otherwise(
        TRAINING_DOCUMENTS / max(1, sizes.get(0, 0)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    shared_dir(spark)
    train = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()

    n_clean, n_toxic = (min(sizes.get(k, 0), TRAINING_DOCUMENTS) for k in (0, 1))
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    terms = (train.mapInPandas(_count_terms, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") >= max(TERM_DOCUMENTS, TERM_SHARE * n_toxic)).withColumn("weight", weight)
             .where(F.col("weight") > float(np.log(TERM_LIFT)))
             .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term").limit(TERMS).toPandas())
    weights = _closed(terms)
    forms = {t: w for t, w in zip(terms.term, terms.weight) if not t.endswith("*")}
    lexicon = Lexicon(weights, forms)

    def resembling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = lexicon.look_up({t for text in batch.text for t in (text or "").lower().split()})
            words = {core(t) for t in found if lexicon.hits[t][1]}
            yield pd.DataFrame({"word": list(words)}, dtype=object)

    ordinary = train.where("toxic = 0").mapInPandas(resembling, "word string").distinct().toPandas().word
    lexicon = Lexicon(weights, forms, frozenset(ordinary))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [lexicon.features(t) for t in batch.text], "toxic": batch.toxic})

    rows = train.mapInPandas(extract, "x array<double>, toxic int").toPandas()
    if rows.toxic.nunique() < 2:
        return ToxicityModel(lexicon, np.array([-5.0, 0, 0, 0, 0]))
    features = np.column_stack([np.ones(len(rows)), np.stack(rows.x)])
    return ToxicityModel(lexicon, _fit_logistic(features, rows.toxic.to_numpy(float)))


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) of every whole text.

    ``docs`` needs ``doc_id`` (long) and ``text``; nothing else is read. A missing
    or empty text is scored as one without hits. Repeated rows are scored each,
    and an empty table gives an empty result.
    """
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = shared.value.score(list(batch.text))
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": scores, "predicted": (scores >= TOXIC_FROM).astype(int)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(fold("doc_id", 3) != 1)
    return score_toxicity(spark, docs, fit_toxicity(spark, docs, labels)).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")
