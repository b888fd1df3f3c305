"""A document quality classifier without labels.

Several rough heuristics vote on every document: low quality, good, or no opinion. How
far each can be trusted follows from how they agree: expectation-maximisation estimates
each one's votes on low-quality and on good documents, and with them the chance that a
document with given votes is good. All documents count in this, as numbers per
combination of votes, of which there are few. The chances then serve as labels for a
linear scorer on hashed word shapes, which also ranks documents the heuristics do not see
through.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import let, sampled, stored, words_of

LOW, GOOD, NO_OPINION = 0, 1, 2

#: Hashed features; the last one is the share of words equal to the word before.
FEATURES = 1 << 14

#: Words whose shape a worker remembers, and the longest word worth remembering.
CACHED_WORDS, CACHED_CHARS = 1_000_000, 64


@dataclass(frozen=True)
class Fit:
    """``most_documents`` bounds the sample the scorer is trained on; it leaves out texts of over ``most_chars``."""

    most_documents: int = 10_000
    most_chars: int = 20_000
    rounds: int = 50
    steps: int = 300
    rate: float = 0.1


def votes(text: Column) -> Column:
    """What each heuristic says, as an array. They overlap: what strikes one mostly strikes another."""
    text = F.coalesce(text, F.lit(""))
    vote = lambda value, good, low: F.when(value >= low, LOW).when(value <= good, GOOD).otherwise(NO_OPINION)

    def of_words(words: Column) -> Column:
        n = F.greatest(F.size(words), F.lit(1))
        count = lambda pattern: F.regexp_count(text, F.lit(pattern)) / n
        return F.array(
            vote(count(r"[#*$%&|<>]"), 0.02, 0.15),
            vote(count("!"), 0.05, 0.25),
            # Short words in small letters, which any prose has.
            vote(-count(r"(?<![^\s])\p{Ll}{1,3}+(?![^\s])"), -0.1, -0.03),
            # A document of n words tends to have about the square root of n different ones at least.
            vote(F.sqrt(n) / F.greatest(F.size(F.array_distinct(words)), F.lit(1)), 0.5, 1.0),
            vote(F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))) / n, 0.05, 0.3),
        )

    return let(words_of(text), of_words)


def chances(combinations: np.ndarray, counts: np.ndarray, rounds: int) -> np.ndarray:
    """For each combination of votes, the chance that such a document is good.

    ``combinations`` has a row of votes each, ``counts`` the documents with it. Starts from
    the view that one low vote makes a document bad.
    """
    good = np.where((combinations == LOW).any(axis=1), 0.1, 0.9)
    one_hot = np.eye(3)[combinations]
    for _ in range(rounds):
        likely = []
        for chance in (good, 1 - good):
            weight = chance * counts
            votes_of_class = np.einsum("c,cjv->jv", weight, one_hot) + 0.1
            votes_of_class /= votes_of_class.sum(axis=1, keepdims=True)
            prior = (weight.sum() + 1) / (counts.sum() + 2)
            likely.append(np.log(prior) + np.einsum("cjv,jv->c", one_hot, np.log(votes_of_class)))
        good = 1 / (1 + np.exp(np.clip(likely[1] - likely[0], -30, 30)))
    return good


class Shapes(dict):
    """The feature of each word: its letters, digits and signs, runs shortened, hashed."""

    @staticmethod
    def _letters(run: str) -> str:
        return "a" if run.islower() else "A" if run.isupper() and len(run) > 1 else "Aa"

    def __missing__(self, word: str) -> int:
        if word.isalpha():
            shape = self._letters(word)
        elif word[-1] in ".," and word[:-1].isalpha():
            shape = self._letters(word[:-1]) + word[-1]
        else:
            shape = re.sub(r"\d+", "0", word)
            shape = re.sub(r"[^\W\d_]+", lambda m: self._letters(m[0]), shape)
            shape = re.sub(r"(\W)\1+", r"\1\1", shape)
        feature = zlib.crc32(shape.encode("utf-8", "replace")) % (FEATURES - 1)
        if len(self) < CACHED_WORDS and len(word) <= CACHED_CHARS:
            self[word] = feature
        return feature

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A text's features and the share of each."""
        words = text.split()
        if not words:
            return np.empty(0, np.int64), np.empty(0)
        features, counts = np.unique(np.fromiter(map(self.__getitem__, words), np.int64, len(words)), return_counts=True)
        repeats = sum(map(eq, words, words[1:]))
        return np.append(features, FEATURES - 1), np.append(counts, repeats) / len(words)


def _fitted(texts: list[str], good: np.ndarray, settings: Fit) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on hashed features, by Adagrad."""
    shapes = Shapes()
    features = [shapes.of(t) for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(f) for f, _ in features])
    at, share = (np.concatenate([x[i] for x in features]) for i in (0, 1))
    at = at.astype(np.int64)
    weights, intercept = np.zeros(FEATURES), 0.0
    past, past_intercept = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(settings.steps):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[at] * share, len(texts)) + intercept, -30, 30))) - good
        step = np.bincount(at, error[row] * share, FEATURES) / len(texts) + 1e-5 * weights
        past += step**2
        past_intercept += error.mean() ** 2
        weights -= 10 * settings.rate * step / np.sqrt(past)
        intercept -= settings.rate * error.mean() / np.sqrt(past_intercept)
    return weights, intercept


def score(docs: DataFrame, text: str = "text", key: str = "doc_id", settings: Fit = Fit()) -> DataFrame:
    """The quality of every row of ``docs``: ``key``, ``score`` (0 to 1) and ``kept`` (at least 0.5).

    NULL texts count as empty; texts without words score 0. An empty table gives an empty result.
    """
    counted = stored(docs.groupBy(votes(F.col(text)).alias("votes")).agg(F.count("*").alias("n")), "votes").toPandas()
    weights, intercept = np.zeros(FEATURES), 0.0
    if len(counted):
        combinations = np.array(counted["votes"].tolist())
        good = dict(zip(map(tuple, combinations.tolist()), chances(combinations, counted["n"].to_numpy(), settings.rounds)))
        sample = sampled(docs, key, settings.most_documents).where(F.length(text) <= settings.most_chars)
        sample = sample.select(text, votes(F.col(text))).toArrow()
        if sample.num_rows:
            agreed = np.array([good[tuple(v)] for v in sample.column(1).to_pylist()])
            weights, intercept = _fitted(sample.column(0).to_pylist(), agreed, settings)
    model = docs.sparkSession.sparkContext.broadcast((weights, intercept))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, intercept), shapes = model.value, Shapes()
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for i, content in enumerate(batch.column(1)):
                features, share = shapes.of(content.as_py() or "")
                if len(features):
                    scores[i] = 1 / (1 + np.exp(-np.clip(weights[features.astype(np.int64)] @ share + intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["key", "score"])

    schema = f"key {dict(docs.dtypes)[key]}, score double"
    return docs.select(key, F.col(text).cast("string")).mapInArrow(scored, schema).select(
        F.col("key").alias(key), "score", (F.col("score") >= 0.5).alias("kept")
    )
