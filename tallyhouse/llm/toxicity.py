"""A toxicity classifier on character n-grams.

A word is the average of the embeddings of its character n-grams, and a linear softmax over
that average says how toxic it is. Embeddings and softmax are trained together in numpy.
Unseen spellings share most n-grams with the words they imitate and so their vectors.

Labels belong to whole documents, while a few words make a document toxic. So a document
scores as its most toxic word, and training alternates: each toxic document's label goes to
the word that now scores highest in it, all words of other documents are examples of harmless
ones. A long document is not diluted this way.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import sampled

#: Lengths of the n-grams, hashed into so many vectors of so many dimensions.
NGRAMS, BUCKETS, DIMENSIONS = (3, 4, 5), 1 << 17, 8

#: Word scores a worker remembers.
CACHED_WORDS = 1_000_000

WORDS = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Training:
    """``most_documents`` bounds the labelled sample that is fetched, half of it for each label;
    longer texts than ``most_chars`` are left out of the sample."""

    most_documents: int = 12_000
    most_chars: int = 20_000
    rounds: int = 4
    epochs: int = 2
    batch: int = 4096
    rate: float = 0.5


@dataclass(frozen=True)
class Model:
    """Log-odds of toxicity: ``values`` per n-gram, averaged over a word; ``scale`` and ``shift``
    turn a document's highest into its own."""

    values: np.ndarray
    scale: float
    shift: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        grams, word = ngrams(words)
        count = np.bincount(word, minlength=len(words))
        return np.bincount(word, self.values[grams], len(words)) / np.maximum(count, 1)

    def chance(self, highest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * highest + self.shift, -30, 30)))


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all words, their ends marked, and the number of the word of each."""
    text = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    grams, owners = [], []
    for n in NGRAMS:
        m = max(len(text) - n + 1, 0)
        value = np.full(m, n, np.uint32)
        for i in range(n):
            value = (value ^ text[i : i + m]) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
        whole = word[:m] == word[n - 1 : n - 1 + m]
        grams.append(value[whole] % BUCKETS)
        owners.append(word[:m][whole])
    return np.concatenate(grams), np.concatenate(owners)


def _epoch(embeddings, softmax, sums, grams, first, labels, weights, order, settings) -> None:
    """One pass of stochastic gradient descent with per-parameter step sizes, in place."""
    for at in range(0, len(order), settings.batch):
        words = order[at : at + settings.batch]
        sizes = first[words + 1] - first[words]
        owner = np.repeat(np.arange(len(words)), sizes)
        gram = grams[np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[words][owner]]
        share = 1 / np.maximum(sizes, 1)
        mean = np.stack([np.bincount(owner, embeddings[gram, d], len(words)) for d in range(DIMENSIONS)], 1) * share[:, None]
        logits = mean @ softmax
        chances = np.exp(logits - logits.max(1, keepdims=True))
        chances /= chances.sum(1, keepdims=True)
        error = (chances - np.eye(2)[labels[words]]) * weights[words][:, None]
        touched, place = np.unique(gram, return_inverse=True)
        back = (error @ softmax.T) * share[:, None]
        step = np.stack([np.bincount(place, back[owner, d], len(touched)) for d in range(DIMENSIONS)], 1)
        for parameter, gradient, rows, past in ((embeddings, step, touched, sums[0]), (softmax, mean.T @ error, slice(None), sums[1])):
            past[rows] += gradient**2
            parameter[rows] -= settings.rate * gradient / np.sqrt(past[rows] + 1e-8)


def _calibrated(highest: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic regression of the labels on the scores."""
    x, theta = np.stack([highest, np.ones_like(highest)], 1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (p - toxic) + 0.1 * theta
        theta -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    return float(theta[0]), float(theta[1])


def train(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
    settings: Training = Training(),
) -> Model:
    """Fit a model to a bounded sample of the documents that ``labels`` marks (``label`` 0 or 1).

    The sample is drawn from the labels, so only its own texts leave their place; it has at most
    a tenth more than ``settings.most_documents`` rows and is broadcast. Rows with a NULL label or
    text are passed over. Without documents of both labels the model finds nothing toxic.
    """
    half = lambda value: sampled(labels.select(key, label).where(F.col(label) == value), key, settings.most_documents // 2)
    sample = (
        docs.select(key, text).where(F.length(text) <= settings.most_chars)
        .join(F.broadcast(half(0).unionByName(half(1))), key).select(label, text).toArrow()
    )
    toxic = sample.column(0).to_numpy().astype(int)
    number: dict[str, int] = {}
    documents = [
        np.array([number.setdefault(w, len(number)) for w in set(WORDS.findall(t.as_py().lower()))] or [-1])
        for t in sample.column(1)
    ]
    del sample
    if len(set(toxic)) < 2 or not number:
        return Model(np.zeros(BUCKETS, np.float32), 0.0, -30.0)
    grams, owner = ngrams(list(number))
    grams = grams[np.argsort(owner, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(number)))])
    flat, sizes = np.concatenate(documents), [len(d) for d in documents]
    in_toxic, known = np.repeat(toxic, sizes), flat >= 0
    harmless = np.bincount(flat[known & (in_toxic == 0)], minlength=len(number))
    guilty = np.bincount(flat[known & (in_toxic == 1)], minlength=len(number))
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    random = np.random.default_rng(7)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2))
    sums = np.zeros_like(embeddings), np.zeros_like(softmax)
    for _ in range(settings.rounds):
        labels = (guilty > harmless).astype(int)
        counts = np.where(labels, guilty, harmless)
        weights = np.sqrt(counts)
        weights[labels == 1] *= weights[labels == 0].sum() / max(weights[labels == 1].sum(), 1) / 4
        weights = np.minimum(weights, 50.0)
        used = np.flatnonzero(counts)
        for _ in range(settings.epochs):
            _epoch(embeddings, softmax, sums, grams, first, labels, weights, random.permutation(used), settings)
        values = embeddings @ (softmax[:, 1] - softmax[:, 0])
        score = np.append(np.bincount(np.repeat(np.arange(len(number)), np.diff(first)), values[grams], len(number)) / np.maximum(np.diff(first), 1), -30.0)
        highest = np.maximum.reduceat(score[flat], starts)
        top = flat[(score[flat] == np.repeat(highest, sizes)) & (in_toxic == 1) & known]
        guilty = np.bincount(top, minlength=len(number))
    return Model(values.astype(np.float32), *_calibrated(np.maximum(highest, -30), toxic))


def score(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every row of ``docs``; a text without words scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, cache = shared.value, {}
        for batch in batches:
            highest = np.full(batch.num_rows, -np.inf)
            for i, content in enumerate(batch.column(1)):
                words = set(WORDS.findall((content.as_py() or "").lower()))
                if not words:
                    continue
                if new := [w for w in words if w not in cache]:
                    if len(cache) > CACHED_WORDS:
                        cache.clear()
                        new = list(words)
                    cache.update(zip(new, found.word_scores(new).tolist()))
                highest[i] = max(map(cache.__getitem__, words))
            chance = np.where(np.isfinite(highest), found.chance(np.nan_to_num(highest, neginf=-30)), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], names=[key, "score"])

    return docs.select(key, F.col(text).cast("string")).mapInArrow(scored, f"`{key}` {dict(docs.dtypes)[key]}, score double")
