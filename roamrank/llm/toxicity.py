"""Toxicity scores from subword embeddings.

A word is the mean of the embeddings of its character n-grams, which a linear
softmax layer turns into the probability that the word is toxic.  A text is as
toxic as its most toxic word, so an insult counts as much in a long text as in
a short one.  Embeddings and layer are trained together, from labels of whole
texts.  Misspelt words that training never saw share most n-grams with known
ones and so their scores.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm import arrow

# Most labelled texts of each class that training takes; they are chosen by a hash of their text.
MAX_EXAMPLES = 2_000

BUCKETS = 1 << 18
DIMENSIONS = 8
GRAM_LENGTHS = (3, 4, 5)
# Texts that must have an n-gram before it gets an embedding.
LEAST_TEXTS = 3
STEPS = 60
LEARNING_RATE = 100.0
# Distinct words remembered in a task before the memory is emptied.
MAX_WORDS = 1_000_000


def grams(word: str) -> list[int]:
    """Buckets of a word's character n-grams, its ends marked, and of the whole word."""
    marked = f"<{word}>"
    if marked.isascii():
        marked = marked.encode()
        found = [marked[i : i + n] for n in GRAM_LENGTHS for i in range(len(marked) - n + 1)]
        return [zlib.crc32(g) % BUCKETS for g in (*found, marked)]
    found = [marked[i : i + n] for n in GRAM_LENGTHS for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g.encode()) % BUCKETS for g in (*found, marked)]


def _words(text: bytes) -> list[str]:
    return text.decode().lower().split()


@dataclass
class Model:
    """The trained layers, multiplied out: a text's score needs one number for each n-gram."""

    weights: np.ndarray
    bias: float


class _WordScores(dict):
    def __init__(self, model: Model) -> None:
        super().__init__()
        self.weights = model.weights.tolist()

    def __missing__(self, word: str) -> float:
        found = grams(word)
        score = self[word] = sum(map(self.weights.__getitem__, found)) / len(found)
        return score


def _top(scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Place of the first highest score of each stretch that starts at ``begins``."""
    most = np.repeat(np.maximum.reduceat(scores, begins), np.diff(np.r_[begins, len(scores)]))
    places = np.flatnonzero(scores == most)
    return places[np.searchsorted(places, begins)]


def train(texts: Iterable[bytes], toxic: np.ndarray, seed: int = 5) -> Model:
    """Fit embeddings and output layer to texts marked toxic (1) or not (0).

    N-grams start from how much more often toxic texts have them than others.
    Each step scores all words and corrects the most toxic one of each text.
    With only one class the model gives that class for every text.
    """
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(BUCKETS), 9.0 if len(toxic) and toxic[0] else -9.0)
    ids: dict[str, int] = {}
    # an empty word stands for a text without words
    words = [np.array([ids.setdefault(w, len(ids)) for w in dict.fromkeys(_words(t) or [""])], dtype=np.int32) for t in texts]
    flat, sizes = array("i"), np.zeros(len(ids), dtype=np.int64)
    for i, w in enumerate(ids):
        found = grams(w)
        flat.extend(found)
        sizes[i] = len(found)
    n_ids = len(ids)
    del ids
    gram = np.frombuffer(flat, dtype=np.int32)
    begins = np.cumsum(sizes) - sizes
    n_words = np.array([len(w) for w in words])
    first = np.cumsum(n_words) - n_words
    word = np.concatenate(words)

    having = np.zeros((2, BUCKETS))
    for own, label in zip(words, toxic):
        having[label, np.unique(gram[arrow.ragged(begins[own], sizes[own])])] += 1
    share = (having + 0.5) / (np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]]) + 1)
    known = having.sum(0) >= LEAST_TEXTS

    rng = np.random.default_rng(seed)
    layer = rng.normal(0, 1, DIMENSIONS)
    layer /= np.linalg.norm(layer)
    embedding = np.log(share[1] / share[0])[:, None] * layer + rng.normal(0, 0.01, (BUCKETS, DIMENSIONS))
    embedding[~known] = 0
    # each class counts half
    weight = np.where(toxic == 1, 0.5 / (toxic == 1).sum(), 0.5 / (toxic == 0).sum())
    bias = None
    for _ in range(STEPS):
        scores = np.add.reduceat((embedding @ layer)[gram], begins) / sizes
        top = _top(scores[word], first)
        z = scores[word[top]]
        bias = -np.median(z) if bias is None else bias
        wrong = weight * (1 / (1 + np.exp(-np.clip(z + bias, -30, 30))) - toxic)
        # back from the most toxic words to their n-grams
        by_word = np.bincount(word[top], weights=wrong, minlength=n_ids) / sizes
        hit = np.flatnonzero(by_word)
        by_gram = np.bincount(
            gram[arrow.ragged(begins[hit], sizes[hit])], weights=np.repeat(by_word[hit], sizes[hit]), minlength=BUCKETS
        )
        by_gram[~known] = 0
        by_layer = by_gram @ embedding
        embedding -= LEARNING_RATE * by_gram[:, None] * layer
        layer = layer - by_layer / max(1.0, np.linalg.norm(by_layer))
        bias -= 2 * wrong.sum()
    return Model(embedding @ layer, float(bias))


def _train(texts: DataFrame, examples: DataFrame) -> Model:
    """Train on ``(hash, text)``, of which ``(hash, toxic)`` names the examples: the first MAX_EXAMPLES of each class by hash.

    Only hashes are shuffled for all examples; the texts chosen are then fetched by them.
    """
    examples = examples.distinct()
    chosen = [examples.where(F.col("toxic") == label).orderBy("hash").limit(MAX_EXAMPLES) for label in (0, 1)]
    found = texts.join(F.broadcast(chosen[0].union(chosen[1])), "hash").distinct().toPandas()
    found = found.sort_values(["toxic", "hash"], kind="stable")
    return train(((t or "").encode() for t in found["text"]), found["toxic"].to_numpy(dtype=np.int64))


def _hash() -> Column:
    return F.xxhash64("text").alias("hash")


def train_on(examples: DataFrame) -> Model:
    """Train on at most MAX_EXAMPLES different texts of each class of ``(text, toxic)``; rows without a label are ignored."""
    return _train(examples.select(_hash(), "text"), examples.select(_hash(), "toxic"))


def probability(text: str, model: Model) -> Column:
    """The probability that each whole text is toxic; a null or empty text is scored as one empty word."""
    known = _WordScores(model)

    def of(column: pa.Array) -> pa.Array:
        scores = []
        for value in arrow.values(column):
            most = max(map(known.__getitem__, _words(value) or [""]))
            scores.append(1 / (1 + math.exp(-min(30.0, max(-30.0, most + model.bias)))))
            if len(known) > MAX_WORDS:
                known.clear()
        return pa.array(scores, pa.float64())

    return F.arrow_udf(of, "double")(F.col(text).cast("string"))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` of every row: the probability that its whole text is toxic."""
    return docs.select(F.col("doc_id").cast("long"), probability("text", model).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on the labelled documents that are not held out."""
    marked = labels.where(~held_out()).select("doc_id", "toxic").where("toxic is not null").distinct()
    return _train(docs.select(_hash(), "text"), docs.select("doc_id", _hash()).join(marked, "doc_id").select("hash", "toxic"))
