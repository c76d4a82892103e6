"""Scoring texts by the difference of two language models.

One model is fitted to target texts, the other to the whole corpus.  Both count
words and share one open vocabulary: a word has its own probability, mixed with
the probability of its spelling under a byte-trigram model, so a word that one
side never had is still scored.  A text whose words the target model predicts
better than the background model resembles the target.

Word counts grow with the corpus and stay in Spark: texts are dealt to blocks, a
block tells its distinct words once, and gets their counts in the whole corpus back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank.llm import arrow
from roamrank.llm.repeated_spans import run_hashes
from roamrank.session import materialize

# Weight of the shorter context, in counts.
BACK_OFF = 5.0
# Share of a model's size that its spelling model weighs.
SPELLED = 0.1
# Bytes counted at once.
BLOCK_BYTES = 1 << 22
# Text that is dealt to one block of documents.
DEALT_BYTES = 1 << 23

# Letters in lower case, digits as 0, control characters as spaces.
FOLD = bytes(32 if b < 32 else 48 if 48 <= b < 58 else b + 32 if 65 <= b < 91 else b for b in range(256))
TOKEN = np.unique(np.frombuffer(FOLD, dtype=np.uint8), return_inverse=True)[1]
VOCABULARY = int(TOKEN.max()) + 1


def trigrams(text: bytes) -> np.ndarray:
    """Number of each byte's trigram; two spaces stand before the text."""
    token = TOKEN[np.frombuffer(b"  " + text, dtype=np.uint8)].astype(np.int32)
    return (token[:-2] * VOCABULARY + token[1:-1]) * VOCABULARY + token[2:]


def count_trigrams(docs: DataFrame) -> np.ndarray:
    """Trigram counts of all texts, as a table of VOCABULARY ** 3 numbers."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(texts: list[bytes]) -> pa.RecordBatch:
            found = np.bincount(np.concatenate([trigrams(t) for t in texts]))
            there = np.flatnonzero(found)
            return pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(found[there])], ["gram", "n"])

        waiting, size = [], 0
        for batch in batches:
            for text in arrow.texts(batch, "text"):
                for at in range(0, len(text), BLOCK_BYTES):
                    # trigrams over a block's border are counted with the block after it
                    waiting.append(text[at : at + BLOCK_BYTES])
                    size += len(waiting[-1])
                    if size >= BLOCK_BYTES:
                        yield told(waiting)
                        waiting, size = [], 0
        if waiting:
            yield told(waiting)

    counts = docs.select(F.col("text").cast("string")).mapInArrow(of, "gram int, n long")
    counts = counts.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(VOCABULARY**3)
    table[counts["gram"]] = counts["n"]
    return table


def losses(counts: np.ndarray, size: float) -> np.ndarray:
    """Loss of each trigram's last token in nats, with counts scaled to ``size`` tokens in all."""
    n3 = counts.reshape(VOCABULARY, VOCABULARY, VOCABULARY) * (size / max(1.0, counts.sum()))
    n2 = n3.sum(0)
    n1 = n2.sum(0)
    p1 = (n1 + 1) / (n1.sum() + VOCABULARY)
    p2 = (n2 + BACK_OFF * p1) / (n2.sum(1, keepdims=True) + BACK_OFF)
    p3 = (n3 + BACK_OFF * p2[None]) / (n3.sum(2, keepdims=True) + BACK_OFF)
    return -np.log(p3).astype(np.float32).ravel()


def _words(texts: Iterator[bytes]) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct folded words of some texts, and each text as places in that list."""
    places: dict[bytes, int] = {}
    told = [np.array([places.setdefault(w, len(places)) for w in text.translate(FOLD).split()], dtype=np.int64) for text in texts]
    return list(places), told


def _hashes(words: list[bytes]) -> np.ndarray:
    return run_hashes(words, 1)[0].view(np.int64)


def _dealt_words(dealt: DataFrame) -> DataFrame:
    """``(block, word, n, n_target)``: how often each block has each word, named by its 64-bit hash."""

    def of(block: pa.Table) -> pa.Table:
        words, told = _words(arrow.texts(block, "text"))
        n = np.bincount(np.concatenate(told), minlength=len(words))
        number = np.full(len(words), block["block"][0].as_py(), dtype=np.int32)
        return pa.table({"block": number, "word": _hashes(words), "n": n, "n_target": np.zeros_like(n)})

    return dealt.groupBy("block").applyInArrow(of, "block int, word long, n long, n_target long")


def _target_words(target: DataFrame) -> DataFrame:
    """The same of the target texts, which belong to no block."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, told = _words(arrow.texts(batch, "text"))
            n = np.bincount(np.concatenate(told), minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(words)), pa.array(n)], ["word", "n_target"])

    counts = target.select(F.col("text").cast("string")).mapInArrow(of, "word long, n_target long")
    counts = counts.groupBy("word").agg(F.sum("n_target").alias("n_target"))
    return counts.select(F.lit(None).cast("int").alias("block"), "word", F.lit(0).cast("long").alias("n"), "n_target")


def _n_words(counts: np.ndarray) -> float:
    """Words behind a table of trigram counts: each starts after a space."""
    after_space = counts.reshape(VOCABULARY, VOCABULARY, VOCABULARY)[:, TOKEN[32]]
    return max(1.0, after_space.sum() - after_space[:, TOKEN[32]].sum())


def _deal(docs: DataFrame) -> DataFrame:
    """``(block, doc_id, text)`` with about DEALT_BYTES of text in each block."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // DEALT_BYTES + 1)).cast("int").alias("block"), "doc_id", "text")


def spelling_losses(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """Loss of each word's letters and the space after it."""
    if not words:
        return np.zeros(0)
    sizes = np.array([len(w) + 1 for w in words])
    return np.add.reduceat(table[trigrams(b" ".join(words) + b" ")].astype(float), np.cumsum(sizes) - sizes)


def word_losses(counts: np.ndarray, total: float, spelling: np.ndarray) -> np.ndarray:
    """Loss in nats of words with these counts out of ``total``, mixed with their spelling."""
    with np.errstate(divide="ignore"):
        return np.log(total * (1 + SPELLED)) - np.logaddexp(np.log(counts), np.log(total * SPELLED) - spelling)


def contrast(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, target_loss, background_loss, score)`` of every row of ``(doc_id, text)``.

    Losses are means per word; ``score`` is the target loss less the background
    loss, so smaller means closer to ``target``.  The background is all of
    ``docs``, scaled to the size of the target.  Texts without words have
    losses and score 0.
    """
    target = materialize(target.select("text"))
    wanted, background = count_trigrams(target), count_trigrams(docs)
    size = max(1.0, wanted.sum())
    # two tables of VOCABULARY ** 3 small numbers, whatever the input
    tables = docs.sparkSession.sparkContext.broadcast((losses(wanted, size), losses(background, size)))

    dealt = _deal(docs)
    n_all, n_target = _n_words(background), _n_words(wanted)
    # a word has one row for each block that has it
    same = Window.partitionBy("word")
    told = _dealt_words(dealt).union(_target_words(target)).select(
        "block", "word", *[F.sum(n).over(same).alias(n) for n in ("n", "n_target")]
    ).where("block is not null")

    def of(block: pa.Table, known: pa.Table) -> pa.Table:
        words, told = _words(arrow.texts(block, "text"))
        order = np.argsort(known["word"].to_numpy())
        at = order[np.searchsorted(known["word"].to_numpy(), _hashes(words), sorter=order)] if words else order
        scales = (("n_target", 1.0), ("n", n_target / n_all))
        by_word = [
            word_losses(known[name].to_numpy()[at] * scale, n_target, spelling_losses(words, table))
            for (name, scale), table in zip(scales, tables.value)
        ]
        means = [np.array([loss[t].mean() if len(t) else 0.0 for t in told]) for loss in by_word]
        return pa.table(
            {
                "doc_id": block["doc_id"], "n_tokens": np.array([len(t) for t in told], dtype=np.int64),
                "target_loss": means[0], "background_loss": means[1], "score": means[0] - means[1],
            }
        )

    return dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        of, "doc_id long, n_tokens long, target_loss double, background_loss double, score double"
    )
