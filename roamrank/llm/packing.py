"""Packing documents into training windows of a fixed number of tokens.

Whole windows are cut from long documents.  What remains of each document is
packed by its length alone: combinations of up to four lengths that fill a
window exactly are enumerated, non-negative least squares fits their repeat
counts to the histogram of lengths, and the counts are rounded down.  The
documents left over are laid end to end and cut at window borders, so only the
last window of all can have a gap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank.llm import arrow, word_encoder
from roamrank.session import materialize

WINDOW_TOKENS = 4096
SEPARATOR_ID = 2

# Lengths are numbered in so many groups each, so that a length which very many documents have is shared out.
LENGTH_GROUPS = 32
# Most frequent lengths from which combinations of three and four are formed.
TRIPLE_LENGTHS, QUAD_LENGTHS = 160, 40
FIT_STEPS = 300
# Texts encoded at once.
BLOCK_TEXTS = 256


def combinations(counts: np.ndarray) -> np.ndarray:
    """Rows of up to four lengths with documents that fill a window exactly, padded with 0."""
    window = len(counts)
    there = np.flatnonzero(counts)
    frequent = there[np.argsort(-counts[there], kind="stable")]
    rows = [np.zeros((0, 4), dtype=np.int64)]
    for free, most in ((1, window), (2, TRIPLE_LENGTHS), (3, QUAD_LENGTHS)):
        chosen = np.array(list(combinations_with_replacement(frequent[:most].tolist(), free)), dtype=np.int64).reshape(-1, free)
        last = window - chosen.sum(1)
        fits = (last > 0) & (counts[np.clip(last, 0, window - 1)] > 0)
        found = np.sort(np.column_stack([chosen[fits], last[fits]]), axis=1)
        rows.append(np.pad(found, ((0, 0), (3 - free, 0))))
    return np.unique(np.concatenate(rows), axis=0)


def repeat_counts(counts: np.ndarray, combos: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often each combination is used so that lengths are used as often as they occur.

    Solved by projected gradient steps with momentum.
    """
    target = counts.astype(float)
    used = np.bincount(combos.ravel(), minlength=len(counts)).astype(float)
    used[0] = 0
    # bound of the largest eigenvalue of A'A: the largest row sum times the largest column sum of A
    step = 1 / max(1.0, 4 * used.max())
    x = np.zeros(len(combos))
    ahead, t = x, 1.0
    for _ in range(FIT_STEPS):
        fit = np.bincount(combos.ravel(), weights=np.repeat(ahead, 4), minlength=len(counts)) - target
        fit[0] = 0
        new = np.maximum(0, ahead - step * fit[combos].sum(1))
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    return x


@dataclass
class Plan:
    """Where the n-th document of each length goes; its size depends on the window alone."""

    keys: np.ndarray  #: length << 40 | number of the first document, ascending
    until: np.ndarray  #: number after the last document
    sequence: np.ndarray  #: sequence of the first document; the next one goes to the next sequence
    offset: np.ndarray
    used: np.ndarray  #: by length: documents that combinations take
    rest: np.ndarray  #: by length: place of the first document left over, when those are laid end to end
    n_filled: int  #: sequences that combinations fill
    n_sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First sequence and offset there of documents given by length and number."""
        window = len(self.used)
        over = self.rest[length] + (number - self.used[length]) * length
        sequence, offset = self.n_filled + over // window, over % window
        planned = number < self.used[length]
        at = np.searchsorted(self.keys, (length[planned] << 40) | number[planned], side="right") - 1
        sequence[planned] = self.sequence[at] + number[planned] - (self.keys[at] & ((1 << 40) - 1))
        offset[planned] = self.offset[at]
        return sequence, offset


def plan_windows(counts: np.ndarray) -> Plan:
    """Plan for ``counts[n]`` documents of each length n below the window's."""
    window = len(counts)
    combos = combinations(counts)
    wanted = np.floor(repeat_counts(counts, combos) + 1e-6).astype(np.int64)
    used = np.zeros(window, dtype=np.int64)
    slots, n_filled = [], 0
    for i in np.argsort(-wanted, kind="stable"):
        if not wanted[i]:
            break
        lengths, each = np.unique(combos[i][combos[i] > 0], return_counts=True)
        times = int(min(wanted[i], ((counts[lengths] - used[lengths]) // each).min()))
        if times <= 0:
            continue
        offset = 0
        for length in combos[i][combos[i] > 0].tolist():
            slots.append((length << 40 | int(used[length]), int(used[length]) + times, n_filled, offset))
            used[length] += times
            offset += length
        n_filled += times
    left = (counts - used) * np.arange(window)
    keys, until, sequence, offsets = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4).T
    return Plan(keys, until, sequence, offsets, used, np.cumsum(left) - left, n_filled, n_filled - int(-left.sum() // window))


def _encoded(docs: DataFrame, tokenizer: str, window: int) -> DataFrame:
    """``(doc_id, doc_tokens, rest, share, ids)``: each document's ids, their count, and the count past whole windows."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder.encoder(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_TEXTS):
                batch = whole.slice(at, BLOCK_TEXTS)
                end = np.array([SEPARATOR_ID], dtype=encoder.dtype)
                ids = [np.concatenate([x, end]) for x in encoder.encode(list(arrow.texts(batch, "text")))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([x.itemsize for x in ids], pa.int32()),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                    ],
                    ["doc_id", "doc_tokens", "id_bytes", "ids"],
                )

    made = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, doc_tokens long, id_bytes int, ids binary"
    )
    return made.withColumns(
        {"rest": F.col("doc_tokens") % window, "share": F.pmod(F.xxhash64("doc_id", "doc_tokens"), F.lit(LENGTH_GROUPS)).cast("int")}
    )


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file whose words encode by
    themselves; every document ends with a separator id, so a null or empty
    text gives one token.  Returns ``(doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset)``.  Pieces of a document follow each other
    without gap, and so do pieces of a sequence.  Repeated rows are packed as
    often as they come; a null ``doc_id`` is kept.
    """
    encoded = materialize(_encoded(docs, tokenizer, window))
    # at most window x LENGTH_GROUPS rows, whatever the input
    groups = encoded.groupBy("rest", "share").agg(F.count("*").alias("n"), F.max("doc_tokens").alias("longest")).toPandas()
    counts = np.zeros((window, LENGTH_GROUPS), dtype=np.int64)
    counts[groups["rest"], groups["share"]] = groups["n"]
    before = np.cumsum(counts, axis=1) - counts
    in_shorter = np.cumsum(counts.sum(1)) - counts.sum(1)
    most_whole = int(groups["longest"].max() // window) if len(groups) else 0
    lengths = counts.sum(1)
    lengths[0] = 0
    plan = plan_windows(lengths)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, share, number = (arrow.whole(batch.column(c)) for c in ("rest", "share", "number"))
            number = number - 1 + before[rest, share]
            sequences, offsets = plan.place(rest, number)
            own = plan.n_sequences + (in_shorter[rest] + number) * most_whole
            rows = []
            tokens = arrow.whole(batch.column("doc_tokens"))
            for i, (raw, size) in enumerate(zip(batch.column("ids"), batch.column("id_bytes"))):
                ids = np.frombuffer(raw.as_buffer(), dtype=f"<u{size.as_py()}").astype("<u4")
                whole = len(ids) // window
                pieces = [(k * window, window, int(own[i]) + k, 0) for k in range(whole)]
                if rest[i]:
                    start, room = whole * window, window - int(offsets[i])
                    first = min(int(rest[i]), room)
                    pieces.append((start, first, int(sequences[i]), int(offsets[i])))
                    if first < rest[i]:
                        pieces.append((start + first, int(rest[i]) - first, int(sequences[i]) + 1, 0))
                rows += [(i, a, n, zlib.crc32(ids[a : a + n]), s, o) for a, n, s, o in pieces]
            at, start, length, crc, sequence, offset = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), *map(pa.array, (start, length, crc, tokens[at], sequence, offset))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    numbered = encoded.withColumn("number", F.row_number().over(Window.partitionBy("rest", "share").orderBy("doc_id")))
    return numbered.mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
