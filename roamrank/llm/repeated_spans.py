"""Removing passages that repeat across documents, with suffix automata.

The words of a document that lie in a window of ``WINDOW`` words which also
starts in a document with a smaller id are removed.  Three steps find them:

1. A candidate search keeps, for each window, the smallest hash of the shorter
   runs of words in it.  Two documents that share a window share that hash.
2. Windows around shared hashes are looked up across the corpus.  The first
   document of each repeated window gives its text to a reference shard, so a
   passage is in the reference once, however many documents repeat it.
3. Each shard becomes a suffix automaton over words.  The documents that share
   windows with it stream through it, and their matching statistics (the
   longest match that ends at each word) give the spans to remove.

Hashes only choose what is compared; the automata compare the words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.llm import arrow
from roamrank.session import materialize

WINDOW = 50
# Words in the runs whose smallest hash marks a window.
RUN = 16

# Windows of reference text in one automaton, which takes about 0.5 KB a word.
SHARD_WINDOWS = 60_000
# Windows of one document that go to the same automaton.
SEGMENT_WINDOWS = 20_000
# Passages streamed through one copy of an automaton.
SHARD_PASSAGES = 2_000
# Words hashed at once, which bounds the memory that a very long text takes.
BLOCK_WORDS = 50_000
# Longer words are hashed by their digest.
LONG_WORD = 64

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. n-1 of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 19)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            power = np.full(size, base, dtype=np.uint64)
            power[0] = 1
            made.append(np.cumprod(power, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers[0][:n], _powers[1][:n]


def run_hashes(words: list[bytes], *sizes: int) -> list[np.ndarray]:
    """For each size, the hash of every run of so many consecutive words."""
    plain = [w if len(w) <= LONG_WORD else hashlib.sha256(w).digest() for w in words]
    raw = np.frombuffer(b" ".join(plain) + b" ", dtype=np.uint8)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, plain), dtype=np.int64, count=len(plain)) + 1, out=starts[1:])
    power, inverse = _powers_upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[: len(raw)], out=sums[1:])
    out = []
    for size in sizes:
        a, b = starts[: len(starts) - size], starts[size:]
        h = (sums[b] - sums[a]) * inverse[a]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(29)
        out.append(h)
    return out


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def _blocks(words: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Overlapping stretches of a text in which each window lies whole exactly once."""
    for at in range(0, len(words) - WINDOW + 1, BLOCK_WORDS):
        yield at, words[at : at + BLOCK_WORDS + WINDOW - 1]


def window_marks(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and mark (smallest hash of its runs) of every window, as signed numbers."""
    whole, marks = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)]
    for _, stretch in _blocks(words):
        windows, runs = run_hashes(stretch, WINDOW, RUN)
        whole.append(windows)
        marks.append(_slide(runs, WINDOW - RUN + 1, np.minimum))
    return np.concatenate(whole).view(np.int64), np.concatenate(marks).view(np.int64)


class SuffixAutomaton:
    """Suffix automaton over the words of several texts, which knows the first owner of each run of words.

    Texts must be added in ascending order of their owners.
    """

    def __init__(self) -> None:
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owner: list[int | None] = [None]

    def _state(self, step: dict[bytes, int], link: int, length: int, owner: int | None) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.length) - 1

    def _reach(self, p: int, word: bytes) -> int:
        """The state of p's longest run followed by ``word``; it is split off if its class holds longer runs."""
        q = self.step[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(dict(self.step[q]), self.link[q], self.length[p] + 1, self.owner[q])
        self.link[q] = clone
        while p >= 0 and self.step[p].get(word) == q:
            self.step[p][word] = clone
            p = self.link[p]
        return clone

    def add(self, words: list[bytes], owner: int) -> None:
        last = 0
        for word in words:
            if word in self.step[last]:
                last = self._reach(last, word)
                continue
            new = self._state({}, 0, self.length[last] + 1, owner)
            p = last
            while p >= 0 and word not in self.step[p]:
                self.step[p][word] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._reach(p, word)
            last = new

    def repeated(self, words: list[bytes], before: int, least: int) -> list[int]:
        """Ends of the runs of ``least`` words that an owner smaller than ``before`` has too."""
        step, link, length, owner = self.step, self.link, self.length, self.owner
        at, matched, ends = 0, 0, []
        for i, word in enumerate(words, 1):
            while at and word not in step[at]:
                at = link[at]
                matched = length[at]
            if word not in step[at]:
                continue
            at = step[at][word]
            matched += 1
            while length[link[at]] >= least:
                at = link[at]
                matched = length[at]
            if matched >= least and owner[at] < before:
                ends.append(i)
        return ends


def runs_of(sorted_numbers: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each unbroken stretch of ascending whole numbers."""
    if not len(sorted_numbers):
        return []
    cut = np.flatnonzero(np.diff(sorted_numbers) > 1)
    return list(zip(sorted_numbers[np.r_[0, cut + 1]].tolist(), sorted_numbers[np.r_[cut, len(sorted_numbers) - 1]].tolist()))


@dataclass
class Repeats:
    """What the search finds.

    A text is known by ``(doc_id, text_key)``, so rows that share an id but not their text stay apart.
    """

    #: ``(doc_id, text_key, n_words, digest)`` of every row; digest: SHA-256 of its words, joined by one space
    profiles: DataFrame
    #: ``(doc_id, text_key, n_words)`` of texts that an earlier document has too; they lose every word
    copies: DataFrame
    #: ``(doc_id, text_key, text, spans)`` of other texts that lose words; spans: half-open ranges of word positions,
    #: which may overlap
    cut: DataFrame


def _keyed(docs: DataFrame) -> DataFrame:
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def _profiles(docs: DataFrame) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, digests, marks = [], [], []
            for text in arrow.texts(batch, "text"):
                words = text.split()
                n_words.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                marks.append(np.unique(window_marks(words)[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(n_words, pa.int64()), pa.array(digests), pa.array(marks, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_words", "digest", "marks"],
            )

    return docs.mapInArrow(of, "doc_id long, text_key long, n_words long, digest string, marks array<long>")


def _windows(texts: DataFrame) -> DataFrame:
    """``(row, doc_id, start, window)`` of the windows whose mark is in the row's ``marks``."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = arrow.whole(batch.column("row")), arrow.whole(batch.column("doc_id"))
            for row, doc_id, text, marks in zip(rows, ids, arrow.texts(batch, "text"), batch.column("marks")):
                windows, own = window_marks(text.split())
                starts = np.flatnonzero(np.isin(own, arrow.whole(marks.values)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), row)), pa.array(np.full(len(starts), doc_id)), pa.array(starts.astype(np.int32)), pa.array(windows[starts])],
                    ["row", "doc_id", "start", "window"],
                )

    return texts.select("row", "doc_id", "text", "marks").mapInArrow(of, "row long, doc_id long, start int, window long")


def _passages(texts: DataFrame, claims: DataFrame) -> DataFrame:
    """``(row, doc_id, at, passage, shard, first)``: the unbroken stretches of text that each shard's windows cover.

    ``first``: 1 if the document is the first to have these windows, else 0.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = arrow.whole(batch.column("row")), arrow.whole(batch.column("doc_id"))
            for row, doc_id, text, claims in zip(rows, ids, arrow.texts(batch, "text"), batch.column("claims")):
                words = text.split()
                start, shard, first = (arrow.whole(field) for field in claims.values.flatten())
                order = np.lexsort((start, first, shard))
                start, shard, first = start[order], shard[order], first[order]
                breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(shard) != 0) | (np.diff(first) != 0))
                begins, ends = np.r_[0, breaks + 1], np.r_[breaks, len(start) - 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(begins), row)),
                        pa.array(np.full(len(begins), doc_id)),
                        pa.array(start[begins]),
                        pa.array([b" ".join(words[a : b + WINDOW]) for a, b in zip(start[begins], start[ends])], pa.binary()),
                        pa.array(shard[begins]),
                        pa.array(first[begins]),
                    ],
                    ["row", "doc_id", "at", "passage", "shard", "first"],
                )

    claims = claims.groupBy("row").agg(F.collect_list(F.struct("start", "shard", "first")).alias("claims"))
    texts = texts.select("row", "doc_id", "text").join(claims, "row")
    return texts.mapInArrow(of, "row long, doc_id long, at long, passage binary, shard long, first long")


def _match(reference: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
    """Spans of the probes that a document with a smaller id has in this shard."""
    found: list[tuple[int, int, int]] = []
    if len(reference) and len(probes):
        automaton = SuffixAutomaton()
        for doc_id, passage in reference.sort_values(["doc_id", "at"])[["doc_id", "passage"]].itertuples(index=False):
            automaton.add(passage.split(), doc_id)
        for row, doc_id, at, passage in probes[["row", "doc_id", "at", "passage"]].itertuples(index=False):
            ends = automaton.repeated(passage.split(), doc_id, WINDOW)
            found += [(row, at + a - WINDOW, at + b) for a, b in runs_of(np.array(ends, dtype=np.int64))]
    return pd.DataFrame(found, columns=["row", "start", "end"]).astype("int64")


def find_repeats(docs: DataFrame) -> Repeats:
    """Spans of words to remove from each document of ``(doc_id, text)``.

    Null and empty texts have no words and lose none.  Of equal texts, the one
    with the smallest id stays and the others lose every word, if they have a
    whole window.  Rows without a ``doc_id`` are left out.  Rows with one
    ``doc_id`` are one document's: they take nothing from each other.
    """
    spark = docs.sparkSession
    docs = _keyed(docs)
    known = materialize(_profiles(docs))
    key = ["doc_id", "text_key"]

    copied = known.where(F.col("n_words") >= WINDOW).groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copied = materialize(copied.where("first < last").select("digest", "first"))
    copies = materialize(known.select(*key, "digest", "n_words").join(copied, "digest").where("doc_id > first").select(*key, "n_words").distinct())

    marks = known.select(*key, F.xxhash64("digest").alias("words_key"), F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").agg(F.min("words_key").alias("a"), F.max("words_key").alias("b")).where("a < b").select("mark")
    hits = marks.select(*key, "mark").join(materialize(shared), "mark")
    hits = hits.groupBy(*key).agg(F.collect_set("mark").alias("marks")).join(copies, key, "left_anti")
    # the only step that moves whole texts; those without shared marks end here
    texts = materialize(docs.join(hits, key).withColumn("row", F.monotonically_increasing_id()))

    windows = _windows(texts)
    firsts = windows.groupBy("window").agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.min_by("start", "doc_id").alias("start")
    )
    segment = F.floor(F.col("start") / SEGMENT_WINDOWS).alias("segment")
    firsts = materialize(firsts.where("owner < last").select("window", "owner", segment))
    shards = firsts.count() // SHARD_WINDOWS + 1
    shard = F.pmod(F.xxhash64("owner", "segment"), F.lit(shards)).alias("shard")
    claims = windows.join(firsts, "window").select("row", "start", shard, (F.col("doc_id") == F.col("owner")).cast("int").alias("first"))
    passages = materialize(_passages(texts, claims))

    reference, probes = passages.where("first = 1").drop("row", "first"), passages.where("first = 0").drop("first").toDF("row", "doc_id", "at", "passage", "shard")
    parts = materialize(probes.groupBy("shard").agg((F.count("*") / SHARD_PASSAGES).cast("int").alias("last_part")))
    reference = reference.join(parts, "shard").select("*", F.explode(F.sequence(F.lit(0), "last_part")).alias("part"))
    probes = probes.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("row", "at"), F.col("last_part") + 1).cast("int"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    group = ["shard", "part"]
    matched = (
        reference.drop("last_part").repartition(tasks, *group).groupBy(*group)
        .cogroup(probes.drop("last_part").repartition(tasks, *group).groupBy(*group))
        .applyInPandas(_match, "row long, start long, end long")
    )
    spans = materialize(matched.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    cut = texts.select("row", *key, "text").join(spans, "row").drop("row")
    return Repeats(known.select(*key, "n_words", "digest"), copies, cut)


def _kept(words: list, spans: pa.ListScalar) -> np.ndarray:
    """True for each word outside all spans."""
    kept = np.ones(len(words), dtype=bool)
    for span in spans.as_py():
        kept[span["start"] : span["end"]] = False
    return kept


def kept_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)``: what stays of each row's text.

    ``kept_sha256`` is the lower-case SHA-256 of the kept words, joined by one space.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for text, spans in zip(arrow.texts(batch, "text"), batch.column("spans")):
                words = text.split()
                kept = _kept(words, spans)
                removed.append(len(words) - int(kept.sum()))
                digests.append(hashlib.sha256(b" ".join([words[i] for i in np.flatnonzero(kept)])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.int64()), pa.array(digests)],
                ["doc_id", "text_key", "n_removed", "kept_sha256"],
            )

    found = find_repeats(docs)
    cut = found.cut.mapInArrow(of, "doc_id long, text_key long, n_removed long, kept_sha256 string").distinct()
    emptied = found.copies.select("doc_id", "text_key", "n_words", F.sha2(F.lit("").cast("binary"), 256))
    return found.profiles.join(materialize(cut.union(emptied)), ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "digest").alias("kept_sha256"),
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns, their ``text`` without the repeated spans.

    White space between kept words stays; each removed word goes with the white
    space before it.  ``n_chars``, if there, follows the new text.  Rows without
    a ``doc_id`` and null texts come back unchanged.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(arrow.texts(batch, "text"), batch.column("spans")):
                words = text.split()
                kept, parts, at = _kept(words, spans), [], 0
                for word, stays in zip(words, kept):
                    upto = text.index(word, at) + len(word)
                    if stays:
                        parts.append(text[at:upto])
                    at = upto
                out.append(b"".join(parts).strip())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(out, pa.binary()).cast(pa.string())], ["doc_id", "text_key", "kept"]
            )

    found = find_repeats(docs)
    cut = found.cut.mapInArrow(of, "doc_id long, text_key long, kept string").distinct()
    cut = materialize(cut.union(found.copies.select("doc_id", "text_key", F.lit(""))))
    # the row travels as one value, so its columns cannot clash with those of the join
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("text_key"), F.struct(*docs.columns).alias("row"))
    changed = {"text": F.coalesce("kept", "row.text"), "n_chars": F.when(F.col("kept").isNull(), F.col("row.n_chars")).otherwise(F.char_length("kept")) if "n_chars" in docs.columns else None}
    return rows.join(cut, ["doc_id", "text_key"], "left").select(
        *[changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    )
