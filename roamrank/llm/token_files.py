"""Token files: the token ids of many documents, compressed, in blocks that any task can read by itself.

A token file is a folder with two Parquet tables.  ``frequencies`` says how
often each id occurs, in parts of 2^20.  ``blocks`` has one row for each run of
whole documents in ascending order: where it starts, its documents' ids and
lengths, and its payload, which holds the token ids in an asymmetric numeral
system.  All blocks share the frequencies, so a frequent id takes few bits in
every block and no block needs another one.

In a block, ids are dealt over ``LANES`` coder states, whose output words are
interleaved; numpy moves all states at once.  Every ``SEGMENT`` ids a
checkpoint keeps the states, so that a reader can start there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamrank.llm import arrow
from roamrank.llm.word_encoder import encoder
from roamrank.session import materialize

# Frequencies add up to 2 ** SCALE.
SCALE = 20
# States stay in [LOW, LOW << 32); what exceeds that is written in words of 32 bits.
LOW = 1 << 31
LANES = 2048
SEGMENT = 256 * LANES
# A block is closed by the document that brings it to this many ids.
BLOCK_IDS = 2 * SEGMENT
# Blocks that a reader has in memory at a time.
BLOCKS_AT_ONCE = 8

BLOCK_SCHEMA = (
    "part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "states binary, words binary, segment_words array<long>, checksum long"
)


class Coder:
    """Writes and reads ids whose frequencies are known; ``frequencies[id]`` add up to ``2 ** SCALE``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.size = frequencies.astype(np.uint64)
        self.begin = np.cumsum(self.size) - self.size
        self.id_at = np.repeat(np.arange(len(frequencies)), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """States at the start of each segment, the words of all segments, and the number of words of each."""
        state = np.full(LANES, LOW, dtype=np.uint64)
        states, words, counts = [], [], []
        for begin in range((max(len(ids), 1) - 1) // SEGMENT * SEGMENT, -1, -SEGMENT):
            segment, count = ids[begin : begin + SEGMENT].astype(np.int64), 0
            sizes, begins = self.size[segment], self.begin[segment]
            limits, rest = sizes << np.uint64(63 - SCALE), np.uint64(1 << SCALE) - sizes
            for at in range((max(len(segment), 1) - 1) // LANES * LANES, -1, -LANES):
                row = slice(at, at + LANES)
                x = state[: len(segment) - at]
                full = np.flatnonzero(x >= limits[row])
                out = x[full]
                words.append(out.astype(np.uint32))
                count += len(out)
                x[full] = out >> np.uint64(32)
                # the new state is (x // size << SCALE) + x % size + begin
                x += x // sizes[row] * rest[row] + begins[row]
            states.append(state.copy())
            counts.append(count)
        return np.concatenate(states[::-1]), np.concatenate(words[::-1]), counts[::-1]

    def decode(self, states: np.ndarray, words: np.ndarray, n_ids: int) -> np.ndarray:
        """``n_ids`` ids from the checkpoint that ``states`` and ``words`` start at."""
        state, ids, next_word = states[:LANES].copy(), np.empty(n_ids, dtype=np.uint32), 0
        mask, scale = np.uint64((1 << SCALE) - 1), np.uint64(SCALE)
        for at in range(0, n_ids, LANES):
            x = state[: n_ids - at]
            place = x & mask
            row = self.id_at[place.view(np.int64)]
            ids[at : at + LANES] = row
            x[:] = self.size[row] * (x >> scale) + place - self.begin[row]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << np.uint64(32)) | words[next_word : next_word + len(low)]
            next_word += len(low)
        return ids


def scaled(counts: np.ndarray) -> np.ndarray:
    """Counts turned into frequencies that add up to ``2 ** SCALE``; what occurs gets at least 1."""
    total = max(int(counts.sum()), 1)
    sizes = np.where(counts > 0, np.maximum(1, (counts * (2.0**SCALE / total)).astype(np.int64)), 0)
    order = np.argsort(-sizes, kind="stable")
    excess = int(sizes.sum()) - 2**SCALE
    if excess < 0:
        sizes[order[0]] -= excess
    for i in order:
        if excess <= 0:
            break
        taken = min(excess, int(sizes[i]) // 2)
        sizes[i] -= taken
        excess -= taken
    return sizes


def checksum(*parts: bytes) -> int:
    found = 0
    for part in parts:
        found = zlib.crc32(part, found)
    return found


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, dtype: np.dtype) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``(doc_id, text)``: its token ids and ``end_id``, as values of ``dtype``.

    Each task adds rows ``(id, n)`` that say how often it met each id, so that
    nobody has to read the token ids again to count them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        total = np.zeros(words.tokenizer.get_vocab_size(), dtype=np.int64)
        for batch in batches:
            found = [np.append(ids, end_id).astype(dtype) for ids in words.encode(list(arrow.texts(batch, "text")))]
            if found:
                total += np.bincount(np.concatenate(found), minlength=len(total))
            none = pa.nulls(len(found), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([ids.tobytes() for ids in found], pa.binary()), none, none], columns)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(met), pa.int64()), pa.nulls(len(met), pa.binary()), pa.array(met), pa.array(total[met])], columns)

    columns = ["doc_id", "ids", "id", "n"]
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary, id long, n long")


def count_ids(tokens: DataFrame, n_ids: int) -> np.ndarray:
    """How often each id occurs, by the tasks' own counts; the driver gets one row for each id at most."""
    counts = np.zeros(n_ids, dtype=np.int64)
    for row in tokens.where("n is not null").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of every row of ``(doc_id, text)`` to a new token file.

    Each document's ids are followed by ``end_id``.  Documents are in ascending
    order of ``doc_id``, nulls first; rows that share an id are in the order of
    their token ids.  A null text counts as an empty one.  Other columns are ignored.
    """
    dtype = encoder(tokenizer).dtype
    tokens = materialize(token_ids(docs.select(F.col("doc_id").cast("long"), "text"), tokenizer, end_id, dtype))
    frequencies = scaled(count_ids(tokens, encoder(tokenizer).tokenizer.get_vocab_size()))
    spark = docs.sparkSession
    found = [(int(i), int(frequencies[i])) for i in np.flatnonzero(frequencies)]
    spark.createDataFrame(found, "id int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start = Coder(frequencies), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            states, words, counts = coder.encode(ids)
            row = [part, start, len(ids), doc_ids, [len(t) for t in texts], states.astype("<u8").tobytes(), words.astype("<u4").tobytes(), counts]
            row.append(checksum(*row[5:7]))
            return pa.RecordBatch.from_pylist([dict(zip(names, row))], schema=arrow_schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), arrow.values(batch.column("ids"))):
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(ids, dtype))
                size += len(texts[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    start += size
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield block()

    longs = pa.list_(pa.int64())
    types = [pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.binary(), pa.binary(), longs, pa.int64()]
    names = [column.split()[0] for column in BLOCK_SCHEMA.split(", ")]
    arrow_schema = pa.schema(list(zip(names, types)))
    ordered = tokens.where("ids is not null").select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    written = ordered.mapInArrow(blocks, BLOCK_SCHEMA).write
    # a reader holds a whole row group of payloads at once; they are compressed already
    written.option("parquet.block.row.count.limit", BLOCKS_AT_ONCE).option("compression", "none").parquet(f"{path}/blocks")


def read_frequencies(spark: SparkSession, path: str) -> np.ndarray:
    """The frequency of each id; the table has one row for each id of a vocabulary at most."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    found = np.zeros(1 + max((r.id for r in rows), default=0), dtype=np.int64)
    for r in rows:
        found[r.id] = r.frequency
    return found


def read_block(coder: Coder, block: dict, begin: int = 0, end: int | None = None) -> np.ndarray:
    """Token ids ``begin`` to ``end`` of a block (all by default), decoded from the checkpoint before ``begin``."""
    if checksum(block["states"], block["words"]) != block["checksum"]:
        raise ValueError(f"damaged block at id {block['start']} of part {block['part']}")
    end = block["n_ids"] if end is None else end
    segment = begin // SEGMENT
    states = np.frombuffer(block["states"], "<u8").astype(np.uint64)[segment * LANES :]
    words = np.frombuffer(block["words"], "<u4")[sum(block["segment_words"][:segment]) :]
    return coder.decode(states, words, end - segment * SEGMENT)[begin - segment * SEGMENT :]


def read(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document of a token file.

    ``start`` counts the token ids of all documents before it.  ``ids`` are
    little-endian 32-bit values.  A damaged block fails the job.
    """
    frequencies = read_frequencies(spark, path)
    columns = ["part", "doc_id", "start", "n_tokens", "ids"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                ids, lengths = read_block(coder, block).astype("<u4"), np.array(block["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                pieces = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["part"]] * len(pieces), pa.int32()),
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(block["start"] + ends - lengths),
                        pa.array(lengths),
                        pa.array(pieces, pa.binary()),
                    ],
                    columns,
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    found = blocks.mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, ids binary")
    # one row for each task that wrote, so it may go to all readers; the token ids are not shuffled
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
