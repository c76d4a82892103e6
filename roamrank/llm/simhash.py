"""SimHash near-duplicates: 64-bit fingerprints compared exactly, tile by tile.

Texts are lower-cased (A-Z), cut into words at ASCII white space and into word
shingles, repeats included.  Every distinct fingerprint is compared with every
other whose population counts allow a match, by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.llm import arrow, graph
from roamrank.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Fingerprints in one tile: 256 KB, so a pair of tiles is a small row.
TILE_ROWS = 32_768
# Fingerprint pairs compared at once: their differences stay in a core's cache.
BLOCK_PAIRS = 65_536
# Shingles hashed at once, which bounds the memory that a very long text takes.
BLOCK_SHINGLES = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1, out=starts[1:])
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK_SHINGLES):
        upto = min(n, at + BLOCK_SHINGLES)
        begins, ends = starts[at:upto].tolist(), (starts[at + width : upto + width] - 1).tolist()
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(begins, ends)), dtype="<u8", count=upto - at
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; a null text has no words."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(t, shingle_words) for t in arrow.texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, fingerprint long"
    )


def _tiles(distinct: DataFrame) -> DataFrame:
    """Rows of at most about TILE_ROWS fingerprints with equal bit counts in both halves."""
    low = F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).alias("low")
    high = F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high")
    rows = distinct.select("fingerprint", "doc_id", low, high)
    # one row for each of the 33 x 33 pairs of bit counts
    parts = rows.groupBy("low", "high").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    return (
        rows.join(F.broadcast(parts), ["low", "high"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .groupBy("low", "high", "part")
        .agg(F.collect_list(F.struct("fingerprint", "doc_id")).alias("rows"))
        .select("low", "high", "part", F.col("rows.fingerprint").alias("prints"), F.col("rows.doc_id").alias("ids"))
    )


def _tile_pairs(tiles: DataFrame, max_bits: int) -> DataFrame:
    """Each pair of tiles once, without those whose bit counts differ by more than the radius."""
    steps = [
        (a, b)
        for a in range(max_bits + 1)
        for b in range(-max_bits, max_bits + 1)
        if a + abs(b) <= max_bits and (a, b) >= (0, 0)
    ]
    step = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in steps])).alias("step")
    left = tiles.select(
        F.col("prints").alias("left_prints"), F.col("ids").alias("left_ids"), F.col("part").alias("left_part"),
        "low", "high", step,
    ).withColumns({"low": F.col("low") + F.col("step.a"), "high": F.col("high") + F.col("step.b")})
    same = (F.col("step.a") == 0) & (F.col("step.b") == 0)
    return left.join(tiles, ["low", "high"]).where(~same | (F.col("left_part") <= F.col("part")))


def _links_of_tiles(a: np.ndarray, b: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever the close pairs between ``a`` and ``b`` join: at most one per fingerprint."""
    label = np.arange(len(a) + len(b))
    rows = max(1, BLOCK_PAIRS // len(b))
    differ = np.empty((rows, len(b)), dtype=np.uint64)
    bits = np.empty((rows, len(b)), dtype=np.uint8)
    for at in range(0, len(a), rows):
        n = min(rows, len(a) - at)
        np.bitwise_xor(a[at : at + n, None], b[None], out=differ[:n])
        np.bitwise_count(differ[:n], out=bits[:n])
        close = bits[:n] <= max_bits
        if close.any():
            i, j = np.nonzero(close)
            graph.merge_links(label, i + at, j + len(a))
    moved = np.flatnonzero(label != np.arange(len(label)))
    return ids[moved], ids[label[moved]]


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(left, right)`` document links that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one document for each fingerprint.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = [batch.column(c) for c in ("left_prints", "prints", "left_ids", "ids")]
            for row in range(batch.num_rows):
                a, b, a_ids, b_ids = (arrow.whole(c[row].values) for c in cols)
                left, right = _links_of_tiles(
                    a.view(np.uint64), b.view(np.uint64), np.concatenate([a_ids, b_ids]), max_bits
                )
                yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["left", "right"])

    spark = distinct.sparkSession
    pairs = _tile_pairs(_tiles(distinct), max_bits).select("left_prints", "prints", "left_ids", "ids")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return pairs.repartition(tasks).mapInArrow(compare, "left long, right long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    without words (null ones too) share fingerprint 0 and are linked like any
    others.  Rows without a ``doc_id`` are left out; repeated rows come back as
    often as they came; columns besides ``doc_id`` and ``text`` are ignored.
    """
    marked = materialize(fingerprints(docs.where("doc_id is not null"), shingle_words))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    groups = graph.connected_components(close_links(distinct, max_bits), "left", "right")
    found = materialize(
        distinct.join(groups, F.col("doc_id") == F.col("node"), "left").select(
            "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
        )
    )
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
