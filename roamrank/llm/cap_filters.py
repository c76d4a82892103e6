"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it takes the vectors that lean towards it by more than
a threshold.  Directions are the products of two small random codes: a rotated
vector is cut in two halves, and a direction is a code word for each half.  Its
score is the sum of two numbers, so all directions above the threshold are
listed from two short tables.  Vectors that share a filter are compared in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.llm import arrow, graph
from roamrank.session import materialize

MIN_COSINE = 0.9

# With these, a pair at the least cosine shares a filter in over 99 of 100 cases; closer pairs more often.
CODES = 4
CODE_WORDS = 64
# A vector's lean towards a random direction shrinks with the root of its length, so the threshold does too; short vectors
# have few directions close to them and keep a fixed one.
LEAN = 0.35
LEAN_OF_LONG = 2.8
# Vectors of one filter that are compared as a block.
BLOCK_ROWS = 2_048


@lru_cache(maxsize=4)
def _code(dimension: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each product code, the rotation and the code words of both halves."""
    made = []
    for seed in range(CODES):
        rng = np.random.default_rng([seed, dimension])
        rotation = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
        halves = []
        for size in (dimension - dimension // 2, dimension // 2):
            words = rng.normal(size=(CODE_WORDS, size))
            halves.append(words / np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-300) / np.sqrt(2))
        made.append((rotation, *halves))
    return made


def filters_of(units: np.ndarray) -> list[np.ndarray]:
    """Ascending numbers of the filters that take each unit vector; the best one of each code is always among them."""
    per_code = CODE_WORDS * CODE_WORDS
    lean = min(LEAN, LEAN_OF_LONG / np.sqrt(units.shape[1]))
    taken = []
    for number, (rotation, left, right) in enumerate(_code(units.shape[1])):
        turned = units @ rotation
        cut = left.shape[1]
        a, b = turned[:, :cut] @ left.T, turned[:, cut:] @ right.T
        # a word of the left half can only take part if the best of the right half lifts it over the threshold
        least = np.minimum(lean, a.max(1) + b.max(1))[:, None]
        row, i = np.nonzero(a + b.max(1, keepdims=True) >= least)
        at, j = np.nonzero(a[row, i][:, None] + b[row] >= least[row])
        taken.append((row[at], number * per_code + i[at] * CODE_WORDS + j))
    rows, numbers = (np.concatenate(x) for x in zip(*taken))
    order = np.lexsort((numbers, rows))
    return np.split(numbers[order].astype("<i4"), np.cumsum(np.bincount(rows, minlength=len(units)))[:-1])


def unit_vectors(vectors: list[list[float | None] | None]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors (neither null nor zero, all components finite) and their unit vectors by length."""
    usable, units = [], []
    for i, vector in enumerate(vectors):
        x = np.array(vector if vector else [np.nan], dtype=float)
        most = np.abs(x).max()
        if np.isfinite(most) and most > 0:
            x = x / most
            usable.append(i)
            units.append(x / np.linalg.norm(x))
    return usable, units


def _packed(vector: list[float]) -> bytes:
    """The components in single precision if that loses nothing, else in double."""
    exact = np.array(vector)
    with np.errstate(over="ignore"):
        short = exact.astype("<f4")
    return (short if (short == exact).all() else exact).tobytes()


def _units(packed: list[bytes], size: int) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = np.array([np.frombuffer(p, dtype="<f4" if len(p) == 4 * size else "<f8") for p in packed], dtype=float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, size, packed)`` of the usable vectors."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("vector").to_pylist()
            places, _ = unit_vectors(given)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(places, pa.int64())),
                    pa.array([len(given[k]) for k in places], pa.int32()),
                    pa.array([_packed(given[k]) for k in places], pa.binary()),
                ],
                ["vec_id", "size", "packed"],
            )

    return vectors.mapInArrow(of, "vec_id long, size int, packed binary")


def _filtered(vectors: DataFrame) -> DataFrame:
    """``(vec_id, copies, size, packed, filters)`` for vectors with all but the last."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = arrow.whole(batch.column("size"))
            for size in np.unique(sizes).tolist():
                same = batch.take(pa.array(np.flatnonzero(sizes == size)))
                filters = filters_of(_units(same.column("packed").to_pylist(), size))
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array(filters, pa.list_(pa.int32()))], [*same.schema.names, "filters"])

    schema = "vec_id long, copies long, size int, packed binary, filters array<int>"
    return vectors.select("vec_id", "copies", "size", "packed").mapInArrow(of, schema)


def _compare(a: dict, b: dict, own: int, same: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of two blocks of filter ``own``: ids, links that no smaller filter has found, and a linked id each.

    A link to a vector counts once for each of its copies.
    """
    ids = np.concatenate([a["ids"], b["ids"]])
    close = a["units"] @ b["units"].T >= min_cosine
    if same:
        np.fill_diagonal(close, False)
    rows, cols = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
    if not len(rows):
        return ids[:0], ids[:0], ids[:0]
    close = close[np.ix_(rows, cols)]
    label = np.arange(len(ids))
    i, j = np.nonzero(close)
    graph.merge_links(label, rows[i], cols[j] + (0 if same else len(a["ids"])))
    smaller = [[x[x < own] for x in (side["filters"][k] for k in chosen)] for side, chosen in ((a, rows), (b, cols))]
    numbers = np.unique(np.concatenate([*smaller[0], *smaller[1]]))
    if len(numbers):
        has = [np.zeros((len(part), len(numbers)), dtype=np.float32) for part in smaller]
        for table, part in zip(has, smaller):
            table[np.repeat(np.arange(len(part)), [len(x) for x in part]), np.searchsorted(numbers, np.concatenate(part))] = 1
        close &= has[0] @ has[1].T == 0
    links = np.zeros(len(ids), dtype=np.int64)
    links[rows] += close @ b["copies"][cols]
    if not same:
        links[cols + len(a["ids"])] += a["copies"][rows] @ close
    told = np.flatnonzero((links > 0) | (label != np.arange(len(ids))))
    return ids[told], links[told], ids[label[told]]


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for ``(vec_id, vector)``.

    ``n_links`` counts the other vectors found with at least ``min_cosine``;
    ``component_id`` is the smallest ``vec_id`` reachable over links.  Vectors
    that are null, empty or zero, or hold null or non-finite components, link
    with nothing; neither do vectors of different length.  Rows without a
    ``vec_id`` are left out.  An id names one vector: of rows with equal ids one
    counts, by the smallest digest if their vectors differ.
    """
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
    usable = materialize(_usable(vectors).withColumn("digest", F.sha2("packed", 256)))
    # equal vectors are compared once, under their smallest id
    members = usable.groupBy("vec_id").agg(F.min("digest").alias("digest"))
    copied = materialize(members.groupBy("digest").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    members = materialize(members.join(copied, "digest"))
    firsts = usable.join(members.where("vec_id = first"), ["vec_id", "digest"]).dropDuplicates(["vec_id"])
    filtered = materialize(_filtered(firsts))
    taken = filtered.select("vec_id", "copies", "size", "packed", "filters", F.posexplode("filters").alias("at", "filter"))
    # one row for each of the CODES x CODE_WORDS x CODE_WORDS filters and each vector length
    parts = taken.groupBy("filter", "size").agg(F.count("*").alias("n")).where("n > 1")
    parts = materialize(parts.select("filter", "size", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("parts")))
    blocks = (
        taken.join(F.broadcast(parts), ["filter", "size"])
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
        .groupBy("filter", "size", "part", "parts")
        .agg(F.collect_list(F.struct("vec_id", "copies", "packed", F.slice("filters", 1, F.col("at")).alias("filters"))).alias("rows"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def side(rows: pa.ListScalar, size: int) -> dict:
            ids, copies, packed, filters = rows.values.flatten()
            return {
                "ids": arrow.whole(ids),
                "copies": arrow.whole(copies),
                "units": _units(packed.to_pylist(), size),
                "filters": [arrow.whole(f.values) for f in filters],
            }

        for batch in batches:
            found = []
            for own, size, part, other, rows, others in zip(*(batch.column(c) for c in columns)):
                a = side(rows, size.as_py())
                same = part.as_py() == other.as_py()
                found.append(_compare(a, a if same else side(others, size.as_py()), own.as_py(), same, min_cosine))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], ["vec_id", "links", "linked"]
            )

    first = blocks.select("filter", "size", "part", "rows", F.explode(F.sequence(F.col("part"), F.col("parts") - 1)).alias("other"))
    second = blocks.select("filter", "size", F.col("part").alias("other"), F.col("rows").alias("others"))
    alone = first.where("part = other").withColumn("others", F.array().cast(second.schema["others"].dataType))
    pairs = first.where("part < other").join(second, ["filter", "size", "other"])
    columns = ["filter", "size", "part", "other", "rows", "others"]
    schema = "vec_id long, links long, linked long"
    found = materialize(alone.select(*columns).union(pairs.select(*columns)).mapInArrow(compare, schema))
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    groups = graph.connected_components(found, "vec_id", "linked").withColumnRenamed("node", "first")
    linked = members.join(counts, "first", "left").join(groups, "first", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    return vectors.select("vec_id").distinct().join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
