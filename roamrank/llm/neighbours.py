"""Nearest neighbours through stable projections and a kd-tree.

Vectors are projected to a few dimensions with normally distributed numbers, so
a squared projected distance is the squared true distance times a chi-square
variable.  A kd-tree gives a query's projected neighbours leaf by leaf, nearest
first, and each is measured on the original vectors.  The search stops once a
vector as near as the last of the best ones would have been met with
probability ``CERTAINTY``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamrank.llm import arrow
from roamrank.session import materialize

CERTAINTY = 0.98
DIMENSIONS = 8
LEAF_ROWS = 64
# Vectors under one tree, and queries that visit it together.
TREE_ROWS = 8_192
QUERY_ROWS = 1_024
SEED = 11


@cache
def stop_ratio(certainty: float = CERTAINTY, dimensions: int = DIMENSIONS) -> float:
    """The chi-square quantile for an even number of dimensions."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        tail = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (middle, high) if 1 - tail < certainty else (low, middle)
    return high


@cache
def _projection(length: int) -> np.ndarray:
    return np.random.default_rng([SEED, length]).normal(size=(length, DIMENSIONS))


@dataclass
class Tree:
    """Leaves of a kd-tree over projected vectors: their rows and the boxes around them."""

    rows: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> Tree:
        rows, open_parts = [], [np.arange(len(points))]
        while open_parts:
            part = open_parts.pop()
            if len(part) <= LEAF_ROWS:
                rows.append(part)
                continue
            own = points[part]
            order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(part) // 2)
            open_parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        return cls(rows, np.array([points[r].min(0) for r in rows]), np.array([points[r].max(0) for r in rows]))

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Least squared distance from a projected point to each leaf's box."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(1)


def nearest(tree: Tree, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the query's best ``k`` found, nearest first, ties to the smaller id."""
    gaps = tree.leaf_distances(query @ _projection(len(query)))
    order = np.argsort(gaps, kind="stable")
    best_ids, best = np.zeros(0, dtype=np.int64), np.zeros(0)
    at, step = 0, 2
    while at < len(order) and (len(best) < k or gaps[order[at]] < stop_ratio() * best[-1]):
        met = np.concatenate([tree.rows[leaf] for leaf in order[at : at + step]])
        met = met[ids[met] != own_id]
        best_ids = np.concatenate([best_ids, ids[met]])
        best = np.concatenate([best, ((vectors[met] - query) ** 2).sum(1)])
        chosen = np.lexsort((best_ids, best))[:k]
        best_ids, best = best_ids[chosen], best[chosen]
        at += step
        step = min(2 * step, 16)
    return best_ids, np.sqrt(best)


def _usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector, size)`` without vectors that are null or zero or hold null or non-finite components."""
    x = F.col("vector").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), x.alias("vector")).where("vec_id is not null")
    return rows.where(finite & F.exists("vector", lambda v: v != 0)).distinct().withColumn("size", F.size("vector"))


def _blocks(rows: DataFrame, most: int, name: str) -> DataFrame:
    """Rows gathered to blocks of about ``most`` vectors of equal length: ``(size, name, n_name, name_ids, name_vectors)``."""
    # one row for each vector length
    counts = rows.groupBy("size").agg(F.ceil(F.count("*") / most).cast("int").alias(f"n_{name}"))
    return (
        rows.join(counts, "size")
        .groupBy("size", F.pmod(F.xxhash64("vec_id"), f"n_{name}").cast("int").alias(name), f"n_{name}")
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select("size", name, f"n_{name}", F.col("rows.vec_id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_vectors"))
    )


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables have ``(vec_id, vector)``; a query never finds the row of its
    own id.  Vectors that are null, empty or zero or hold null or non-finite
    components take no part, and only vectors of equal length are compared.
    """
    # blocks are wide rows, which column batches of a written table would hold by the thousand
    trees = _blocks(materialize(_usable(vectors)), TREE_ROWS, "tree")
    asked = _blocks(materialize(_usable(queries)), QUERY_ROWS, "ask")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch.column("size")[row].as_py()
                ids, ask_ids = (arrow.whole(batch.column(c)[row].values) for c in ("tree_ids", "ask_ids"))
                there, asking = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False).reshape(-1, size) for c in ("tree_vectors", "ask_vectors")
                )
                tree = Tree.over(there @ _projection(size))
                found = [nearest(tree, there, ids, query, own, k) for own, query in zip(ask_ids, asking)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(ask_ids, [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    spark = vectors.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    # every block of queries visits every tree
    wanted = asked.select("size", "n_ask").distinct()
    visits = trees.join(wanted, "size").withColumn("ask", F.explode(F.sequence(F.lit(0), F.col("n_ask") - 1)))
    visits = visits.drop("n_ask").join(asked, ["size", "ask"]).select("size", "tree_ids", "tree_vectors", "ask_ids", "ask_vectors")
    found = visits.repartition(tasks).mapInArrow(visit, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
