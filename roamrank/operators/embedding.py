"""Two-dimensional coordinates of areas from a neighbour-graph embedding (McInnes, Healy
and Melville, 2018), for display.

The graph and the layout run as Spark jobs:

* the k nearest neighbours of every point, found block against block with
  NumPy: a pair of blocks gives k candidates a point, and the best k of all
  blocks stay,
* fuzzy memberships exp(-(d - rho) / sigma) with sigma found per point by
  bisection over its k neighbour distances (vectorised with NumPy inside
  ``mapInPandas``), symmetrised as a + b - ab,
* a start from the first two principal components (MLlib PCA),
* synchronous layout epochs: attractive moves along graph edges and
  repulsive moves from hash-drawn negative samples are joins of edges with
  the current coordinates, summed per point with ``groupBy``; each epoch's
  coordinates are written out, so lineage stays one epoch long.

Synchronous epochs differ from the original per-edge stochastic updates, so
coordinates are judged by how well they keep neighbours together, not by
equality with another implementation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions.columns import hash_uniform
from roamrank.operators.bandit import ordinal_positions
from roamrank.session import materialize

N_NEIGHBORS = 12
MIN_DIST = 0.25
EPOCHS = 40
NEGATIVE_SAMPLES = 5
SEED = 42
GRAD_CLIP = 4.0
# Points in one block of the neighbour search.
BLOCK_POINTS = 2_000


def curve_parameters(min_dist: float = MIN_DIST, spread: float = 1.0) -> tuple[float, float]:
    """a and b of 1 / (1 + a d^2b) closest (least squares on a grid) to the target
    membership curve: 1 below ``min_dist``, exp(-(d - min_dist) / spread) above."""
    xs = np.linspace(0.0, spread * 3.0, 300)
    ys = np.where(xs < min_dist, 1.0, np.exp(-(xs - min_dist) / spread))
    a_grid = np.linspace(0.05, 5.0, 200)[:, None, None]
    b_grid = np.linspace(0.3, 2.0, 200)[None, :, None]
    err = ((1.0 / (1.0 + a_grid * xs[None, None, :] ** (2 * b_grid)) - ys) ** 2).sum(axis=2)
    i, j = np.unravel_index(np.argmin(err), err.shape)
    return float(a_grid[i, 0, 0]), float(b_grid[0, j, 0])


def _block_neighbours(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        for codes, x, o_codes, o_x in pairs[["codes", "x", "o_codes", "o_x"]].itertuples(index=False):
            codes, o_codes = np.array(codes, dtype=object), np.array(o_codes, dtype=object)
            by_code = np.argsort(o_codes)
            o_codes, others = o_codes[by_code], np.stack(o_x)[by_code]
            for code, at in zip(codes, x):
                d = np.sqrt(((others - at) ** 2).sum(1))
                d[o_codes == code] = np.inf
                best = np.argsort(d, kind="stable")[:k]
                best = best[np.isfinite(d[best])]
                yield pd.DataFrame({"a": code, "b": o_codes[best], "d": d[best]})


def nearest_neighbours(points: DataFrame, k: int = N_NEIGHBORS) -> DataFrame:
    """``(a, b, d)``: the k nearest other points b of every point a; ties go to the smaller code."""
    x = F.array(*[F.col(c).cast("double") for c in points.columns if c != "area_code"])
    n_blocks = points.count() // BLOCK_POINTS + 1
    block = F.pmod(F.xxhash64("area_code"), F.lit(n_blocks)).alias("block")
    rows = points.select(block, F.struct("area_code", x.alias("x")).alias("p")).groupBy("block").agg(F.collect_list("p").alias("p"))
    blocks = materialize(rows.select("block", F.col("p.area_code").alias("codes"), F.col("p.x").alias("x")))
    others = blocks.toDF("o_block", "o_codes", "o_x")
    met = blocks.withColumn("o_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    found = met.join(others, "o_block").mapInPandas(lambda batches: _block_neighbours(batches, k), "a string, b string, d double")
    # Spark keeps each task's best k before the shuffle
    best = F.row_number().over(Window.partitionBy("a").orderBy("d", "b"))
    return found.withColumn("r", best).where(F.col("r") <= k).drop("r")


def _bandwidths(batches, k):
    target = np.log2(k)
    for pdf in batches:
        lo = np.zeros(len(pdf))
        hi = np.full(len(pdf), np.inf)
        sigma = np.ones(len(pdf))
        rho = np.array([min(x) if len(x) else 0.0 for x in pdf["ds"]])
        width = max((len(x) for x in pdf["ds"]), default=0)
        ds = np.full((len(pdf), max(width, 1)), np.inf)
        for r, x in enumerate(pdf["ds"]):
            ds[r, : len(x)] = x
        gaps = np.maximum(ds - rho[:, None], 0.0)
        for _ in range(64):
            total = np.where(np.isfinite(gaps), np.exp(-gaps / sigma[:, None]), 0.0).sum(axis=1)
            over = total > target
            hi = np.where(over, sigma, hi)
            lo = np.where(over, lo, sigma)
            sigma = np.where(np.isfinite(hi), (lo + hi) / 2.0, sigma * 2.0)
        yield pd.DataFrame({"a": pdf["a"], "rho": rho, "sigma": np.maximum(sigma, 1e-3)})


def memberships(knn: DataFrame, k: int = N_NEIGHBORS) -> DataFrame:
    """Symmetric fuzzy edge weights (i, j, w), both directions of every edge."""
    per_point = knn.groupBy("a").agg(F.collect_list("d").alias("ds"))
    bands = per_point.mapInPandas(lambda it: _bandwidths(it, k), "a string, rho double, sigma double")
    directed = knn.join(bands, "a").select(
        "a", "b", F.exp(-F.greatest(F.col("d") - F.col("rho"), F.lit(0.0)) / F.col("sigma")).alias("w")
    )
    fwd = directed.select(F.col("a").alias("i"), F.col("b").alias("j"), F.col("w").alias("w1"))
    back = directed.select(F.col("b").alias("i"), F.col("a").alias("j"), F.col("w").alias("w2"))
    both = fwd.join(back, ["i", "j"], "full")
    w1, w2 = F.coalesce("w1", F.lit(0.0)), F.coalesce("w2", F.lit(0.0))
    return both.select("i", "j", (w1 + w2 - w1 * w2).alias("w"))


def initial_layout(points: DataFrame) -> DataFrame:
    """First two principal components of the points, scaled into [0, 10]."""
    from pyspark.ml.feature import PCA, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cols = [c for c in points.columns if c != "area_code"]
    vec = VectorAssembler(inputCols=cols, outputCol="v").transform(points)
    pcs = PCA(k=2, inputCol="v", outputCol="pc").fit(vec).transform(vec)
    xy = pcs.select("area_code", vector_to_array("pc").alias("pc")).select(
        "area_code", F.col("pc")[0].alias("x"), F.col("pc")[1].alias("y")
    )
    span = xy.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    scaled = xy.crossJoin(F.broadcast(span)).select(
        "area_code",
        (F.lit(10.0) * F.try_divide(F.col("x") - F.col("x0"), F.col("x1") - F.col("x0"))).alias("x"),
        (F.lit(10.0) * F.try_divide(F.col("y") - F.col("y0"), F.col("y1") - F.col("y0"))).alias("y"),
    )
    return scaled.fillna(0.0, ["x", "y"])


def _clip(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(-GRAD_CLIP)), F.lit(GRAD_CLIP))


def _moves(pairs: DataFrame, coef: Column, weight: Column) -> DataFrame:
    dx, dy = F.col("xi") - F.col("xj"), F.col("yi") - F.col("yj")
    return pairs.select(
        "i", (weight * _clip(coef * dx)).alias("gx"), (weight * _clip(coef * dy)).alias("gy"), F.lit(1).alias("m")
    )


def layout(edges: DataFrame, start: DataFrame, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """Synchronous layout epochs over the edge table; returns (area_code, x, y)."""
    a, b = curve_parameters()
    coords = materialize(start)
    shuffled = coords.select("area_code", F.xxhash64("area_code").alias("place"))
    index = materialize(ordinal_positions(shuffled, "place").select("area_code", F.col("position").alias("idx")))
    n = index.count()
    for epoch in range(epochs):
        lr = 1.0 - epoch / epochs
        ci = coords.select(F.col("area_code").alias("i"), F.col("x").alias("xi"), F.col("y").alias("yi"))
        cj = coords.select(F.col("area_code").alias("j"), F.col("x").alias("xj"), F.col("y").alias("yj"))
        pos = edges.join(ci, "i").join(cj, "j")
        d2 = (F.col("xi") - F.col("xj")) ** 2 + (F.col("yi") - F.col("yj")) ** 2
        attract = F.when(
            d2 > 0, F.lit(-2.0 * a * b) * F.pow(d2, F.lit(b - 1.0)) / (F.lit(1.0) + F.lit(a) * F.pow(d2, F.lit(b)))
        ).otherwise(F.lit(0.0))
        draws = F.explode(F.sequence(F.lit(0), F.lit(NEGATIVE_SAMPLES - 1))).alias("s")
        negatives = index.select(F.col("area_code").alias("i"), draws).select(
            "i",
            F.floor(
                hash_uniform(seed, F.concat_ws(":", F.col("i"), F.lit(epoch), F.col("s")), "negative") * F.lit(n)
            ).alias("idx"),
        )
        neg = negatives.join(index, "idx").select("i", F.col("area_code").alias("j")).filter(F.col("i") != F.col("j"))
        neg = neg.join(ci, "i").join(cj, "j")
        repel = F.lit(2.0 * b) / ((F.lit(0.001) + d2) * (F.lit(1.0) + F.lit(a) * F.pow(d2, F.lit(b))))
        moves = _moves(pos, attract, F.col("w")).unionByName(_moves(neg, repel, F.lit(1.0)))
        step = moves.groupBy("i").agg(F.sum("gx").alias("gx"), F.sum("gy").alias("gy"), F.sum("m").alias("m"))
        coords = materialize(
            coords.join(step.withColumnRenamed("i", "area_code"), "area_code", "left").select(
                "area_code",
                (F.col("x") + F.lit(lr) * F.coalesce(F.col("gx") / F.col("m"), F.lit(0.0))).alias("x"),
                (F.col("y") + F.lit(lr) * F.coalesce(F.col("gy") / F.col("m"), F.lit(0.0))).alias("y"),
            )
        )
    return coords


def embed_2d(points: DataFrame, k: int = N_NEIGHBORS, epochs: int = EPOCHS) -> DataFrame:
    """(area_code, x, y) for every point."""
    points = materialize(points)
    knn = materialize(nearest_neighbours(points, k))
    edges = materialize(memberships(knn, k))
    return layout(edges, initial_layout(points), epochs)
