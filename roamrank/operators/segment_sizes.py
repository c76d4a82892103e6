"""Choosing the number of segments: k-means partitions for many k at once.

The number of clusters is a column, so one pass over the points moves the
clusters of every k a step, and a sweep takes as many passes as its slowest k.
Between two passes only the centres are held: one row for each cluster of each
k, whatever the number of points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank.functions.columns import hash_uniform
from roamrank.operators.segments import SILHOUETTE_SAMPLE, point_columns
from roamrank.session import materialize

# Centres of each k; the place in the list is the cluster's id.
Centres = dict[int, list[list[float]]]


def _gap(a: Column, b: Column) -> Column:
    """Squared distance of two arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)


def merged_centres(centres: np.ndarray, sizes: np.ndarray, ks: Sequence[int]) -> Centres:
    """Starting centres for each k: the two clusters whose union costs least are merged until k are left."""
    centres, sizes = centres.copy(), sizes.copy()
    found: Centres = {}
    while len(centres):
        found |= {k: centres.tolist() for k in ks if k == len(centres) or (k > len(centres) and k not in found)}
        if len(centres) == 1:
            break
        cost = ((centres[:, None] - centres[None]) ** 2).sum(2) * (sizes[:, None] * sizes / (sizes[:, None] + sizes))
        a, b = sorted(divmod(int(np.argmin(cost + np.diag(np.full(len(sizes), np.inf)))), len(sizes)))
        centres[a] = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        centres, sizes = np.delete(centres, b, axis=0), np.delete(sizes, b)
    return found


def _first_centres(points: DataFrame, ks: Sequence[int], seed: int) -> Centres:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    places = [r.x for r in points.select("x").distinct().limit(max(ks) + 1).collect()]
    if len(places) <= max(ks):
        return merged_centres(np.array(sorted(places)), np.ones(len(places)), ks)
    model = KMeans(k=max(ks), seed=seed).fit(points.select(array_to_vector("x").alias("features")))
    found = np.array(model.clusterCenters())
    # it may find fewer centres than asked for
    sizes = np.array(model.summary.clusterSizes[: len(found)], dtype=float)
    return merged_centres(found, np.maximum(sizes, 1), ks)


def _nearest(points: DataFrame, centres: Centres) -> DataFrame:
    """``(k, area_code, x, cluster, d2)``: each point's nearest centre for every k; ties go to the smaller cluster id."""
    rows = [(k, [(i, c) for i, c in enumerate(found)]) for k, found in centres.items()]
    table = points.sparkSession.createDataFrame(rows, "k int, centres array<struct<cluster: int, c: array<double>>>")
    best = F.array_min(F.transform("centres", lambda c: F.struct(_gap(F.col("x"), c["c"]).alias("d2"), c["cluster"].alias("cluster"))))
    each = points.withColumn("k", F.explode(F.array(*[F.lit(k) for k in centres])))
    # one row for each k
    found = each.join(F.broadcast(table), "k").select("k", "area_code", "x", best.alias("best"))
    return found.select("k", "area_code", "x", "best.cluster", "best.d2")


def _moved(centres: Centres, clusters: list) -> tuple[Centres, bool]:
    """The means of the clusters, and whether a cluster without points took over a far one."""
    moved = {k: list(found) for k, found in centres.items()}
    filled = False
    for k in centres:
        own = {r.cluster: r for r in clusters if r.k == k}
        for cluster, r in own.items():
            moved[k][cluster] = r.mean
        far = sorted((r for r in own.values() if r.far_d2 > 0), key=lambda r: (-r.far_d2, r.cluster))
        for cluster, r in zip([c for c in range(len(centres[k])) if c not in own], far):
            moved[k][cluster] = r.far
            filled = True
    return moved, filled


def partitions(points: DataFrame, ks: Sequence[int], seed: int = 42) -> DataFrame:
    """``(k, area_code, cluster, d2)``: a converged k-means partition of the points for every k.

    ``points`` has ``area_code`` and number columns without nulls; ``d2`` is the
    squared distance to the cluster's centre.  Clusters are numbered by their
    first member.  If fewer than k points differ, there are fewer clusters.  No
    points give no rows.
    """
    cols = point_columns(points)
    points = materialize(points.select("area_code", F.array(*[F.col(c).cast("double") for c in cols]).alias("x")))
    if points.isEmpty():
        return points.select(F.lit(0).alias("k"), "area_code", F.lit(0).alias("cluster"), F.lit(0.0).alias("d2"))
    centres = _first_centres(points, ks, seed)
    least: dict[int, float] = {}
    while True:
        clusters = _nearest(points, centres).groupBy("k", "cluster").agg(
            F.array(*[F.avg(F.col("x")[i]) for i in range(len(cols))]).alias("mean"),
            F.sum("d2").alias("d2"),
            F.max("d2").alias("far_d2"),
            F.max_by("x", F.struct("d2", "area_code")).alias("far"),
        ).collect()  # one row for each cluster of each k
        inertia = {k: sum(r.d2 for r in clusters if r.k == k) for k in centres}
        # rounding can keep equally good partitions in turn
        better = any(inertia[k] < least.get(k, np.inf) * (1 - 1e-12) for k in centres)
        moved, filled = _moved(centres, clusters)
        if not better and not filled:
            break
        centres, least = moved, inertia
    found = materialize(_nearest(points, centres).drop("x"))
    order = found.groupBy("k", "cluster").agg(F.min("area_code").alias("first"))
    number = (F.row_number().over(Window.partitionBy("k").orderBy("first")) - 1).alias("number")
    return found.join(order.select("k", "cluster", number), ["k", "cluster"]).select("k", "area_code", F.col("number").alias("cluster"), "d2")


def silhouettes(points: DataFrame, found: DataFrame, size: int = SILHOUETTE_SAMPLE, seed: int = 7) -> DataFrame:
    """``(k, silhouette)``: the mean silhouette of each partition in ``found``.

    Up to ``size`` points all are measured, beyond that a hash sample of about
    ``size``, each against all points.  A point alone in its cluster has 0.
    """
    cols = point_columns(points)
    placed = found.select("k", "area_code", "cluster").join(points.select("area_code", F.array(*cols).alias("x")), "area_code")
    share = min(1.0, size / max(1, points.count()))
    measured = placed if share == 1 else placed.where(hash_uniform(seed, F.col("area_code"), "silhouette") < share)
    others = placed.toDF("o_code", "k", "o_cluster", "o_x")
    own = F.col("cluster") == F.col("o_cluster")
    means = (
        measured.join(others, "k").where("area_code <> o_code")
        .groupBy("k", "area_code", "cluster", "o_cluster").agg(F.avg(F.sqrt(_gap(F.col("x"), F.col("o_x")))).alias("d"))
        .groupBy("k", "area_code").agg(F.max(F.when(own, F.col("d"))).alias("a"), F.min(F.when(~own, F.col("d"))).alias("b"))
    )
    value = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    return means.groupBy("k").agg(F.avg(value).alias("silhouette"))


def sweep(points: DataFrame, found: DataFrame) -> DataFrame:
    """``(k, inertia, silhouette)`` of each partition in ``found``."""
    inertia = found.groupBy("k").agg(F.sum("d2").alias("inertia"))
    return inertia.join(silhouettes(points, found), "k", "left").select("k", "inertia", F.coalesce("silhouette", F.lit(0.0)).alias("silhouette"))
