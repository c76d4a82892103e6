"""Density-based segments (HDBSCAN: Campello, Moulavi and Sander, 2013) over area points.

The graph work runs in Spark:

* pairwise Euclidean distances as a join of the points with the broadcast
  point set (exact; the catalogue is one row per area),
* core distances as the k-th nearest other point, from a window per point,
* mutual-reachability weights max(core(a), core(b), d(a, b)),
* a minimum spanning forest by Borůvka rounds: each round every component
  picks its lightest outgoing edge (one grouped arg-min) and components are
  merged by propagating the smallest label over the picked edges; each
  round's labels are written out, so lineage stays short.

The n - 1 tree edges of a component then go to one ``applyInPandas`` task,
which builds the single-linkage hierarchy, condenses it with the minimum
cluster size and selects clusters by excess of mass.  That last step needs a
component's whole tree in one task, which bounds it by the number of points,
not by the data volume.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from roamrank.session import materialize

MIN_CLUSTER_SIZE = 4
MIN_SAMPLES = 2

LABEL_SCHEMA = StructType([StructField("area_code", StringType()), StructField("cluster", IntegerType())])


def _distance(cols: list[str]) -> Column:
    expr = None
    for c in cols:
        d = F.col(f"a_{c}") - F.col(f"b_{c}")
        expr = d * d if expr is None else expr + d * d
    return F.sqrt(expr)


def pair_distances(points: DataFrame) -> DataFrame:
    """(a, b, d) for every ordered pair of distinct points."""
    cols = [c for c in points.columns if c != "area_code"]
    left = points.select(F.col("area_code").alias("a"), *[F.col(c).alias(f"a_{c}") for c in cols])
    right = points.select(F.col("area_code").alias("b"), *[F.col(c).alias(f"b_{c}") for c in cols])
    return left.crossJoin(right).filter(F.col("a") != F.col("b")).select("a", "b", _distance(cols).alias("d"))


def core_distances(dist: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Distance from each point to its ``min_samples``-th nearest other point."""
    w = Window.partitionBy("a").orderBy("d", "b")
    ranked = dist.withColumn("k", F.row_number().over(w))
    return ranked.filter(F.col("k") == min_samples).select(F.col("a").alias("point"), F.col("d").alias("core"))


def reachability_edges(dist: DataFrame, core: DataFrame) -> DataFrame:
    """Undirected mutual-reachability edges (a < b, w)."""
    ca = core.select(F.col("point").alias("a"), F.col("core").alias("ca"))
    cb = core.select(F.col("point").alias("b"), F.col("core").alias("cb"))
    edges = dist.filter(F.col("a") < F.col("b")).join(ca, "a").join(cb, "b")
    return edges.select("a", "b", F.greatest("ca", "cb", "d").alias("w"))


def spanning_forest(edges: DataFrame, points: DataFrame) -> DataFrame:
    """Minimum spanning forest (a, b, w, component) by Borůvka rounds.

    Ties between equal weights are broken by (a, b), which makes every edge
    weight distinct and the forest unique.
    """
    labels = materialize(points.select(F.col("area_code").alias("point"), F.col("area_code").alias("comp")))
    chosen = None
    while True:
        la = labels.select(F.col("point").alias("a"), F.col("comp").alias("ca"))
        lb = labels.select(F.col("point").alias("b"), F.col("comp").alias("cb"))
        tagged = edges.join(la, "a").join(lb, "b").filter(F.col("ca") != F.col("cb"))
        both = tagged.select(F.col("ca").alias("comp"), "w", "a", "b").unionByName(
            tagged.select(F.col("cb").alias("comp"), "w", "a", "b")
        )
        best = both.groupBy("comp").agg(F.min(F.struct("w", "a", "b")).alias("e"))
        picked = materialize(best.select("e.a", "e.b", "e.w").distinct())
        if picked.limit(1).count() == 0:
            break
        chosen = picked if chosen is None else materialize(chosen.unionByName(picked).distinct())
        labels = _merge_components(labels, picked)
    if chosen is None:
        return edges.limit(0).withColumn("component", F.lit(None).cast("string"))
    final = labels.select(F.col("point").alias("a"), F.col("comp").alias("component"))
    return chosen.join(final, "a")


def _merge_components(labels: DataFrame, picked: DataFrame) -> DataFrame:
    """Relabel every point with the smallest component label reachable over ``picked`` edges."""
    la = labels.select(F.col("point").alias("a"), F.col("comp").alias("ca"))
    lb = labels.select(F.col("point").alias("b"), F.col("comp").alias("cb"))
    links = picked.join(la, "a").join(lb, "b").select("ca", "cb")
    links = materialize(
        links.unionByName(links.select(F.col("cb").alias("ca"), F.col("ca").alias("cb"))).distinct()
    )
    mapping = labels.select(F.col("comp").alias("ca")).distinct().withColumn("to", F.col("ca"))
    mapping = materialize(mapping)
    while True:
        hop = links.join(mapping.withColumnRenamed("ca", "cb").withColumnRenamed("to", "to_b"), "cb")
        proposals = hop.groupBy("ca").agg(F.min("to_b").alias("cand"))
        updated = mapping.join(proposals, "ca", "left").select(
            "ca", F.least(F.col("to"), F.coalesce(F.col("cand"), F.col("to"))).alias("to")
        )
        updated = materialize(updated)
        changed = updated.join(mapping.withColumnRenamed("to", "old"), "ca").filter(F.col("to") != F.col("old"))
        mapping = updated
        if changed.limit(1).count() == 0:
            break
    return materialize(
        labels.join(mapping.withColumnRenamed("ca", "comp"), "comp").select("point", F.col("to").alias("comp"))
    )


def _select_clusters(pdf: pd.DataFrame, min_cluster_size: int) -> pd.DataFrame:
    """Single-linkage hierarchy → condensed tree → excess-of-mass selection for one component."""
    names = sorted(set(pdf["a"]) | set(pdf["b"]))
    index = {p: i for i, p in enumerate(names)}
    n = len(names)
    if n < min_cluster_size:
        return pd.DataFrame({"area_code": names, "cluster": [-1] * n})
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    # Merges in increasing weight: node n + i joins two roots at distance w.
    children, dist, size = {}, {}, {i: 1 for i in range(n)}
    top = {i: i for i in range(n)}
    node = n
    for a, b, w in sorted(zip(pdf["a"], pdf["b"], pdf["w"]), key=lambda t: (t[2], t[0], t[1])):
        ra, rb = find(index[a]), find(index[b])
        if ra == rb:
            continue
        children[node] = (top[ra], top[rb])
        dist[node] = w
        size[node] = size[top[ra]] + size[top[rb]]
        parent[rb] = ra
        top[ra] = node
        node += 1
    root = node - 1

    def leaves(x):
        stack, out = [x], []
        while stack:
            y = stack.pop()
            if y < n:
                out.append(y)
            else:
                stack.extend(children[y])
        return out

    def lam(d):
        return 1.0 / max(d, 1e-12)

    # Condensed tree: each cluster has a birth level, its stability and child
    # clusters; every point records the cluster it leaves.
    birth, stability, kids, point_cluster = {0: 0.0}, {0: 0.0}, {0: []}, {}
    next_id = 1
    stack = [(root, 0)]
    while stack:
        x, c = stack.pop()
        if x < n:
            point_cluster[x] = c
            continue
        left, right = children[x]
        level = lam(dist[x])
        if size[left] >= min_cluster_size and size[right] >= min_cluster_size:
            for y in (left, right):
                birth[next_id], stability[next_id], kids[next_id] = level, 0.0, []
                kids[c].append(next_id)
                stability[c] += (level - birth[c]) * size[y]
                stack.append((y, next_id))
                next_id += 1
            continue
        for y in (left, right):
            if size[y] >= min_cluster_size:
                stack.append((y, c))
            else:
                for p in leaves(y):
                    point_cluster[p] = c
                    stability[c] += level - birth[c]

    # Excess of mass, children before parents (a child's id is larger); the
    # root is never selected.
    selected = {}
    for c in sorted(kids, reverse=True):
        child_total = sum(stability[k] for k in kids[c])
        if c != 0 and (not kids[c] or stability[c] >= child_total):
            selected[c] = True
            stack = list(kids[c])
            while stack:
                k = stack.pop()
                selected[k] = False
                stack.extend(kids[k])
        else:
            selected[c] = False
            stability[c] = child_total
    number = {c: i for i, c in enumerate(sorted(c for c, s in selected.items() if s))}
    up = {k: c for c, ks in kids.items() for k in ks}

    def label_of(c):
        while not selected.get(c):
            if c == 0:
                return -1
            c = up[c]
        return number[c]

    return pd.DataFrame({"area_code": names, "cluster": [label_of(point_cluster[i]) for i in range(n)]})


def density_segments(points: DataFrame, min_cluster_size: int = MIN_CLUSTER_SIZE, min_samples: int = MIN_SAMPLES):
    """HDBSCAN labels (noise -1) of the points; cluster ids are unique across components."""
    points = materialize(points)
    dist = materialize(pair_distances(points))
    core = core_distances(dist, min_samples)
    edges = materialize(reachability_edges(dist, core))
    forest = materialize(spanning_forest(edges, points))
    labelled = forest.groupBy("component").applyInPandas(
        lambda pdf: _select_clusters(pdf, min_cluster_size), LABEL_SCHEMA
    )
    labelled = labelled.join(forest.select(F.col("a").alias("area_code"), "component").unionByName(
        forest.select(F.col("b").alias("area_code"), "component")).distinct(), "area_code")
    # Number clusters across components: 0.. by component, then local id; noise stays -1.
    ids = labelled.filter(F.col("cluster") >= 0).select("component", "cluster").distinct()
    ids = ids.withColumn("global", (F.row_number().over(Window.orderBy("component", "cluster")) - 1).cast("int"))
    out = labelled.join(ids, ["component", "cluster"], "left").select(
        "area_code", F.coalesce(F.col("global"), F.lit(-1)).cast("int").alias("cluster")
    )
    isolated = points.select("area_code").join(out, "area_code", "left_anti").withColumn("cluster", F.lit(-1))
    return out.unionByName(isolated)
