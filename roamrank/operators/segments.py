"""Segmenting the area catalogue: k-means, silhouette, centroids, region mix and names.

Points are areas (one row each) with standardized features.  K-means runs in
MLlib and is then checked as a Lloyd fixed point with DataFrame steps
(centroids are k rows, broadcast).  The silhouette needs every pairwise
distance, so it is a join of points with the broadcast point set, with a
hash sample of the first side for large sets.  Names come from ordered rules
over each segment's centroid, size and region mix, written as one ``CASE``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import hash_uniform
from roamrank.operators.resolve import lookup_areas
from roamrank.session import materialize

# Largest number of points the sampled silhouette measures exactly per point.
SILHOUETTE_SAMPLE = 5_000


def _sq_dist(cols: list[str], left: str, right: str) -> Column:
    expr = None
    for c in cols:
        d = F.col(f"{left}{c}") - F.col(f"{right}{c}")
        expr = d * d if expr is None else expr + d * d
    return expr


def macro_segments(features: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Stand-in segment of each area: its macro region, 'Other' if null or absent."""
    regions = lookup_areas(area_lookup).select("area_code", "macro_region")
    return features.select("area_code").join(F.broadcast(regions), "area_code", "left").select(
        "area_code", F.coalesce("macro_region", F.lit(spec.OTHER_REGION)).alias("segment")
    )


def cluster_centroids(features: DataFrame, segments: DataFrame, cols=None) -> DataFrame:
    """Mean of each feature per segment (nulls ignored) with the segment size."""
    cols = cols or spec.FEATURES
    joined = features.join(segments, "area_code")
    sizes = joined.groupBy("segment").agg(F.count("*").alias("n"))
    long = joined.select("segment", *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        "segment", cols, "feature", "value"
    )
    means = long.groupBy("segment", "feature").agg(F.avg("value").alias("mean"))
    return means.join(sizes, "segment").select("segment", "feature", "n", "mean")


def cluster_region_mix(members: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Share of each macro region in each segment, with the dominant one (ties: smallest name).

    ``members`` holds (area_code, segment).
    """
    regions = lookup_areas(area_lookup).select("area_code", "macro_region")
    tagged = members.join(F.broadcast(regions), "area_code", "left").select(
        "segment", F.coalesce("macro_region", F.lit(spec.OTHER_REGION)).alias("region")
    )
    counts = tagged.groupBy("segment", "region").agg(F.count("*").alias("count"))
    by_segment = Window.partitionBy("segment")
    top = Window.partitionBy("segment").orderBy(F.col("count").desc(), F.col("region"))
    return counts.select(
        "segment",
        "region",
        "count",
        (F.col("count") / F.sum("count").over(by_segment)).alias("share"),
        (F.row_number().over(top) == 1).alias("dominant"),
    )


def cluster_roster(members: DataFrame) -> DataFrame:
    """Size and sorted members of each segment; a null segment is noise.

    The member list of a segment is bounded by the catalogue size.
    """
    named = members.filter(F.col("segment").isNotNull())
    per = named.groupBy("segment").agg(
        F.count("*").alias("size"), F.sort_array(F.collect_list("area_code")).alias("members")
    )
    totals = members.agg(
        F.count_distinct("segment").alias("n_segments"), F.count_if(F.col("segment").isNull()).alias("n_noise")
    )
    return per.crossJoin(F.broadcast(totals)).select("segment", "size", "members", "n_segments", "n_noise")


def unique_labels(labels: DataFrame) -> DataFrame:
    """In cluster-id order the first cluster keeps a name; later repeats get ' #<id>'."""
    w = Window.partitionBy("label").orderBy("cluster")
    return labels.withColumn(
        "label",
        F.when(F.row_number().over(w) == 1, F.col("label")).otherwise(
            F.concat(F.col("label"), F.lit(" #"), F.col("cluster").cast("string"))
        ),
    )


# ------------------------------------------------------------------ k-means


def point_columns(points: DataFrame) -> list[str]:
    return [c for c in points.columns if c != "area_code"]


def assign_nearest(points: DataFrame, centroids: DataFrame, cols: list[str]) -> DataFrame:
    """Each point's nearest centroid (ties to the smaller id) and squared distance."""
    cents = centroids.select("cluster", *[F.col(c).alias(f"c_{c}") for c in cols])
    pairs = points.crossJoin(cents).withColumn("d2", _sq_dist(cols, "", "c_"))
    best = pairs.groupBy("area_code").agg(F.min(F.struct("d2", "cluster")).alias("b"))
    return best.select("area_code", F.col("b.cluster").alias("cluster"), F.col("b.d2").alias("d2"))


def centroids_of(points: DataFrame, assigned: DataFrame, cols: list[str]) -> DataFrame:
    return points.join(assigned.select("area_code", "cluster"), "area_code").groupBy("cluster").agg(
        *[F.avg(c).alias(c) for c in cols]
    )


def _fill_empty(assigned: DataFrame, k: int) -> DataFrame:
    """Give every cluster without members the point that lies farthest from its centroid."""
    sizes = {r["cluster"]: r["count"] for r in assigned.groupBy("cluster").count().collect()}  # k rows
    empty = [c for c in range(k) if c not in sizes]
    if not empty:
        return assigned
    # the first member of a cluster stays, so that none is emptied
    place = F.row_number().over(Window.partitionBy("cluster").orderBy("d2", "area_code"))
    far = assigned.withColumn("place", place).where("place > 1").orderBy(F.desc("d2"), "area_code").limit(len(empty))
    taken = far.select("area_code", (F.row_number().over(Window.orderBy(F.desc("d2"), "area_code")) - 1).alias("nth"))
    new = F.element_at(F.array(*[F.lit(c) for c in empty]), F.col("nth") + 1)
    stays = F.col("nth").isNull()
    filled = assigned.join(taken, "area_code", "left")
    return materialize(
        filled.select(
            "area_code",
            F.when(stays, F.col("cluster")).otherwise(new).alias("cluster"),
            F.when(stays, F.col("d2")).otherwise(0.0).alias("d2"),
        )
    )


def _own_distances(points: DataFrame, assigned: DataFrame, cols: list[str]) -> DataFrame:
    """Each point's squared distance to the mean of its cluster."""
    cents = centroids_of(points, assigned, cols).select("cluster", *[F.col(c).alias(f"c_{c}") for c in cols])
    joined = points.join(assigned, "area_code").join(cents, "cluster")
    return joined.select("area_code", "cluster", _sq_dist(cols, "", "c_").alias("d2"))


def kmeans_assign(points: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """A converged Lloyd partition of the points into ``k`` clusters, with its inertia.

    MLlib's k-means (k-means|| start) gives the centroids; Lloyd steps in
    DataFrames then repeat until no point moves.  A cluster that runs empty
    takes the farthest point, so all k have members if there are k points.
    Cluster ids are renumbered 0..k-1 by first member.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cols = point_columns(points)
    points = materialize(points)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = materialize(model.transform(vec).select("area_code", F.col("cluster").cast("int").alias("cluster")))
    least = None
    while True:
        moved = materialize(assign_nearest(points, centroids_of(points, assigned, cols), cols))
        moved = _fill_empty(moved, k)
        changes = moved.join(assigned.withColumnRenamed("cluster", "old"), "area_code").where("cluster <> old").count()
        assigned = moved.select("area_code", "cluster")
        inertia = moved.agg(F.sum("d2")).first()[0]
        # rounding can keep equally good partitions in turn
        if not changes or (least is not None and inertia >= least * (1 - 1e-12)):
            break
        least = inertia
    final = _own_distances(points, assigned, cols)
    order = final.groupBy("cluster").agg(F.min("area_code").alias("first"))
    renum = order.select("cluster", (F.row_number().over(Window.orderBy("first")) - 1).cast("int").alias("cid"))
    inertia = final.agg(F.sum("d2").alias("inertia"))
    return (
        final.join(F.broadcast(renum), "cluster")
        .crossJoin(F.broadcast(inertia))
        .select("area_code", F.col("cid").alias("cluster"), "inertia")
    )


def silhouette_points(points: DataFrame, assignment: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Per point of ``sample`` (default: all points): its silhouette value s.

    a = mean distance to the other members of its cluster, b = the smallest
    mean distance to another cluster; s = (b - a) / max(a, b), 0 for a
    singleton cluster or when both are 0.
    """
    cols = point_columns(points)
    labelled = points.join(assignment.select("area_code", F.col("cluster").cast("string").alias("cluster")), "area_code")
    left = labelled if sample is None else labelled.join(sample, "area_code", "left_semi")
    right = labelled.select(F.col("area_code").alias("o_code"), F.col("cluster").alias("o_cluster"), *[F.col(c).alias(f"o_{c}") for c in cols])
    pairs = left.crossJoin(right).filter(F.col("area_code") != F.col("o_code"))
    dist = pairs.select("area_code", "cluster", "o_cluster", F.sqrt(_sq_dist(cols, "", "o_")).alias("d"))
    sizes = labelled.groupBy(F.col("cluster").alias("o_cluster")).agg(F.count("*").alias("size"))
    per = dist.groupBy("area_code", "cluster", "o_cluster").agg(F.sum("d").alias("sum_d")).join(
        F.broadcast(sizes), "o_cluster"
    )
    own = F.col("o_cluster") == F.col("cluster")
    mean_d = F.when(own, F.try_divide(F.col("sum_d"), F.col("size") - 1)).otherwise(F.col("sum_d") / F.col("size"))
    stats = per.groupBy("area_code", "cluster").agg(
        F.max(F.when(own, mean_d)).alias("a"), F.min(F.when(~own, mean_d)).alias("b")
    )
    own_size = labelled.groupBy("cluster").agg(F.count("*").alias("own_size"))
    stats = left.select("area_code", "cluster").join(stats, ["area_code", "cluster"], "left").join(
        F.broadcast(own_size), "cluster"
    )
    a, b = F.coalesce(F.col("a"), F.lit(0.0)), F.col("b")
    m = F.greatest(a, b)
    s = F.when((F.col("own_size") <= 1) | b.isNull() | (m == 0), F.lit(0.0)).otherwise((b - a) / m)
    return stats.select("area_code", "cluster", s.alias("s"))


def silhouette(points: DataFrame, assignment: DataFrame) -> DataFrame:
    """Mean silhouette over all points, with the number of clusters and points."""
    s = silhouette_points(points, assignment)
    return s.agg(
        F.count_distinct("cluster").alias("k"), F.count("*").alias("n"), F.avg("s").alias("silhouette")
    )


def silhouette_sampled(points: DataFrame, assignment: DataFrame, size: int = SILHOUETTE_SAMPLE, seed: int = 7):
    """Silhouette estimated as the mean exact s over a hash sample of about ``size`` points.

    k and n are exact.  Up to ``size`` points every point is measured.
    """
    counts = assignment.agg(F.count_distinct("cluster").alias("k"), F.count("*").alias("n"))
    n = counts.first()["n"]
    frac = min(1.0, size / max(n, 1))
    sample = assignment.select("area_code").filter(hash_uniform(seed, F.col("area_code"), "silhouette") < F.lit(frac))
    if frac >= 1.0:
        sample = None
    s = silhouette_points(points, assignment, sample).agg(F.avg("s").alias("silhouette"))
    return counts.crossJoin(s).select("k", "n", "silhouette")


def select_k(sweep: DataFrame) -> DataFrame:
    """The sweep with ``chosen`` on the best silhouette (lowest k on ties)."""
    w = Window.orderBy(F.col("silhouette").desc(), F.col("k"))
    return sweep.withColumn("chosen", F.row_number().over(w) == 1)


def elbow_k(sweep: DataFrame) -> DataFrame:
    """The k whose inertia has the largest absolute second difference (first wins), beside the chosen k."""
    w = Window.orderBy("k")
    d2 = F.lag("inertia").over(w) - F.lit(2.0) * F.col("inertia") + F.lead("inertia").over(w)
    with_d2 = select_k(sweep).withColumn("second_diff", d2)
    elbow = with_d2.filter(F.col("second_diff").isNotNull()).withColumn(
        "r", F.row_number().over(Window.orderBy(F.abs("second_diff").desc(), F.col("k")))
    ).filter(F.col("r") == 1)
    chosen = with_d2.filter("chosen").select(F.col("k").alias("chosen_k"), F.col("silhouette").alias("chosen_silhouette"))
    return elbow.select(F.col("k").alias("elbow_k"), "second_diff").crossJoin(chosen)


# ------------------------------------------------------------------ names

# What names look at.  A segment is high or low in a trait if its mean lies at
# least STANDS_OUT of the scale above or below the mean of all areas.
TRAITS = {
    "income": "gdp_per_capita",
    "cost": "cost_of_living_index",
    "safety": "safety_index",
    "health": "healthcare_index",
    "nomads": "digital_nomad_visa",
    "hurdles": "residency_difficulty",
    "union": "eu_member",
}
STANDS_OUT = 0.12

# Names and their conditions; the first that holds wins.  ``home`` tells that
# two thirds of the segment lie in one macro region.
NAME_RULES = [
    ("{first_member} on its own", "n = 1"),
    ("A pair from {region}", "n = 2 AND home"),
    ("Prosperous and safe {region}", "home AND high_income AND high_safety"),
    ("Prosperous {region}", "home AND high_income"),
    ("Safe {region} on a small budget", "home AND low_cost AND high_safety"),
    ("{region} on a small budget", "home AND low_cost"),
    ("{region} with visas for remote work", "home AND high_nomads"),
    ("{region}", "home"),
    ("Safe places with high incomes and good care", "high_income AND high_safety AND high_health"),
    ("Places with high incomes and high prices", "high_income AND high_cost"),
    ("Places inside the union", "high_union"),
    ("Cheap places that are easy to settle in", "low_cost AND low_hurdles"),
    ("Safe places on a small budget", "low_cost AND high_safety"),
    ("Places on a small budget", "low_cost"),
    ("Places with visas for remote work", "high_nomads"),
    ("Places that call for caution", "low_safety"),
    ("A mix led by {region}", "true"),
]


def name_column() -> Column:
    """The first name whose condition holds for a row of ``segment_profiles``."""
    name = None
    for template, condition in NAME_RULES:
        parts = re.split(r"\{(\w+)\}", template)
        text = F.concat(*[F.col(part) if i % 2 else F.lit(part) for i, part in enumerate(parts)])
        name = F.when(F.expr(condition), text) if name is None else name.when(F.expr(condition), text)
    return name


def segment_profiles(features: DataFrame, assignment: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Per cluster: size, first member, main region, and in which traits it stands out.

    A trait whose feature is absent never stands out.
    """
    members = assignment.select("area_code", F.col("cluster").alias("segment"))
    traits = {trait: feature for trait, feature in TRAITS.items() if feature in features.columns}
    overall = features.agg(*[F.avg(feature).alias(f"all_{trait}") for trait, feature in traits.items()], F.count("*").alias("areas"))
    means = features.join(members, "area_code").groupBy("segment").agg(
        F.count("*").alias("n"), F.min("area_code").alias("first_member"), *[F.avg(feature).alias(trait) for trait, feature in traits.items()]
    )
    flags = {}
    for trait in TRAITS:
        above = F.col(trait) - F.col(f"all_{trait}") if trait in traits else F.lit(0.0)
        flags[f"high_{trait}"] = F.coalesce(above >= STANDS_OUT, F.lit(False))
        flags[f"low_{trait}"] = F.coalesce(above <= -STANDS_OUT, F.lit(False))
    main = cluster_region_mix(members, area_lookup).where("dominant").select("segment", "region", (F.col("share") >= 2 / 3).alias("home"))
    # one row of means
    placed = means.crossJoin(F.broadcast(overall)).withColumns(flags).join(main, "segment")
    return placed.select(F.col("segment").alias("cluster"), "n", "first_member", "region", "home", *flags)


def label_clusters(features: DataFrame, assignment: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Name every cluster by the rules, make names unique and attach them to the areas."""
    profiles = segment_profiles(features, assignment, area_lookup)
    names = unique_labels(profiles.select("cluster", name_column().alias("label")))
    return assignment.select("area_code", "cluster").join(names, "cluster").select(
        "area_code", "cluster", "label"
    )
