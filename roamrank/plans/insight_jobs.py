"""Exploration and segmentation jobs over the area feature table.

Each function takes ``(spark, folder)`` and returns the result DataFrame.
Stand-in segments (macro region or continent from the area dictionary) make
the per-segment reports usable without a clustering run; the k-means jobs
produce real segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.operators import prepare
from roamrank.operators import segment_sizes as SZ
from roamrank.operators import segments as SG
from roamrank.operators import stats as ST
from roamrank.operators.resolve import lookup_areas
from roamrank.plans import catalogue as C
from roamrank.session import materialize
from roamrank.sources.tables import Tables

FEATURE_COLUMNS = ["area_code", *spec.FEATURES, "name"]
K_RANGE = range(4, 13)
DEFAULT_K = 5


def _features(t: Tables) -> DataFrame:
    return C.feature_table(t).select(*FEATURE_COLUMNS)


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every feature."""
    return ST.describe_features(_features(Tables(spark, folder)))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share per column of the merged sources, with the total."""
    return ST.null_profile(C.merged_sources(Tables(spark, folder)))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every feature pair, lower triangle."""
    return ST.correlation_matrix(_features(Tables(spark, folder)))


def median_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap/expensive and safe/risky classes by the medians of cost and safety."""
    return ST.median_quadrants(_features(Tables(spark, folder)))


def linear_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of healthcare on GDP per capita, with r."""
    return ST.linear_trend(_features(Tables(spark, folder)))


def top_per_metric(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading areas on each of eight key metrics."""
    return ST.top_per_metric(_features(Tables(spark, folder)))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based quartiles of every raw merged feature."""
    return ST.approx_feature_quantiles(C.merged_sources(Tables(spark, folder)))


def cluster_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Mean scaled feature values per macro-region segment."""
    t = Tables(spark, folder)
    features = _features(t)
    return SG.cluster_centroids(features, SG.macro_segments(features, t.area_lookup))


def _continent_members(t: Tables, noise_if_missing: bool) -> DataFrame:
    areas = lookup_areas(t.area_lookup).select("area_code", "continent")
    seg = F.col("continent") if noise_if_missing else F.coalesce("continent", F.lit(spec.OTHER_REGION))
    return _features(t).select("area_code").join(F.broadcast(areas), "area_code", "left").select(
        "area_code", seg.alias("segment")
    )


def cluster_region_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Macro-region shares within each continent segment, with the dominant region."""
    t = Tables(spark, folder)
    return SG.cluster_region_mix(_continent_members(t, False), t.area_lookup)


def cluster_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Size and members of each continent segment; areas without one are noise."""
    return SG.cluster_roster(_continent_members(Tables(spark, folder), True))


def unique_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Macro regions numbered in name order and named by their commonest continent, made unique."""
    areas = lookup_areas(Tables(spark, folder).area_lookup).filter(F.col("macro_region").isNotNull())
    ids = areas.select("macro_region").distinct()
    ids = ids.select(
        (F.dense_rank().over(SG.Window.orderBy("macro_region")) - 1).cast("int").alias("cluster"), "macro_region"
    )
    counts = areas.filter(F.col("continent").isNotNull()).groupBy("macro_region", "continent").agg(F.count("*").alias("c"))
    best = counts.groupBy("macro_region").agg(F.min(F.struct((-F.col("c")).alias("neg"), "continent")).alias("b"))
    named = ids.join(best, "macro_region", "left").select(
        "cluster", "macro_region", F.coalesce(F.col("b.continent"), F.lit(spec.OTHER_REGION)).alias("label")
    )
    return SG.unique_labels(named).select("cluster", "macro_region", "label")


def _points(t: Tables) -> DataFrame:
    return materialize(prepare.standardize(C.feature_table(t)))


def silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean silhouette of the macro-region partition of the standardized areas."""
    t = Tables(spark, folder)
    points = _points(t)
    return SG.silhouette(points, SG.macro_segments(points, t.area_lookup).withColumnRenamed("segment", "cluster"))


def silhouette_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled silhouette estimate of the macro-region partition."""
    t = Tables(spark, folder)
    points = _points(t)
    return SG.silhouette_sampled(points, SG.macro_segments(points, t.area_lookup).withColumnRenamed("segment", "cluster"))


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Converged 5-means partition of the standardized areas, with inertia."""
    return SG.kmeans_assign(_points(Tables(spark, folder)), DEFAULT_K)


def _partitions(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The k-means partitions of the areas for every k of the range, and what each is worth."""
    points = materialize(_points(t))
    found = materialize(SZ.partitions(points, K_RANGE))
    return found, materialize(SZ.sweep(points, found))


def kmeans_select_k(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia and silhouette for k = 4..12, the best silhouette marked as chosen."""
    return SG.select_k(_partitions(Tables(spark, folder))[1])


def elbow_k(spark: SparkSession, folder: str) -> DataFrame:
    """The elbow k of the inertia curve beside the silhouette-chosen k."""
    return SG.elbow_k(_partitions(Tables(spark, folder))[1])


def _best_partition(t: Tables) -> DataFrame:
    found, worth = _partitions(t)
    return materialize(found.join(SG.select_k(worth).where("chosen").select("k"), "k", "left_semi").select("area_code", "cluster"))


def label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based names of the 5-means clusters, attached to their areas."""
    t = Tables(spark, folder)
    assigned = materialize(SG.kmeans_assign(_points(t), DEFAULT_K))
    return SG.label_clusters(_features(t), assigned, t.area_lookup)


def segment_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Best-silhouette k-means segments of the catalogue, named, on every area."""
    t = Tables(spark, folder)
    assigned = _best_partition(t)
    labels = SG.label_clusters(_features(t), assigned, t.area_lookup)
    return _features(t).select("area_code", "name").join(labels, "area_code")


def embed_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Display coordinates of the standardized areas from a 12-neighbour graph embedding."""
    from roamrank.operators.embedding import embed_2d as embed

    return embed(_points(Tables(spark, folder)))
