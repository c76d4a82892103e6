"""Merged sources → the published area feature table.

Steps, in order: merge the three sources on area code, coalesce names, fill
raw defaults, drop sparse rows, impute by region median, min-max scale.  The
catalogue is small (one row per area), so its statistics are single-row
aggregates joined back as broadcasts; the growing inputs (landed pages) are
reduced to one row per area before they reach this module.

Steps that take ``by`` can work on several tables at once: ``by`` names the
columns that tell them apart, such as the month of a snapshot, and statistics
are then taken within each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import normalize_name, strip_space
from roamrank.operators.resolve import lookup_areas, resolve_keys

NAME_COLUMNS = ["name_wb", "name_rank", "name_visa"]


def _with_statistics(rows: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows beside the statistics of their table: one row in all, or one for each value of ``by``."""
    return rows.join(F.broadcast(stats), list(by)) if by else rows.crossJoin(F.broadcast(stats))


def _keyed_by_name(rows: DataFrame, name_col: str, features: list[str], area_lookup, aliases, by: Sequence[str] = ()) -> DataFrame:
    """Give each named row an area code; several names for one code keep the smallest trimmed name."""
    named = rows.withColumn("trimmed", strip_space(name_col)).withColumn("key", normalize_name(name_col)).filter(
        F.col("key").isNotNull() & (F.col("key") != "")
    )
    codes = resolve_keys(named.select("key").distinct(), area_lookup, aliases).filter(F.col("area_code").isNotNull())
    keyed = named.join(codes, "key")
    best = keyed.groupBy(*by, "area_code").agg(F.min(F.struct("trimmed", *features)).alias("r"))
    return best.select(*by, "area_code", F.col("r.trimmed").alias("name"), *[F.col(f"r.{f}").alias(f) for f in features])


def merge_sources(indicators: DataFrame, rankings: DataFrame, visa: DataFrame, area_lookup, aliases, by: Sequence[str] = ()) -> DataFrame:
    """Full outer combination of the three sources on area code.

    ``indicators`` are keyed by code already; ``rankings`` (by ``name``) and the
    valid rows of ``visa`` (by ``country``) are resolved first.  The outer join
    is written as a union and one aggregate by code: each column is filled by
    at most one source, and the plan needs a single shuffle.
    """
    rank = _keyed_by_name(rankings, "name", spec.RANKING_FEATURES, area_lookup, aliases, by)
    visa_rows = visa.filter("valid").select(*by, F.col("country").alias("name"), *spec.VISA_FEATURES)
    vis = _keyed_by_name(visa_rows, "name", spec.VISA_FEATURES, area_lookup, aliases, by)

    def shaped(df: DataFrame, name_col: str, features: list[str]) -> DataFrame:
        cols = [*map(F.col, by), F.col("area_code")]
        cols += [F.col("name").alias(n) if n == name_col else F.lit(None).cast("string").alias(n) for n in NAME_COLUMNS]
        cols += [F.col(f).cast("double").alias(f) if f in features else F.lit(None).cast("double").alias(f) for f in spec.FEATURES]
        return df.select(*cols)

    union = (
        shaped(indicators, "name_wb", spec.INDICATOR_FEATURES)
        .unionByName(shaped(rank, "name_rank", spec.RANKING_FEATURES))
        .unionByName(shaped(vis, "name_visa", spec.VISA_FEATURES))
    )
    return union.groupBy(*by, "area_code").agg(*[F.max(c).alias(c) for c in NAME_COLUMNS + spec.FEATURES])


def coalesce_names(merged: DataFrame) -> DataFrame:
    """One display name per area: first non-null of indicator, ranking and curated names."""
    return merged.select("area_code", F.coalesce(*NAME_COLUMNS).alias("name"))


def fill_defaults(merged: DataFrame, defaults=None, by: Sequence[str] = ()) -> DataFrame:
    """Fill the passport-specific raw features before the sparsity test."""
    defaults = defaults or spec.RAW_DEFAULTS
    cols = [F.coalesce(F.col(f), F.lit(defaults[f])).alias(f) if f in defaults else F.col(f) for f in spec.FEATURES]
    return merged.select(*by, "area_code", *cols, F.coalesce(*NAME_COLUMNS).alias("name"))


def null_count(features=None):
    features = features or spec.FEATURES
    expr = None
    for f in features:
        term = F.col(f).isNull().cast("int")
        expr = term if expr is None else expr + term
    return expr


def drop_sparse_rows(filled: DataFrame, max_share: float = spec.MAX_NULL_SHARE) -> DataFrame:
    """Keep areas whose share of null features is at most ``max_share``."""
    share = null_count() / F.lit(float(len(spec.FEATURES)))
    return filled.filter(share <= F.lit(max_share))


def sparse_row_report(filled: DataFrame, max_share: float = spec.MAX_NULL_SHARE) -> DataFrame:
    """Side output of ``drop_sparse_rows``: rows seen, kept and dropped."""
    share = null_count() / F.lit(float(len(spec.FEATURES)))
    return filled.agg(
        F.count("*").alias("rows"),
        F.count_if(share <= F.lit(max_share)).alias("kept"),
        F.count_if(share > F.lit(max_share)).alias("dropped"),
    )


def assign_region(area_lookup: DataFrame, defaults=None) -> DataFrame:
    """Imputation region per area: its own, else its continent's default, else Other."""
    defaults = defaults or spec.CONTINENT_DEFAULT_REGION
    by_continent = F.create_map(*[F.lit(x) for kv in defaults.items() for x in kv])
    region = F.coalesce(F.col("region"), by_continent[F.col("continent")], F.lit(spec.OTHER_REGION))
    return lookup_areas(area_lookup).select("area_code", region.alias("region"))


def impute_group_median(kept: DataFrame, regions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fill nulls with the exact median of the area's region, else the global median.

    Medians are over kept rows' observed values only; the per-region and
    global statistics are one small aggregate each, joined back.
    """
    with_region = kept.join(regions, "area_code", "left").withColumn(
        "region", F.coalesce("region", F.lit(spec.OTHER_REGION))
    )
    region_stats = with_region.groupBy(*by, "region").agg(*[F.median(f).alias(f"{f}__rm") for f in spec.FEATURES])
    global_stats = kept.groupBy(*by).agg(*[F.median(f).alias(f"{f}__gm") for f in spec.FEATURES])
    filled = _with_statistics(with_region.join(F.broadcast(region_stats), [*by, "region"], "left"), global_stats, by)
    cols = [F.coalesce(F.col(f), F.col(f"{f}__rm"), F.col(f"{f}__gm")).alias(f) for f in spec.FEATURES]
    return filled.select(*by, "area_code", *cols, "name")


def minmax_scale(imputed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Scale every non-flag feature to [0, 1]; a constant column becomes 0."""
    scaled = [f for f in spec.FEATURES if f not in spec.FLAG_FEATURES]
    stats = imputed.groupBy(*by).agg(*[x for f in scaled for x in (F.min(f).alias(f"{f}__lo"), F.max(f).alias(f"{f}__hi"))])
    joined = _with_statistics(imputed, stats, by)

    def scale(f):
        lo, hi = F.col(f"{f}__lo"), F.col(f"{f}__hi")
        return F.when(hi == lo, F.when(F.col(f).isNotNull(), F.lit(0.0))).otherwise((F.col(f) - lo) / (hi - lo))

    cols = [scale(f).alias(f) if f in scaled else F.col(f) for f in spec.FEATURES]
    return joined.select(*by, "area_code", *cols, "name")


def standardize(features: DataFrame) -> DataFrame:
    """Z-scores of all 23 features after filling nulls with the column median.

    Population standard deviation; a constant column becomes 0.
    """
    medians = features.agg(*[F.median(f).alias(f"{f}__med") for f in spec.FEATURES])
    filled = features.crossJoin(F.broadcast(medians)).select(
        "area_code", *[F.coalesce(F.col(f), F.col(f"{f}__med")).alias(f) for f in spec.FEATURES]
    )
    stats = filled.agg(
        *[x for f in spec.FEATURES for x in (F.avg(f).alias(f"{f}__mu"), F.stddev_pop(f).alias(f"{f}__sd"))]
    )
    joined = filled.crossJoin(F.broadcast(stats))

    def z(f):
        mu, sd = F.col(f"{f}__mu"), F.col(f"{f}__sd")
        return F.when(sd == 0, F.lit(0.0)).otherwise((F.col(f) - mu) / sd)

    return joined.select("area_code", *[z(f).alias(f) for f in spec.FEATURES])


def invert_features(features: DataFrame, lower_is_better=None) -> DataFrame:
    """Turn lower-is-better features into 1 - x; nulls stay null."""
    lower = set(lower_is_better or spec.LOWER_IS_BETTER)
    cols = [(F.lit(1.0) - F.col(c)).alias(c) if c in lower else F.col(c) for c in features.columns]
    return features.select(*cols)
