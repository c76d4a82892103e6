"""Job: landed sources → published area feature table.

The chain is (indicator pages → flatten → valid rows → newest record → pivot),
(ranking pages → cells → typed rows → newest page per section → by name) and
the curated entry rules; names are resolved to area codes, the three sources
merged, defaults filled, sparse rows dropped, nulls imputed by region median
and the measures min-max scaled.  The result is one row per area, so it is
materialised once and shared by every downstream branch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.operators import history, prepare
from roamrank.session import materialize
from roamrank.sources.indicators import collect_indicators
from roamrank.sources.rankings import collect_rankings
from roamrank.sources.tables import Tables
from roamrank.sources.visa import typed_visa_dimension


@dataclass
class SourceTables:
    indicators: DataFrame
    rankings: DataFrame
    visa: DataFrame


def collect_sources(t: Tables) -> SourceTables:
    return SourceTables(
        indicators=collect_indicators(t.indicator_pages),
        rankings=collect_rankings(t.ranking_pages),
        visa=typed_visa_dimension(t.visa_records),
    )


def source_names(src: SourceTables, visa_records: DataFrame) -> DataFrame:
    """Distinct raw names of the ranking and entry-rule sources."""
    return src.rankings.select("name").unionByName(visa_records.select(F.col("country").alias("name"))).distinct()


def merged_sources(t: Tables, src: SourceTables | None = None) -> DataFrame:
    src = src or collect_sources(t)
    return prepare.merge_sources(src.indicators, src.rankings, src.visa, t.area_lookup, t.name_aliases)


@dataclass
class FeatureBuild:
    merged: DataFrame
    filled: DataFrame
    kept: DataFrame
    imputed: DataFrame
    table: DataFrame


def feature_build(t: Tables, src: SourceTables | None = None) -> FeatureBuild:
    merged = materialize(merged_sources(t, src))
    filled = prepare.fill_defaults(merged)
    kept = prepare.drop_sparse_rows(filled)
    imputed = prepare.impute_group_median(kept, prepare.assign_region(t.area_lookup))
    table = prepare.minmax_scale(imputed)
    return FeatureBuild(merged, filled, kept, imputed, table)


def feature_table(t: Tables) -> DataFrame:
    """The scaled area feature table, materialised (one row per area)."""
    return materialize(feature_build(t).table)


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve, merge, fill, drop sparse rows, impute and scale into the area feature table."""
    return feature_table(Tables(spark, folder))


def monthly_feature_tables(t: Tables) -> DataFrame:
    """The feature table as it was known at the end of each month in which pages landed, materialised.

    One row per (month, area); curated lists are used as they are now.
    """
    months = history.months_fetched(t.indicator_pages, t.ranking_pages)
    visa = typed_visa_dimension(t.visa_records).withColumn("month", F.explode(history.months_column(months)))
    by = history.MONTH
    merged = materialize(
        prepare.merge_sources(
            history.monthly_indicators(t.indicator_pages, months),
            history.monthly_rankings(t.ranking_pages, months),
            visa,
            t.area_lookup,
            t.name_aliases,
            by,
        )
    )
    kept = prepare.drop_sparse_rows(prepare.fill_defaults(merged, by=by))
    imputed = prepare.impute_group_median(kept, prepare.assign_region(t.area_lookup), by)
    return materialize(prepare.minmax_scale(imputed, by))

