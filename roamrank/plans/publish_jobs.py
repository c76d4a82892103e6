"""Jobs that publish their results as versions and account for what they wrote.

A run writes all its tables to a new folder and announces it last, so readers
keep the version before it if the run fails.  ``out`` is the folder to publish
to; without it the tables go to the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.operators import profiles as P
from roamrank.operators import scoring as S
from roamrank.operators.resolve import resolve_names, shared_codes, unresolved_names
from roamrank.plans import catalogue as C
from roamrank.plans import recommend as R
from roamrank.session import materialize, run_folder
from roamrank.sources import sinks
from roamrank.sources.indicators import indicator_payload_quarantine
from roamrank.sources.rankings import pages_without_table
from roamrank.sources.tables import Tables


def publish_feature_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the area feature table and publish it with its sources and data-quality reports.

    Returns the number of rows of each output: ``(output, rows)``.
    """
    t = Tables(spark, folder)
    found = C.collect_sources(t)
    src = C.SourceTables(materialize(found.indicators), materialize(found.rankings), materialize(found.visa))
    build = C.feature_build(t, src)
    names = materialize(resolve_names(C.source_names(src, t.visa_records), t.area_lookup, t.name_aliases))
    table = materialize(build.table)
    outputs = {
        "feature_table": table.orderBy("area_code"),
        "indicator_table": src.indicators,
        "ranking_table": src.rankings,
        "entry_rule_table": src.visa.where("valid"),
        "bad_entry_rules": src.visa.where("not valid"),
        "bad_indicator_pages": indicator_payload_quarantine(t.indicator_pages),
        "pages_without_table": pages_without_table(t.ranking_pages),
        "unresolved_names": unresolved_names(names),
        "shared_codes": shared_codes(names),
        "sparse_areas": build.filled.join(build.kept.select("area_code"), "area_code", "left_anti"),
    }
    out = out or run_folder(spark, "feature-table")
    version = sinks.new_version(out)
    for name, rows in outputs.items():
        sinks.parquet_sink(rows, f"{version}/{name}")
    sinks.sorted_csv_sink(table, f"{version}/feature_table_csv", "area_code")
    sinks.announce(spark, out, version)
    counts = [spark.read.parquet(f"{version}/{name}").agg(F.lit(name).alias("output"), F.count("*").alias("rows")) for name in outputs]
    return reduce(DataFrame.union, counts)


def publish_recommendations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rank areas for every current profile, publish the lists, and say what became of each profile.

    Returns ``(profile_id, status, reason, n_areas, best_area)``; ``status`` is
    ``listed``, ``rejected`` or ``no_candidates``.
    """
    inputs = R.ranking_inputs(Tables(spark, folder))
    out = out or run_folder(spark, "recommendations")
    version = sinks.new_version(out)
    sinks.parquet_sink(R.named_lists(inputs), f"{version}/ranked_lists")
    sinks.parquet_sink(P.rejected_profiles(inputs.current), f"{version}/rejected_profiles")
    sinks.parquet_sink(S.profiles_without_candidates(inputs.accepted, inputs.catalogue), f"{version}/profiles_without_candidates")
    sinks.announce(spark, out, version)

    lists = spark.read.parquet(f"{version}/ranked_lists").groupBy("profile_id").agg(
        F.count("*").cast("int").alias("n"), F.min(F.when(F.col("rank") == 1, F.col("area_code"))).alias("best_area")
    )
    status = F.when(~F.col("accepted"), "rejected").when(F.col("n").isNull(), "no_candidates").otherwise("listed")
    return inputs.validated.select("profile_id", "accepted", "reason").join(lists, "profile_id", "left").select(
        "profile_id", status.alias("status"), "reason", F.coalesce("n", F.lit(0)).alias("n_areas"), "best_area"
    )


def backfill_feature_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the area feature table as it was known at the end of each month, and publish all months as one version."""
    out = out or run_folder(spark, "monthly-feature-tables")
    version = sinks.new_version(out)
    table = C.monthly_feature_tables(Tables(spark, folder))
    sinks.parquet_sink(table.orderBy("month", "area_code"), f"{version}/feature_table")
    sinks.announce(spark, out, version)
    return spark.read.parquet(f"{version}/feature_table")
