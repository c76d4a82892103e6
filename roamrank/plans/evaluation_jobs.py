"""Evaluation jobs: labelled suites, self-retrieval metrics and the summary report.

Each function takes ``(spark, folder)`` and returns the result DataFrame.
Ranked lists are computed only for labelled profiles: a semi-join prunes the
rest before the profiles × areas product.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.operators import evaluation as EV
from roamrank.operators import scoring as S
from roamrank.operators.pair_scores import places, scored_blocks
from roamrank.plans import recommend as R
from roamrank.session import materialize
from roamrank.sources import sinks
from roamrank.sources.tables import Tables


@dataclass
class Evaluation:
    inputs: R.RankingInputs
    labels: DataFrame
    top: DataFrame
    ndcg: DataFrame
    diversity: DataFrame
    results: DataFrame


def evaluation(t: Tables) -> Evaluation:
    inputs = R.ranking_inputs(t)
    labels = materialize(EV.labelled_profiles(t.profile_targets, inputs.accepted, inputs.features))
    top = materialize(R.best_areas(inputs, materialize(R.labelled_accepted(inputs, labels))))
    ndcg = EV.ndcg_at_k(labels, top)
    diversity = EV.diversity_at_k(top, inputs.features)
    results = EV.per_profile_results(ndcg, diversity)
    return Evaluation(inputs, labels, top, ndcg, diversity, results)


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Rank, hit flag and NDCG@10 of every labelled profile's relevant area."""
    return evaluation(Tables(spark, folder)).ndcg


def diversity_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pairwise cosine distance within every accepted profile's top-10 list."""
    inputs = R.ranking_inputs(Tables(spark, folder))
    return R.list_diversity(inputs)


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the catalogue that appears in at least one top-10 list."""
    inputs = R.ranking_inputs(Tables(spark, folder))
    return EV.catalog_coverage(R.best_areas(inputs), inputs.features)


def rank_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of hits at each rank."""
    return EV.rank_histogram(evaluation(Tables(spark, folder)).ndcg)


def best_and_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Five best hits by NDCG and the eight most often missed targets."""
    return EV.best_and_missed(evaluation(Tables(spark, folder)).ndcg)


def eval_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Mean NDCG, hit rate and diversity by channel and segment, with rollup totals."""
    ev = evaluation(Tables(spark, folder))
    return EV.eval_by_channel(ev.results, ev.inputs.current)


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """How well the recommender finds the relevant area without each scored feature."""
    t = Tables(spark, folder)
    inputs = R.ranking_inputs(t)
    labels = EV.labelled_profiles(t.profile_targets, inputs.accepted, inputs.features).select("profile_id", "target")
    asked = materialize(inputs.accepted.join(labels, "profile_id"))
    variants = ["none", *spec.SCORING_FEATURES]
    found = []
    for removed in variants:
        catalogue = S.scoring_catalogue(inputs.features.drop(removed), t.area_lookup)
        scored = [f for f in spec.SCORING_FEATURES if f != removed]
        ranks = scored_blocks(asked, catalogue, places("target"), "rank int", ("profile_id", "target"), scored)
        found.append(ranks.select(F.lit(removed).alias("removed"), "rank"))
    names = spark.createDataFrame([(v,) for v in variants], "removed string")
    return EV.feature_ablation(names, materialize(reduce(DataFrame.union, found)))


def evaluate_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Self-retrieval summary per segment and overall, with coverage."""
    ev = evaluation(Tables(spark, folder))
    return EV.evaluation_summary(ev.results, ev.top, ev.inputs.features)


def publish_evaluation(spark: SparkSession, folder: str, out: str) -> dict:
    """Write per-profile results, the summary table and the nested JSON report under ``out``."""
    ev = evaluation(Tables(spark, folder))
    results = materialize(ev.results)
    summary = materialize(EV.evaluation_summary(results, ev.top, ev.inputs.features))
    sinks.parquet_sink(results, f"{out}/per_profile")
    sinks.parquet_sink(summary, f"{out}/summary")
    sinks.json_report_sink(EV.summary_report(summary, EV.rank_histogram(results)), f"{out}/report")
    return {"per_profile": f"{out}/per_profile", "summary": f"{out}/summary", "report": f"{out}/report"}


def profile_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled suite: 50 cycled base targets (half clean, half noisy), then passport targets."""
    t = Tables(spark, folder)
    return EV.profile_suite(spark, t.target_pools, R.feature_table(t), spec.SUITE_SIZE)


def derive_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """A profile derived from each clean or noisy suite target."""
    t = Tables(spark, folder)
    features = R.feature_table(t)
    suite = EV.profile_suite(spark, t.target_pools, features, spec.SUITE_SIZE)
    return EV.derive_profiles(suite, features, t.area_lookup)


def derive_passport_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """A passport-holder profile derived from each passport suite target."""
    t = Tables(spark, folder)
    features = R.feature_table(t)
    suite = EV.profile_suite(spark, t.target_pools, features, spec.SUITE_SIZE)
    return EV.derive_passport_profiles(suite, features, t.area_lookup)


def training_draws(t: Tables) -> DataFrame:
    """One training draw per current profile id, so the training set grows with the requests."""
    return t.profiles.select(F.col("profile_id").alias("draw_id")).distinct()


def sample_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Random labelled training profiles drawn from the bandit target pool."""
    t = Tables(spark, folder)
    return EV.sample_profiles(training_draws(t), t.target_pools, R.feature_table(t), t.area_lookup)
