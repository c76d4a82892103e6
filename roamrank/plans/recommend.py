"""Job: current profiles × area catalogue → scored candidates, top-N lists and reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.operators import pair_scores as B
from roamrank.operators import profiles as P
from roamrank.operators import scoring as S
from roamrank.operators.resolve import lookup_areas
from roamrank.operators.top_lists import top_lists
from roamrank.plans.catalogue import feature_table
from roamrank.session import materialize
from roamrank.sources.tables import Tables

RANKING_COLUMNS = [
    "profile_id",
    "rank",
    "area_code",
    "name",
    "score",
    *S.COMPONENTS,
]


@dataclass
class RankingInputs:
    features: DataFrame
    catalogue: DataFrame
    current: DataFrame
    validated: DataFrame
    accepted: DataFrame
    scored: list[str]


def ranking_inputs(t: Tables, features: DataFrame | None = None, profiles: DataFrame | None = None) -> RankingInputs:
    """Feature table and scoring catalogue (materialised, one row per area) and the
    current, validated and accepted profiles with their scoring terms.

    The accepted profiles with their per-profile terms are written once: every
    ranking branch reuses them, and the per-pair stage stays small enough for
    its generated code to be compiled by the JIT.
    """
    features = features if features is not None else feature_table(t)
    catalogue = materialize(S.scoring_catalogue(features, t.area_lookup))
    current = P.current_profiles(profiles if profiles is not None else t.profiles)
    validated = P.validated(current)
    accepted = accepted_with_terms(validated)
    return RankingInputs(features, catalogue, current, validated, accepted, S.scored_features(features))


def accepted_with_terms(validated: DataFrame) -> DataFrame:
    accepted = P.with_scoring_terms(validated.filter("accepted").drop("accepted", "reason"))
    return materialize(accepted)


def scored_candidates(inputs: RankingInputs, accepted: DataFrame | None = None, cluster: Column | None = None):
    """Every candidate pair as a row.  Pairs inherit the profiles' partitioning, so a window over them adds no shuffle."""
    accepted = (accepted if accepted is not None else inputs.accepted).repartition("profile_id")
    pairs = S.candidate_pairs(S.with_cosine_terms(accepted, features=inputs.scored), inputs.catalogue)
    return S.score_pairs(pairs, cluster, inputs.scored)


def recommend_keys(inputs: RankingInputs, accepted: DataFrame | None = None, n: int = spec.TOP_N) -> DataFrame:
    """Top-``n`` lists as (profile_id, area_code, score, rank) and the score parts."""
    return top_lists(accepted if accepted is not None else inputs.accepted, inputs.catalogue, n, inputs.scored)


def recommend(inputs: RankingInputs, accepted: DataFrame | None = None, n: int = spec.TOP_N) -> DataFrame:
    """Top-``n`` lists with the areas' names and the score parts, ranked by a window."""
    names = inputs.catalogue.select("area_code", "name")
    return recommend_keys(inputs, accepted, n).join(F.broadcast(names), "area_code").select(*RANKING_COLUMNS)


SCORED_ROW = "area_code string, score double"


def best_lists(inputs: RankingInputs, keep: Sequence[str] = ("profile_id",), accepted: DataFrame | None = None, n: int = spec.TOP_N) -> DataFrame:
    """The lists of ``recommend``, found without a row for every pair: ``keep`` of the profile, area, score, rank and score parts."""
    accepted = accepted if accepted is not None else inputs.accepted
    returned = ", ".join([SCORED_ROW, "rank int", *[f"{c} double" for c in S.COMPONENTS]])
    return B.scored_blocks(accepted, inputs.catalogue, B.best(n, parts=True), returned, keep, inputs.scored)


def best_areas(inputs: RankingInputs, accepted: DataFrame | None = None) -> DataFrame:
    """``best_lists`` as (profile_id, rank, area_code) only."""
    accepted = accepted if accepted is not None else inputs.accepted
    return B.scored_blocks(accepted, inputs.catalogue, B.best(spec.TOP_N), "rank int, area_code string", features=inputs.scored)


def list_diversity(inputs: RankingInputs, accepted: DataFrame | None = None) -> DataFrame:
    """Mean pairwise cosine distance within each profile's list."""
    accepted = accepted if accepted is not None else inputs.accepted
    return B.scored_blocks(accepted, inputs.catalogue, B.diversity, "n int, diversity double", features=inputs.scored)


def named_lists(inputs: RankingInputs, accepted: DataFrame | None = None) -> DataFrame:
    """``best_lists`` with the areas' names, as published."""
    names = inputs.catalogue.select("area_code", "name")
    return best_lists(inputs, accepted=accepted).join(F.broadcast(names), "area_code").select(*RANKING_COLUMNS)


def labelled_accepted(inputs: RankingInputs, labels: DataFrame) -> DataFrame:
    """Accepted profiles that carry an evaluation label (a semi-join prunes the rest early)."""
    return inputs.accepted.join(labels.select("profile_id"), "profile_id", "left_semi")


def segment_of_areas(features: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Stand-in segment per area: its macro region, 'Other' if null or absent."""
    regions = lookup_areas(area_lookup).select("area_code", "macro_region")
    return features.select("area_code").join(regions, "area_code", "left").select(
        "area_code", F.coalesce("macro_region", F.lit(spec.OTHER_REGION)).alias("segment")
    )


def best_segments(inputs: RankingInputs, segments: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Per profile, the segment whose inverted centroid has the highest weighted cosine
    with the profile's ideal; ties go to the smaller segment name.

    Centroids are one row per segment (bounded by the catalogue), broadcast to
    the profiles; the arg-max is a per-profile aggregate over partitions that
    are already keyed by ``profile_id``.
    """
    accepted = accepted if accepted is not None else inputs.accepted
    xs = [f"x_{f}" for f in spec.SCORING_FEATURES]
    centroids = inputs.catalogue.select("area_code", *xs).join(segments, "area_code").groupBy("segment").agg(
        *[F.avg(x).alias(x) for x in xs]
    )
    small = materialize(centroids)
    terms = S.with_cosine_terms(accepted)
    sims = terms.crossJoin(small).withColumn("sim", S.cosine_column())
    best = sims.groupBy("profile_id").agg(F.min(F.struct((-F.col("sim")).alias("neg_sim"), "segment")).alias("b"))
    return best.select("profile_id", F.col("b.segment").alias("best_segment"))


def recommend_with_segments(inputs: RankingInputs, segments: DataFrame, accepted=None) -> DataFrame:
    """Scored candidates with the best-segment bonus applied."""
    accepted = accepted if accepted is not None else inputs.accepted
    best = best_segments(inputs, segments, accepted)
    with_best = accepted.join(best, "profile_id", "left")
    pairs = S.candidate_pairs(S.with_cosine_terms(with_best), inputs.catalogue).join(
        F.broadcast(segments), "area_code", "left"
    )
    bonus = F.when(F.col("segment") == F.col("best_segment"), F.lit(spec.CLUSTER_BONUS)).otherwise(F.lit(0.0))
    return S.score_pairs(pairs, bonus)
