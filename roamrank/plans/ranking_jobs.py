"""Ranking jobs: each takes ``(spark, folder)`` and returns the result DataFrame.

``folder`` holds the input tables (see ``roamrank.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import strip_space
from roamrank.operators import explain as X
from roamrank.operators import history
from roamrank.operators import pair_scores as B
from roamrank.operators import profiles as P
from roamrank.operators import scoring as S
from roamrank.plans import recommend as R
from roamrank.plans.catalogue import monthly_feature_tables
from roamrank.session import materialize
from roamrank.sources.catalogue_file import read_catalogue
from roamrank.sources.tables import Tables


def _inputs(spark: SparkSession, folder: str) -> tuple[Tables, R.RankingInputs]:
    t = Tables(spark, folder)
    return t, R.ranking_inputs(t)


def current_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Latest submitted version of each profile, exact repeats removed."""
    return P.current_profiles(Tables(spark, folder).profiles)


def validate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current profiles checked and normalised; rejected rows carry a reason."""
    return P.validate_profiles(P.current_profiles(Tables(spark, folder).profiles))


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return P.accepted_profiles(P.current_profiles(Tables(spark, folder).profiles))


def budget_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """Cost-of-living ceiling of each accepted profile's budget tier."""
    return P.budget_ceilings(_accepted(spark, folder))


def profile_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen scoring weights per accepted profile."""
    return P.profile_weights(_accepted(spark, folder))


def ideal_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen desired feature values per accepted profile."""
    return P.ideal_vector(_accepted(spark, folder))


def context_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Nine bandit context features per accepted profile."""
    return P.context_vector(_accepted(spark, folder))


def budget_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accepted profile and affordable area."""
    _, inputs = _inputs(spark, folder)
    pairs = S.candidate_pairs(inputs.accepted, inputs.catalogue)
    return pairs.select("profile_id", "area_code", F.col("cost").alias("cost_of_living_index"), "ceiling")


def profiles_without_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted profiles whose budget affords no area."""
    _, inputs = _inputs(spark, folder)
    return S.profiles_without_candidates(inputs.accepted, inputs.catalogue)


def weighted_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted cosine of each candidate pair (unrounded)."""
    _, inputs = _inputs(spark, folder)
    pick = B.affordable(lambda block: {"base_sim": block.base_sim})
    return B.scored_blocks(inputs.accepted, inputs.catalogue, pick, "area_code string, base_sim double")


def _pair_bonuses(inputs: R.RankingInputs, *names: str) -> DataFrame:
    pick = B.affordable(lambda block: {k: block.bonuses[k] for k in names})
    return B.scored_blocks(inputs.accepted, inputs.catalogue, pick, ", ".join(["area_code string", *[f"{k} double" for k in names]]))


def tag_bonuses(spark: SparkSession, folder: str) -> DataFrame:
    """Climate and language bonuses of each candidate pair."""
    return _pair_bonuses(_inputs(spark, folder)[1], "climate_bonus", "language_bonus")


def passport_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Passport-holder bonuses and penalties of each candidate pair."""
    return _pair_bonuses(_inputs(spark, folder)[1], "ru_visa_bonus", "ru_sanctions_penalty", "ru_banking_bonus")


def best_cluster_bonus(spark: SparkSession, folder: str) -> DataFrame:
    """0.10 for candidates in the segment whose centroid best matches the profile's ideal."""
    t, inputs = _inputs(spark, folder)
    segments = R.segment_of_areas(inputs.features, t.area_lookup)
    best = inputs.accepted.select("profile_id", "tier").join(R.best_segments(inputs, segments), "profile_id", "left")
    # The segment comes with the area, so that each pair is looked up once.
    areas = materialize(inputs.catalogue.select("area_code", "tier_min").join(segments, "area_code", "left"))
    bonus = F.when(F.col("segment") == F.col("best_segment"), F.lit(spec.CLUSTER_BONUS)).otherwise(F.lit(0.0))
    return S.candidate_pairs(best, areas).select("profile_id", "area_code", "best_segment", bonus.alias("cluster_bonus"))


def recommend_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """For every current profile, the ten affordable areas that fit best, with the score breakdown."""
    _, inputs = _inputs(spark, folder)
    return R.recommend(inputs).select(*R.RANKING_COLUMNS)


def competition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Competition rank of every candidate among its profile's candidates."""
    _, inputs = _inputs(spark, folder)
    return B.scored_blocks(inputs.accepted, inputs.catalogue, B.affordable(B.competition_ranks), f"{R.SCORED_ROW}, rank int")


def feature_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Per recommended area, each scoring feature's value and weighted contribution."""
    _, inputs = _inputs(spark, folder)
    returned = "area_code string, feature string, position int, value double, weight double, contribution double, raw_value double"
    return B.scored_blocks(inputs.accepted, inputs.catalogue, B.contributions, returned)


def pros_cons(spark: SparkSession, folder: str) -> DataFrame:
    """Strengths and weaknesses of each recommended area."""
    _, inputs = _inputs(spark, folder)
    returned = "area_code string, kind string, feature string, value double, contribution double"
    return B.scored_blocks(inputs.accepted, inputs.catalogue, B.pros_cons, returned)


def explain_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """One record per requested (profile, area): rank, score parts, matches, pros and cons,
    or a filtered-out status."""
    t, inputs = _inputs(spark, folder)
    requests = t.profile_targets.select(
        "profile_id", F.upper(strip_space("target")).alias("area_code")
    ).join(inputs.accepted.select("profile_id"), "profile_id", "left_semi")
    asked = inputs.accepted.join(requests.select("profile_id"), "profile_id", "left_semi")
    # Only the requested pairs become rows; their score parts, pros and cons follow from the pair's context.
    pairs = materialize(inputs.accepted.join(requests.distinct(), "profile_id"))
    ranked = B.scored_blocks(pairs, inputs.catalogue, B.asked_area("area_code"), "score double, rank int", ("profile_id", "area_code"))
    hits = requests.join(ranked.withColumnRenamed("score", "ranked_score"), ["profile_id", "area_code"], "left")
    catalogue = inputs.catalogue
    context = hits.join(S.with_cosine_terms(asked), "profile_id").join(catalogue, "area_code", "left")
    detail = S.score_pairs(context)
    listed = F.col("ranked_score").isNotNull()
    status = F.when(listed, "ranked").otherwise("filtered_out")
    return detail.select(
        "profile_id",
        "area_code",
        status.alias("status"),
        F.col("rank").cast("int").alias("rank"),
        F.col("ranked_score").alias("score"),
        F.when(listed, F.col("base_sim")).alias("base_sim"),
        F.when(listed, F.col("climate_warm") & F.col("area_warm")).alias("climate_match"),
        F.when(listed, F.array_sort(F.array_intersect("languages", "area_languages"))).alias("shared_languages"),
        F.when(listed, F.transform(X.pros_column(), lambda e: e["feature"])).alias("pros"),
        F.when(listed, F.transform(X.cons_column(), lambda e: e["feature"])).alias("cons"),
    )


def catalog_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every area with its score for each accepted profile; NULL where the budget filters it out."""
    _, inputs = _inputs(spark, folder)
    scored = B.scored_blocks(inputs.accepted, inputs.catalogue, B.every_area, R.SCORED_ROW)
    shown = inputs.catalogue.select(
        "area_code",
        "name",
        F.col("raw_safety_index").alias("safety_index"),
        F.col("cost").alias("cost_of_living_index"),
        F.col("raw_healthcare_index").alias("healthcare_index"),
        F.col("raw_residency_difficulty").alias("residency_difficulty"),
    )
    return scored.join(F.broadcast(shown), "area_code").select("profile_id", "area_code", "name", "score", *shown.columns[2:])


def result_table(spark: SparkSession, folder: str) -> DataFrame:
    """Display rows of every ranked list."""
    _, inputs = _inputs(spark, folder)
    return X.result_table(R.best_lists(inputs).join(F.broadcast(inputs.catalogue), "area_code"))


def score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """5th and 95th percentile of each profile's candidate scores."""
    _, inputs = _inputs(spark, folder)
    return B.scored_blocks(inputs.accepted, inputs.catalogue, B.quantiles({"p05": 0.05, "p95": 0.95}), "n long, p05 double, p95 double")


def area_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How often each area is recommended, in total and first, by channel."""
    _, inputs = _inputs(spark, folder)
    return X.area_exposure(R.best_lists(inputs, ["channel"]))


def apply_arms(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted profile's weights under each arm's template."""
    t = Tables(spark, folder)
    accepted = P.with_scoring_terms(_accepted(spark, folder))
    armed = S.with_arm_weights(accepted, t.policy_arms)
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f"aw_{f}").alias("weight")) for f in spec.SCORING_FEATURES]
    return armed.select("profile_id", "arm", F.inline(F.array(*entries)))


def arm_ranked(inputs: R.RankingInputs, arms: DataFrame, accepted: DataFrame | None = None, n: int = spec.TOP_N):
    """Top-``n`` areas per (profile, arm) by weighted cosine under the arm's weights."""
    armed = S.with_arm_weights(accepted if accepted is not None else inputs.accepted, arms)
    return B.scored_blocks(armed, inputs.catalogue, B.best(n, "base_sim"), f"rank int, {R.SCORED_ROW}", ("profile_id", "arm"), weights="aw_")


def rank_with_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten areas per profile and arm by weighted cosine alone."""
    t, inputs = _inputs(spark, folder)
    return arm_ranked(inputs, t.policy_arms)


def rejected_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current profiles that fail validation, with the first failing check."""
    return P.rejected_profiles(P.current_profiles(Tables(spark, folder).profiles))


def recommend_from_file(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Rank every current profile against the catalogue in a CSV file, with the features that the file has."""
    t = Tables(spark, folder)
    inputs = R.ranking_inputs(t, materialize(read_catalogue(spark, path)))
    return R.named_lists(inputs)


def recommendation_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How much people's lists change from month to month as the sources are updated.

    Everyone's current request is ranked against the catalogues of all months in one plan.
    """
    t = Tables(spark, folder)
    monthly = monthly_feature_tables(t)
    months = sorted(r.month for r in monthly.select("month").distinct().collect())
    catalogue = materialize(S.scoring_catalogue(monthly, t.area_lookup, history.MONTH))
    accepted = R.accepted_with_terms(P.validated(P.current_profiles(t.profiles)))
    lists = B.scored_blocks(accepted, catalogue, B.best(spec.TOP_N), "month string, rank int, area_code string", by="month")
    return history.list_drift(lists, months)
