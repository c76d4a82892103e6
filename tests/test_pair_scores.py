"""Scores computed in blocks equal those of single pairs, and pairs that nobody asked for never become rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roamrank.operators import scoring as S
from roamrank.plans import evaluation_jobs as EJ
from roamrank.plans import ranking_jobs as RJ
from roamrank.plans import recommend as R
from roamrank.sources.tables import Tables


@pytest.fixture(scope="module")
def inputs(spark, small):
    return R.ranking_inputs(Tables(spark, small))


@pytest.fixture()
def shared(monkeypatch, inputs):
    """The jobs below differ only in what follows their common inputs."""
    monkeypatch.setattr(R, "ranking_inputs", lambda *_: inputs)


def _same(got, want):
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_lists_equal_a_ranking_of_all_pairs(inputs):
    _same(R.named_lists(inputs), R.recommend(inputs).select(*R.RANKING_COLUMNS))


def test_ranks_and_scores_equal_those_of_single_pairs(spark, small, inputs, shared):
    pairs = R.scored_candidates(inputs)
    _same(RJ.weighted_cosine(spark, small), pairs.select("profile_id", "area_code", "raw_base_sim"))
    ranks = RJ.competition_rank(spark, small)
    higher = pairs.select("profile_id", F.col("score").alias("other"))
    counted = pairs.select("profile_id", "area_code", "score").join(higher, "profile_id").groupBy("profile_id", "area_code", "score")
    _same(ranks, counted.agg((F.count_if(F.col("other") > F.col("score")) + 1).cast("int").alias("rank")))
    _same(RJ.catalog_scores(spark, small).where("score is not null").select("profile_id", "area_code", "score"), ranks.drop("rank"))


def test_contributions_are_ordered_and_cut(spark, small, shared):
    rows = RJ.feature_contributions(spark, small)
    lists = rows.groupBy("profile_id", "area_code").agg(F.sort_array(F.collect_list(F.struct("position", "contribution", "feature"))).alias("all")).limit(200).collect()
    for r in lists:
        assert [e.position for e in r["all"]] == list(range(1, 15))
        assert [(e.contribution, e.feature) for e in r["all"]] == sorted(((e.contribution, e.feature) for e in r["all"]), key=lambda x: (-x[0], x[1]))
    pros = rows.where("position <= 3 and value >= 0.65").select("profile_id", "area_code", "feature")
    _same(RJ.pros_cons(spark, small).where("kind = 'pro'").select("profile_id", "area_code", "feature"), pros)


@pytest.mark.parametrize(
    "job",
    [RJ.catalog_scores, RJ.competition_rank, RJ.feature_contributions, RJ.pros_cons, RJ.score_quantiles, RJ.area_exposure]
    + [RJ.rank_with_weights, RJ.result_table, EJ.diversity_at_k, EJ.catalog_coverage],
)
def test_no_row_for_every_pair_is_sorted_or_joined(spark, small, shared, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Generate explode" not in plan
    assert "MapInArrow" in plan


def test_a_profile_that_affords_nothing_has_no_rows(spark, inputs):
    dear = inputs.catalogue.withColumn("tier_min", F.lit(None).cast("int"))
    poor = R.RankingInputs(inputs.features, dear, inputs.current, inputs.validated, inputs.accepted, S.scored_features(inputs.features))
    assert R.best_areas(poor).isEmpty() and R.list_diversity(poor).isEmpty()
