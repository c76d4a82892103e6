"""Ranking with catalogues that lack features, and places in lists found by counting."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from roamrank.operators import evaluation as EV
from roamrank.plans import bandit_jobs, evaluation_jobs, ranking_jobs
from roamrank.plans import recommend as R
from roamrank.sources.catalogue_file import read_catalogue
from roamrank.sources.tables import Tables


@pytest.fixture(scope="module")
def inputs(spark, small):
    return R.ranking_inputs(Tables(spark, small))


@pytest.fixture(scope="module")
def labels(spark, small, inputs):
    return EV.labelled_profiles(Tables(spark, small).profile_targets, inputs.accepted, inputs.features).cache()


def _file(folder: str, rows: list[list]) -> str:
    path = f"{folder}/areas.csv"
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out).writerows(rows)
    return path


def test_names_come_back_unchanged_and_codes_are_cleaned(spark, scratch):
    # made-up names that CSV has to quote
    names = {"AAA": 'A, "the first"', "BBB": "two\nlines\r\nhere", "CCC": "  back\\slash ", "DDD": None}
    rows = [["area_code", "name", "safety_index", "colour"]] + [[f" {c.lower()} ", n, 0.1, "red"] for c, n in names.items()]
    rows += [["AAA", "later as written", 0.9, ""], ["", "no code", 0.5, ""], ["EEE", "bad number", "n/a", ""]]
    got = {r.area_code: r for r in read_catalogue(spark, _file(scratch, rows)).collect()}
    assert {c: r.name for c, r in got.items()} == names | {"EEE": "bad number"}
    assert got["AAA"].asDict().keys() == {"area_code", "name", "safety_index"}
    assert (got["AAA"].safety_index, got["EEE"].safety_index) == (0.1, None)


def test_lists_use_only_what_the_file_has(spark, small, scratch):
    # without a cost everyone can afford every area; with one scored feature every area fits equally well
    path = _file(scratch, [["area_code", "name", "safety_index"], ["XXB", "B", 0.4], ["XXA", "A", 0.9]])
    rows = ranking_jobs.recommend_from_file(spark, small, path).collect()
    assert len(rows) == 2 * ranking_jobs.validate_profiles(spark, small).where("accepted").count()
    assert {(r["rank"], r.area_code, r.score) for r in rows} == {(1, "XXA", 1.0), (2, "XXB", 1.0)}
    path = _file(scratch, [["area_code", "name", "gini_index"], ["XXA", "A", 0.9]])
    with pytest.raises(ValueError, match="none of the scored features"):
        ranking_jobs.recommend_from_file(spark, small, path)


@pytest.mark.parametrize("removed", ["none", "cost_of_living_index", "schengen", "ru_banking_access"])
def test_ablation_equals_a_run_without_the_column(spark, small, inputs, labels, ablation, removed):
    rest = R.ranking_inputs(Tables(spark, small), inputs.features.drop(removed))
    top = R.recommend_keys(rest).select("profile_id", F.col("area_code").alias("target"), "rank")
    ranks = [r["rank"] for r in labels.join(top, ["profile_id", "target"], "left").collect()]
    found = ablation[removed]
    assert found.n == len(ranks) > 0
    assert found.hit_rate == pytest.approx(sum(r is not None for r in ranks) / len(ranks))
    want = spark.createDataFrame([(r,) for r in ranks], "rank int").agg(F.avg(EV.ndcg_value(F.col("rank")))).first()[0]
    assert found.ndcg == pytest.approx(want)
    assert found.ndcg_loss == pytest.approx(ablation["none"].ndcg - want)


@pytest.fixture(scope="module")
def ablation(spark, small):
    rows = evaluation_jobs.feature_ablation(spark, small).collect()
    assert len(rows) == 15
    return {r.feature: r for r in rows}


def test_arm_rewards_equal_the_places_in_the_ranked_lists(spark, small, labels):
    rewards = bandit_jobs.arm_rewards(spark, small)
    assert "Window" not in rewards._jdf.queryExecution().optimizedPlan().toString()
    listed = ranking_jobs.rank_with_weights(spark, small).select("profile_id", "arm", F.col("area_code").alias("target"), F.col("rank").alias("place"))
    both = labels.join(rewards, "profile_id").join(listed, ["profile_id", "arm", "target"], "left")
    assert both.count() == 8 * labels.count() > 0
    assert both.where("not (rank <=> place)").isEmpty()
    assert both.where("rank is not null").count() > 0
    assert both.where(F.col("reward") != EV.ndcg_value(F.col("place"))).isEmpty()
