"""Policy training, segment names, k-means with repeated points, and cell text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.operators import bandit as B
from roamrank.operators import segments as SG
from roamrank.operators.resolve import resolve_keys
from roamrank.sources.rankings import cell_text


def _contexts(n: int) -> np.ndarray:
    """Made-up contexts of two kinds, which differ in the third component."""
    rng = np.random.default_rng(1)
    x = rng.uniform(0.2, 0.8, (n, B.D))
    x[:, 2] = np.arange(n) % 2
    x[:, -1] = 1
    return x


def _tables(spark, x: np.ndarray, rewards: np.ndarray):
    contexts = spark.createDataFrame([(i, i, v.tolist()) for i, v in enumerate(x)], "step long, profile_id long, context array<double>")
    told = [(i, a, float(r)) for i, row in enumerate(rewards) for a, r in enumerate(row)]
    arms = spark.createDataFrame([(a, f"arm {a}") for a in range(rewards.shape[1])], "arm int, name string")
    return contexts, spark.createDataFrame(told, "profile_id long, arm int, reward double"), arms


def test_late_batches_choose_the_best_arm_of_each_context(spark):
    x = _contexts(600)
    rewards = np.full((600, 4), 0.2)
    rewards[x[:, 2] == 0, 1] = 0.9
    rewards[x[:, 2] == 1, 3] = 0.9
    rows = B.replay_policy(*_tables(spark, x, rewards), alpha=0.3, growth=1.0).collect()
    assert sorted(r.step for r in rows) == list(range(600))
    late = [r for r in rows if r.step >= 300]
    assert np.mean([r.reward == 0.9 for r in late]) > 0.9


def test_single_steps_equal_a_sequential_model(spark):
    x = _contexts(8)
    rewards = np.random.default_rng(2).uniform(0, 1, (8, 3))
    got = {r.step: (r.arm, r.reward, r.baseline) for r in B.replay_policy(*_tables(spark, x, rewards), growth=0).collect()}
    a, b = [np.eye(B.D) for _ in range(3)], np.zeros((3, B.D))
    for i, v in enumerate(x):
        ucb = [v @ np.linalg.inv(a[k]) @ b[k] + spec.LINUCB_ALPHA * np.sqrt(v @ np.linalg.inv(a[k]) @ v) for k in range(3)]
        k = int(np.argmax(np.round(ucb, 12)))
        assert got[i] == (k, pytest.approx(rewards[i, k]), pytest.approx(rewards[i, 0]))
        a[k] += np.outer(v, v)
        b[k] += rewards[i, k] * v


@pytest.mark.parametrize("place", range(len(SG.NAME_RULES)))
def test_each_name_rule_has_a_segment(spark, place):
    template, condition = SG.NAME_RULES[place]
    flags = {f"{side}_{trait}": f"{side}_{trait}" in condition for side in ("high", "low") for trait in SG.TRAITS}
    n = {0: 1, 1: 2}.get(place, 5)
    row = {"n": n, "first_member": "AAA", "region": "North", "home": "home" in condition} | flags
    got = spark.createDataFrame([row]).select(SG.name_column().alias("name")).first().name
    assert got == template.format(first_member="AAA", region="North")


def test_segments_stand_out_against_all_areas(spark):
    features = spark.createDataFrame(
        [(f"A{i}", 0.9 if i < 3 else 0.1, 0.5, 0.8 if i < 3 else 0.2) for i in range(6)],
        "area_code string, gdp_per_capita double, cost_of_living_index double, safety_index double",
    )
    assigned = features.select("area_code", F.when(F.col("area_code") < "A3", 0).otherwise(1).alias("cluster"))
    areas = features.select("area_code", F.lit("North").alias("macro_region"), F.lit("x").alias("name"))
    got = {r.area_code: r.label for r in SG.label_clusters(features, assigned, areas).collect()}
    assert got["A0"] == "Prosperous and safe North"
    assert got["A5"] == "North"


def test_kmeans_fills_every_cluster_when_points_repeat(spark):
    values = [0.0] * 6 + [1.0] * 3 + [5.0]
    points = spark.createDataFrame([(f"P{i}", v, v) for i, v in enumerate(values)], "area_code string, x double, y double")
    rows = SG.kmeans_assign(points, 4).collect()
    assert {r.cluster for r in rows} == {0, 1, 2, 3}
    assert rows[0].inertia == pytest.approx(0.0)


def test_cell_text_decodes_character_references(spark):
    cells = {
        "S&atilde;o Tom&eacute; &amp; Pr&#237;ncipe": "São Tomé & Príncipe",
        "C&#xF4;te d&#39;Ivoire&nbsp;": "Côte d'Ivoire",
        "a &lt;b&gt; &unknown; &#xD800; &": "a <b> &unknown; &#xD800; &",
        "&amp;lt;": "&lt;",
        "<b>Chad</b>": "Chad",
    }
    got = spark.createDataFrame([(c,) for c in cells], "c string").select("c", cell_text(F.col("c")).alias("t")).collect()
    assert {r.c: r.t for r in got} == cells


def test_very_long_names_stay_unresolved(spark):
    keys = spark.createDataFrame([("chadd",), ("x" * 5000,)], "key string")
    areas = spark.createDataFrame([("TCD", "Chad")], "area_code string, name string")
    aliases = spark.createDataFrame([], "alias string, area_code string")
    got = {r.key[:5]: r.area_code for r in resolve_keys(keys, areas, aliases).collect()}
    assert got == {"chadd": "TCD", "xxxxx": None}
