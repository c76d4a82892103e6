"""Hand-worked cases on rows built here, including odd ones, and brute-force checks."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import budget_ceiling, min_budget_for_cost, round_half_even
from roamrank.operators import bandit as B
from roamrank.operators import evaluation as EV
from roamrank.operators import profiles as P
from roamrank.operators import segments as SG
from roamrank.sources import rankings
from roamrank.sources.tables import SCHEMAS


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (0.125,), (-0.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 0)).collect()]
    assert got == [0.0, 2.0, 2.0, 0.0, -0.0]
    assert df.select(round_half_even("x", 2)).collect()[3][0] == 0.12


def test_budget_tier_boundaries(spark):
    rows = [(1500.0,), (1500.01,), (8000.0,), (8000.5,), (100000.0,)]
    df = spark.createDataFrame(rows, "b double")
    assert [r[0] for r in df.select(budget_ceiling("b")).collect()] == [0.28, 0.42, 0.88, 1.0, 1.0]
    costs = spark.createDataFrame([(0.28,), (0.2801,), (0.95,)], "c double")
    assert [r[0] for r in costs.select(min_budget_for_cost("c")).collect()] == [1500.0, 2500.0, 10000.0]


def _profiles(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["profiles"])


def test_current_profiles_latest_wins_and_repeats_count_once(spark):
    t1, t2 = datetime(2026, 1, 5, 10), datetime(2026, 1, 6, 10)
    base = dict(channel="form", safety_priority=3, climate_warm=None, visa_easy_priority=3, healthcare_priority=3,
                languages=["English"], user_is_russian=None, needs_banking_access=None, has_eu_visa=None)
    rows = [
        dict(profile_id=1, submitted_at=t2, budget_usd=2000.0, **base),
        dict(profile_id=1, submitted_at=t1, budget_usd=9000.0, **base),  # older version, arrives last
        dict(profile_id=2, submitted_at=t1, budget_usd=3000.0, **base),
        dict(profile_id=2, submitted_at=t1, budget_usd=3000.0, **base),  # exact repeat
        dict(profile_id=3, submitted_at=t1, budget_usd=4000.0, **base),
        dict(profile_id=3, submitted_at=t1, budget_usd=1000.0, **base),  # same time: smaller values win
    ]
    df = _profiles(spark, [tuple(r[f.name] for f in SCHEMAS["profiles"].fields) for r in rows])
    got = {r.profile_id: r.budget_usd for r in P.current_profiles(df).collect()}
    assert got == {1: 2000.0, 2: 3000.0, 3: 1000.0}


def test_validation_normalises_languages_and_gives_reasons(spark):
    t = datetime(2026, 1, 5)
    rows = [
        (1, t, "api", 2000.0, 3, None, 3, 3, ["  English", "Español", "english", None, "　Deutsch　", ""], None, True, None),
        (2, t, "api", None, 3, True, 3, 3, None, True, True, False),
        (3, t, "api", 2000.0, 6, True, 3, 3, None, True, True, False),
        (4, t, "api", -5.0, 0, True, 3, 3, None, True, True, False),
    ]
    out = {r.profile_id: r for r in P.validate_profiles(_profiles(spark, rows)).collect()}
    assert out[1].accepted and out[1].reason is None
    assert out[1].languages == ["english", "spanish", "german"]
    assert out[1].climate_warm is False and out[1].user_is_russian is False
    assert out[2].reason == "budget" and out[2].languages == []
    assert out[3].reason == "priority"
    assert out[4].reason == "budget"


def test_ndcg_values(spark):
    labels = spark.createDataFrame([(1, "AAA", "clean"), (2, "BBB", "clean"), (3, "CCC", "noisy")], "profile_id long, target string, segment string")
    top = spark.createDataFrame([(1, 1, "AAA"), (2, 2, "XXX"), (2, 7, "BBB")], "profile_id long, rank int, area_code string")
    got = {r.profile_id: (r.rank, r.hit, r.ndcg) for r in EV.ndcg_at_k(labels, top).collect()}
    assert got == {1: (1, True, 1.0), 2: (7, True, 0.3333), 3: (None, False, 0.0)}


def test_diversity_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    codes = [f"A{i:02d}" for i in range(12)]
    vals = rng.random((12, len(spec.COMPARISON_FEATURES)))
    vals[0] = 0.0  # a zero vector: its cosine counts as 0
    feats = spark.createDataFrame(
        [(c, *map(float, v)) for c, v in zip(codes, vals)],
        ["area_code", *spec.COMPARISON_FEATURES],
    )
    lists = {1: [0, 1, 2, 3], 2: [5], 3: list(range(12))[:10]}
    top = spark.createDataFrame(
        [(p, r + 1, codes[i]) for p, idx in lists.items() for r, i in enumerate(idx)], "profile_id long, rank int, area_code string"
    )
    got = {r.profile_id: r.diversity for r in EV.diversity_at_k(top, feats).collect()}
    for p, idx in lists.items():
        ds = []
        for a in range(len(idx)):
            for b in range(a + 1, len(idx)):
                x, y = vals[idx[a]], vals[idx[b]]
                nx, ny = np.linalg.norm(x), np.linalg.norm(y)
                ds.append(1 - (0.0 if nx == 0 or ny == 0 else x @ y / (nx * ny)))
        want = round(float(np.mean(ds)), 4) if ds else 0.0
        assert got[p] == pytest.approx(want, abs=1e-4)


def _feedback(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["feedback"])


def test_linucb_single_update(spark):
    t = datetime(2026, 1, 5)
    x = [1.0, 1.0] + [0.0] * 7
    fb = _feedback(spark, [(1, t, 10, 1, x, 1.0, 0.5), (1, t, 10, 1, x, 1.0, 0.5), (2, t, 11, 8, x, 1.0, 0.5)])
    arms = spark.createDataFrame([(0, "baseline", []), (1, "boost", [])], SCHEMAS["policy_arms"])
    model = {r.arm: r for r in B.linucb_fit(fb, arms).collect()}
    assert model[1].n == 1 and model[0].n == 0
    assert model[1].theta[:2] == pytest.approx([1 / 3, 1 / 3])
    contexts = spark.createDataFrame([(7, x)], "profile_id long, context array<double>")
    scores = {r.arm: r.ucb for r in B.arm_scores(contexts, B.fit_model(B.sums_to_arrays(B.arm_sums(B.usable_events(fb, arms)), arms)), 0.6).collect()}
    assert scores[1] == pytest.approx(1.1566, abs=1e-4)
    assert scores[0] == pytest.approx(0.8485, abs=1e-4)
    chosen = B.linucb_select(contexts, B.linucb_fit(fb, arms)).first()
    assert chosen.arm == 1


def test_tasks_look_for_repeated_events_among_few(spark, monkeypatch):
    monkeypatch.setattr(B, "EVENTS_PER_TASK", 20, raising=False)
    t = datetime(2026, 1, 5)
    feedback = _feedback(spark, [(s % 1000, t, 1, 0, [0.0] * 9, 1.0, 0.5) for s in range(1100)])
    arms = spark.createDataFrame([(0, "baseline", [])], SCHEMAS["policy_arms"])
    for events in (B.unique_events(feedback), B.usable_events(feedback, arms)):
        sizes = [r["count"] for r in events.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 1000 and max(sizes) < 60


def test_ordinal_positions_across_ranges(spark):
    steps = [5, 1, 99, 42, 7, 1000, 3, 64, 65, 66, 500]
    df = spark.createDataFrame([(s,) for s in steps], "step long")
    got = {r.step: r.position for r in B.ordinal_positions(df, "step", target_rows=2).collect()}
    assert got == {s: i for i, s in enumerate(sorted(steps))}


def test_ranges_stay_even_with_a_far_off_value(spark):
    steps = [*range(1000), 10**12]
    df = spark.createDataFrame([(s,) for s in steps], "step long")
    bounds = B.range_bounds(df, "step", 100)
    assert np.bincount(np.searchsorted(bounds, steps, side="right")).max() <= 200
    assert {r.step: r.position for r in B.ordinal_positions(df, "step", 100).collect()} == {s: i for i, s in enumerate(steps)}


def test_reward_blocks_keep_only_full_blocks(spark):
    t = datetime(2026, 1, 5)
    rows = [(s, t, 1, 0, [0.0] * 9, float(s % 3), 0.5) for s in range(250)]
    got = B.reward_blocks(_feedback(spark, rows), 100).orderBy("block").collect()
    assert [(r.block, r.first_step, r.last_step) for r in got] == [(0, 0, 99), (1, 100, 199)]
    assert got[0].reward == pytest.approx(np.mean([s % 3 for s in range(100)]))


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(0)
    centers = np.array([[0, 0, 0], [10, 10, 0], [0, 10, 10]], dtype=float)
    rows, truth = [], {}
    for c, center in enumerate(centers):
        for i in range(15):
            code = f"P{c}{i:02d}"
            rows.append((code, *map(float, center + rng.normal(0, 0.3, 3))))
            truth[code] = c
    points = spark.createDataFrame(rows, "area_code string, a double, b double, c double")
    out = SG.kmeans_assign(points, 3).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.cluster, set()).add(truth[r.area_code])
    assert sorted(len(v) for v in groups.values()) == [1, 1, 1]
    assert len({r.inertia for r in out}) == 1


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    pts = rng.normal(size=(20, 3))
    labels = [i % 3 if i < 19 else 3 for i in range(20)]  # cluster 3 is a singleton
    points = spark.createDataFrame([(f"Q{i}", *map(float, p)) for i, p in enumerate(pts)], "area_code string, a double, b double, c double")
    assign = spark.createDataFrame([(f"Q{i}", str(c)) for i, c in enumerate(labels)], "area_code string, cluster string")
    got = SG.silhouette(points, assign).first()
    s = []
    for i in range(20):
        own = [j for j in range(20) if labels[j] == labels[i] and j != i]
        if not own:
            s.append(0.0)
            continue
        def d(j, i=i):
            return float(np.linalg.norm(pts[i] - pts[j]))

        a = np.mean([d(j) for j in own])
        b = min(np.mean([d(j) for j in range(20) if labels[j] == c]) for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    assert got.k == 4 and got.n == 20
    assert got.silhouette == pytest.approx(float(np.mean(s)), abs=1e-9)


def test_density_segments_finds_planted_groups_and_noise(spark):
    from roamrank.operators.density import density_segments

    rng = np.random.default_rng(5)
    rows, truth = [], {}
    for c, center in enumerate([(0.0, 0.0), (20.0, 0.0), (0.0, 20.0)]):
        for i in range(8):
            code = f"D{c}{i}"
            rows.append((code, center[0] + float(rng.normal(0, 0.5)), center[1] + float(rng.normal(0, 0.5))))
            truth[code] = c
    rows.append(("ZZZ", 60.0, 60.0))  # a far, isolated point is noise
    points = spark.createDataFrame(rows, "area_code string, x double, y double")
    got = {r.area_code: r.cluster for r in density_segments(points, 4, 2).collect()}
    assert got["ZZZ"] == -1
    groups = {}
    for code, c in truth.items():
        groups.setdefault(c, set()).add(got[code])
    assert all(len(v) == 1 and -1 not in v for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 3


def test_embedding_keeps_planted_groups_apart(spark):
    from roamrank.operators.embedding import curve_parameters, embed_2d

    a, b = curve_parameters(0.1)
    assert a == pytest.approx(1.58, abs=0.1) and b == pytest.approx(0.9, abs=0.05)
    rng = np.random.default_rng(9)
    rows, truth = [], {}
    for c in range(3):
        center = np.zeros(6)
        center[c] = 12.0
        for i in range(15):
            code = f"E{c}{i:02d}"
            rows.append((code, *map(float, center + rng.normal(0, 0.6, 6))))
            truth[code] = c
    points = spark.createDataFrame(rows, ["area_code", *[f"f{i}" for i in range(6)]])
    coords = {r.area_code: (r.x, r.y) for r in embed_2d(points, k=8, epochs=25).collect()}
    codes = sorted(coords)
    xy = np.array([coords[c] for c in codes])
    kept = 0
    for i, c in enumerate(codes):
        d = np.linalg.norm(xy - xy[i], axis=1)
        d[i] = np.inf
        kept += truth[codes[int(np.argmin(d))]] == truth[c]
    assert kept / len(codes) >= 0.9


def test_ranking_page_without_names_leaves_the_older_one_in_use(spark):
    page = '<table id="t2"><thead><tr><th>Rank</th><th>Country</th><th>Safety Index</th></tr></thead>{}</table>'
    row = "<tr><td>1</td><td>{}</td><td>{}</td></tr>"
    pages = [
        (1, "crime", datetime(2024, 1, 1), page.format(row.format("Norway", 60))),
        (2, "crime", datetime(2024, 1, 2), page.format(row.format("&nbsp;", "") + row.format("Norway", 70))),
        (3, "crime", datetime(2024, 1, 3), page.format(row.format(" &nbsp;", 80))),
        (4, "crime", datetime(2024, 1, 4), page.format("<tr><td>none</td></tr>")),
        (5, "crime", datetime(2024, 1, 5), "<p>down</p>"),
    ]
    table = spark.createDataFrame(pages, "page_id long, section string, fetched_at timestamp, html string")
    patterns = [("safety", "safety index")]
    merged = rankings.merge_ranking_sections(rankings.lenient_numbers(table, patterns), patterns)
    collected = rankings.collect_rankings(table, patterns)
    assert [tuple(r) for r in merged.collect()] == [tuple(r) for r in collected.collect()] == [("Norway", 70.0)]


def test_versions_are_compared_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(P, "VERSIONS_PER_TASK", 10)
    rows = [(i % 300, datetime(2026, 1, 1 + i // 300), "api", 2000.0 + i, 3, True, 3, 3, ["english"], False, False, False) for i in range(600)]
    current = P.current_profiles(spark.createDataFrame(rows, SCHEMAS["profiles"]))
    assert current.rdd.getNumPartitions() == 61
    assert {r.profile_id: r.budget_usd for r in current.collect()} == {i: 2300.0 + i for i in range(300)}
