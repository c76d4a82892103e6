"""What was known at the end of each month, how lists change with it, and how the policy would have done each day."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.operators import bandit as B
from roamrank.plans import publish_jobs
from roamrank.sources import rankings
from roamrank.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def snapshots(spark, small):
    return publish_jobs.backfill_feature_table(spark, small).cache()


def _same(a, b) -> bool:
    a, b = (x.select("area_code", "name", *[F.round(f, 9).alias(f) for f in spec.FEATURES]) for x in (a, b))
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def _page(page_id: int, day: int, names: list[str]) -> tuple:
    cells = "".join(f"<tr><td>1</td><td>{n}</td><td>{page_id}</td></tr>" for n in names)
    html = f"<table id='t2'><tr><th>Rank</th><th>Country</th><th>Safety Index</th></tr>{cells}</table>"
    return page_id, "crime", "", datetime(2026, 1, day), html


def test_only_the_newest_page_is_parsed_unless_it_names_nothing(spark):
    # made-up pages; the newest one of the second table has blank names
    good, blank = [_page(1, 1, ["A"]), _page(2, 2, ["A", "B"])], _page(3, 3, ["", " "])
    rows = rankings.newest_usable_rows(spark.createDataFrame(good, SCHEMAS["ranking_pages"]))
    assert {r.page_id for r in rows.collect()} == {2}
    merged = rankings.collect_rankings(spark.createDataFrame([*good, blank], SCHEMAS["ranking_pages"]))
    assert sorted((r.name, r.safety_index) for r in merged.collect()) == [("A", 2.0), ("B", 2.0)]


def test_nightly_policy_equals_a_sequential_model(spark):
    # made-up events: late ones, redelivered ones, and ones that can't be used
    rng = np.random.default_rng(5)
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    events = []
    for step in range(400):
        arm, x = int(rng.integers(0, 3)), [*map(float, rng.random(8)), 1.0]
        at = start + timedelta(hours=step / 3 - (30 if step % 17 == 0 else 0))
        events.append((step, at, 1, arm, x, float(x[arm] + rng.random() / 5), 0.5))
    odd = [(500, start, 1, 0, [1.0], 1.0, 0.5), (501, start, 1, 0, events[0][4], None, 0.5), (502, start, 1, 9, events[0][4], 1.0, 0.5)]
    arms = spark.createDataFrame([(i, f"arm {i}", []) for i in range(3)], SCHEMAS["policy_arms"])
    feedback = spark.createDataFrame(events + events[::7] + odd, SCHEMAS["feedback"]).repartition(5)
    got = {r.day: r for r in B.replay_policy_daily(feedback, arms).collect()}
    days = defaultdict(list)
    for e in events:
        days[e[1].strftime("%Y-%m-%d")].append(e)
    a, b = np.stack([np.eye(9)] * 3), np.zeros((3, 9))
    assert sorted(got) == sorted(days)
    for day in sorted(days):
        theta = np.stack([np.linalg.solve(a[i], b[i]) for i in range(3)])
        matched = [e[5] for e in days[day] if np.argmax(theta @ np.array(e[4])) == e[3]]
        r = got[day]
        assert (r.n, r.n_matched) == (len(days[day]), len(matched))
        assert r.policy_reward == (pytest.approx(np.mean(matched)) if matched else None)
        assert (r.logged_reward, r.baseline) == (pytest.approx(np.mean([e[5] for e in days[day]])), pytest.approx(0.5))
        for e in days[day]:
            a[e[3]] += np.outer(e[4], e[4])
            b[e[3]] += e[5] * np.array(e[4])
