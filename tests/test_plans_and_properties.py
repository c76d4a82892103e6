"""Plan shape of the flagship and properties that must hold for any input."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.operators import profiles as P
from roamrank.operators import scoring as S
from roamrank.plans import ranking_jobs as RJ
from roamrank.plans import recommend as R
from roamrank.sources.tables import SCHEMAS, Tables


def test_flagship_plan_limits_early_and_stays_in_the_jvm(spark, small, capsys):
    RJ.recommend_top_n(spark, small).explain("formatted")
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.fixture(scope="module")
def inputs(spark, small):
    return R.ranking_inputs(Tables(spark, small))


def _profile(pid, budget):
    t = datetime(2026, 1, 5)
    return (pid, t, "api", budget, 3, True, 3, 3, ["english"], False, False, False)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.floats(min_value=100.0, max_value=20000.0), st.floats(min_value=0.0, max_value=10000.0))
def test_larger_budget_never_removes_a_candidate(spark, inputs, budget, extra):
    rows = [_profile(1, budget), _profile(2, budget + extra)]
    accepted = P.with_scoring_terms(P.accepted_profiles(spark.createDataFrame(rows, SCHEMAS["profiles"])))
    pairs = S.candidate_pairs(accepted, inputs.catalogue).select("profile_id", "area_code").collect()
    low = {r.area_code for r in pairs if r.profile_id == 1}
    high = {r.area_code for r in pairs if r.profile_id == 2}
    assert low <= high


@settings(max_examples=5, deadline=None)
@given(st.floats(min_value=0.01, max_value=100.0))
def test_scaling_all_weights_keeps_the_cosine(spark, factor):
    feats = spec.SCORING_FEATURES
    row = {f"w_{f}": 0.5 + i / 10 for i, f in enumerate(feats)}
    row.update({f"u_{f}": (i % 5) / 5 for i, f in enumerate(feats)})
    row.update({f"x_{f}": ((i * 7) % 11) / 11 for i, f in enumerate(feats)})
    df = spark.createDataFrame([row])
    scaled = df.withColumns({f"w_{f}": F.col(f"w_{f}") * factor for f in feats})
    base = S.with_cosine_terms(df).select(S.cosine_column()).first()[0]
    other = S.with_cosine_terms(scaled).select(S.cosine_column()).first()[0]
    assert abs(base - other) < 1e-9


def test_ranking_does_not_depend_on_partitioning(spark, small, inputs):
    t = Tables(spark, small)
    one = R.recommend_keys(inputs).select("profile_id", "rank", "area_code")
    spread = R.ranking_inputs(t, profiles=t.profiles.repartition(13))
    many = R.recommend_keys(spread).select("profile_id", "rank", "area_code")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
