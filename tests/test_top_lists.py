"""Lists ranked from few pairs equal a ranking of all pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roamrank.operators import scoring as S
from roamrank.operators import top_lists as T
from roamrank.plans import recommend as R
from roamrank.sources.tables import Tables


@pytest.fixture(scope="module")
def inputs(spark, small):
    return R.ranking_inputs(Tables(spark, small))


def test_few_pairs_are_ranked_and_none_of_the_best_is_missing(inputs):
    every = R.scored_candidates(inputs).select("profile_id", "area_code", "score")
    assert T.likely_pairs(inputs.accepted, inputs.catalogue).count() * 3 < every.count()
    want = S.top_n(every)
    got = T.top_lists(inputs.accepted, inputs.catalogue).select(*want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_any_number_of_languages_is_told_apart(inputs):
    # names made up for this test, more than one number has bits for
    more = F.array(*[F.concat(F.lit(f"{i:03}-"), F.col("area_code")) for i in range(2)])
    first, last = inputs.catalogue.agg(F.min("area_code"), F.max("area_code")).first()
    open_to_all = F.when(F.col("area_code").isin(first, last), 0)
    catalogue = inputs.catalogue.withColumn("tier_min", open_to_all).withColumn("area_languages", more)
    people = inputs.accepted.limit(40).withColumn("languages", F.array(F.lit(f"001-{last}"), F.lit("unheard of"), F.lit(None)))
    pairs = T.likely_pairs(people, catalogue).select("area_code", F.col("language_bonus") > 0).distinct().collect()
    assert {tuple(r) for r in pairs} == {(first, False), (last, True)}
