"""Published versions: what they hold, and what readers see when a run fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roamrank.plans import publish_jobs, ranking_jobs
from roamrank.sources import sinks


def test_every_profile_is_accounted_for(spark, small, scratch):
    account = publish_jobs.publish_recommendations(spark, small, scratch).toPandas()
    version = sinks.newest_version(spark, scratch)
    assert sorted(account.profile_id) == sorted(r.profile_id for r in ranking_jobs.current_profiles(spark, small).collect())
    lists = spark.read.parquet(f"{version}/ranked_lists").toPandas()
    listed = account[account.status == "listed"]
    assert set(listed.profile_id) == set(lists.profile_id)
    assert listed.n_areas.sum() == len(lists)
    assert listed.set_index("profile_id").best_area.to_dict() == lists[lists["rank"] == 1].set_index("profile_id").area_code.to_dict()
    rest = account[account.status != "listed"]
    assert (rest.n_areas == 0).all() and rest.best_area.isna().all()
    assert (account.reason.notna() == (account.status == "rejected")).all()
    for status, table in (("rejected", "rejected_profiles"), ("no_candidates", "profiles_without_candidates")):
        assert set(account[account.status == status].profile_id) == {r.profile_id for r in spark.read.parquet(f"{version}/{table}").collect()}


def test_a_failed_run_leaves_the_version_before_it(spark, scratch):
    first = sinks.new_version(scratch)
    sinks.parquet_sink(spark.range(3), f"{first}/numbers")
    sinks.announce(spark, scratch, first)
    second = sinks.new_version(scratch)
    with pytest.raises(Exception, match="made to fail"):
        sinks.parquet_sink(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), f"{second}/numbers")
    assert sinks.newest_version(spark, scratch) == first
    sinks.parquet_sink(spark.range(5), f"{second}/numbers")
    sinks.announce(spark, scratch, second)
    assert sinks.newest_version(spark, scratch) == second
