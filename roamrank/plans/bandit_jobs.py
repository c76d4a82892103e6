"""Tuning jobs: arm rewards, LinUCB fit and choice, policy comparison, feedback reports
and mini-batch training.

Each function takes ``(spark, folder)`` and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.operators import bandit as B
from roamrank.operators import evaluation as EV
from roamrank.operators import profiles as P
from roamrank.operators import scoring as S
from roamrank.operators.pair_scores import places, scored_blocks
from roamrank.plans import recommend as R
from roamrank.plans.evaluation_jobs import training_draws
from roamrank.session import materialize
from roamrank.sources import sinks
from roamrank.sources.tables import Tables

MODEL_COLUMNS = ["arm", "name", "n", "a_matrix", "b_vector", "theta"]


def _labelled(t: Tables, inputs: R.RankingInputs) -> DataFrame:
    return EV.labelled_profiles(t.profile_targets, inputs.accepted, inputs.features)


def rewards_for(inputs: R.RankingInputs, labels: DataFrame, accepted: DataFrame, arms: DataFrame) -> DataFrame:
    """NDCG@10 of each label's target under every arm's weights."""
    asked = materialize(accepted.join(labels.select("profile_id", "target").distinct(), "profile_id"))
    keys = ("profile_id", "target", "arm")
    ranks = scored_blocks(S.with_arm_weights(asked, arms), inputs.catalogue, places("target", "base_sim"), "rank int", keys, weights="aw_")
    return B.arm_rewards(labels, ranks)


def _arm_rewards(t: Tables, inputs: R.RankingInputs) -> DataFrame:
    labels = materialize(_labelled(t, inputs))
    return rewards_for(inputs, labels, R.labelled_accepted(inputs, labels), t.policy_arms)


def arm_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """NDCG@10 of every labelled profile's target under every arm."""
    t = Tables(spark, folder)
    return _arm_rewards(t, R.ranking_inputs(t))


def _model(t: Tables) -> DataFrame:
    return materialize(B.linucb_fit(t.feedback, t.policy_arms))


def linucb_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-arm LinUCB model (A, b, count, θ) from the feedback table."""
    return _model(Tables(spark, folder)).select(*MODEL_COLUMNS)


def _contexts(t: Tables) -> DataFrame:
    return P.context_vector(P.accepted_profiles(P.current_profiles(t.profiles)))


def linucb_select(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted profile, the arm with the highest upper confidence bound."""
    t = Tables(spark, folder)
    return B.linucb_select(_contexts(t), _model(t))


def linucb_greedy(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted profile, the arm with the highest predicted reward."""
    t = Tables(spark, folder)
    return B.linucb_greedy(_contexts(t), _model(t))


def _comparison(t: Tables) -> tuple[DataFrame, DataFrame]:
    inputs = R.ranking_inputs(t)
    rewards = materialize(_arm_rewards(t, inputs))
    contexts = P.context_vector(inputs.accepted.join(rewards.select("profile_id").distinct(), "profile_id", "left_semi"))
    choices = materialize(B.linucb_greedy(contexts, _model(t)))
    return rewards, choices


def policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy policy against the baseline arm on labelled profiles."""
    rewards, choices = _comparison(Tables(spark, folder))
    return B.policy_comparison(rewards, choices)


def publish_policy_comparison(spark: SparkSession, folder: str, out: str) -> str:
    """Write the comparison and the test-set arm distribution as one JSON report."""
    t = Tables(spark, folder)
    rewards, choices = _comparison(t)
    summary = B.policy_comparison(rewards, choices)
    dist = choices.groupBy("arm").agg(F.count("*").alias("count"))
    dist_list = dist.agg(F.sort_array(F.collect_list(F.struct("arm", "count"))).alias("arm_distribution"))
    return sinks.json_report_sink(summary.crossJoin(dist_list), out)


def arm_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each arm in the feedback."""
    t = Tables(spark, folder)
    return B.arm_usage(t.feedback, t.policy_arms)


def reward_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Mean agent and baseline reward per complete block of 100 consecutive events."""
    t = Tables(spark, folder)
    return B.reward_blocks(B.usable_events(t.feedback, t.policy_arms))


def feedback_event_time_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count and mean reward per arm, by event time."""
    return B.event_time_windows(Tables(spark, folder).feedback)


def replay_policy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """What the policy would have earned each day, had it been retrained every night."""
    t = Tables(spark, folder)
    return B.replay_policy_daily(t.feedback, t.policy_arms)


def train_policy(t: Tables) -> DataFrame:
    """Replay sampled labelled profiles in order of their ids; the training history."""
    inputs = R.ranking_inputs(t)
    sampled = EV.sample_profiles(training_draws(t), t.target_pools, inputs.features, t.area_lookup)
    sampled = materialize(B.ordinal_positions(sampled, "profile_id").withColumnRenamed("position", "step"))
    accepted = P.with_scoring_terms(sampled.drop("target", "segment"))
    rewards = rewards_for(inputs, sampled.select("profile_id", "target"), accepted, t.policy_arms)
    contexts = sampled.select("step", "profile_id", P.context_vector_column().alias("context"))
    return B.replay_policy(contexts, rewards, t.policy_arms)


def train_bandit_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Training history of a LinUCB policy replayed over sampled labelled profiles."""
    return train_policy(Tables(spark, folder))
