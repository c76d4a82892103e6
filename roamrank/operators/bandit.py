"""LinUCB contextual bandit over weight templates ("arms"), fitted from feedback tables.

Fitting is a sum: per arm, A = I + Σ x xᵀ and b = Σ r·x over its events.
Sums commute, so the fit is one ``groupBy(arm)`` aggregate with map-side
partial sums; a hot arm or a hot profile only makes one task's partial sum
longer, never a large group.  The per-arm 9 × 9 inverse runs once per arm in
``applyInPandas`` over the eight-row model.  Choosing an arm for a context is a
cross join of contexts with the broadcast model (eight rows) and an arg-max
per context.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from roamrank import spec
from roamrank.functions.columns import round_half_even, utc_day
from roamrank.session import materialize

D = spec.CONTEXT_DIM
_PAIRS = [(i, j) for i in range(D) for j in range(i, D)]

MODEL_SCHEMA = StructType(
    [
        StructField("arm", IntegerType()),
        StructField("name", StringType()),
        StructField("n", LongType()),
        StructField("a_matrix", ArrayType(DoubleType())),
        StructField("b_vector", ArrayType(DoubleType())),
        StructField("theta", ArrayType(DoubleType())),
        StructField("a_inverse", ArrayType(DoubleType())),
    ]
)


# Events among which one task looks for repeats.
EVENTS_PER_TASK = 1_000_000


def unique_events(feedback: DataFrame, total: int | None = None) -> DataFrame:
    """Feedback with redelivered events (rows equal in ``step``) counted once.

    Hardly any event repeats within a split of the input, so a task that looks
    for repeats there holds the whole split in memory.  Events are therefore
    dealt out by step first, in parts whose size doesn't grow with the table.
    ``total`` is the number of events or more, if known.
    """
    total = feedback.count() if total is None else total
    parts = max(feedback.sparkSession.sparkContext.defaultParallelism, total // EVENTS_PER_TASK + 1)
    return feedback.repartition(parts, "step").dropDuplicates(["step"])


def known_arm_events(feedback: DataFrame, arms: DataFrame) -> DataFrame:
    """Unique events whose arm has a template."""
    return unique_events(feedback).join(F.broadcast(arms.select("arm")), "arm", "left_semi")


def usable_events(feedback: DataFrame, arms: DataFrame) -> DataFrame:
    """Unique events with a known arm, a reward and a 9-element context.

    The context is taken apart while repeats are removed, as Spark can hash
    rows of plain numbers, but must sort rows with arrays.
    """
    usable = feedback.join(F.broadcast(arms.select("arm")), "arm", "left_semi").filter(F.col("reward").isNotNull() & (F.size("context") == D))
    others = [c for c in feedback.columns if c != "context"]
    flat = unique_events(usable.select(*others, *[F.col("context")[i].alias(f"x_{i}") for i in range(D)]), feedback.count())
    return flat.select(*others, F.array(*[f"x_{i}" for i in range(D)]).alias("context"))


def sum_columns(x: Column | str = "context", r: Column | str = "reward") -> list[Column]:
    """Aggregates of the LinUCB sums: count, the 45 upper-triangle Σ x_i x_j and Σ r x_i."""
    x = F.col(x) if isinstance(x, str) else x
    r = F.col(r) if isinstance(r, str) else r
    cols = [F.count("*").alias("n")]
    cols += [F.sum(x[i] * x[j]).alias(f"s_{i}_{j}") for i, j in _PAIRS]
    cols += [F.sum(r * x[i]).alias(f"b_{i}") for i in range(D)]
    return cols


def arm_sums(events: DataFrame) -> DataFrame:
    """Per arm: count and the LinUCB sums (one partial-then-final aggregate)."""
    return events.groupBy("arm").agg(*sum_columns())


def sums_to_arrays(sums: DataFrame, arms: DataFrame) -> DataFrame:
    """One row per template arm with ``n``, ``a_matrix`` (81 values, row-major) and ``b_vector``.

    Arms without events keep the identity, zeros and 0.
    """
    return with_arrays(arms.select("arm", "name").join(sums, "arm", "left"), "arm", "name")


def with_arrays(sums: DataFrame, *keys: str) -> DataFrame:
    """``keys`` of every row with its LinUCB sums as ``n``, ``a_matrix`` and ``b_vector``; null sums count as 0."""

    def s(i, j):
        a, b = (i, j) if i <= j else (j, i)
        return F.coalesce(F.col(f"s_{a}_{b}"), F.lit(0.0))

    a_matrix = F.array(*[s(i, j) + F.lit(1.0 if i == j else 0.0) for i in range(D) for j in range(D)])
    b_vector = F.array(*[F.coalesce(F.col(f"b_{i}"), F.lit(0.0)) for i in range(D)])
    return sums.withColumn("arm", F.col("arm").cast("int")).select(
        *keys,
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        a_matrix.alias("a_matrix"),
        b_vector.alias("b_vector"),
    )


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    thetas, inverses = [], []
    for a, b in zip(pdf["a_matrix"], pdf["b_vector"]):
        a = np.asarray(a, dtype=float).reshape(D, D)
        inv = np.linalg.inv(a)
        thetas.append((inv @ np.asarray(b, dtype=float)).tolist())
        inverses.append(inv.reshape(-1).tolist())
    out = pdf.copy()
    out["theta"] = thetas
    out["a_inverse"] = inverses
    return out


def fit_model(arrays: DataFrame) -> DataFrame:
    """Add θ = A⁻¹ b and A⁻¹ to each arm's row (one small inverse per arm)."""
    return arrays.groupBy("arm").applyInPandas(_solve, MODEL_SCHEMA)


def linucb_fit(feedback: DataFrame, arms: DataFrame) -> DataFrame:
    return fit_model(sums_to_arrays(arm_sums(usable_events(feedback, arms)), arms))


def _dot(xs: list[Column], arr: Column) -> Column:
    expr = None
    for i, x in enumerate(xs):
        t = x * arr[i]
        expr = t if expr is None else expr + t
    return expr


def _quadratic(xs: list[Column], m: Column) -> Column:
    expr = None
    for i in range(D):
        for j in range(D):
            t = xs[i] * m[i * D + j] * xs[j]
            expr = t if expr is None else expr + t
    return expr


def arm_scores(contexts: DataFrame, model: DataFrame, alpha: float, key: str = "profile_id") -> DataFrame:
    """Contexts × model with ``predicted`` = θ·x and ``ucb`` = θ·x + α√max(xᵀA⁻¹x, 1e-9).

    The model has one row per arm and is broadcast; the quadratic form is
    unrolled into plain arithmetic so it stays inside generated code.
    """
    small = F.broadcast(model.select("arm", "theta", "a_inverse"))
    joined = contexts.select(key, "context").crossJoin(small)
    xs = [F.col("context")[i] for i in range(D)]
    predicted = _dot(xs, F.col("theta"))
    bonus = F.lit(alpha) * F.sqrt(F.greatest(_quadratic(xs, F.col("a_inverse")), F.lit(1e-9)))
    return joined.select(key, "arm", predicted.alias("predicted"), (predicted + bonus).alias("ucb"))


def choose_arm(scores: DataFrame, value: str, key: str = "profile_id") -> DataFrame:
    """Per context, the arm with the largest ``value``; ties go to the lowest arm."""
    best = scores.groupBy(key).agg(F.max(F.struct(F.col(value), (-F.col("arm")).alias("neg_arm"))).alias("b"))
    return best.select(key, (-F.col("b.neg_arm")).cast("int").alias("arm"), F.col(f"b.{value}").alias(value))


def linucb_select(contexts: DataFrame, model: DataFrame, alpha: float = spec.LINUCB_ALPHA) -> DataFrame:
    return choose_arm(arm_scores(contexts, model, alpha), "ucb")


def batch_ends(total: int, growth: float) -> list[int]:
    """Ends of training batches over ``total`` steps: single steps first, then each a share of all steps before it."""
    ends = [0]
    while ends[-1] < total:
        ends.append(min(total, ends[-1] + max(1, int(growth * ends[-1]))))
    return ends[1:]


def replay_policy(
    contexts: DataFrame, rewards: DataFrame, arms: DataFrame, alpha: float = spec.LINUCB_ALPHA, growth: float = 0.5
) -> DataFrame:
    """Train LinUCB over ``(step, profile_id, context)`` in step order, from 0; the training history.

    ``rewards`` has each profile's reward under every arm.  A batch chooses its
    arms with the model fitted to all earlier batches.  Batches grow with what
    is already learnt, so every arm is tried within a few steps and the number
    of batches grows with the logarithm of the steps.  ``growth`` 0 trains step
    by step.
    """
    by_arm = F.map_from_entries(F.collect_list(F.struct("arm", "reward"))).alias("rewards")
    steps = materialize(contexts.select("step", "profile_id", "context").join(rewards.groupBy("profile_id").agg(by_arm), "profile_id"))
    history, begin = None, 0
    sums = arm_sums(steps.limit(0).select(F.lit(0).alias("arm"), "context", F.lit(0.0).alias("reward")))
    last = steps.agg(F.max("step")).first()[0]
    for number, end in enumerate(batch_ends(0 if last is None else last + 1, growth)):
        model = fit_model(sums_to_arrays(sums, arms))
        batch = steps.where((F.col("step") >= begin) & (F.col("step") < end))
        chosen = choose_arm(arm_scores(batch, model, alpha, "step"), "ucb", "step")
        told = batch.join(chosen, "step").select(
            "step",
            F.lit(number).alias("batch"),
            "profile_id",
            "arm",
            "ucb",
            F.col("rewards")[F.col("arm")].alias("reward"),
            F.col("rewards")[0].alias("baseline"),
            "context",
        )
        told = materialize(told.where("reward is not null and baseline is not null"))
        both = sums.unionByName(arm_sums(told))
        sums = materialize(both.groupBy("arm").agg(*[F.sum(c).alias(c) for c in both.columns if c != "arm"]))
        history = told if history is None else history.unionByName(told)
        begin = end
    if history is None:
        return steps.selectExpr("step", "0 as batch", "profile_id", "0 as arm", "0D as ucb", "0D as reward", "0D as baseline")
    return history.drop("context")


def daily_models(events: DataFrame, arms: DataFrame) -> DataFrame:
    """Per day with events, the model fitted to all earlier days: ``(day, models)``, an array of ``(arm, theta)``.

    Each day is summed once; a running sum over the days before gives its
    models, one small inverse for each day and arm.
    """
    days = materialize(events.groupBy("day", "arm").agg(*sum_columns()))
    earlier = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    every = days.select("day").distinct().crossJoin(F.broadcast(arms.select("arm", "name"))).join(days, ["day", "arm"], "left")
    sums = [c for c in days.columns if c not in ("day", "arm")]
    running = with_arrays(every.select("day", "arm", "name", *[F.sum(c).over(earlier).alias(c) for c in sums]), "day", "arm", "name")
    schema = StructType([StructField("day", StringType()), *MODEL_SCHEMA.fields])
    fitted = running.groupBy("arm").applyInPandas(_solve, schema)
    return fitted.groupBy("day").agg(F.collect_list(F.struct("arm", "theta")).alias("models"))


def replay_policy_daily(feedback: DataFrame, arms: DataFrame) -> DataFrame:
    """What the policy, trained every night on all days before, would have earned each day.

    An event counts for the policy if its logged arm is the one that the policy
    would have chosen: the arm with the highest predicted reward, by ties the
    lowest.  Days are UTC days of ``event_time``.
    """
    events = usable_events(feedback, arms).withColumn("day", F.date_format(utc_day(F.col("event_time")), "yyyy-MM-dd"))
    events = materialize(events.select("day", "arm", "context", "reward", "baseline"))
    told = events.join(daily_models(events, arms), "day")

    def predicted(model: Column) -> Column:
        return F.struct((_dot([F.col("context")[i] for i in range(D)], model["theta"]) + F.lit(0.0)).alias("reward"), (-model["arm"]).alias("less"))

    matched = F.col("arm") == -F.array_max(F.transform("models", predicted))["less"]
    return told.withColumn("matched", matched).groupBy("day").agg(
        F.count("*").alias("n"),
        F.count_if("matched").alias("n_matched"),
        F.avg(F.when(F.col("matched"), F.col("reward"))).alias("policy_reward"),
        F.avg("reward").alias("logged_reward"),
        F.avg("baseline").alias("baseline"),
    )


def linucb_greedy(contexts: DataFrame, model: DataFrame) -> DataFrame:
    return choose_arm(arm_scores(contexts, model, 0.0), "predicted")


def arm_rewards(labels: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per (labelled profile, arm): the target's rank in that arm's list and its NDCG reward, 0 if it isn't listed."""
    from roamrank.operators.evaluation import ndcg_value

    return labels.select("profile_id", "target").join(ranks, ["profile_id", "target"]).select(
        "profile_id", F.col("arm").cast("int").alias("arm"), "rank", ndcg_value(F.col("rank")).alias("reward")
    )


def policy_comparison(rewards: DataFrame, choices: DataFrame) -> DataFrame:
    """Greedy choice against arm 0 over labelled profiles: means, lift, wins, losses, ties."""
    base = rewards.filter(F.col("arm") == 0).select("profile_id", F.col("reward").alias("baseline"))
    agent = rewards.join(choices.select("profile_id", "arm"), ["profile_id", "arm"]).select(
        "profile_id", F.col("reward").alias("agent")
    )
    both = base.join(agent, "profile_id")
    stats = both.agg(
        F.count("*").alias("n_test"),
        F.avg("baseline").alias("baseline_ndcg"),
        F.avg("agent").alias("agent_ndcg"),
        F.count_if(F.col("agent") > F.col("baseline")).alias("wins"),
        F.count_if(F.col("agent") < F.col("baseline")).alias("losses"),
        F.count_if(F.col("agent") == F.col("baseline")).alias("ties"),
    )
    lift = F.lit(100.0) * (F.col("agent_ndcg") - F.col("baseline_ndcg")) / F.greatest(
        F.col("baseline_ndcg"), F.lit(1e-9)
    )
    return stats.select(
        "n_test", "baseline_ndcg", "agent_ndcg", lift.alias("improvement_pct"), "wins", "losses", "ties"
    )


def arm_usage(feedback: DataFrame, arms: DataFrame) -> DataFrame:
    """Count and share of each template arm among unique events with a known arm."""
    counts = known_arm_events(feedback, arms).groupBy("arm").agg(F.count("*").alias("count"))
    total = counts.agg(F.sum("count").alias("total"))
    out = arms.select("arm", "name").join(counts, "arm", "left").crossJoin(total)
    return out.select(
        "arm",
        "name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.try_divide(F.col("count").cast("double"), F.col("total")), F.lit(0.0)).alias("share"),
    )


def event_time_windows(feedback: DataFrame) -> DataFrame:
    """Daily (UTC, by event time) count and mean reward per arm of unique events."""
    day = F.date_format(utc_day(F.col("event_time")), "yyyy-MM-dd")
    return (
        unique_events(feedback)
        .groupBy(day.alias("day"), F.col("arm"))
        .agg(
            F.count("*").alias("n"),
            F.count("reward").alias("n_reward"),
            F.avg("reward").alias("reward"),
            F.avg("baseline").alias("baseline"),
        )
    )


def range_bounds(events: DataFrame, order_col: str, target_rows: int) -> list[float]:
    """Values that cut the rows into ranges of about ``target_rows`` rows, however far apart the values are."""
    parts = -(-events.where(F.col(order_col).isNotNull()).count() // target_rows)
    if parts < 2:
        return []
    return sorted(set(events.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.25 / parts)))


def ordinal_positions(events: DataFrame, order_col: str = "step", target_rows: int = 1_000_000) -> DataFrame:
    """Add ``position``: the 0-based place of each row in ``order_col`` order, computed without
    a global sort or a single-partition window.

    Rows are cut into ranges of ``order_col`` (about ``target_rows`` rows each,
    by approximate quantiles); the small table of range counts gives each range
    its offset, and a window partitioned by range numbers the rows inside it.
    """
    splits = [-math.inf, *(range_bounds(events, order_col, target_rows) or [0.0]), math.inf]
    ranged = Bucketizer(splits=splits, inputCol=order_col, outputCol="range_id", handleInvalid="skip").transform(events)
    counts = ranged.groupBy("range_id").agg(F.count("*").alias("range_rows"))
    offsets = counts.withColumn(
        "offset",
        F.coalesce(
            F.sum("range_rows").over(Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("range_id", "offset")
    inner = Window.partitionBy("range_id").orderBy(order_col)
    numbered = ranged.join(F.broadcast(offsets), "range_id").withColumn(
        "position", (F.col("offset") + F.row_number().over(inner) - F.lit(1)).cast("bigint")
    )
    return numbered.drop("range_id", "offset")


def reward_blocks(events: DataFrame, block_size: int = 100) -> DataFrame:
    """Mean reward and baseline per complete block of ``block_size`` consecutive events."""
    blocks = ordinal_positions(events).withColumn("block", F.floor(F.col("position") / block_size).cast("bigint"))
    agg = blocks.groupBy("block").agg(
        F.count("*").alias("cnt"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.avg("reward").alias("reward"),
        F.avg("baseline").alias("baseline"),
    )
    return agg.filter(F.col("cnt") == block_size).select("block", "first_step", "last_step", "reward", "baseline")


def round_model(model: DataFrame, digits: int = 10) -> DataFrame:
    """Model arrays rounded for stable comparison across summation orders."""

    def rounded(c: str) -> Column:
        return F.transform(F.col(c), lambda v: round_half_even(v, digits)).alias(c)

    return model.select("arm", "name", "n", rounded("a_matrix"), rounded("b_vector"))
