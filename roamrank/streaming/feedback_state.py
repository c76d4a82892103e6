"""Keep each arm's LinUCB sums current from a stream of feedback events.

The sums are additive, so the stream needs no watermark: a late event adds
to its arm like any other.  Redelivered events (same ``step``) are dropped: the
steps seen so far are kept as unbroken ranges, a list for each ``STEP_SPAN``
steps, so the state stays small however long the log is.  It and the running
aggregate live in the checkpoint, so a restarted query continues where it
stopped.  After every
micro-batch the full arm state (eight rows) is published as a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roamrank.operators import bandit as B
from roamrank.session import keep_state_on_disk
from roamrank.sources.tables import SCHEMAS, stream_table
from roamrank.streaming.batches import begin_table, newest_batch, publish_batch

STATE_COLUMNS = ["arm", "name", "n", "a_matrix", "b_vector"]
# Steps whose ranges share one state; each span is one task's work within a batch.
STEP_SPAN = 10_000


def feedback_stream(spark: SparkSession, path: str) -> DataFrame:
    """Feedback files under ``path`` read as a stream with the declared schema."""
    return stream_table(spark, path, "feedback")


def add_steps(firsts: np.ndarray, lasts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The new ones among different ``steps``, and the ranges (first and last step, ascending) with them added."""
    at = np.searchsorted(firsts, steps, side="right") - 1
    seen = np.zeros(len(steps), dtype=bool)
    seen[at >= 0] = steps[at >= 0] <= lasts[at[at >= 0]]
    new = steps[~seen]
    firsts, lasts = np.concatenate([firsts, new]), np.concatenate([lasts, new])
    order = np.argsort(firsts)
    firsts, lasts = firsts[order], lasts[order]
    apart = firsts[1:] - lasts[:-1] > 1
    return new, firsts[np.r_[True, apart][: len(firsts)]], lasts[np.r_[apart, True][: len(lasts)]]


def _first_deliveries(span: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Events of one span of steps that no earlier delivery had."""
    firsts, lasts = (np.array(v, dtype=np.int64) for v in (state.get if state.exists else ([], [])))
    for events in batches:
        events = events.drop_duplicates("step")
        new, firsts, lasts = add_steps(firsts, lasts, events["step"].to_numpy(dtype=np.int64))
        yield events[events["step"].isin(new)].drop(columns=["step", "span"])
    state.update((firsts.tolist(), lasts.tolist()))


def arm_sums_stream(events: DataFrame, arms: DataFrame) -> DataFrame:
    """Streaming per-arm LinUCB sums of unique, usable events; events without a ``step`` count as one."""
    usable = events.join(F.broadcast(arms.select("arm")), "arm", "left_semi").filter(
        F.col("reward").isNotNull() & (F.size("context") == B.D)
    )
    step = F.coalesce("step", F.lit(-(2**63)))
    context = [f"x_{i}" for i in range(B.D)]
    flat = usable.select(
        step.alias("step"), F.floor(step / STEP_SPAN).alias("span"), "arm", "reward", *[F.col("context")[i].alias(x) for i, x in enumerate(context)]
    )
    unique = flat.groupBy("span").applyInPandasWithState(
        _first_deliveries,
        "arm int, reward double, " + ", ".join(f"{x} double" for x in context),
        "firsts array<long>, lasts array<long>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return unique.select("arm", "reward", F.array(*context).alias("context")).groupBy("arm").agg(*B.sum_columns())


def run_arm_state(
    spark: SparkSession,
    source: str,
    arms: DataFrame,
    checkpoint: str,
    table: str,
    available_now: bool = True,
):
    """Start (or resume from ``checkpoint``) the arm-state stream, publishing to ``table``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    keep_state_on_disk(spark)
    arms = arms.select("arm", "name").cache()
    no_events = spark.createDataFrame([], SCHEMAS["feedback"])
    begin_table(B.sums_to_arrays(B.arm_sums(no_events), arms).select(*STATE_COLUMNS), table)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A broadcast reads every partition of the sums; another join may skip those without an arm,
        # and their state would then not be saved.
        publish_batch(B.sums_to_arrays(F.broadcast(batch), arms).select(*STATE_COLUMNS), table, batch_id)

    writer = (
        arm_sums_stream(feedback_stream(spark, source), arms)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def arm_state(spark: SparkSession, table: str) -> DataFrame:
    """The newest published arm state; before the first batch, every arm at its prior."""
    return newest_batch(spark, table).select(*STATE_COLUMNS)
