"""Feedback reports kept current from the feedback stream.

* Daily windows by event time: unique events (by ``step``) are counted per
  (UTC day, arm) in a streaming aggregate without a watermark, so an event
  lands in its own day however late it arrives; the full table is published
  after every micro-batch.
* Reward blocks of 100 consecutive usable events: positions depend on every
  earlier step, so a late event shifts the blocks after it.  Each micro-batch
  appends its new unique usable events to an event log (skipping steps the
  log already has) and the blocks are recomputed from the log, so the result
  after all events have arrived equals the batch job whatever the arrival
  order.

Both keep their progress in the checkpoint and write each batch's output to
a folder named after the batch, so a replayed batch takes effect once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank.operators import bandit as B
from roamrank.session import keep_state_on_disk
from roamrank.sources.tables import SCHEMAS
from roamrank.streaming.batches import begin_table, publish_batch
from roamrank.streaming.feedback_state import feedback_stream


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_daily_windows(spark: SparkSession, source: str, checkpoint: str, table: str, available_now: bool = True):
    """Daily count and mean reward per arm, published to ``table`` after each batch."""
    keep_state_on_disk(spark)
    events = feedback_stream(spark, source).dropDuplicates(["step"])
    daily = events.groupBy(F.date_format(B.utc_day(F.col("event_time")), "yyyy-MM-dd").alias("day"), "arm").agg(
        F.count("*").alias("n"),
        F.count("reward").alias("n_reward"),
        F.avg("reward").alias("reward"),
        F.avg("baseline").alias("baseline"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, table, batch_id)

    return _run(daily.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def run_reward_blocks(
    spark: SparkSession, source: str, arms: DataFrame, checkpoint: str, out: str, available_now: bool = True
):
    """Blocks of 100 consecutive usable events, recomputed from the event log after each batch."""
    arm_ids = arms.select("arm").cache()
    log = f"{out}/events"
    begin_table(spark.createDataFrame([], SCHEMAS["feedback"]).select("step", "reward", "baseline"), log)

    def absorb(batch: DataFrame, batch_id: int) -> None:
        usable = batch.dropDuplicates(["step"]).join(F.broadcast(arm_ids), "arm", "left_semi").filter(
            F.col("reward").isNotNull() & (F.size("context") == B.D)
        )
        seen = spark.read.parquet(log).filter(F.col("batch_id") != batch_id).select("step")
        publish_batch(usable.join(seen, "step", "left_anti").select("step", "reward", "baseline"), log, batch_id)
        publish_batch(B.reward_blocks(spark.read.parquet(log).drop("batch_id")), f"{out}/blocks", batch_id)

    stream = feedback_stream(spark, source)
    return _run(stream.writeStream.foreachBatch(absorb), checkpoint, available_now)
