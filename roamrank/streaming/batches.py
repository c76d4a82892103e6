"""Tables that a stream publishes anew with every micro-batch.

Each batch has a folder of its own, which appears once it is complete, and
readers take the newest one.  A crash in the middle of a write leaves the batch
before it in place, and a replayed batch replaces its own folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def begin_table(first: DataFrame, table: str) -> None:
    """Publish what readers see before the first batch, unless an earlier run did."""
    first.write.mode("ignore").parquet(f"{table}/batch_id=-1")


def publish_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def newest_batch(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the newest complete batch; a table that was never begun is an error."""
    rows = spark.read.parquet(table)
    newest = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")
