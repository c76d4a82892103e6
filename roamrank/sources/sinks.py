"""Sinks: overwrite-mode Parquet, sorted CSV and JSON reports, and versions of tables that appear together."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parquet_sink(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as Parquet (the format between stages)."""
    df.write.mode("overwrite").parquet(path)
    return path


def sorted_csv_sink(df: DataFrame, path: str, *keys: str) -> str:
    """Overwrite a UTF-8 CSV with a header, globally sorted by ``keys``."""
    df.orderBy(*keys).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    return path


def json_report_sink(df: DataFrame, path: str) -> str:
    """Overwrite a JSON-lines report; nested structs, maps and arrays are kept as JSON."""
    df.write.mode("overwrite").json(path)
    return path


def new_version(out: str) -> str:
    """A folder for the tables of one run; readers do not see it until it is announced."""
    return f"{out}/versions/{uuid.uuid4().hex}"


def announce(spark: SparkSession, out: str, version: str) -> None:
    """Make a complete version the newest one."""
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("at")).write.mode("append").parquet(f"{out}/announced")


def newest_version(spark: SparkSession, out: str) -> str:
    """Folder of the version announced last."""
    return spark.read.parquet(f"{out}/announced").agg(F.max_by("version", "at")).first()[0]
