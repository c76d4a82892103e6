"""A catalogue of areas that a user brings as a CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamrank import spec
from roamrank.functions.columns import nan_to_null, strip_space

# Quotes inside a quoted value are doubled, and line breaks may stand there.
FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8"}


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """``area_code``, ``name`` and the features that the file has, as numbers; one row for each code.

    Codes are trimmed and upper-cased; of codes that are equal then, the one
    smallest as written counts.  Rows without a code are dropped.  An empty
    name is null; other names stay as they are.  A value that is no number is
    null.  Other columns are ignored.
    """
    # with the line break given, those inside names are left alone; a line may still end in two characters
    rows = spark.read.options(**FORMAT, lineSep="\n").csv(path)
    last = rows.columns[-1]
    if last.endswith("\r"):
        rows = rows.withColumnRenamed(last, last[:-1]).withColumn(last[:-1], F.regexp_replace(last[:-1], r"\r\z", ""))
    missing = {"area_code", "name"} - set(rows.columns)
    if missing:
        raise ValueError(f"the catalogue file has no column {' or '.join(sorted(missing))}")
    features = [f for f in spec.FEATURES if f in rows.columns]
    values = [nan_to_null(F.col(f).try_cast("double")).alias(f) for f in features]
    typed = rows.select(F.col("area_code").alias("written"), F.upper(strip_space("area_code")).alias("area_code"), F.nullif("name", F.lit("")).alias("name"), *values)
    first = typed.where("area_code <> ''").groupBy("area_code").agg(F.min(F.struct("written", "name", *features)).alias("row"))
    return first.select("area_code", "row.name", *[f"row.{f}" for f in features])
