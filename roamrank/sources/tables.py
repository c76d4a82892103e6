"""Declared schemas of the input tables and a reader that applies them.

Every input is Parquet, one file or folder per table under one base folder.
Reading with a declared schema keeps column types stable whatever the writer
inferred, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "indicator_pages": _schema(
        ("fetch_id", LongType()),
        ("indicator", StringType()),
        ("page", IntegerType()),
        ("fetched_at", TimestampType()),
        ("body", StringType()),
    ),
    "ranking_pages": _schema(
        ("page_id", LongType()),
        ("section", StringType()),
        ("url", StringType()),
        ("fetched_at", TimestampType()),
        ("html", StringType()),
    ),
    "visa_records": _schema(
        ("country", StringType()),
        ("visa_free_count", IntegerType()),
        ("residency_difficulty", IntegerType()),
        ("digital_nomad_visa", BooleanType()),
        ("investor_visa", BooleanType()),
        ("eu_member", BooleanType()),
        ("schengen", BooleanType()),
        ("ru_visa_free", BooleanType()),
        ("ru_banking_access", IntegerType()),
        ("ru_sanctions_risk", IntegerType()),
    ),
    "area_lookup": _schema(
        ("area_code", StringType()),
        ("name", StringType()),
        ("continent", StringType()),
        ("region", StringType()),
        ("macro_region", StringType()),
        ("warm", BooleanType()),
        ("languages", ArrayType(StringType())),
    ),
    "name_aliases": _schema(("alias", StringType()), ("area_code", StringType())),
    "policy_arms": _schema(
        ("arm", IntegerType()),
        ("name", StringType()),
        (
            "multipliers",
            ArrayType(StructType([StructField("feature", StringType()), StructField("factor", DoubleType())])),
        ),
    ),
    "target_pools": _schema(("pool", StringType()), ("ordinal", IntegerType()), ("area_code", StringType())),
    "profiles": _schema(
        ("profile_id", LongType()),
        ("submitted_at", TimestampType()),
        ("channel", StringType()),
        ("budget_usd", DoubleType()),
        ("safety_priority", IntegerType()),
        ("climate_warm", BooleanType()),
        ("visa_easy_priority", IntegerType()),
        ("healthcare_priority", IntegerType()),
        ("languages", ArrayType(StringType())),
        ("user_is_russian", BooleanType()),
        ("needs_banking_access", BooleanType()),
        ("has_eu_visa", BooleanType()),
    ),
    "profile_targets": _schema(("profile_id", LongType()), ("target", StringType()), ("segment", StringType())),
    "feedback": _schema(
        ("step", LongType()),
        ("event_time", TimestampType()),
        ("profile_id", LongType()),
        ("arm", IntegerType()),
        ("context", ArrayType(DoubleType())),
        ("reward", DoubleType()),
        ("baseline", DoubleType()),
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one base folder."""

    def __init__(self, spark: SparkSession, folder: str):
        from roamrank.session import tune_session

        tune_session(spark)
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def stream_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` as a stream of Parquet files with the declared schema of table ``name``.

    A stream source is a folder whose new files are picked up as they land;
    when ``path`` is a single file, its folder is watched for files of that
    name only.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
