"""Session-level helpers: shared folders, lineage cuts and settings."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    On a local master without one, a temporary folder takes its place until
    the process ends; a cluster must configure one.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    own = tempfile.mkdtemp(prefix="roamrank-")
    atexit.register(shutil.rmtree, own, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(own)
    return own


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that several branches of a plan reuse.

    The table is written once as Parquet under the shared checkpoint folder
    and read back, so it survives the loss of executors, is computed exactly
    once, and carries size statistics for the planner.  The caller's results
    may read these files for as long as they live, so they are left in place.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow scan over the cluster before per-row heavy work.

    A small input file arrives as one partition, which would put all parsing
    on one core.  A large input already has at least as many partitions as the
    cluster has cores and is returned unchanged, with no extra shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's checkpoints and tables, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/runs/{name}-{uuid.uuid4().hex}"


# The JVM does not JIT-compile methods longer than 8,000 bytes of bytecode.
# Whole-stage code for the wide per-pair scoring expressions exceeds that and
# would run in the bytecode interpreter; at this limit Spark falls back to
# expression code split into small, compiled methods.
HUGE_METHOD_LIMIT = "8000"
_SPARK_DEFAULT_HUGE_METHOD_LIMIT = "65535"


def tune_session(spark: SparkSession) -> None:
    """Apply the settings the jobs rely on, unless the session already chose its own."""
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key, _SPARK_DEFAULT_HUGE_METHOD_LIMIT) == _SPARK_DEFAULT_HUGE_METHOD_LIMIT:
        spark.conf.set(key, HUGE_METHOD_LIMIT)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB instead of JVM memory, unless the session already chose a store."""
    if "HDFSBacked" in spark.conf.get(STATE_STORE):
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
