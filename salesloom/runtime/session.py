"""Spark session setup for the CLI. The library also works with any other session."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# These options apply only if the session launches the JVM. They avoid the GC pauses and page
# faults caused by heap growth, which account for a third of a short job's runtime.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:InitialRAMPercentage=12 -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)

_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins with lookup tables too large to broadcast rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A sales row takes about ten bytes in Parquet, so 1 MB holds enough rows to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The main job alone exceeds the default codegen cache size of 100 classes, and a
    # per-session class loader would make every stream recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by `settings`."""
    conf = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("salesloom").config(map=conf).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return `df` in a cloned session, so that `settings` do not affect other running jobs."""
    spark = df.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    cloned_session = spark.newSession()
    # PySpark binds `RDD.toDF` to the most recently wrapped session, so rebind it to the caller's.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    initial_conf = cloned_session.conf.getAll
    for key, value in spark.conf.getAll.items() - initial_conf.items():
        # A repeated `getOrCreate` leaves static configs that have no effect and cannot be set here.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    df.createGlobalTempView(view)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
