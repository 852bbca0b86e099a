"""Test helpers for overriding Spark configuration and inspecting query execution."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _executions(spark: SparkSession) -> list:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return [executions.apply(index) for index in range(executions.size())]


def last_plan(spark: SparkSession) -> str:
    """Return the physical plan of the most recent action, including writes."""
    return _executions(spark)[-1].physicalPlanDescription()


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[set[str]]]:
    """Yield a list populated on exit with the columns of each distinct scan per action."""
    scans = []
    last_id = max(
        (execution.executionId() for execution in _executions(spark)), default=-1
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield scans
    for execution in _executions(spark):
        if execution.executionId() > last_id:
            schemas = set(
                re.findall(r"ReadSchema: (\S+)", execution.physicalPlanDescription())
            )
            scans += [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the row count of each shuffle in the block."""
    row_counts = []
    last_id = max(
        (execution.executionId() for execution in _executions(spark)), default=-1
    )
    yield row_counts
    status_store = spark._jsparkSession.sharedState().statusStore()
    for execution in _executions(spark):
        if execution.executionId() > last_id:
            shuffle_metrics = re.findall(
                r"shuffle records written,(\d+)", execution.metrics().mkString()
            )
            metrics_text = status_store.executionMetrics(
                execution.executionId()
            ).mkString("\n")
            counts = re.findall(r"(\d+) -> ([\d,]+)", metrics_text)
            row_counts += [
                int(count.replace(",", ""))
                for metric, count in counts
                if metric in shuffle_metrics
            ]
