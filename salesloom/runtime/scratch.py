"""Materialize intermediate tables in the cluster's shared checkpoint folder.

The tables are written to shared storage, so they survive executor loss.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from salesloom.runtime import files
from salesloom.runtime.session import is_local_mode

log = logging.getLogger(__name__)

# Paths that the innermost `temporary_tables` scope deletes on exit, mapped to their sessions.
_CleanupScope = dict[str, SparkSession]
_current_scope: ContextVar[_CleanupScope | None] = ContextVar(
    "current_block", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary one until it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="salesloom-")).as_uri()
    _register_cleanup(None, spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return files.join(shared_folder(spark), "salesloom", f"{prefix}-{uuid.uuid4().hex}")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder with the same lifetime as a table written by `materialize`."""
    return _create_folder(_current_scope.get(), spark, prefix)


def session_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    return _create_folder(None, spark, prefix)


def _create_folder(
    scope: _CleanupScope | None, spark: SparkSession, prefix: str
) -> str:
    path = new_folder_path(spark, prefix)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    _register_cleanup(scope, spark, path)
    return path


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Resolve a job's output folder: `output` if given, otherwise a new shared path."""
    folder = output or new_folder_path(spark, job_name)
    log.info("Output of %s goes to %s", job_name, folder)
    return folder


def materialize(df: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write `df` to Parquet and read it back. `compact` trades CPU time for smaller files.

    The table is deleted when the enclosing `temporary_tables` scope exits, or on application exit
    if there is no such scope.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, "step")
    try:
        df.write.options(**(files.COMPACT_PARQUET_OPTIONS if compact else {})).parquet(
            path
        )
    finally:
        _register_cleanup(_current_scope.get(), spark, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: str, without: Sequence[str] = ()
) -> tuple[DataFrame, list[Any]]:
    """Materialize `df` and return it with the SQL `aggregates` computed during the write.

    Columns in `without` are available to the aggregates but are not written.
    """
    observed_df, get_metrics = observe_metrics(df, *aggregates)
    return (
        materialize(observed_df.drop(*without) if without else observed_df),
        get_metrics(),
    )


def observe_metrics(
    df: DataFrame, *aggregates: str
) -> tuple[DataFrame, Callable[[], list[Any]]]:
    """Return an observed `df` and a function that fetches the SQL `aggregates` after an action.

    The metrics are exact under task retries only if there is no shuffle between the observation
    and the action.
    """
    observation = Observation()
    exprs = {f"measure_{i}": sql for i, sql in enumerate(aggregates)}
    observed_df = df.observe(
        observation, *[expr(f"{sql} AS {name}") for name, sql in exprs.items()]
    )

    def get_metrics() -> list[Any]:
        metrics = observation.get
        return [metrics[name] for name in exprs]

    return observed_df, get_metrics


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the row count computed during the write."""
    materialized_df, (n_rows,) = materialize_with_metrics(df, "count(*)")
    return materialized_df, n_rows


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes the tables materialized within it on exit.

    Yields a `keep` function that takes a DataFrame and moves the tables it scans to the outer
    scope, as if they had been created there. Tables scanned only in subqueries are not retained.
    """
    outer_scope, scope = _current_scope.get(), {}

    def keep(df: DataFrame) -> DataFrame:
        input_folders = {file.rsplit("/", 2)[1] for file in df.inputFiles()}
        for path in [path for path in scope if path.rsplit("/", 1)[1] in input_folders]:
            _register_cleanup(outer_scope, scope.pop(path), path)
        return df

    token = _current_scope.set(scope)
    try:
        yield keep
    finally:
        _current_scope.reset(token)
        for path, spark in scope.items():
            files.remove_owned_folder(spark, path)


def _register_cleanup(
    scope: _CleanupScope | None, spark: SparkSession, path: str
) -> None:
    if scope is None:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        scope[path] = spark
