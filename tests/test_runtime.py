import json
import re
from types import SimpleNamespace
from urllib.parse import urlparse
from zipfile import ZipFile

import pytest

from salesloom import cli
from salesloom.runtime import files
from salesloom.runtime.concurrency import map_concurrently, run_concurrently
from salesloom.runtime.scratch import materialize, shared_folder, temporary_tables
from salesloom.runtime.shipping import ship_library
from tests.made_up import write_tables


def _fake_cluster_session(checkpoint_dir: str | None):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert shared_folder(_fake_cluster_session("hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(_fake_cluster_session(None))


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables():
        (temp_df,) = run_concurrently(lambda: materialize(spark.range(3)))
        path = temp_df.inputFiles()[0]
        assert shared_folder(spark).removeprefix("file:") in path and files.exists(
            spark, path
        )
    assert not files.exists(spark, path)
    assert outer_df.count() == 3


def test_retained_table_exists_until_outer_scope_exits(spark):
    with temporary_tables():
        with temporary_tables() as retain:
            intermediate_df = materialize(spark.range(3))
            result_df = retain(materialize(intermediate_df).filter("id > 0"))
        assert result_df.count() == 2 and not files.exists(
            spark, intermediate_df.inputFiles()[0]
        )
    assert not files.exists(spark, result_df.inputFiles()[0])


def test_concurrent_actions_inherit_local_properties_and_propagate_exceptions(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    try:
        assert map_concurrently(["owner"], context.getLocalProperty) == {
            "owner": "nightly"
        }
    finally:
        context.setLocalProperty("owner", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1, lambda: 1 / 0)


def test_cli_prints_and_saves_result(spark, awkward_folder, tmp_path, capsys):
    cli.main(["yearly_sales", awkward_folder, "--save", str(tmp_path)])
    assert "total_sales" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "yearly_sales")).count() == 4


def test_cli_requires_output_for_commands_that_write_tables(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream_latest_sales", str(tmp_path)])
    assert "--output" in capsys.readouterr().err


def test_library_is_shipped_once_and_survives_scope_cleanup(spark):
    for _ in range(2):
        with temporary_tables():
            ship_library(spark)
    (archive_uri,) = spark.sparkContext.listFiles
    assert (
        "salesloom/runtime/shipping.py"
        in ZipFile(urlparse(archive_uri).path).namelist()
    )
