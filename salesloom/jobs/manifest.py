"""Rerun the main job, cleaning only the inputs that a manifest lists as changed.

A manifest is a JSON document such as `{"version": 5, "changed": ["daily_sales"]}`.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs.cleaning import clean_inputs
from salesloom.jobs.etl import SALES_CLEAN, PreparedInputs, store_table_and_report
from salesloom.jobs.lookups import prepare_lookups
from salesloom.runtime import files
from salesloom.runtime.concurrency import map_concurrently
from salesloom.runtime.scratch import temporary_tables
from salesloom.sinks.folder import Folder
from salesloom.sources.catalog import load_catalog
from salesloom.sources.schemas import EXTRACTS

log = logging.getLogger(__name__)

CLEANED_INPUTS = "cleaned"
_PROGRESS = "refresh_progress.json"


def refresh_from_manifest(
    spark: SparkSession, base_folder: str, output: str, manifest: str
) -> DataFrame:
    """Refresh the stored sales table from a manifest of changed inputs and return it.

    The first run cleans all five inputs. Rerunning a completed version is a no-op. Stale inputs
    are recorded before processing starts, so the next run picks them up after an interruption,
    even if that run uses a newer manifest.
    """
    version, changed_inputs = _read_manifest(spark, manifest)
    progress_path = files.join(output, _PROGRESS)
    progress = {"completed": [], "stale": EXTRACTS}
    if files.exists(spark, progress_path):
        progress = files.read_json(spark, progress_path)
    if version in progress["completed"]:
        log.info("Manifest version %s was completed before", version)
        return Folder(output).read(spark, SALES_CLEAN)

    stale_inputs = sorted({*progress["stale"], *changed_inputs})
    files.write_json(spark, progress_path, {**progress, "stale": stale_inputs})
    with temporary_tables():
        refreshed, summaries = clean_inputs(
            load_catalog(spark, base_folder, stale_inputs)
        )
        cleaned = _update_cleaned_inputs(
            spark, refreshed, Folder(files.join(output, CLEANED_INPUTS))
        )
        inputs = PreparedInputs(cleaned, summaries, prepare_lookups(cleaned))
        sales_df, _, _ = store_table_and_report(inputs, Folder(output))
    completed_versions = [*progress["completed"], version]
    files.write_json(
        spark, progress_path, {"completed": completed_versions, "stale": []}
    )
    log.info("Manifest version %s completed; cleaned again: %s", version, stale_inputs)
    return sales_df


def _read_manifest(spark: SparkSession, path: str) -> tuple[int | str, list[str]]:
    manifest = files.read_json(spark, path)
    if "version" not in manifest:
        raise ValueError(f"{path} has no version")
    # A manifest without a "changed" key triggers a full refresh.
    changed_inputs = list(manifest.get("changed", EXTRACTS))
    unknown_inputs = sorted(set(changed_inputs) - set(EXTRACTS))
    if unknown_inputs:
        raise ValueError(
            f"{path} names unknown inputs {unknown_inputs}; the inputs are {EXTRACTS}"
        )
    return manifest["version"], changed_inputs


def _update_cleaned_inputs(
    spark: SparkSession, fresh: Mapping[str, DataFrame], folder: Folder
) -> dict[str, DataFrame]:
    """Write the newly cleaned extracts and return all five from storage."""

    def replace_or_read(name: str) -> DataFrame:
        return (
            folder.replace(name, fresh[name])
            if name in fresh
            else folder.read(spark, name)
        )

    return map_concurrently(EXTRACTS, replace_or_read)
