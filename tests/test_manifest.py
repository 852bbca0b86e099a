import json
import shutil
from pathlib import Path

import pytest

from salesloom.jobs import manifest
from salesloom.operators.column_types import get_type_names
from salesloom.queries.loads_sql import SALES_ETL
from salesloom.sources.schemas import OIL, STORES
from tests.comparison import assert_matches_sql, assert_rows
from tests.made_up import TINY_TABLES, TINY_SALES_CLEAN, write_file, write_tables


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("manifest")
    write_tables(base_dir / "in", TINY_TABLES)
    refresh(spark, base_dir, version=1, changed=[])
    return base_dir


@pytest.fixture
def home(first_run, tmp_path) -> Path:
    """Return a copy of the first run's directory with modified store and oil price inputs."""
    base_dir = shutil.copytree(first_run, tmp_path / "home")
    write_file(
        base_dir / "in" / "stores.parquet", STORES, [(9, "Cora", "South", "B", 1)]
    )
    write_file(base_dir / "in" / "oil_prices.parquet", OIL, [("2015-01-01", 70.0)])
    return base_dir


def refresh(spark, base_dir: Path, **content):
    path = base_dir / "changes.json"
    path.write_text(json.dumps(content))
    return manifest.refresh_from_manifest(
        spark, str(base_dir / "in"), str(base_dir / "out"), str(path)
    )


def test_reloads_only_inputs_listed_in_manifest(spark, home):
    refreshed_df = refresh(spark, home, version=2, changed=[STORES])
    assert_rows(
        refreshed_df.select("id", "city", "dcoilwtico"),
        [(1, None, 10.0), (2, None, 10.0), (3, "Cora", 11.0), (4, None, 12.0)],
    )
    assert get_type_names(refreshed_df)["family"] == "categorical"


def test_rerunning_completed_version_is_noop(spark, home):
    def get_output_mtimes():
        return {path: path.stat().st_mtime_ns for path in (home / "out").rglob("*")}

    original_mtimes = get_output_mtimes()
    assert_rows(refresh(spark, home, version=1, changed=[STORES]), TINY_SALES_CLEAN)
    assert get_output_mtimes() == original_mtimes


def test_next_version_recovers_changes_from_failed_run(spark, home, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(manifest, "clean_inputs", lambda raw: 1 / 0)
        refresh(spark, home, version=2, changed=[STORES])
    refreshed_df = refresh(spark, home, version=3, changed=[OIL])
    assert_matches_sql(refreshed_df, str(home / "in"), SALES_ETL)


@pytest.mark.parametrize(
    "content", [{"changed": []}, {"version": 2, "changed": ["typo"]}]
)
def test_rejects_invalid_manifest(spark, tmp_path, content):
    with pytest.raises(ValueError, match="no version|unknown inputs"):
        refresh(spark, tmp_path, **content)
