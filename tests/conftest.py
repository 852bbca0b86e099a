from __future__ import annotations

import os
from pathlib import Path

import pytest

from salesloom.runtime.session import JVM_OPTIONS, build_session
from tests import made_up

_JVM_FOR_SHORT_JOBS = f"{JVM_OPTIONS} -XX:TieredStopAtLevel=1"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_FOR_SHORT_JOBS,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a sample of about 100,000 sales rows with typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def hollow_folders(tmp_path_factory) -> list[str]:
    """Return two input folders: one with empty tables and one with all-null tables."""
    return [
        made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
        made_up.write_tables(
            tmp_path_factory.mktemp("valueless"), made_up.all_null_tables()
        ),
    ]


@pytest.fixture
def table(spark):
    """Build a DataFrame from a DDL schema and tuples."""
    return lambda schema, rows: made_up.create_df(spark, schema, rows)
