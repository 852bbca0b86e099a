from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tests.llm import made_up


@pytest.fixture
def documents(spark):
    """Build a documents DataFrame from (id, text) pairs."""
    return partial(made_up.documents, spark)


@pytest.fixture
def folder_with(tmp_path_factory):
    """Write a DataFrame as the only table in a new temporary folder."""

    def write_table(df, name="documents"):
        folder = tmp_path_factory.mktemp("corpus")
        df.write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return write_table


@pytest.fixture(scope="session")
def sample_documents(sample_folder) -> list[made_up.Document]:
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def group_sizes(monkeypatch):
    """Spy on a module's `map_groups` and record the largest group size in each call."""

    def install_spy(module) -> list[int]:
        sizes, original_map_groups = [], module.map_groups

        def map_groups_spy(df, key, *args):
            sizes.append(
                df.groupBy(key).count().agg(zeroifnull(F.max("count"))).first()[0]
            )
            return original_map_groups(df, key, *args)

        monkeypatch.setattr(module, "map_groups", map_groups_spy)
        return sizes

    return install_spy
