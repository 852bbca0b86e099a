import datetime
from pathlib import Path

import pytest

from salesloom.jobs.restatements import MonthlySummary, SalesStore
from salesloom.plans import restatements
from salesloom.runtime.session import with_settings
from salesloom.sinks.partitioned import PartitionedTable
from salesloom.sources.schemas import SALES, SCHEMAS, UPDATES
from tests.comparison import assert_rows
from tests.made_up import day, write_tables
from tests.sessions import last_plan, settings

ORIGINAL_ROWS = [
    (1, day(1), 1, "TEA", 1.0, 0),
    (2, day(2), 1, "TEA", 2.0, 0),
    (3, day(40), 1, "TEA", 4.0, 0),
    (4, day(70), 1, "TEA", 8.0, 0),
]


def make_update(
    update_id: int, hour: int, row_id: int, date: str | None, amount: float | None
):
    return (
        update_id,
        datetime.datetime(2016, 1, 1, hour),
        row_id,
        date,
        2,
        None,
        amount,
        None,
    )


# ID 3 moves out of February, leaving that partition empty. Its latest version ties with another
# on timestamp and lacks the highest update_id overall. ID 5 is an insert with an invalid date.
OLDER_UPDATES = [
    make_update(9, 1, 3, "2015-02-01", 100.0),
    make_update(6, 2, 3, "2015-04-01", 200.0),
]
NEWER_UPDATES = [
    make_update(7, 2, 3, "2015-1-9", None),
    make_update(8, 1, 5, "junk", 16.0),
]


@pytest.fixture
def store(spark, table, tmp_path):
    store = SalesStore(spark, str(tmp_path), MonthlySummary(spark, str(tmp_path)))
    schema = "id long, date date, store_nbr long, family string, sales double, onpromotion long"
    store.load(table(schema, ORIGINAL_ROWS))
    return store


@pytest.fixture
def merge(store, table):
    return lambda updates: store.merge(table(SCHEMAS[UPDATES], updates))


def assert_up_to_date(store: SalesStore) -> None:
    assert_rows(
        store.read().select("id", "date", "family", "sales", "update_id"),
        [
            (1, day(1), "TEA", 1.0, None),
            (2, day(2), "TEA", 2.0, None),
            (3, day(9), None, None, 7),
            (4, day(70), "TEA", 8.0, None),
            (5, None, None, 16.0, 8),
        ],
    )
    assert_rows(
        store.summary.read(),
        [(2015, 1, 1, 2, 3.0), (2015, 1, 2, 1, 0.0), (2015, 3, 1, 1, 8.0)],
    )


@pytest.mark.parametrize(
    "batches",
    [
        [OLDER_UPDATES + NEWER_UPDATES * 2],
        [OLDER_UPDATES, NEWER_UPDATES],
        [NEWER_UPDATES, OLDER_UPDATES],
    ],
    ids=["one", "sorted", "late"],
)
def test_merge_is_independent_of_batch_boundaries_and_order(store, merge, batches):
    for batch in batches:
        merge(batch)
    assert_up_to_date(store)


def test_merge_above_broadcast_limit_gives_same_result(
    store, merge, monkeypatch, tmp_path
):
    monkeypatch.setattr(restatements, "MAX_BROADCAST_IDS", 1)
    merge(OLDER_UPDATES + NEWER_UPDATES)
    assert_up_to_date(store)
    assert not list(tmp_path.glob("sales_staged*"))


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(merge, tmp_path):
    def list_files(pattern: str) -> set[Path]:
        return set(tmp_path.glob(f"*/part={pattern}/*.parquet"))

    march_files = list_files("201503")
    assert merge(NEWER_UPDATES) == [0, 201501, 201502]
    assert list_files("201503") == march_files and len(march_files) == 2
    all_files = list_files("*")
    assert merge(NEWER_UPDATES + OLDER_UPDATES) == [] and merge([]) == []
    assert list_files("*") == all_files


def test_merge_recovers_from_interrupted_overwrite(store, merge, monkeypatch):
    original_replace_parts = PartitionedTable.replace_parts

    def truncate_partitions_and_fail(self, df, parts, **options):
        original_replace_parts(self, df.limit(0), parts, **options)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace_parts", truncate_partitions_and_fail)
        merge(NEWER_UPDATES)
    merge(NEWER_UPDATES)
    assert_up_to_date(store)


def test_load_raises_if_table_exists(store):
    with pytest.raises(FileExistsError):
        store.load(store.read())


@pytest.mark.parametrize("n_months", [3, 40])
def test_partitioned_write_avoids_sort(spark, table, tmp_path, n_months):
    schema = "id long, date date"
    rows = [(n, day(1 + 31 * (n % n_months))) for n in range(100)]
    sink = PartitionedTable.by_date(spark, str(tmp_path / "rows"), schema)
    sink.replace(table(schema, rows[:50]))
    assert "Sort" not in last_plan(spark)
    sink.replace_parts(table(schema, rows).coalesce(1), is_grouped=True)
    assert "Sort" not in last_plan(spark)
    assert_rows(sink.read(), rows)


def test_with_settings_does_not_modify_original_session(spark):
    writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    timezone_key = "spark.sql.session.timeZone"
    spark.builder.config("spark.driver.memory", "5g").getOrCreate()
    with settings(spark, {timezone_key: "Asia/Tokyo"}):
        df = with_settings(spark.range(2), {writers_key: "5"})
    assert [df.sparkSession.conf.get(key) for key in (writers_key, timezone_key)] == [
        "5",
        "Asia/Tokyo",
    ]
    assert_rows(df, [(0,), (1,)])
    assert spark.conf.get(writers_key) == "0"
    assert not spark.catalog.listTables("global_temp", "rows_*")
    assert (
        spark.sparkContext.emptyRDD().toDF("id long").sparkSession.conf.get(writers_key)
        == "0"
    )
