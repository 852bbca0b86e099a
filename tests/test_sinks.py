import pytest
from pyspark.sql.functions import col, raise_error, when
from salesloom.sinks.batches import BatchTable
from salesloom.sinks.partitioned import PartitionedTable
from tests.comparison import assert_rows
from tests.made_up import day

SCHEMA = "id long, date date, text string, x double, flag boolean"
ROWS = [
    (2**40, day(1), "é'\" " * 20_000, 0.1 + 0.2, True),
    (-1, None, None, None, None),
]


def test_overwrites_only_specified_partitions_even_without_new_rows(
    spark, table, tmp_path
):
    schema = "id long, date date"
    sink = PartitionedTable.by_date(spark, str(tmp_path / "rows"), schema)
    assert sink.read().collect() == []
    sink.replace(table(schema, [(1, day(1)), (2, day(40)), (3, day(70)), (4, None)]))
    sink.replace_parts(table(schema, [(5, day(2))]), [201501, 201502])
    assert_rows(sink.read(), [(3, day(70)), (4, None), (5, day(2))])
    assert_rows(sink.read([0, 201502]), [(4, None)])
    assert sink.read([]).collect() == []


def test_batch_retry_overwrites_only_its_previous_attempts(spark, table, tmp_path):
    schema = "id long, date date"
    path = tmp_path / "rows"
    sink = BatchTable(spark, str(path), schema)
    assert sink.read().collect() == []
    sink.put(0, table(schema, [(0, day(1))]))
    sink.put(1, table(schema, [(9, None)]))
    df = table(schema, [(1, day(1))])
    # Simulate committed task output left behind by a killed write job.
    df.write.parquet(str(path / "batch=1" / "_temporary" / "0" / "task_1_m_000000"))
    assert_rows(sink.put(1, df), [(1, day(1))])
    assert_rows(sink.read(), [(0, day(1)), (1, day(1))])


def failing_df(spark):
    id_col = when(col("id") < 90, col("id")).otherwise(raise_error("stop"))
    return spark.range(100, numPartitions=4).select(id_col.alias("id"))
