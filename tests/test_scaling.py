"""Test the physical plan properties that jobs need to scale to large datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from salesloom.operators.joins import join_null_safe
from salesloom.plans import oil
from salesloom.plans.cleaning import standardize_dates
from salesloom.plans.lookups import STORE_DAY, with_store, with_transactions
from salesloom.queries import cleaning, sales
from salesloom.runtime.scratch import materialize
from salesloom.sources.schemas import SALES
from tests.made_up import day
from tests.sessions import executed_plan, recorded_scans, settings

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize("lookup", [with_store, with_transactions])
def test_lookup_uses_skew_join_when_too_large_to_broadcast(spark, lookup):
    id_col = col("id")
    date_col = lit(day(1)).alias("date")
    store_col = when(id_col % 3 == 0, 1).otherwise(id_col % 1_000).alias("store_nbr")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        store_col, date_col, xxhash64("id").alias("id")
    )
    lookup_df = (
        spark.range(1_000)
        .select(id_col, date_col, id_col)
        .toDF(*STORE_DAY, "transactions")
    )
    if lookup is with_store:
        lookup_df = lookup_df.drop("date")
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = executed_plan(lookup(materialize(skewed_df), materialize(lookup_df)))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_null_safe_join_to_median_bounds_uses_skew_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS store_nbr", "double(xxhash64(id)) AS sales"
    )
    values_df = materialize(skewed_df)
    bounds_df = materialize(
        values_df.groupBy("store_nbr").agg(F.min("sales").alias("low"))
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert "skew=true" in executed_plan(
            join_null_safe(values_df, bounds_df, ["store_nbr"], "inner")
        )


def test_query_prunes_unused_columns(spark, awkward_folder):
    with recorded_scans(spark) as scans:
        sales.family_sales_share(spark, awkward_folder).collect()
    source_scans = [columns for columns in scans if "id" in columns]
    assert set().union(*source_scans) == {"id", "family", "sales"}
    assert not {"date", "store_nbr", "onpromotion"} & set().union(*scans)


def test_final_clean_joins_lookups_once(spark, awkward_folder, caplog):
    with recorded_scans(spark) as scans, caplog.at_level("INFO", "salesloom"):
        n_rows = len(cleaning.final_clean(spark, awkward_folder).collect())
    assert (
        sum("transactions" in columns and "id" not in columns for columns in scans) == 1
    )
    assert f"{n_rows} rows, 17 columns; nulls left: {{'" in caplog.text


def test_year_range_filter_is_pushed_down(table):
    df = materialize(
        table("date date, sales double, dcoilwtico double", [(day(1), 1.0, 1.0)])
    )
    assert "GreaterThanOrEqual(date,2015-01-01)" in executed_plan(
        oil.monthly_changes(df)
    )
