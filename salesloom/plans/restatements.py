"""Upsert restated and late-arriving sales from a feed with duplicate and out-of-order messages."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from salesloom.functions.dates import year_month_key, year_and_month
from salesloom.operators.column_types import parse_dates
from salesloom.operators.duplicates import last_per_key
from salesloom.operators.key_sets import KeyFilter, is_integer_key, build_key_set
from salesloom.plans.cells import roll_up, total_sales
from salesloom.runtime.scratch import materialize_with_count, materialize_with_metrics

# The columns that order the versions of a row; larger values are newer.
VERSION = ("received_at", "update_id")

# Each id is an 8-byte long, so this limits the broadcast to 64 MB of data.
MAX_BROADCAST_IDS = 8_000_000


class Restatement(NamedTuple):
    """The months (e.g. 201503) affected by a batch of updates, and all their rows after the upsert."""

    months: list[int]
    rows: DataFrame


def latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest update for each id."""
    return last_per_key(updates, ["id"], VERSION)


def with_null_version(sales: DataFrame) -> DataFrame:
    """Add null version columns, so that any update supersedes these rows."""
    return sales.withColumns(
        {
            "update_id": lit(None).cast("long"),
            "received_at": lit(None).cast("timestamp_ntz"),
        }
    )


def upsert_rows(
    sales: DataFrame,
    updates: DataFrame,
    *,
    broadcast: bool = False,
    grouped_by: str | None = None,
) -> DataFrame:
    """Upsert `updates` into `sales`, replacing all rows with a matching id and inserting new ids.

    Set `broadcast` only after checking that `updates` is small. If `sales` is clustered by the
    `grouped_by` column, shuffled rows are rebalanced on it; the other rows keep their order.
    """
    _, unchanged = _split_by_ids(sales, updates, broadcast, grouped_by)
    return unchanged.unionByName(_rebalance(updates.select(sales.columns), grouped_by))


def _rebalance(df: DataFrame, column: str | None) -> DataFrame:
    return df.hint("rebalance", column) if column else df


def _split_by_ids(
    sales: DataFrame, updates: DataFrame, broadcast: bool, grouped_by: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `sales` into (matched, unmatched) by the ids in `updates`. Most rows avoid a shuffle."""
    ids = F.broadcast(updates.select("id")) if broadcast else updates.select("id")
    if broadcast or not (is_integer_key(sales, "id") and is_integer_key(ids, "id")):
        unmatched = _rebalance(
            sales.join(ids, "id", "left_anti"), None if broadcast else grouped_by
        )
        return sales.join(ids, "id", "left_semi"), unmatched
    key_filter = KeyFilter.of(build_key_set(ids, "id"))
    candidates = key_filter.caught(sales, "id")
    false_positives = _rebalance(candidates.join(ids, "id", "left_anti"), grouped_by)
    return candidates.join(ids, "id", "left_semi"), false_positives.unionByName(
        key_filter.passed(sales, "id")
    )


def restate(
    current: DataFrame, updates: DataFrame, month: str | None = None
) -> Restatement:
    """Compute the result of applying `updates` to `current`, which has one versioned row per id.

    Only updates newer than the current version apply, so replaying a batch is idempotent and
    affects no months. `month` names the stored table's partition column, if any, so that only the
    affected partitions are read in full.
    """
    if month is None:
        current = current.withColumn("_month", year_month_key())
        month = "_month"
    latest_updates, n_ids = materialize_with_count(
        parse_dates(latest_versions(updates)).withColumn(month, year_month_key())
    )
    can_broadcast = n_ids <= MAX_BROADCAST_IDS
    matched, _ = _split_by_ids(current, latest_updates, can_broadcast)
    current_versions = matched.select(
        "id", struct(*VERSION).alias("_version"), col(month).alias("_month_left")
    )
    is_newer = isnull("_version.update_id") | (struct(*VERSION) > col("_version"))
    newer_updates, (new_months, old_months) = materialize_with_metrics(
        latest_updates.join(current_versions, "id", "left").filter(is_newer),
        f"collect_set({month})",
        "collect_set(_month_left)",
    )
    affected_months = sorted({*new_months, *old_months})
    affected_rows = current.filter(col(month).isin(affected_months))
    upserted = upsert_rows(
        affected_rows, newer_updates, broadcast=can_broadcast, grouped_by=month
    )
    return Restatement(affected_months, upserted.drop(month))


def store_month_totals(sales: DataFrame) -> DataFrame:
    """Return `year, month, store_nbr, n_rows, total_sales`, excluding rows with a null date."""
    monthly_sales = roll_up(
        sales.filter(isnotnull("date")), *year_and_month(), "store_nbr"
    )
    return monthly_sales.select("year", "month", "store_nbr", "n_rows", total_sales())
