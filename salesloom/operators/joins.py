"""Join and union helpers: lookups, event flags and event windows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, date_add, explode, isnotnull, lit

from salesloom.functions.names import quoted

_MAX_PARTITIONS = 2**31 - 1


def lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `lookup_df`, which must have at most one row per key. Unmatched rows get nulls.

    Spark broadcasts the lookup table if it is under the session's broadcast threshold. Otherwise,
    adaptive query execution (AQE) handles skewed keys in `df`.
    """
    # AQE splits skewed partitions only if both sides come directly from a shuffle, so the join must
    # not reuse the partitioning of a table just grouped by the join keys. This no-op coalesce hides
    # that partitioning from the planner and adds no stage when the table is broadcast.
    return _left_join_lookup(df, lookup_df.coalesce(_MAX_PARTITIONS), keys)


def lookup_by_date(
    df: DataFrame, daily_df: DataFrame, date_col: str = "date"
) -> DataFrame:
    """Left join `daily_df`, which must be a narrow table with at most one row per date.

    Four-digit years allow under 3.7 million dates, so the table is always safe to broadcast.
    """
    return _left_join_lookup(df, broadcast(daily_df), [date_col])


def _left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    columns = [*df.columns, *(name for name in lookup_df.columns if name not in keys)]
    return df.join(lookup_df, list(keys), "left").selectExpr(*map(quoted, columns))


def join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, so null keys match each other."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def flag_event_dates(
    df: DataFrame, events: DataFrame, flag_col: str, date_col: str = "date"
) -> DataFrame:
    """Add the Boolean column `flag_col`, true if any event falls on the row's date."""
    event_dates = events.select(date_col).distinct().withColumn(flag_col, lit(True))
    return lookup_by_date(df, event_dates, date_col).withColumn(
        flag_col, isnotnull(flag_col)
    )


def join_event_offsets(
    df: DataFrame, events: DataFrame, offsets: Iterable[int], date_col: str = "date"
) -> DataFrame:
    """Return the rows at any of the given day offsets from an event date, adding `day_offset`.

    A row that matches several event dates appears once for each. The small events table is
    exploded to one row per date and offset, which turns a range join into an equi-join.
    """
    event_windows = (
        events.select(date_col)
        .distinct()
        .withColumn("day_offset", explode(lit(list(offsets))))
        .select(
            date_add(date_col, "day_offset").alias(date_col),
            col("day_offset").cast("long"),
        )
    )
    return df.join(event_windows, date_col)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), tables)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same schema, prepending each table's name as `label_col`."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
