"""Look up group means, falling back from the most specific grouping level to broader ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, try_divide, when

from salesloom.operators.joins import lookup


def with_fallback_mean(
    df: DataFrame,
    aggregates_df: DataFrame,
    total_column: str,
    weight_column: str,
    levels: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add the `mean` from the first matching level, and that level's name as `basis`.

    The mean is `sum(total_column) / sum(weight_column)` over `aggregates_df`. `levels` maps level
    names to join keys, most specific first. A level without keys matches every row, and a null key
    never matches. Both columns are null if no level matches.
    """
    mean = try_divide(F.sum(total_column), F.sum(weight_column))
    joined_df, candidates = df, []
    for index, (level, keys) in enumerate(levels.items()):
        mean_column = f"_mean_{index}"
        if keys:
            joined_df = lookup(
                joined_df,
                aggregates_df.groupBy(*keys).agg(mean.alias(mean_column)),
                keys,
            )
        else:
            joined_df = joined_df.withColumn(
                mean_column, aggregates_df.agg(mean).scalar()
            )
        candidates.append((mean_column, when(isnotnull(mean_column), level)))
    mean_columns, level_names = zip(*candidates)
    return joined_df.select(
        *df.columns,
        coalesce(*mean_columns).alias("mean"),
        coalesce(*level_names).alias("basis"),
    )
