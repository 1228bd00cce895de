"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.operators.ordering import (
    with_running_aggregates,
    sum_following,
    sum_preceding,
)


def exact_percentiles(
    counts: DataFrame,
    by: Sequence[str],
    value_col: str,
    count_col: str,
    *extra_aggs: Column,
    **quantiles: float
) -> DataFrame:
    """Return one row per group with any ``extra_aggs`` and the given ``quantiles``, e.g. ``median=0.5``.

    ``counts`` is a frequency table with one row per group and value. Each percentile is linearly
    interpolated at index ``quantile * (n - 1)`` of the sorted values. Unlike Spark's built-in exact
    percentile, this never holds all of a group's values in one task's memory.
    """
    frequency = F.col(count_col)
    indexed = with_running_aggregates(
        counts,
        by,
        [value_col],
        _below=sum_preceding(frequency),
        _above=sum_following(frequency),
    )
    first_index = F.col("_below")
    last_index_of_group = first_index + frequency + F.col("_above") - 1

    def value_at(index: Column) -> Column:
        return F.max(F.when(first_index <= index, F.col(value_col)))

    def compute_percentile(quantile: float) -> Column:
        index = last_index_of_group * quantile
        low = value_at(F.floor(index))
        high = value_at(F.ceil(index))
        weight = F.max(index - F.floor(index))
        return F.when(low == high, low).otherwise((1 - weight) * low + weight * high)

    percentiles = (
        compute_percentile(quantile).alias(name) for name, quantile in quantiles.items()
    )
    return indexed.groupBy(*by).agg(*extra_aggs, *percentiles)
