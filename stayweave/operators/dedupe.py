"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate(
    df: DataFrame,
    key: Sequence[str],
    prefer: Sequence[Column] = (),
    **aggregates: Column,
) -> DataFrame:
    """Keep the first row per key, ordered by ``prefer`` and then by the other columns with nulls last.

    Columns named in ``aggregates`` are aggregated over all rows of the key instead.

    This uses an aggregation rather than a window, so each task reduces a hot key to one row before
    the shuffle, and streaming DataFrames are supported. It can be applied incrementally: deduplicating
    a previous result plus new rows is equivalent to deduplicating all the rows at once.
    """
    value_columns = [
        column for column in df.columns if column not in (*key, *aggregates)
    ]
    tie_breakers = [
        sort_key for column in value_columns for sort_key in (F.isnull(column), column)
    ]
    deduplicated_df = df.groupBy(*key).agg(
        F.min(F.struct(*prefer, *tie_breakers)).alias("_least"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated_df.selectExpr(
        *(f"_least.{name}" if name in value_columns else name for name in df.columns)
    )
