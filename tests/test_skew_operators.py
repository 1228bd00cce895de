"""Test the skew-handling operators against naive implementations on data with one hot key."""

import random
from math import nan

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stayweave.operators import ordering
from stayweave.operators.asof import asof_join
from stayweave.operators.dedupe import deduplicate
from stayweave.operators.joins import broadcast_if_small, many_to_many_join, salted_join
from stayweave.operators.percentiles import exact_percentiles
from tests.support import assert_same_rows, plan_of, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and a sixth have a null key."""
    return spark.range(1200, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN 1 + id % 96 END key",
        "pmod(hash(id), 50) value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_huge, how):
    lookup = spark.range(90).selectExpr("int(nullif(id % 45, 7)) key", "id partner")
    assert_same_rows(
        salted_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_with_identical_rows(spark, skewed, as_if_huge):
    joined = salted_join(skewed.select("key"), spark.range(97).toDF("key"), ["key"])
    hot_key_df = joined.withColumn("task", F.spark_partition_id()).where("key = 0")
    assert (
        max(
            count
            for _, count in collect_sorted_rows(hot_key_df.groupBy("task").count())
        )
        <= 300
    )


def test_salted_join_distributes_hot_key_from_single_partition(
    spark, skewed, as_if_huge
):
    joined = salted_join(skewed.coalesce(1), spark.range(97).toDF("key"), ["key"])
    hot_key_df = joined.withColumn("task", F.spark_partition_id()).where("key = 0")
    assert (
        max(
            count
            for _, count in collect_sorted_rows(hot_key_df.groupBy("task").count())
        )
        <= 200
    )


def test_many_to_many_join_distributes_key_skewed_on_both_sides(skewed, as_if_huge):
    left = skewed.where("id < 300").select("key", "id")
    right = skewed.selectExpr("key", "id partner")
    joined = many_to_many_join(left, right, ["key"])
    assert_same_rows(
        joined.groupBy("id").sum(), left.join(right, "key").groupBy("id").sum()
    )
    hot_key_df = joined.withColumn("task", F.spark_partition_id()).where("key = 0")
    assert (
        max(
            count
            for _, count in collect_sorted_rows(hot_key_df.groupBy("task").count())
        )
        < 150 * 600 / 2
    )


def test_broadcast_if_small_skips_broadcast_above_threshold(skewed, as_if_huge):
    assert "Broadcast" not in plan_of(
        skewed.join(broadcast_if_small(skewed.select("id")), "id")
    )


def test_running_aggregates_match_window_functions(skewed, many_slices):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    actual_df = ordering.with_running_aggregates(
        skewed,
        ["key"],
        ["id"],
        a=ordering.sum_preceding(value),
        b=ordering.sum_following(value),
        c=ordering.max_before(value),
        d=ordering.min_after(value),
    )
    expected_columns = {
        "a": F.zeroifnull(F.sum(value).over(preceding)),
        "b": F.zeroifnull(F.sum(value).over(following)),
        "c": F.max(value).over(preceding),
        "d": F.min(value).over(following),
    }
    assert_same_rows(actual_df, skewed.withColumns(expected_columns))


def test_with_position_matches_row_number_and_distributes_hot_key(skewed, many_slices):
    numbered = ordering.with_position(skewed, ["key"], [-F.col("value"), "id"])
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("value"), "id")
    )
    assert_same_rows(numbered, skewed.withColumn("position", row_number))
    rows = collect_sorted_rows(
        numbered.select("key", "position", F.spark_partition_id())
    )
    assert len({partition_id for key, _, partition_id in rows if key == 0}) > 1


def test_exact_percentiles_match_numpy(skewed, many_slices):
    counts = skewed.groupBy("key", F.col("value").cast("double").alias("value")).count()
    actual_df = exact_percentiles(
        counts, ["key"], "value", "count", low=0.0, median=0.5, high=0.9
    )
    rows = collect_sorted_rows(skewed, "key", "value")
    for key, *percentiles in collect_sorted_rows(actual_df):
        values = [value for row_key, value in rows if row_key == key]
        assert percentiles == pytest.approx(np.percentile(values, [0, 50, 90]))


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_event(spark, skewed, many_slices, forward):
    rng = random.Random(3)
    events = {(rng.choice([0, 0, 1, 5]), rng.randrange(5, 45)): n for n in range(40)}
    events_df = spark.createDataFrame(
        [(*key_time, n) for key_time, n in events.items()], "key long, at int, n int"
    )
    joined = collect_sorted_rows(
        asof_join(skewed, events_df, ["key"], "value", "at", forward)
    )
    assert len(joined) == 1200
    for _, key, as_of, matched_at, n in joined:
        times = [
            at
            for event_key, at in events
            if event_key == key and (at >= as_of if forward else at <= as_of)
        ]
        nearest = (min if forward else max)(times, default=None)
        assert (matched_at, n) == (nearest, events.get((key, nearest)))


def test_deduplicate_prefers_numbers_over_nan_and_nan_over_null(spark):
    rows = [
        (1, None, 0.0),
        (1, "b", None),
        (1, "b", nan),
        (1, "b", 9.0),
        (1, "c", 0.0),
        (2, None, None),
    ]
    df = spark.createDataFrame(rows, "key int, text string, number double")
    assert collect_sorted_rows(deduplicate(df, ["key"])) == [
        (1, "b", 9.0),
        (2, None, None),
    ]
