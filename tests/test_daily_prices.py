"""Tests for daily prices and their reports when the input is too large for a single task."""

from datetime import date
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from stayweave.operators.joins import estimate_size_in_bytes
from stayweave.plans.pricing import daily
from stayweave.session import configured
from tests.support import assert_rows, plan_of, collect_sorted_rows
from tests.tables import at, price

N_LISTINGS = 400


@pytest.fixture
def prices(spark, make_sources):
    """Yield two crawls for each of two nights per listing, with ``bytesPerTask`` set to target 40 tasks."""
    crawl_times = [(day, hours) for day in (4, 8) for hours in (0, 1)]
    rows = [
        price((1, n), 100.0 * day + h, at(day, hours=h))
        for n in range(N_LISTINGS)
        for day, h in crawl_times
    ]
    prices_df = make_sources(prices=rows).prices
    with configured(
        spark,
        {"spark.stayweave.bytesPerTask": str(estimate_size_in_bytes(prices_df) // 40)},
    ):
        yield prices_df.repartition(3)


def max_partition_share(df):
    counts = [
        count
        for _, count in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


def measure_bytes_per_task(df):
    """Execute ``df`` and return the bytes read by each task across its chain of shuffle stages."""
    df.collect()
    stage = df._jdf.queryExecution().executedPlan().executedPlan()
    partition_sizes = []
    while (
        stage := stage.plan().collectLeaves().head()
    ).nodeName() == "ShuffleQueryStage":
        partition_sizes += stage.mapStats().get().bytesByPartitionId()
    return partition_sizes


def test_price_period_parallelism_scales_with_input_size(prices):
    periods_df = daily.build_constant_price_periods(daily.daily_prices(prices))
    assert collect_sorted_rows(
        periods_df.groupBy("first_date", "price", "change_ratio").count()
    ) == [
        (date(2024, 3, 4), 401.0, None, N_LISTINGS),
        (date(2024, 3, 8), 801.0, 801 / 401, N_LISTINGS),
    ]
    assert max_partition_share(periods_df) < 0.08


def test_price_calendar_parallelism_scales_with_input_size(prices):
    calendar_df = daily.build_price_calendar(prices)
    assert collect_sorted_rows(
        calendar_df.groupBy(F.day("price_date"), "price", "age_days", "mean_7d").count()
    ) == [
        *((4 + age, 401.0, age, 401.0, N_LISTINGS) for age in range(3)),
        (8, 801.0, 0, 501.0, N_LISTINGS),
    ]
    assert max_partition_share(calendar_df) < 0.08


def test_skewed_key_in_single_file_is_sorted_across_many_tasks(spark, make_sources):
    crawls = [price((1, 1), 100.0 + n, at(4, seconds=n // 2)) for n in range(20_000)]
    prices_df = make_sources(prices=crawls).prices
    with configured(
        spark,
        {"spark.stayweave.bytesPerTask": str(estimate_size_in_bytes(prices_df) // 40)},
    ):
        daily_df = daily.daily_prices(prices_df)
    partition_sizes = measure_bytes_per_task(daily_df)
    assert collect_sorted_rows(daily_df) == [(1, 1, date(2024, 3, 4), 20_098.0, 20_000)]
    assert max(partition_sizes) / sum(partition_sizes) < 0.2


def test_price_calendar_adds_no_sort_to_daily_prices_plan(prices):
    assert plan_of(daily.build_price_calendar(prices)).count("Sort [") == 2
    assert plan_of(daily.daily_prices(prices)).count("Sort [") == 2


def test_weekly_mean_counts_each_forward_filled_night_once_for_all_gap_patterns(
    make_sources,
):
    rng = Random(0)
    days = range(1, 12)
    crawls = []
    expected = []
    for listing_id in range(1, 2 ** len(days)):
        observed_prices = {
            day: rng.uniform(1, 1000) for day in days if listing_id >> (day - 1) & 1
        }
        crawls += [
            price((1, listing_id), amount, at(day))
            for day, amount in observed_prices.items()
        ]
        age_by_day = {
            day: age
            for day in days
            for age in (2, 1, 0)
            if day - age in observed_prices
        }
        for day, age in age_by_day.items():
            window_prices = [
                observed_prices[night - age_by_day[night]]
                for night in age_by_day
                if day - 7 < night <= day
            ]
            expected.append(
                (
                    1,
                    listing_id,
                    date(2024, 3, day),
                    observed_prices[day - age],
                    age,
                    fmean(window_prices),
                )
            )
    assert_rows(
        collect_sorted_rows(
            daily.build_price_calendar(make_sources(prices=crawls).prices)
        ),
        expected,
    )
