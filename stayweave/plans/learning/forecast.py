"""Forecast nightly prices.

A listing's log price is modelled as a slowly rising level plus weekly seasonality. The seasonal
profile and baseline drift are estimated across the whole market. Each listing's seasonal amplitude
and drift are fitted to its own history and shrunk towards the market values when that history is short.
"""

from datetime import date, datetime, time, timezone
from itertools import accumulate
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.plans.pricing.daily import daily_prices
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize

_DAYS_PER_WEEK = 7

# Prices that differ from the listing's median by more than this factor are treated as crawl errors.
_MAX_PRICE_RATIO = 3

# Range of log prices for which the price is a finite, positive double.
_LOG_PRICE_BOUNDS = (-744.0, 709.78)

# Prior weights for market seasonality (in squared log differences) and market drift (in days).
_SEASONALITY_PRIOR = 0.005
_DRIFT_PRIOR = 20

# Exponential decay per day of age, applied to a price's weight when estimating the current level.
_DAILY_DECAY = 0.5


def forecast_prices(prices: DataFrame, first_night: date, n_nights: int) -> DataFrame:
    """Return a ``forecast`` per listing and night, using only data available before ``first_night``."""
    cutoff = datetime.combine(first_night, time(), timezone.utc)
    past_prices = prices.where(
        (F.col("price_date") < first_night) & (F.col("crawled_at") < F.lit(cutoff))
    )
    history = materialize(
        _build_log_price_history(daily_prices(past_prices), first_night)
    )
    seasonality, market_drift = _estimate_seasonality_and_drift(history)
    day, amplitude = F.col("day"), F.col("swing")

    def seasonal_effect(day_offset: Column) -> Column:
        return F.get(F.lit(seasonality), F.pmod(day_offset, F.lit(_DAYS_PER_WEEK)))

    # The level is linear in amplitude and drift, so all three can be fitted in a single aggregation.
    seasonal_diff = seasonal_effect(day) - seasonal_effect(day - F.col("gap"))
    detrended_diff = F.col("change") - F.col("gap") * market_drift
    recency_weight = F.pow(F.lit(_DAILY_DECAY), "age")

    def sum_or_zero(value: Column) -> Column:
        return F.zeroifnull(F.sum(value))

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * recency_weight) / F.sum(recency_weight)

    fitted_amplitude = (
        sum_or_zero(detrended_diff * seasonal_diff) + _SEASONALITY_PRIOR
    ) / (sum_or_zero(seasonal_diff * seasonal_diff) + _SEASONALITY_PRIOR)
    residual_drift = (
        sum_or_zero(detrended_diff) - fitted_amplitude * sum_or_zero(seasonal_diff)
    ) / (sum_or_zero(F.col("gap")) + _DRIFT_PRIOR)
    model_params = history.groupBy(*LISTING_KEY, "last_price").agg(
        fitted_amplitude.alias("swing"),
        (residual_drift + market_drift).alias("drift"),
        (
            weighted_mean(F.col("log_price"))
            - fitted_amplitude * weighted_mean(seasonal_effect(day))
        ).alias("level"),
        weighted_mean(day).alias("level_day"),
    )
    log_forecast = F.expr(
        "level + drift * (day - level_day)"
    ) + amplitude * seasonal_effect(day)
    return model_params.selectExpr(
        "*", f"explode(sequence(0, {n_nights - 1})) AS day"
    ).select(
        *LISTING_KEY,
        F.date_add(F.lit(first_night), day).alias("price_date"),
        "last_price",
        F.exp(_clip_log_price(log_forecast, F.col("level"))).alias("forecast"),
    )


def _build_log_price_history(daily_df: DataFrame, first_night: date) -> DataFrame:
    """Return non-outlier log prices and their first differences by ``day`` offset from ``first_night``."""
    listing_window = Window.partitionBy(LISTING_KEY)
    ordered_window = listing_window.orderBy("day")
    log_prices = daily_df.withColumns(
        {
            "log_price": F.ln("price"),
            "day": F.datediff("price_date", F.lit(first_night)),
        }
    ).withColumns(
        {
            "usual": F.percentile_approx("log_price", 0.5).over(listing_window),
            "last_price": F.max_by("price", "day").over(listing_window),
        }
    )
    inliers = log_prices.where(
        F.abs(F.col("log_price") - F.col("usual")) < log(_MAX_PRICE_RATIO)
    )
    return inliers.select(
        *LISTING_KEY,
        "last_price",
        "day",
        "log_price",
        (F.col("log_price") - F.lag("log_price").over(ordered_window)).alias("change"),
        (F.col("day") - F.lag("day").over(ordered_window)).alias("gap"),
        (F.max("day").over(listing_window) - F.col("day")).alias("age"),
    )


def _estimate_seasonality_and_drift(history: DataFrame) -> tuple[list[float], float]:
    """Estimate weekly seasonality and daily drift from the mean day-over-day change for each weekday."""
    by_weekday = history.where("gap = 1").groupBy(F.pmod("day", F.lit(_DAYS_PER_WEEK)))
    mean_diff_by_weekday = dict(by_weekday.avg("change").take(_DAYS_PER_WEEK))
    diffs = [
        mean_diff_by_weekday.get(weekday, 0.0) for weekday in range(_DAYS_PER_WEEK)
    ]
    drift = sum(diffs) / _DAYS_PER_WEEK
    return list(accumulate(diff - drift for diff in diffs)), drift


def _clip_log_price(log_price: Column, level: Column) -> Column:
    max_deviation = log(_MAX_PRICE_RATIO)
    lower_bound, upper_bound = map(F.lit, _LOG_PRICE_BOUNDS)
    return F.greatest(
        F.least(
            F.greatest(log_price, level - max_deviation),
            level + max_deviation,
            upper_bound,
        ),
        lower_bound,
    )
