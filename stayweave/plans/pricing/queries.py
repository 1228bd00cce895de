"""Entry points for the pricing queries."""

from pyspark.sql import DataFrame, SparkSession

from stayweave.plans.pricing import daily, markets, providers
from stayweave.sources.raw import Sources
from stayweave.sources.store import Store


def daily_listing_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate crawls to one price per listing and night, then store and return the result.

    A night's price is the most recently crawled valid amount. ``price_key`` is a composite key of
    listing, provider and date.
    """
    return daily.upsert_daily_prices(
        Sources.from_files(spark, source_dir).prices, Store.temporary(spark)
    )


def price_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapse each listing's daily prices into periods of constant price.

    A night without a price does not end a period. ``change_ratio`` is the period's price divided by
    the previous period's price.
    """
    return daily.build_constant_price_periods(
        daily.daily_prices(Sources.from_files(spark, source_dir).prices)
    )


def price_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each listing's nightly price, with short gaps forward-filled and a 7-day rolling mean.

    A price is forward-filled for up to two nights, counted by ``age_days``, but never past the last
    night for which any listing has a price.
    """
    return daily.build_price_calendar(Sources.from_files(spark, source_dir).prices)


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect prices that are off by an order of magnitude before they become a hotel's lowest price.

    Returns one row per listing and amount over ten times, or under a tenth of, the listing's median.
    Listings with fewer than five prices are skipped.
    """
    return daily.find_price_outliers(Sources.from_files(spark, source_dir).prices)


def approx_priced_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each provider's priced listings per night and week to monitor crawl coverage."""
    return daily.estimate_crawl_coverage(Sources.from_files(spark, source_dir).prices)


def hotel_price_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how much a guest saves at each hotel by comparing providers.

    Returns one row per master priced by multiple providers. ``saving_share`` is the difference
    between the highest and lowest provider price, as a fraction of the highest.
    """
    return providers.compute_price_spreads(Sources.from_files(spark, source_dir))


def daily_best_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each hotel's cheapest offer per night, and flag the nights on which its provider changes.

    Returns one row per master and night. ``runner_up_price`` is the lowest price of any other provider.
    """
    return providers.find_best_offers_by_night(Sources.from_files(spark, source_dir))


def provider_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each pair of providers on the hotels and nights that both sell.

    The counts cover shared hotel nights, and ``price_ratio`` is the geometric mean of the first
    provider's price divided by the second's.
    """
    return providers.compare_provider_pairs(Sources.from_files(spark, source_dir))


def provider_price_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each provider's relative price level, controlling for the hotels and nights it sells.

    A ``price_factor`` of 1.05 means 5% above the geometric mean of the providers that it can be
    compared with.
    """
    return providers.estimate_price_effects(Sources.from_files(spark, source_dir))


def market_price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize hotels' lowest prices by province and star rating, with subtotals and a grand total.

    ``level`` is province_stars, province, stars or all. The median and the 90th percentile are
    exact.
    """
    return markets.summarize_prices(Sources.from_files(spark, source_dir))


def province_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a price index per province that controls for changes in the set of crawled listings.

    ``daily_ratio`` is the geometric mean price ratio of listings priced on two consecutive nights,
    and ``price_index`` chains those ratios from a base of 100.
    """
    return markets.compute_chained_index(Sources.from_files(spark, source_dir))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 price per province and night over all raw crawls."""
    return markets.estimate_nightly_quantiles(Sources.from_files(spark, source_dir))


def value_frontier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the listings on each province's Pareto frontier of price and service score."""
    return markets.find_pareto_optimal_listings(Sources.from_files(spark, source_dir))
