"""Enrich listings with price, URL, provider name and review count.

Each source is aggregated to one row per join key before it is joined. This prevents join fan-out
from duplicate rows and allows map-side aggregation of heavily crawled listings before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.functions.scores import is_valid_price
from stayweave.operators.joins import broadcast_if_small
from stayweave.plans.prepare.locate import located_listings
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import HOTEL_ATTRIBUTES, LISTING_KEY

CLEAN_LISTING_COLUMNS = [
    *LISTING_KEY,
    "hotel_id",
    *HOTEL_ATTRIBUTES,
    "final_amount_min",
    "url",
    "province",
    "province_id",
    "domain",
    "review",
]


def valid_prices(prices: DataFrame) -> DataFrame:
    """Filter to price rows with a non-null ``domain_hotel_id`` and a valid amount."""
    return prices.where(F.isnotnull("domain_hotel_id") & is_valid_price())


def get_lowest_prices(prices: DataFrame) -> DataFrame:
    """Return each listing's lowest valid amount as ``final_amount_min``."""
    min_amount = F.min("final_amount_min").alias("final_amount_min")
    return valid_prices(prices).groupBy(LISTING_KEY).agg(min_amount)


def count_reviews(reviews: DataFrame) -> DataFrame:
    """Count each listing's non-null review ids, including duplicates, as ``review``."""
    keyed_reviews = reviews.where("domain_hotel_id IS NOT NULL")
    return keyed_reviews.groupBy(LISTING_KEY).agg(F.count("review_id").alias("review"))


def get_provider_names(providers: DataFrame) -> DataFrame:
    """Return the providers as ``(domain_id, domain)``."""
    return providers.selectExpr("id AS domain_id", "name AS domain")


def get_province_names(provinces: DataFrame) -> DataFrame:
    """Return the provinces as ``(province_id, province)``."""
    return provinces.selectExpr("id AS province_id", "name_no_accent AS province")


def with_lowest_price(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``final_amount_min``, null for a listing without a valid price."""
    return listings.join(get_lowest_prices(prices), LISTING_KEY, "left")


def with_review_count(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the review count as ``review``, null for a listing without review rows."""
    return listings.join(count_reviews(reviews), LISTING_KEY, "left")


def with_url(listings: DataFrame, urls: DataFrame) -> DataFrame:
    """Add ``url``, the listing's lexicographically smallest booking URL."""
    listing_urls = urls.groupBy(LISTING_KEY).agg(F.min("url").alias("url"))
    return listings.join(listing_urls, LISTING_KEY, "left")


def with_provider(rows: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the provider name as ``domain``."""
    provider_names = (
        get_provider_names(providers)
        .groupBy("domain_id")
        .agg(F.min("domain").alias("domain"))
    )
    return rows.join(broadcast_if_small(provider_names), "domain_id", "left")


def zero_for_missing_numbers(rows: DataFrame) -> DataFrame:
    """Fill null and NaN with 0 in every numeric column, leaving other columns unchanged."""
    return rows.fillna(0)


def finish_listings(priced: DataFrame, sources: Sources) -> DataFrame:
    """Add the URL and provider name, and fill missing numeric values with 0.

    Expects located listings that already have their price and review count.
    """
    return (
        priced.transform(with_url, sources.urls)
        .transform(with_provider, sources.providers)
        .transform(zero_for_missing_numbers)
    )


def clean_listings(sources: Sources) -> DataFrame:
    """Return one row per located listing with all columns needed to build an offer."""
    return (
        located_listings(sources)
        .transform(with_lowest_price, sources.prices)
        .transform(with_review_count, sources.reviews)
        .transform(finish_listings, sources)
        .select(CLEAN_LISTING_COLUMNS)
    )
