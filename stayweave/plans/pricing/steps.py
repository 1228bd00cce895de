"""Individual steps of the pricing jobs."""

from pyspark.sql import DataFrame, SparkSession

from stayweave.plans.pricing.daily import LISTING_NIGHT_KEY, with_price_key
from stayweave.sources.raw import Sources


def price_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the primary key of each crawled listing and night, or null if the listing key is missing."""
    listing_nights = (
        Sources.from_files(spark, source_dir)
        .prices.select(LISTING_NIGHT_KEY)
        .distinct()
    )
    return with_price_key(listing_nights)
