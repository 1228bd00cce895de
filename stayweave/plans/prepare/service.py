"""Score listings by their amenities, guest ratings and price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.functions import scores
from stayweave.functions.formats import price_text
from stayweave.operators.dedupe import deduplicate
from stayweave.operators.joins import salted_join
from stayweave.plans.prepare.locate import latest_crawl_first, filter_has_address
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY, QUALITY_SCORES


def deduplicate_by_hotel_id(df: DataFrame) -> DataFrame:
    """Keep the first row in sort order for each ``hotel_id``, dropping rows with a null id."""
    return deduplicate(df.where("hotel_id IS NOT NULL"), ["hotel_id"])


def join_amenities_with_quality(sources: Sources) -> DataFrame:
    """Return one row per hotel id with its amenity flags and any finite quality scores."""
    finite_scores = {
        name: F.when(scores.is_finite(name), F.col(name)) for name in QUALITY_SCORES
    }
    quality = deduplicate_by_hotel_id(sources.quality.withColumns(finite_scores))
    return deduplicate_by_hotel_id(sources.amenities).join(quality, "hotel_id", "left")


def service_scores(sources: Sources) -> DataFrame:
    """Return each hotel id's amenity flags, quality scores and combined ``scoreservice``."""
    return join_amenities_with_quality(sources).withColumn(
        "scoreservice", scores.service_score()
    )


def get_current_hotel_ids(listings: DataFrame) -> DataFrame:
    """Return the ``hotel_id`` from each listing's latest crawl with an address.

    Ties are broken by id, so the text columns do not need to be shuffled.
    """
    hotel_ids = filter_has_address(listings).select(
        *LISTING_KEY, F.col("id").alias("hotel_id"), "crawled_at"
    )
    return deduplicate(hotel_ids, LISTING_KEY, prefer=[latest_crawl_first()]).drop(
        "crawled_at"
    )


def with_listing_key(hotels: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the listing key by joining on the current ``hotel_id``, using the lowest key if several match."""
    return hotels.join(
        deduplicate(get_current_hotel_ids(listings), ["hotel_id"]), "hotel_id", "left"
    )


def build_service_table(sources: Sources) -> DataFrame:
    """Build the service scores table for storage, including each hotel id's listing key."""
    keyed_hotels = with_listing_key(
        join_amenities_with_quality(sources), sources.listings
    )
    return keyed_hotels.withColumn("scoreservice", scores.service_score())


def with_service_columns(
    listings: DataFrame, service: DataFrame, columns: Sequence[str] = ("scoreservice",)
) -> DataFrame:
    """Add service score columns with a salted join, since many listings can share a ``hotel_id``."""
    hotel_scores = service.select("hotel_id", *columns)
    return salted_join(
        listings, hotel_scores, ["hotel_id"], "left", costly=True, grouped=True
    )


def with_value_for_money(listings: DataFrame, service: DataFrame) -> DataFrame:
    """Add ``scoreservice``, ``price_score``, their ratio ``rank`` and the formatted ``price``."""
    return (
        with_service_columns(listings, service)
        .withColumn("price_score", scores.price_score())
        .withColumns(
            {
                "rank": scores.compute_value_rank(),
                "price": price_text("final_amount_min"),
            }
        )
    )
