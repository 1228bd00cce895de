"""Predefined queries that ingest, clean, locate and score listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayweave.functions.keys import address_place
from stayweave.plans.prepare import enrich, locate, service
from stayweave.plans.prepare.addresses import with_address_parts
from stayweave.plans.prepare.history import LISTING_HISTORY, build_listing_versions
from stayweave.plans.prepare.ingest import ingest
from stayweave.plans.prepare.job import (
    CLEAN_LISTINGS,
    SERVICE_SCORES,
    prepare,
    classify_upsert_outcomes,
)
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.store import Store


def ingest_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the nine source tables into a typed snapshot and count each column's rows and nulls.

    Returns one row per table and column. Counts are computed on the snapshot, so they reflect what
    downstream jobs will read. NaN and empty strings do not count as null.
    """
    return ingest(Sources.from_files(spark, source_dir), Store.temporary(spark))


def prepare_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the prepare job on an empty store and return its clean listings.

    Returns one row per listing in a known province: its latest crawl with its lowest price, booking
    URL, provider name and review count. Missing numeric values are filled with 0.
    """
    store = Store.temporary(spark)
    prepare(Sources.from_files(spark, source_dir), store)
    return store[CLEAN_LISTINGS].read().select(enrich.CLEAN_LISTING_COLUMNS)


def prepare_undated_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the prepare job on legacy sources without crawl times, price dates or review scores.

    Returns one row per located listing. All its crawls tie on recency, so the first in sort order
    is kept.
    """
    store = Store.temporary(spark)
    prepare(Sources.from_files(spark, source_dir, undated=True), store)
    return store[CLEAN_LISTINGS].read().select(enrich.CLEAN_LISTING_COLUMNS)


def prepare_service_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the amenities, quality scores and service score of every hotel id.

    Conflicting rows for an id are deduplicated by keeping the first in sort order. ``scoreservice``
    is null if any of its six inputs is null.
    """
    scores = service.build_service_table(Sources.from_files(spark, source_dir))
    return Store.temporary(spark)[SERVICE_SCORES].upsert(scores).read()


def extract_address_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the trailing province or town from each distinct listing address."""
    listings = locate.filter_has_address(Sources.from_files(spark, source_dir).listings)
    return (
        listings.select("address")
        .distinct()
        .withColumn("place", address_place("address"))
    )


def parse_address_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each listing's address into its parts, for matching and search below province level.

    Returns one row per listing with an address, with its normalized house number, lane, street,
    ward, town and province. Missing parts are null.
    """
    sources = Sources.from_files(spark, source_dir)
    crawls = locate.deduplicate_crawls(sources.listings)
    return with_address_parts(crawls.select(*LISTING_KEY, "address"), sources)


def resolve_listing_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every listing with its province, or the reason it could not be resolved.

    ``status`` is no_address, foreign, unresolved or located. ``place`` is extracted from the end of
    the address, and ``province`` is that place after a single, non-recursive alias lookup.
    """
    resolved = locate.resolve_listings(Sources.from_files(spark, source_dir))
    return resolved.select(
        *LISTING_KEY, "hotel_id", "place", "province", "province_id", "status"
    )


def score_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the value-for-money score and display price of every located listing.

    ``rank`` is the service score divided by the price score, so higher is better. It is 0 if the
    service score is missing.
    """
    sources = Sources.from_files(spark, source_dir)
    priced = enrich.with_lowest_price(locate.located_listings(sources), sources.prices)
    filled = enrich.zero_for_missing_numbers(
        priced.select(*LISTING_KEY, "hotel_id", "final_amount_min")
    )
    return service.with_value_for_money(filled, service.service_scores(sources)).select(
        *LISTING_KEY, "final_amount_min", "scoreservice", "price_score", "rank", "price"
    )


def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each listing's name, address and star rating.

    Returns one row per listing and ``version``, valid from its first crawl until the next version
    begins. Reverting to earlier values also starts a new version.
    """
    versions = build_listing_versions(Sources.from_files(spark, source_dir).listings)
    return Store.temporary(spark)[LISTING_HISTORY].overwrite(versions).read()
