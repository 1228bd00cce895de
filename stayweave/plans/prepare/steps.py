"""Individual steps of the prepare job, for tracing the lineage of a listing's values."""

from pyspark.sql import DataFrame, SparkSession

from stayweave import rules
from stayweave.functions import keys, scores, text
from stayweave.functions.formats import price_text
from stayweave.plans.cutoffs import LAST_FORTNIGHT
from stayweave.plans.prepare import enrich, locate, service
from stayweave.plans.prepare.job import CLEAN_MASTERS, clean_masters
from stayweave.plans.prepare.queries import score_listings
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.store import TableLayout, Store


def cast_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the listings cast to their declared schema."""
    return Sources.from_files(spark, source_dir).listings


def require_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the crawls with a non-null address."""
    return locate.filter_has_address(cast_projection(spark, source_dir))


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each listing's latest crawl with an address."""
    return locate.deduplicate_crawls(cast_projection(spark, source_dir))


def rename_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each listing's current id as ``hotel_id``, the join key used by the other tables."""
    return service.get_current_hotel_ids(Sources.from_files(spark, source_dir).listings)


def fold_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize each distinct address to a single line of lowercase text without accents."""
    return _get_distinct_addresses(spark, source_dir).withColumn(
        "folded", keys.normalize_text("address")
    )


def cut_suffix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize each distinct address and strip any country or commune after its province."""
    stem = keys.strip_trailing_regions(keys.normalize_address("address"))
    return _get_distinct_addresses(spark, source_dir).withColumn("stem", stem)


def last_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the last segment of each distinct address, which contains the place name."""
    return cut_suffix(spark, source_dir).select(
        "address", text.extract_last_segment("stem").alias("segment")
    )


def extract_bracketed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the place name from each distinct last segment, handling bracketed text."""
    segments = last_segment(spark, source_dir).select("segment").distinct()
    return segments.withColumn("place", keys.extract_place_name("segment"))


def extract_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the place from each listing's latest address."""
    place = keys.address_place("address").alias("place")
    return dedupe_by_key(spark, source_dir).select(*LISTING_KEY, place)


def exclude_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter out listings in foreign places."""
    return extract_province(spark, source_dir).where(~locate.is_foreign())


def resolve_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the domestic listings, with towns mapped to their provinces."""
    aliases = Sources.from_files(spark, source_dir).locality_aliases
    return locate.with_province(exclude_region(spark, source_dir), aliases)


def join_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the domestic listings with ``province_id``, null if the province is unknown."""
    provinces = Sources.from_files(spark, source_dir).provinces
    return locate.with_province_id(resolve_aliases(spark, source_dir), provinces)


def join_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each listing's booking URL."""
    sources = Sources.from_files(spark, source_dir)
    return enrich.with_url(_get_listing_keys(sources), sources.urls)


def join_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each listing's lowest valid price."""
    sources = Sources.from_files(spark, source_dir)
    return enrich.with_lowest_price(_get_listing_keys(sources), sources.prices)


def join_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each listing's provider name."""
    sources = Sources.from_files(spark, source_dir)
    return enrich.with_provider(_get_listing_keys(sources), sources.providers)


def review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the reviews per listing key, including keys with no matching listing."""
    return enrich.count_reviews(Sources.from_files(spark, source_dir).reviews)


def join_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each listing's review count, null if it has no review rows."""
    sources = Sources.from_files(spark, source_dir)
    return enrich.with_review_count(_get_listing_keys(sources), sources.reviews)


def fill_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deduplicated crawls with null and NaN numeric values filled with 0."""
    return enrich.zero_for_missing_numbers(dedupe_by_key(spark, source_dir))


def join_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each hotel id's amenity flags with its quality scores."""
    return service.join_amenities_with_quality(Sources.from_files(spark, source_dir))


def join_listing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each hotel id's amenity flags with its listing key."""
    sources = Sources.from_files(spark, source_dir)
    return service.with_listing_key(
        service.deduplicate_by_hotel_id(sources.amenities), sources.listings
    )


def replace_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each hotel id's service score inputs, with the sentinel for unknown replaced by 0."""
    score_inputs = (
        scores.unknown_as_zero(name).alias(name) for name in rules.SERVICE_INPUTS
    )
    return join_quality(spark, source_dir).select("hotel_id", *score_inputs)


def service_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the service score of each hotel id."""
    hotels = service.service_scores(Sources.from_files(spark, source_dir))
    return hotels.select("hotel_id", "scoreservice")


def join_service_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the service score of each listing with an address."""
    sources = Sources.from_files(spark, source_dir)
    listings = service.get_current_hotel_ids(sources.listings)
    return service.with_service_columns(listings, service.service_scores(sources))


def price_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the price score from the lowest price for each listing key."""
    lowest_prices = enrich.get_lowest_prices(
        Sources.from_files(spark, source_dir).prices
    )
    return lowest_prices.withColumn("price_score", scores.price_score())


def format_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each distinct valid amount for display."""
    prices = enrich.valid_prices(Sources.from_files(spark, source_dir).prices)
    amounts = prices.select("final_amount_min").distinct()
    return amounts.withColumn("price", price_text("final_amount_min"))


def value_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the value-for-money score of each located listing."""
    return score_listings(spark, source_dir).select(*LISTING_KEY, "rank")


def keyed_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert deduplicated crawls in two chronological batches and return the resulting table."""
    sources = Sources.from_files(spark, source_dir)
    table = Store.temporary(spark)[TableLayout("latest_crawls", LISTING_KEY)]
    for batch in (
        sources.crawled(before=LAST_FORTNIGHT),
        sources.crawled(since=LAST_FORTNIGHT),
    ):
        table.upsert(locate.deduplicate_crawls(batch.listings))
    return table.read()


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean masters and read them back as the match job would."""
    masters = clean_masters(Sources.from_files(spark, source_dir))
    return Store.temporary(spark)[CLEAN_MASTERS].upsert(masters).read()


def _get_distinct_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    return require_not_null(spark, source_dir).select("address").distinct()


def _get_listing_keys(sources: Sources) -> DataFrame:
    return sources.listings.select(LISTING_KEY).distinct()
