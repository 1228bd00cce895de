"""Individual stages of the match job, for tracing the lineage of a catalogue row's values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.functions import formats, text
from stayweave.plans.catalog.feed import format_master_feed
from stayweave.plans.catalog.job import CATALOG, create_published_store
from stayweave.plans.catalog.offers import (
    CATALOG_COLUMNS,
    build_catalog_from_sources,
    build_offer_rows,
)
from stayweave.plans.prepare.enrich import clean_listings
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY


def offer_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode each clean listing's offer map, as stored in the catalogue, into field and value rows."""
    offer = formats.offer("domain", formats.price_text("final_amount_min"), "url")
    entries = F.explode(formats.offer_as_map(offer)).alias("field", "value")
    return clean_listings(Sources.from_files(spark, source_dir)).select(
        *LISTING_KEY, entries
    )


def collect_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per hotel and offer, numbered from 1 in display order."""
    return build_offer_rows(Sources.from_files(spark, source_dir))


def group_representative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each hotel's representative listing and the values taken from it."""
    catalog = build_catalog_from_sources(Sources.from_files(spark, source_dir))
    return catalog.select("id", *LISTING_KEY, "provider", "province", "rank", "review")


def group_min_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each hotel's lowest price as a number and as a display string."""
    catalog = build_catalog_from_sources(Sources.from_files(spark, source_dir))
    return catalog.select("id", "final_amount_min", "price")


def consolidate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the catalogue as it would be published, without writing anything."""
    return build_catalog_from_sources(Sources.from_files(spark, source_dir)).select(
        CATALOG_COLUMNS
    )


def partitioned_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the catalogue and count the hotels and offers in each province's partition."""
    catalog = create_published_store(Sources.from_files(spark, source_dir))[
        CATALOG
    ].read()
    return catalog.groupBy("province").agg(
        F.count("*").alias("n_hotels"), F.sum(F.size("suggest")).alias("n_offers")
    )


def strip_html(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct description with its display text."""
    descriptions = (
        Sources.from_files(spark, source_dir).masters.select("description").distinct()
    )
    return descriptions.withColumn("display_text", text.strip_html("description"))


def text_or_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the formatted rows of the master feed without writing it."""
    return format_master_feed(Sources.from_files(spark, source_dir).masters)
