"""Deduplicate crawls to one row per listing and resolve each listing's province."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions.keys import address_place
from stayweave.operators.dedupe import deduplicate
from stayweave.operators.joins import broadcast_if_small
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY

STATUSES = ("no_address", "foreign", "unresolved", "located")


def latest_crawl_first() -> Column:
    """Return a sort key that puts the latest crawl first."""
    return F.expr("-unix_micros(crawled_at)")


def latest_crawls(listings: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each listing's latest crawl with an address, or its latest crawl if none has one."""
    return deduplicate(
        listings, LISTING_KEY, [F.isnull("address"), latest_crawl_first()], **aggregates
    )


def filter_has_address(listings: DataFrame) -> DataFrame:
    """Filter to rows with a non-null address, which is required to locate and display a listing."""
    return listings.where("address IS NOT NULL")


def deduplicate_crawls(listings: DataFrame) -> DataFrame:
    """Drop crawls without an address and keep the latest remaining crawl for each listing."""
    return latest_crawls(filter_has_address(listings))


def is_foreign() -> Column:
    """Return whether ``place`` is a known foreign place."""
    return F.col("place").isin(*rules.FOREIGN_PLACES)


def with_province(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``province`` by looking up ``place`` in the aliases, falling back to ``place`` itself."""
    alias_lookup = aliases.groupBy(F.col("locality").alias("place")).agg(
        F.min("province").alias("alias")
    )
    joined = rows.join(broadcast_if_small(alias_lookup), "place", "left")
    return joined.selectExpr(*rows.columns, "coalesce(alias, place) AS province")


def with_province_id(rows: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add ``province_id`` by looking up ``province``, using the lowest id for duplicate names."""
    by_name = provinces.groupBy(F.col("name_no_accent").alias("province"))
    id_lookup = by_name.agg(F.min("id").alias("province_id"))
    return rows.join(broadcast_if_small(id_lookup), "province", "left").select(
        *rows.columns, "province_id"
    )


def assign_provinces(crawls: DataFrame, sources: Sources) -> DataFrame:
    """Add ``place``, ``province`` and ``province_id``, and rename ``id`` to ``hotel_id``."""
    return (
        crawls.withColumnRenamed("id", "hotel_id")
        .withColumn("place", address_place("address"))
        .transform(with_province, sources.locality_aliases)
        .withColumn("province", F.when(~is_foreign(), F.col("province")))
        .transform(with_province_id, sources.provinces)
    )


def resolve_listings(sources: Sources) -> DataFrame:
    """Return one row per listing with its province and a ``status`` that explains a missing one."""
    status = (
        F.when(F.isnull("address"), "no_address")
        .when(is_foreign(), "foreign")
        .when(F.isnull("province_id"), "unresolved")
        .otherwise("located")
    )
    return assign_provinces(latest_crawls(sources.listings), sources).withColumns(
        {
            "status": status,
            "hotel_id": F.when(F.isnotnull("address"), F.col("hotel_id")),
        }
    )


def located_listings(sources: Sources) -> DataFrame:
    """Return the listings in a known province, using their latest crawl with an address."""
    return assign_provinces(deduplicate_crawls(sources.listings), sources).where(
        "province_id IS NOT NULL"
    )
