"""Predefined queries that build, refresh, compare and export the catalogue."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.functions.text import strip_html
from stayweave.plans.catalog.changes import diff_catalogs
from stayweave.plans.catalog.corrections import apply_verdicts, merge_duplicates
from stayweave.plans.catalog.drill import run_interrupted_refresh
from stayweave.plans.catalog.feed import export_masters, read_master_feed
from stayweave.plans.catalog.incremental import apply_batch
from stayweave.plans.catalog.job import (
    CATALOG,
    copy_store,
    read_catalog,
    refresh,
    create_refreshed_store,
)
from stayweave.plans.catalog.offers import CATALOG_COLUMNS, build_catalog_from_sources
from stayweave.plans.catalog.retire import retire_listings
from stayweave.plans.prepare.job import PROVIDER_DIM, SERVICE_SCORES
from stayweave.sources.connector import ConnectorStore
from stayweave.sources.raw import Sources
from stayweave.sources.scratch import new_scratch_location
from stayweave.sources.store import Store


def build_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepare and publish into an empty store, returning one row per hotel with its best price and offers.

    ``suggest`` lists the offers by ascending price, with unpriced offers last. The hotel's provider,
    price, rank and review count come from the first offer; the other columns come from the master.
    """
    store = create_refreshed_store(Sources.from_files(spark, source_dir))
    return read_catalog(store).select(CATALOG_COLUMNS)


def build_catalog_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the catalogue with the legacy matching and price rules, as a baseline for migration.

    Empty name keys match each other, and a hotel's price is the minimum of its price strings, so a
    single unpriced offer hides the hotel.
    """
    store = create_refreshed_store(Sources.from_files(spark, source_dir), legacy=True)
    return read_catalog(store).selectExpr(
        *CATALOG_COLUMNS, "bigint(size(suggest)) AS n_offers"
    )


def apply_match_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct the published catalogue using manual match labels for master-listing pairs.

    Returns one row per hotel that gains or loses a link. ``action`` is inserted, updated or deleted,
    and the other columns hold the stored values after the correction.
    """
    sources = Sources.from_files(spark, source_dir)
    return apply_verdicts(create_refreshed_store(sources), sources.match_labels)


def merge_duplicate_masters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge duplicate masters so that each hotel appears only once in search results.

    Returns one row per master that shares its province, name and street with another, with the id
    and attributes of the surviving record.
    """
    return merge_duplicates(
        create_refreshed_store(Sources.from_files(spark, source_dir))
    )


def resume_interrupted_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt a refresh in the prepare stage and again in the publish stage, then run it to completion.

    Returns one row per published hotel, identical to the result of an uninterrupted refresh.
    """
    sources = Sources.from_files(spark, source_dir)
    store = Store.temporary(spark)
    run_interrupted_refresh(
        sources, store, run=1, stop_in=[SERVICE_SCORES, PROVIDER_DIM]
    )
    run_interrupted_refresh(sources, store, run=1, stop_in=[CATALOG])
    refresh(sources, store, run=1)
    n_offers = F.size("suggest").cast("bigint").alias("n_offers")
    return read_catalog(store).select("id", "province", "price", "rank", n_offers)


def migration_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hotels whose rows differ between the legacy and current rules."""
    sources = Sources.from_files(spark, source_dir)
    return diff_catalogs(
        build_catalog_from_sources(sources, legacy=True),
        build_catalog_from_sources(sources),
    )


def strip_description_html(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each master's description with all HTML markup except links removed."""
    masters = Sources.from_files(spark, source_dir).masters
    return masters.select("id", strip_html("description").alias("description"))


def export_masters_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the masters as a CSV feed with missing values written as "0", and read it back."""
    store = Store.temporary(spark)
    export_masters(Sources.from_files(spark, source_dir).masters, store)
    return read_master_feed(store)
