"""Predefined queries for searching the catalog and reporting on the search log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayweave.plans.catalog.job import create_published_store, read_catalog
from stayweave.plans.catalog.offers import build_catalog_from_sources
from stayweave.plans.search import audits, discovery
from stayweave.plans.search.pages import PAGE_EXPORT, export_pages, search
from stayweave.plans.search.requests import answer_requests
from stayweave.sources.raw import Sources

CAPITAL = "Hà Nội"


def search_page(
    spark: SparkSession, source_dir: str, key: str = CAPITAL, page: int = 1
) -> DataFrame:
    """Publish the catalog and return one page of a province's hotels, best value first.

    Pages are 0-based and hold five hotels; ``position`` is 1-based and continues across pages. An
    unknown key or an out-of-range page returns no rows.
    """
    return search(
        create_published_store(Sources.from_files(spark, source_dir)), key, page
    )


def answer_search_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the catalog and answer every logged request with its page of hotels as JSON.

    Returns one row per request ID. Requests with a null key or an invalid page are ``rejected``;
    valid requests with no results are ``ok`` and get an empty list.
    """
    sources = Sources.from_files(spark, source_dir)
    return answer_requests(sources.requests, create_published_store(sources))


def export_search_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export all result pages as JSON Lines for static serving, and read them back.

    Returns one row per province and page, with its hotel IDs, total offer count and response
    ``body``.
    """
    store = create_published_store(Sources.from_files(spark, source_dir))
    export_pages(store)
    return store[PAGE_EXPORT].read()


def search_facets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each province's hotels by star rating, provider and price band, for search filters.

    Returns one row per province, ``facet`` and value, with the IDs of the top five hotels. Price
    bands are one million VND wide, and band 5 is open-ended.
    """
    return discovery.compute_facets(
        build_catalog_from_sources(Sources.from_files(spark, source_dir))
    )


def search_by_hotel_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return results for searches by hotel name rather than by province.

    A hotel matches if its name contains every token of the search key. Returns up to five rows per
    key, best value first; ``n_hits`` is the key's total match count.
    """
    sources = Sources.from_files(spark, source_dir)
    return discovery.find_hotels_by_name(build_catalog_from_sources(sources), sources)


def recommend_similar_hotels(
    spark: SparkSession, source_dir: str, k: int = 5
) -> DataFrame:
    """Recommend the most similar hotels in the same province for each searchable, rated hotel.

    Returns up to ``k`` rows per hotel, nearest first. Doubling the price has the same weight as one
    star or one guest score point.
    """
    return discovery.find_similar_hotels(
        read_catalog(create_published_store(Sources.from_files(spark, source_dir))), k
    )


def search_key_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a province for search keys that are misspelled, include an administrative title or name a town.

    Returns one row per non-province key. ``method`` is ``address`` if address parsing finds a province,
    ``spelling`` if one is within an edit distance of two, and ``none`` otherwise.
    """
    return discovery.suggest_key_corrections(Sources.from_files(spark, source_dir))


def master_visibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each master record's search result page, or why it is excluded from search.

    ``status`` is the first of ``no_province``, ``no_name``, ``no_offer``, ``unpriced`` and
    ``incomplete`` that applies, or ``searchable`` otherwise.
    """
    sources = Sources.from_files(spark, source_dir)
    return audits.audit_visibility(sources.masters, build_catalog_from_sources(sources))


def empty_search_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which search keys return no hotels, how often, and why.

    ``reason`` is ``past_last_page``, ``no_hotels`` (a province with no searchable hotels),
    ``locality`` (a town) or ``unknown``.
    """
    sources = Sources.from_files(spark, source_dir)
    return audits.find_empty_searches(build_catalog_from_sources(sources), sources)


def hotel_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each hotel's impressions by replaying the search log.

    Returns one row per searchable hotel, with its impression count, distinct visitor count and share
    of its province's impressions.
    """
    sources = Sources.from_files(spark, source_dir)
    return audits.count_impressions(
        build_catalog_from_sources(sources), sources.requests
    )


def price_at_search_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each displayed price with the latest crawled price as of the request time.

    Returns one row per request and displayed hotel. ``shown_price`` is the listing's all-time minimum,
    so the gap to ``live_price`` is the discrepancy a guest sees on click-through.
    """
    sources = Sources.from_files(spark, source_dir)
    return audits.audit_advertised_prices(build_catalog_from_sources(sources), sources)


def approx_popular_pages(
    spark: SparkSession, source_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find pages worth caching: those with at least ``min_share`` of accepted requests (about 1 in 200 by default)."""
    return audits.find_popular_pages(
        Sources.from_files(spark, source_dir).requests, min_share
    )
