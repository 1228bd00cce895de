"""Individual search pipeline stages, for debugging a hotel's position in the results.

Most build the catalog from the sources without publishing it, so they act as a dry run of a refresh.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.operators.joins import union_all
from stayweave.operators.top import top_rows
from stayweave.plans.catalog.job import create_published_store
from stayweave.plans.catalog.offers import (
    CATALOG_COLUMNS,
    build_catalog_from_sources,
    filter_to_province,
)
from stayweave.plans.search import pages, requests
from stayweave.plans.search.queries import CAPITAL
from stayweave.sources.raw import Sources
from stayweave.sources.scratch import materialize


def normalize_search_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct search key with its normalized lookup key."""
    keys = (
        Sources.from_files(spark, source_dir).requests.select("search_key").distinct()
    )
    return requests.with_normalized_key(keys)


def exclude_unpriced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hotels that have a price."""
    return _build_catalog(spark, source_dir).where(pages.is_priced())


def drop_incomplete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hotels with no null columns."""
    return _build_catalog(spark, source_dir).where(pages.is_complete())


def conform_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project the searchable hotels to the result schema."""
    return pages.searchable(_build_catalog(spark, source_dir)).select(
        pages.RESULT_FIELDS
    )


def json_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize each searchable hotel as the JSON object returned to clients."""
    return conform_record(spark, source_dir).select(
        "id", pages.result_json().alias("json")
    )


def filter_by_key(
    spark: SparkSession, source_dir: str, key: str = CAPITAL
) -> DataFrame:
    """Return all hotels in the province matching ``key``."""
    return pages.in_province(_build_province_catalog(spark, source_dir, key), key)


def sort_by_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position and page of every searchable hotel within its province."""
    ranking, _ = pages.split_payload(_build_catalog(spark, source_dir))
    return pages.with_page(materialize(ranking))


def top_k(spark: SparkSession, source_dir: str, k: int = rules.PAGE_SIZE) -> DataFrame:
    """Return the top ``k`` searchable hotels per province."""
    return _get_top_hotels(pages.searchable(_build_catalog(spark, source_dir)), k)


def except_distinct(
    spark: SparkSession, source_dir: str, k: int = rules.PAGE_SIZE
) -> DataFrame:
    """Return the searchable hotels outside their province's top ``k``."""
    hotels = materialize(
        pages.searchable(_build_catalog(spark, source_dir)).select(
            pages.RANKING_COLUMNS
        )
    )
    return hotels.subtract(_get_top_hotels(hotels, k))


def paginate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hotel IDs for each province and page."""
    return pages.group_into_pages(sort_by_rank(spark, source_dir))


def split_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return two rows per searchable hotel: one with its ranking columns and one with its result payload."""
    ranking, payload = pages.split_payload(
        materialize(pages.searchable(_build_catalog(spark, source_dir)))
    )
    projections = {"ranking": ranking, "payload": payload}
    return union_all(
        df.select(F.lit(name).alias("half"), "*") for name, df in projections.items()
    )


def join_payload(
    spark: SparkSession, source_dir: str, k: int = rules.PAGE_SIZE
) -> DataFrame:
    """Select the top ``k`` hotels per province using only the ranking columns, then join their offers."""
    catalog = materialize(_build_catalog(spark, source_dir))
    top_hotels = pages.join_payload(
        _get_top_hotels(pages.searchable(catalog), k), catalog
    )
    return top_hotels.select("id", "province", "rank", "suggest")


def search(
    spark: SparkSession, source_dir: str, key: str = CAPITAL, page: int = 0
) -> DataFrame:
    """Return one page of results for a province."""
    return pages.find_page(_build_province_catalog(spark, source_dir, key), key, page)


def search_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the status and hotel IDs for each logged request."""
    unique_requests = materialize(
        requests.deduplicate_requests(Sources.from_files(spark, source_dir).requests)
    )
    return requests.with_pages(unique_requests, paginate(spark, source_dir))


def cached_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each province's hotel count and top hotel from a single cached scan of the stored catalog."""
    with pages.cached_hotels(
        create_published_store(Sources.from_files(spark, source_dir))
    ) as hotels:
        counts = hotels.groupBy("province").agg(F.count("*").alias("n_hotels"))
        return materialize(counts.join(_get_top_hotels(hotels, 1), "province"))


def _build_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_catalog_from_sources(Sources.from_files(spark, source_dir)).select(
        CATALOG_COLUMNS
    )


def _build_province_catalog(
    spark: SparkSession, source_dir: str, key: str
) -> DataFrame:
    sources = filter_to_province(
        Sources.from_files(spark, source_dir), pages.normalize_province_key(spark, key)
    )
    return build_catalog_from_sources(sources).select(CATALOG_COLUMNS)


def _get_top_hotels(hotels: DataFrame, k: int) -> DataFrame:
    return top_rows(
        hotels.select(pages.RANKING_COLUMNS), ["province"], pages.best_value_first(), k
    )
