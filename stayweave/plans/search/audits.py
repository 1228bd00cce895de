"""Search coverage and traffic audits for the catalog built by ``build_catalog_from_sources``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions.keys import name_key
from stayweave.operators.asof import asof_join
from stayweave.operators.joins import salted_join, union_all
from stayweave.plans.matching.names import is_served_province
from stayweave.plans.pricing.daily import price_quotes
from stayweave.plans.search.pages import (
    PAGE_KEY,
    is_complete,
    is_priced,
    searchable,
    with_page,
)
from stayweave.plans.search.requests import deduplicate_requests, is_well_formed
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize


def audit_visibility(masters: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each master record's search result page, or the first reason it is excluded from search."""
    exclusion_reason = F.when(~is_priced(), "unpriced").when(
        ~is_complete(), "incomplete"
    )
    catalog_status = catalog.select(
        "id",
        "province",
        "rank",
        exclusion_reason.otherwise("searchable").alias("standing"),
        "n_offers",
    )
    status = (
        F.when(~F.coalesce(is_served_province(), F.lit(False)), "no_province")
        .when(F.coalesce(name_key("name"), F.lit("")) == "", "no_name")
        .otherwise(F.coalesce("standing", F.lit("no_offer")))
    )
    return masters.join(
        with_page(catalog_status, within=("province", "standing")), "id", "left"
    ).select(
        "id",
        status.alias("status"),
        F.zeroifnull("n_offers").alias("n_offers"),
        F.expr("if(standing = 'searchable', page, NULL) AS page"),
    )


def find_empty_searches(catalog: DataFrame, sources: Sources) -> DataFrame:
    """Aggregate accepted requests that returned no hotels, by normalized search key and reason.

    A page is empty if its offset is at or beyond the province's hotel count, so no ranking is needed.
    """
    known_keys = union_all(
        [
            searchable(catalog).selectExpr(
                "province AS normalized_key", "1 AS n_hotels"
            ),
            sources.provinces.selectExpr(
                "name_no_accent AS normalized_key", "true AS is_province"
            ),
            sources.locality_aliases.selectExpr(
                "locality AS normalized_key", "true AS is_locality"
            ),
        ]
    )
    key_stats = known_keys.groupBy("normalized_key").agg(
        F.sum("n_hotels").alias("n_hotels"),
        F.when(F.count("n_hotels") > 0, "past_last_page")
        .when(F.bool_or("is_province"), "no_hotels")
        .otherwise("locality")
        .alias("reason"),
    )
    return (
        salted_join(
            _get_accepted_requests(sources.requests),
            key_stats,
            ["normalized_key"],
            "left",
            costly=True,
        )
        .where(f"bigint(page) * {rules.PAGE_SIZE} >= zeroifnull(n_hotels)")
        .fillna("unknown", "reason")
        .groupBy("normalized_key", "reason")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("visitor_id").alias("n_visitors"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def count_impressions(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Count impressions and distinct visitors for each searchable hotel.

    All hotels on a page share the same requests, so the log is aggregated by page before the join.
    """
    page_counts = (
        _get_page_requests(requests)
        .groupBy(PAGE_KEY)
        .agg(
            F.count("*").alias("n_impressions"),
            F.count_distinct("visitor_id").alias("n_visitors"),
        )
    )
    hotels = with_page(searchable(catalog).select("id", "province", "rank"))
    impressions = materialize(
        hotels.join(page_counts, PAGE_KEY, "left").fillna(
            0, ["n_impressions", "n_visitors"]
        )
    )
    province_totals = materialize(
        impressions.groupBy("province").agg(F.sum("n_impressions").alias("in_province"))
    )
    return salted_join(impressions, province_totals, ["province"]).selectExpr(
        "id",
        "province",
        "position",
        "n_impressions",
        "n_visitors",
        "try_divide(n_impressions, in_province) AS impression_share",
    )


def audit_advertised_prices(catalog: DataFrame, sources: Sources) -> DataFrame:
    """Return each impression's displayed price and the latest crawled price as of the request time."""
    offers = searchable(catalog).select(
        "id", "province", "rank", *LISTING_KEY, "final_amount_min"
    )
    hotels = with_page(offers).drop("rank", "position")
    page_requests = _get_page_requests(sources.requests).select(
        "request_id", "requested_at", *PAGE_KEY
    )
    impressions = salted_join(page_requests, hotels, PAGE_KEY, costly=True).drop(
        *PAGE_KEY
    )
    advertised_listings = hotels.select(LISTING_KEY).distinct()
    quotes = price_quotes(
        salted_join(sources.prices, advertised_listings, LISTING_KEY, "semi")
    )
    return asof_join(
        impressions, quotes, LISTING_KEY, "requested_at", "priced_at"
    ).selectExpr(
        "request_id",
        "id",
        "final_amount_min AS shown_price",
        "price AS live_price",
        "priced_at AS crawled_at",
    )


def compute_position_changes(
    old_catalog: DataFrame, new_catalog: DataFrame
) -> DataFrame:
    """Compare hotel positions across two catalog builds and flag moves onto or off the first page."""
    builds = union_all(
        searchable(catalog).select(
            "id", "province", "rank", F.lit(build).alias("build")
        )
        for build, catalog in (("old", old_catalog), ("new", new_catalog))
    )
    positions = (
        with_page(builds, within=("build", "province"))
        .groupBy("id", "province")
        .agg(
            F.expr("max(if(build = 'old', position, NULL)) AS old_position"),
            F.expr("max(if(build = 'new', position, NULL)) AS new_position"),
        )
    )
    was_top, is_top = (
        F.col(name) <= rules.PAGE_SIZE for name in ("old_position", "new_position")
    )
    first_page_status = (
        F.when(was_top & is_top, "stayed").when(was_top, "left").when(is_top, "entered")
    )
    return positions.withColumns(
        {
            "places_gained": F.expr("old_position - new_position"),
            "first_page": first_page_status.otherwise("outside"),
        }
    )


def find_popular_pages(requests: DataFrame, min_share: float) -> DataFrame:
    """Return the pages that receive at least ``min_share`` of the accepted requests.

    Counts are exact: after deduplication they add too little cost to justify an approximate sketch.
    """
    counts = (
        _get_accepted_requests(requests)
        .groupBy("normalized_key", "page")
        .agg(F.count("*").alias("n_requests"))
    )
    total = counts.select(F.sum("n_requests")).scalar()
    is_popular = F.col("n_requests") >= F.col("total_requests") * min_share
    return counts.withColumn("total_requests", total).where(is_popular)


def _get_accepted_requests(requests: DataFrame) -> DataFrame:
    return deduplicate_requests(requests.where(is_well_formed()))


def _get_page_requests(requests: DataFrame) -> DataFrame:
    return _get_accepted_requests(requests).withColumnRenamed(
        "normalized_key", "province"
    )
