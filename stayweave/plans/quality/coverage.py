"""Coverage reports on where listings drop out between the crawl and a fresh, priced offer."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions.keys import name_key
from stayweave.functions.times import microseconds
from stayweave.operators.joins import many_to_many_join, salted_join
from stayweave.plans.matching.names import (
    LINK_KEY,
    NAME_GROUP,
    get_keyed_listings,
    get_keyed_masters,
    count_masters_by_name_group,
    named,
)
from stayweave.plans.prepare.enrich import (
    valid_prices,
    with_lowest_price,
    with_provider,
)
from stayweave.plans.prepare.locate import STATUSES, resolve_listings
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize


def compute_coverage_funnel(sources: Sources) -> DataFrame:
    """Count each provider's rows and listings at every stage from crawl to priced offer."""
    listings = with_lowest_price(resolve_listings(sources), sources.prices).select(
        "domain_id",
        "status",
        "final_amount_min",
        "province_id",
        name_key("name").alias("name_key"),
    )
    joined = salted_join(
        listings, count_masters_by_name_group(sources), NAME_GROUP, "left", costly=True
    )
    stage_counts = joined.groupBy("domain_id").agg(
        F.count("*").alias("n_listings"),
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in STATUSES
        ),
        F.count("n_masters").alias("n_linked"),
        F.expr("count(n_masters, final_amount_min) AS n_priced"),
    )
    row_counts = sources.listings.groupBy("domain_id").agg(F.count("*").alias("n_rows"))
    provider_row_counts = with_provider(row_counts, sources.providers).select(
        "domain_id", "domain", "n_rows"
    )
    return provider_row_counts.join(stage_counts, "domain_id")


def find_stale_links(
    sources: Sources, max_age: timedelta = rules.REFRESH_INTERVAL
) -> DataFrame:
    """Return the links whose listing has no valid price within ``max_age`` of the latest crawl."""
    latest_crawled_at = sources.prices.select(F.max("crawled_at")).scalar()
    last_priced = (
        valid_prices(sources.prices)
        .groupBy(LISTING_KEY)
        .agg(F.max("crawled_at").alias("last_priced_at"))
    )
    age_micros = F.unix_micros(latest_crawled_at) - F.unix_micros("last_priced_at")
    listings = materialize(
        get_keyed_listings(sources)
        .join(last_priced, LISTING_KEY, "left")
        .select(*LISTING_KEY, *NAME_GROUP, "last_priced_at", age_micros.alias("age"))
    )
    is_fresh = (F.col("age") <= microseconds(max_age)).eqNullSafe(True)
    group_freshness = listings.groupBy(NAME_GROUP).agg(
        F.bool_or(is_fresh).alias("hotel_has_fresh_offer")
    )
    masters = named(get_keyed_masters(sources)).select("master_id", *NAME_GROUP)
    master_freshness = salted_join(masters, group_freshness, NAME_GROUP)
    return many_to_many_join(
        listings.where(~is_fresh), master_freshness, NAME_GROUP
    ).selectExpr(
        *LINK_KEY,
        "last_priced_at",
        f"age div {microseconds(timedelta(hours=1))} AS age_hours",
        "hotel_has_fresh_offer",
    )


def infer_province_votes(sources: Sources) -> DataFrame:
    """Return unresolved listings with a ``vote`` for the province of same-name masters, if it is unique."""
    province_by_name = (
        named(get_keyed_masters(sources))
        .groupBy("name_key")
        .agg(
            F.expr(
                "if(min(province_id) = max(province_id), min(province_id), NULL) AS vote"
            )
        )
    )
    unresolved = resolve_listings(sources).where("status = 'unresolved'")
    listings = unresolved.select(
        *LISTING_KEY, "place", name_key("name").alias("name_key")
    )
    return salted_join(listings, province_by_name, ["name_key"], "left", costly=True)


def suggest_aliases(sources: Sources) -> DataFrame:
    """Suggest a province for each unresolved place, choosing the one with the most listing votes."""
    vote_counts = (
        infer_province_votes(sources)
        .where("place <> ''")
        .groupBy("place", "vote")
        .count()
    )
    by_place = vote_counts.withColumn(
        "n_votes", F.expr("if(vote IS NULL, 0, count)")
    ).groupBy("place")
    return by_place.agg(
        F.sum("count").alias("n_listings"),
        F.sum("n_votes").alias("n_voters"),
        F.expr("min_by(vote, struct(-n_votes, vote)) AS province_id"),
        F.max("n_votes").alias("n_votes"),
    )
