"""Reconciliation of hotel attributes across listings and against the master record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.formats import get_matching_condition_names
from stayweave.functions.keys import name_key
from stayweave.functions.scores import (
    clean_hotel_attributes,
    clean_guest_score,
    clean_star_rating,
)
from stayweave.operators.joins import many_to_many_join, salted_join
from stayweave.plans.matching.names import (
    LINK_KEY,
    NAME_GROUP,
    expand_to_masters,
    get_keyed_listings,
    get_keyed_masters,
    named,
)
from stayweave.plans.prepare.locate import latest_crawl_first
from stayweave.plans.prepare.service import (
    deduplicate_by_hotel_id,
    with_service_columns,
)
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import AMENITY_FLAGS, LISTING_KEY

# Guest scores conflict only if their difference, rounded to this precision, exceeds the tolerance.
_SCORE_TOLERANCE = 1
_SCORE_DECIMALS = 6

_MAJORITY_VOTE_COLUMNS = ("star_number", "checkin_time", "checkout_time")


def find_attribute_conflicts(sources: Sources) -> DataFrame:
    """Return one row per link and attribute where the listing conflicts with its master."""
    ratings = F.struct(
        clean_star_rating().cast("double").alias("stars"),
        clean_guest_score().alias("score"),
    )
    masters = named(get_keyed_masters(sources)).select(
        "master_id", *NAME_GROUP, ratings.alias("master")
    )
    listings = get_keyed_listings(sources).select(
        *LISTING_KEY, *NAME_GROUP, ratings.alias("listing")
    )
    comparisons = many_to_many_join(listings, masters, NAME_GROUP).selectExpr(
        *LINK_KEY,
        f"""stack(2,
            'star_number', master.stars, listing.stars, 0,
            'overall_score', master.score, listing.score, {_SCORE_TOLERANCE}
        ) AS (attribute, master_value, listing_value, tolerance)""",
    )
    exceeds_tolerance = (
        f"round(abs(master_value - listing_value), {_SCORE_DECIMALS}) > tolerance"
    )
    return comparisons.where(exceeds_tolerance).drop("tolerance")


def impute_master_attributes(sources: Sources) -> DataFrame:
    """Impute missing master attributes from listings, using the mean for the score and otherwise the mode."""
    cleaned_columns = clean_hotel_attributes()
    masters = sources.masters.withColumns(
        {**cleaned_columns, "name_key": name_key("name")}
    )
    masters = masters.select("id", *NAME_GROUP, *cleaned_columns)
    joined = salted_join(
        masters, _compute_listing_consensus(sources), NAME_GROUP, "left"
    )
    n_filled = " + ".join(
        f"int({name} IS NULL AND listed.{name} IS NOT NULL)" for name in cleaned_columns
    )
    imputed_exprs = (
        f"coalesce({name}, listed.{name}) AS {name}" for name in cleaned_columns
    )
    return joined.selectExpr("id", *imputed_exprs, f"{n_filled} AS n_filled")


def summarize_reviews(sources: Sources) -> DataFrame:
    """Aggregate reviews per linked master across providers, deduplicated to the latest valid score."""
    latest_score = F.min(
        F.when(
            clean_guest_score("score").isNotNull(),
            F.struct(latest_crawl_first(), "score"),
        )
    )
    reviews = (
        sources.reviews.dropna(subset=["review_id", "domain_hotel_id"])
        .groupBy(*LISTING_KEY, "review_id")
        .agg(latest_score["score"].alias("score"))
    )
    by_listing = reviews.groupBy(LISTING_KEY).agg(
        F.count("*").alias("n_reviews"),
        F.count("score").alias("n_scored"),
        F.sum("score").alias("points"),
    )
    sum_exprs = [
        F.sum(F.zeroifnull(name)).alias(name)
        for name in ("n_reviews", "n_scored", "points")
    ]
    by_hotel = (
        get_keyed_listings(sources)
        .join(by_listing, LISTING_KEY, "left")
        .groupBy(NAME_GROUP)
        .agg(
            *sum_exprs,
            F.expr("count(DISTINCT if(n_reviews > 0, domain_id, NULL)) AS n_providers"),
        )
    )
    return expand_to_masters(by_hotel, get_keyed_masters(sources)).selectExpr(
        "master_id",
        "n_reviews",
        "n_providers",
        "n_scored",
        "try_divide(points, n_scored) AS mean_score",
    )


def build_amenity_profiles(sources: Sources) -> DataFrame:
    """List each linked master's offered (by majority vote), disputed and unreported amenities."""
    listings = get_keyed_listings(sources).select(*NAME_GROUP, "hotel_id")
    listings = with_service_columns(
        listings, deduplicate_by_hotel_id(sources.amenities), AMENITY_FLAGS
    )

    def filter_amenities(condition_template: str) -> Column:
        return get_matching_condition_names(
            {
                flag: F.expr(
                    condition_template.format(
                        yes=f"count_if({flag} = 1)", no=f"count_if({flag} = 0)"
                    )
                )
                for flag in AMENITY_FLAGS
            }
        )

    profiles = listings.groupBy(NAME_GROUP).agg(
        filter_amenities("{yes} > {no}").alias("offered"),
        filter_amenities("{yes} > 0 AND {no} > 0").alias("disputed"),
        filter_amenities("{yes} + {no} = 0").alias("unreported"),
    )
    return expand_to_masters(profiles, get_keyed_masters(sources))


def _compute_listing_consensus(sources: Sources) -> DataFrame:
    """Return a ``listed`` struct per name group with the mean score and each majority-vote column's mode.

    Uses one grouping set per column instead of ``mode``, whose buffer would hold every distinct value.
    Each listing appears once in every grouping set, so summing across sets does not change the mean.
    """
    listings = named(get_keyed_listings(sources)).withColumns(clean_hotel_attributes())
    vote_counts = listings.groupingSets(
        [[*NAME_GROUP, name] for name in _MAJORITY_VOTE_COLUMNS],
        *NAME_GROUP,
        *_MAJORITY_VOTE_COLUMNS,
    ).agg(
        F.count("*").alias("n_votes"),
        F.sum("overall_score").alias("points"),
        F.count("overall_score").alias("n_scored"),
    )
    mode_exprs = (
        F.expr(
            f"min_by({name}, struct(-n_votes, {name})) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in _MAJORITY_VOTE_COLUMNS
    )
    mean_score = F.expr("try_divide(sum(points), sum(n_scored)) AS overall_score")
    return vote_counts.groupBy(NAME_GROUP).agg(
        F.struct(mean_score, *mode_exprs).alias("listed")
    )
