"""Price statistics and best-value listings by province. No step needs a whole province in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayweave.operators.joins import salted_join
from stayweave.operators.ordering import max_before, with_running_aggregates
from stayweave.operators.percentiles import exact_percentiles
from stayweave.plans.matching.names import (
    NAME_GROUP,
    get_keyed_listings,
    get_keyed_masters,
    named,
)
from stayweave.plans.prepare.enrich import get_lowest_prices, valid_prices
from stayweave.plans.prepare.locate import located_listings
from stayweave.plans.prepare.service import service_scores, with_service_columns
from stayweave.plans.pricing.daily import daily_prices
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY

_PROVINCE_NIGHT_KEY = ["province_id", "price_date"]

# Aggregation level labels, indexed by the grouping ID of a cube over province and star rating.
_GROUPING_LEVELS = ["province_stars", "province", "stars", "all"]

# Approximate quantiles, with a rank error of at most 0.1% of a group's rows.
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_QUANTILE_ACCURACY = 1000

_SCORE_DECIMALS = 9


def summarize_prices(sources: Sources) -> DataFrame:
    """Summarize hotels' lowest prices by province and star rating, with subtotals and a grand total."""
    offers = get_keyed_listings(sources).join(
        get_lowest_prices(sources.prices), LISTING_KEY
    )
    lowest_prices = offers.groupBy(NAME_GROUP).agg(
        F.min("final_amount_min").alias("price")
    )
    masters = (
        named(get_keyed_masters(sources)).select(*NAME_GROUP, "star_number").fillna(0)
    )
    dimensions = ["province_id", "star_number"]
    grouping_sets = [dimensions, dimensions[:1], dimensions[1:], []]
    price_counts = (
        salted_join(masters, lowest_prices, NAME_GROUP)
        .groupingSets(
            [["price", *columns] for columns in grouping_sets], "price", *dimensions
        )
        .agg(
            F.count("*").alias("n"),
            F.lit(_GROUPING_LEVELS)[F.grouping_id().cast("int")].alias("level"),
        )
    )
    agg_exprs = [
        F.sum("n").alias("n_hotels"),
        F.min("price").alias("min_price"),
        F.expr("sum(price * n) / sum(n) AS mean_price"),
    ]
    percentiles = {"median_price": 0.5, "p90_price": 0.9}
    return exact_percentiles(
        price_counts, ["level", *dimensions], "price", "n", *agg_exprs, **percentiles
    )


def compute_chained_index(sources: Sources) -> DataFrame:
    """Compute a chained price index per province from listings priced on consecutive nights."""
    listing_window = Window.partitionBy(LISTING_KEY).orderBy("price_date")
    is_consecutive = (
        F.datediff("price_date", F.lag("price_date").over(listing_window)) == 1
    )
    log_change = F.when(
        is_consecutive, F.ln("price") - F.ln(F.lag("price").over(listing_window))
    )
    nightly_changes = (
        daily_prices(sources.prices)
        .withColumn("change", log_change)
        .where("change IS NOT NULL")
        .join(located_listings(sources), LISTING_KEY)
        .groupBy(_PROVINCE_NIGHT_KEY)
        .agg(F.count("*").alias("n_listings"), F.avg("change").alias("change"))
    )
    cumulative_change = F.sum("change").over(
        Window.partitionBy("province_id").orderBy("price_date")
    )
    index_columns = {
        "daily_ratio": F.exp("change"),
        "price_index": 100 * F.exp(cumulative_change),
    }
    return nightly_changes.withColumns(index_columns).drop("change")


def estimate_nightly_quantiles(sources: Sources) -> DataFrame:
    """Estimate the p10, p50 and p90 of raw prices per province and night using quantile sketches."""
    listing_provinces = located_listings(sources).select(*LISTING_KEY, "province_id")
    quantiles = F.percentile_approx(
        "final_amount_min", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_exprs = (
        f"amounts[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    )
    return (
        salted_join(valid_prices(sources.prices), listing_provinces, LISTING_KEY)
        .groupBy(_PROVINCE_NIGHT_KEY)
        .agg(F.count("*").alias("n_prices"), quantiles.alias("amounts"))
        .selectExpr(*_PROVINCE_NIGHT_KEY, "n_prices", *quantile_exprs)
    )


def find_pareto_optimal_listings(sources: Sources) -> DataFrame:
    """Return the listings on each province's Pareto frontier of price and service score.

    Sorted by ascending price, a listing is dominated if and only if an earlier one has a higher service
    score, or the same score at a lower price. A running maximum therefore replaces pairwise comparison.
    """
    located = located_listings(sources).select(*LISTING_KEY, "hotel_id", "province_id")
    priced = located.join(get_lowest_prices(sources.prices), LISTING_KEY)
    scored = with_service_columns(priced, service_scores(sources)).where(
        "scoreservice IS NOT NULL"
    )
    listings = scored.select(
        *LISTING_KEY, "province_id", "final_amount_min", "scoreservice"
    )
    amount = F.col("final_amount_min")
    service_score = F.round("scoreservice", _SCORE_DECIMALS)
    dominance_key = F.struct(
        service_score.alias("service"), (-amount).alias("cheapness")
    )
    ranked = with_running_aggregates(
        listings,
        ["province_id"],
        [amount, -service_score, *LISTING_KEY],
        rival=max_before(dominance_key),
    )
    return ranked.where(F.isnull("rival") | (F.col("rival") <= dominance_key)).drop(
        "rival"
    )
