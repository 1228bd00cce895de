"""Price comparisons between providers for the same hotel.

Prices are aggregated to one per name group and provider before any comparison, so the arrays
collected per hotel are bounded by the number of providers. A name group shared by several masters
is computed once and weighted by its master count.
"""

from math import exp

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayweave.operators.joins import broadcast_if_small
from stayweave.plans.matching.names import (
    NAME_GROUP,
    expand_to_masters,
    get_keyed_listings,
    get_keyed_masters,
    count_masters_by_name_group,
)
from stayweave.plans.prepare.enrich import get_lowest_prices
from stayweave.plans.pricing.daily import daily_prices
from stayweave.session import create_literal_df
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY

# Limit on the terms collected to the driver: enough for a dense linear system of 1,000 providers.
_MAX_EQUATION_TERMS = 1_000_000

_HOTEL_NIGHT_KEY = [*NAME_GROUP, "price_date"]


def compute_price_spreads(sources: Sources) -> DataFrame:
    """Compute the spread of providers' lowest prices for each hotel priced by multiple providers."""
    offers = get_keyed_listings(sources).join(
        get_lowest_prices(sources.prices), LISTING_KEY
    )
    by_provider = offers.groupBy(*NAME_GROUP, "domain_id").agg(
        F.min("final_amount_min").alias("price")
    )
    spreads = by_provider.groupBy(NAME_GROUP).agg(
        F.count("*").alias("n_providers"),
        F.min("price").alias("min_price"),
        F.median("price").alias("median_price"),
        F.max("price").alias("max_price"),
        F.min(F.struct("price", "domain_id"))["domain_id"].alias("cheapest_domain_id"),
    )
    saving_share = F.expr("(max_price - min_price) / max_price")
    multi_provider_spreads = spreads.where("n_providers > 1").withColumn(
        "saving_share", saving_share
    )
    return expand_to_masters(multi_provider_spreads, get_keyed_masters(sources))


def find_best_offers_by_night(sources: Sources) -> DataFrame:
    """Return each hotel's cheapest offer per night, the runner-up price and a provider change flag."""
    by_provider = (
        _get_nightly_offers(sources)
        .groupBy(*_HOTEL_NIGHT_KEY, "domain_id")
        .agg(
            F.min(F.struct("price", *LISTING_KEY)).alias("offer"),
            F.count("*").alias("n_offers"),
        )
    )
    hotel_nights = (
        by_provider.repartition(*NAME_GROUP)
        .groupBy(_HOTEL_NIGHT_KEY)
        .agg(
            F.sort_array(F.collect_list("offer")).alias("offers"),
            F.sum("n_offers").alias("n_offers"),
        )
    )
    previous_provider = F.lag("best.domain_id").over(
        Window.partitionBy(NAME_GROUP).orderBy("price_date")
    )
    best_offers = hotel_nights.withColumn("best", F.get("offers", 0)).select(
        *_HOTEL_NIGHT_KEY,
        "best.*",
        "n_offers",
        F.get("offers", 1)["price"].alias("runner_up_price"),
        F.coalesce(F.col("best.domain_id") != previous_provider, F.lit(False)).alias(
            "provider_changed"
        ),
    )
    return expand_to_masters(best_offers, get_keyed_masters(sources))


def compare_provider_pairs(sources: Sources) -> DataFrame:
    """Return each provider pair's shared hotels and nights, how often each is cheaper, and price ratio."""
    quote_pairs = (
        _get_multi_provider_nights(sources)
        .selectExpr("*", "posexplode(quotes) AS (index, a)")
        .selectExpr(
            *NAME_GROUP,
            "n_masters",
            "a",
            "explode(slice(quotes, index + 2, size(quotes))) AS b",
        )
    )
    agg_exprs = {
        "n_nights": "count(*)",
        "a_cheaper": "count_if(a.price < b.price)",
        "b_cheaper": "count_if(a.price > b.price)",
        "n_equal": "count_if(a.price = b.price)",
        "log_ratio": "sum(ln(a.price) - ln(b.price))",
    }
    pair_columns = [
        F.col("a.domain_id").alias("domain_a"),
        F.col("b.domain_id").alias("domain_b"),
    ]
    by_hotel = quote_pairs.groupBy(*NAME_GROUP, "n_masters", *pair_columns).agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    totals = by_hotel.groupBy("domain_a", "domain_b").agg(
        F.sum("n_masters").alias("n_hotels"),
        *(F.expr(f"sum({name} * n_masters) AS {name}") for name in agg_exprs),
    )
    return totals.withColumn("price_ratio", F.expr("exp(log_ratio / n_nights)")).drop(
        "log_ratio"
    )


def estimate_price_effects(sources: Sources) -> DataFrame:
    """Estimate provider fixed effects by a least-squares fit of ln(price) = hotel night + provider.

    Demeaning within each hotel night eliminates its fixed effect. Spark aggregates the remaining normal
    equations, one coefficient per provider pair, and NumPy solves that small system on the driver.
    The minimum-norm solution sums to zero within each connected component of providers.
    """
    quotes_with_mean = _get_multi_provider_nights(sources).selectExpr(
        "n_masters",
        "quotes.domain_id AS rivals",
        "aggregate(quotes, 0D, (total, quote) -> total + ln(quote.price)) / size(quotes) AS mean",
        "inline(quotes)",
    )
    by_provider_set = quotes_with_mean.groupBy("domain_id", "rivals").agg(
        F.sum("n_masters").alias("n_prices"),
        F.expr("sum(n_masters * (ln(price) - mean)) AS excess"),
    )
    equation_terms = (
        by_provider_set.selectExpr("*", "explode(rivals) AS rival")
        .groupBy("domain_id", "rival")
        .agg(
            F.expr(
                "sum(n_prices * (int(rival = domain_id) - 1 / size(rivals))) AS coefficient"
            ),
            F.sum("n_prices").alias("n_prices"),
            F.sum("excess").alias("excess"),
        )
        .take(_MAX_EQUATION_TERMS + 1)
    )
    if len(equation_terms) > _MAX_EQUATION_TERMS:
        raise ValueError(
            f"over {_MAX_EQUATION_TERMS} pairs of providers compete; is domain_id right?"
        )
    provider_rows = sorted(row for row in equation_terms if row.domain_id == row.rival)
    provider_index = {
        row.domain_id: position for position, row in enumerate(provider_rows)
    }
    matrix = np.zeros((len(provider_index), len(provider_index)))
    for row in equation_terms:
        matrix[provider_index[row.domain_id], provider_index[row.rival]] = (
            row.coefficient
        )
    effects = np.linalg.lstsq(
        matrix, [row.excess for row in provider_rows], rcond=1e-13
    )[0]
    return create_literal_df(
        sources.spark,
        [
            (row.domain_id, row.n_prices, exp(effect))
            for row, effect in zip(provider_rows, effects)
        ],
        "domain_id bigint, n_prices bigint, price_factor double",
    )


def _get_nightly_offers(sources: Sources) -> DataFrame:
    listings = get_keyed_listings(sources).select(*LISTING_KEY, *NAME_GROUP)
    return daily_prices(sources.prices).join(broadcast_if_small(listings), LISTING_KEY)


def _get_multi_provider_nights(sources: Sources) -> DataFrame:
    """Return hotel nights priced by multiple providers.

    ``quotes`` holds each provider's lowest price, sorted by provider ID.
    """
    by_provider = _get_nightly_offers(sources).groupBy(*_HOTEL_NIGHT_KEY, "domain_id")
    quotes = F.sort_array(F.collect_list(F.struct("domain_id", "price"))).alias(
        "quotes"
    )
    return (
        by_provider.agg(F.min("price").alias("price"))
        .repartition(*NAME_GROUP)
        .groupBy(_HOTEL_NIGHT_KEY)
        .agg(quotes)
        .where("size(quotes) > 1")
        .join(count_masters_by_name_group(sources), NAME_GROUP)
    )
