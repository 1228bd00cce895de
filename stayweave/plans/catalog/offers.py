"""Consolidating scored listings and their masters into one catalogue row per hotel."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.formats import offer, price_text
from stayweave.operators.joins import many_to_many_join, salted_join
from stayweave.operators.ordering import with_position
from stayweave.plans.matching.names import NAME_GROUP, with_name_key, named
from stayweave.plans.prepare.enrich import clean_listings, zero_for_missing_numbers
from stayweave.plans.prepare.service import service_scores, with_value_for_money
from stayweave.sources.raw import SOURCE_TABLES, Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize

MASTER_COLUMNS = [
    "address",
    "star_number",
    "overall_score",
    "checkin_time",
    "checkout_time",
]
CATALOG_COLUMNS = [
    "id",
    "provider",
    "province",
    "name",
    "rank",
    "review",
    *MASTER_COLUMNS,
    "price",
    "suggest",
]

OFFER_INPUT_COLUMNS = [
    *LISTING_KEY,
    *NAME_GROUP,
    "hotel_id",
    "province",
    "domain",
    "final_amount_min",
    "url",
    "review",
]

PostProcessor = Callable[[DataFrame], DataFrame]


def select_catalog_masters(masters: DataFrame, legacy: bool = False) -> DataFrame:
    """The masters that can be matched, with the columns that the catalogue takes from them."""
    hotels = with_name_key(masters).select("id", *NAME_GROUP, *MASTER_COLUMNS)
    return hotels if legacy else named(hotels)


def aggregate_offers(
    offers: DataFrame, legacy: bool = False, by: list[str] = NAME_GROUP
) -> DataFrame:
    """One row per name group: its offers in ``suggest``, their number and providers, and the first.

    Priced offers come first, cheapest first, so the provider shown is the one whose price is shown.
    Each figure is an aggregate of its own, so a report that does not use the list never gathers it.

    With ``legacy`` the price is the least price text instead of the least amount, as under the
    rules that this catalogue replaces: "1,200,000" then beats "950,000", and "0" beats both.
    """
    order = _get_offer_sort_order()
    first = F.min(
        F.struct(
            *order,
            F.col("domain").alias("provider"),
            "province",
            "rank",
            "review",
            "price"
        )
    )
    entries = F.collect_list(
        F.struct(*order, offer("domain", "price", "url").alias("offer"))
    )
    summaries = offers.groupBy(by).agg(
        (first.withField("price", F.min("price")) if legacy else first).alias(
            "first_offer"
        ),
        F.sort_array(entries)["offer"].alias("suggest"),
        F.count("*").alias("n_offers"),
        F.collect_set("domain").alias("providers"),
    )
    return summaries.select("*", "first_offer.*").drop("first_offer", "unpriced")


def consolidate(
    masters: DataFrame,
    listings: DataFrame,
    service: DataFrame,
    legacy: bool = False,
    finish: PostProcessor | None = None,
) -> DataFrame:
    """Every linked master with the summary of its offers, which gives it all ``CATALOG_COLUMNS``.

    ``masters`` come from ``catalog_masters`` and ``listings`` are clean and keyed. Those without a
    master are dropped before any list is built, and a list is built once per name group, so nothing
    is gathered that is not one cell of the result.

    The listings may leave their link and provider to ``finish``, which adds them last, so that the
    joins before need not carry them.
    """
    groups = masters.select(NAME_GROUP).distinct()
    inputs = listings.select(
        [
            name
            for name in OFFER_INPUT_COLUMNS
            if not (finish and name in ("url", "domain"))
        ]
    )
    linked = salted_join(
        inputs, groups, NAME_GROUP, "semi", costly=finish is None, grouped=True
    )
    offers = with_value_for_money(linked, service)
    summaries = aggregate_offers(finish(offers) if finish else offers, legacy)
    hotels = salted_join(
        zero_for_missing_numbers(masters), summaries, NAME_GROUP, grouped=True
    )
    return hotels.withColumnRenamed("name_key", "name")


def build_catalog_from_sources(sources: Sources, legacy: bool = False) -> DataFrame:
    """The consolidated hotels straight from the sources, for reports that need no store."""
    masters = select_catalog_masters(sources.require(*SOURCE_TABLES).masters, legacy)
    return consolidate(
        masters, with_name_key(clean_listings(sources)), service_scores(sources), legacy
    )


def filter_to_province(sources: Sources, province: str) -> Sources:
    """Sources in which just one province exists, so that no other one's hotels are keyed or matched."""
    provinces = sources.provinces.where(F.col("name_no_accent") == province)
    province_id = provinces.select(F.min("id")).first()[0]
    masters = sources.masters.where(F.col("province_id") == F.lit(province_id))
    return sources.replacing(provinces=provinces, masters=masters)


def build_offer_rows(sources: Sources) -> DataFrame:
    """Every hotel's offers with their ``position`` from 1, one to a row, so that no list is gathered."""
    masters = select_catalog_masters(sources.masters).select("id", *NAME_GROUP)
    shown = offer("domain", price_text("final_amount_min"), "url").alias("offer")
    offers = with_name_key(clean_listings(sources)).select(
        *NAME_GROUP, *LISTING_KEY, "final_amount_min", shown
    )
    numbered = with_position(materialize(offers), NAME_GROUP, _get_offer_sort_order())
    return many_to_many_join(numbered, masters, NAME_GROUP).selectExpr(
        "id", "int(position)", "offer.*"
    )


def _get_offer_sort_order() -> list[Column | str]:
    return [
        (F.col("final_amount_min") <= 0).alias("unpriced"),
        "final_amount_min",
        *LISTING_KEY,
    ]
