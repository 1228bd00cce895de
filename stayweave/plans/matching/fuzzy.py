"""Fuzzy matching that tolerates reordered words, typos, extra words and renamed hotels.

Similarity joins run on each province's distinct name keys, and masters and listings are joined back
afterwards, so the cost of comparing a name does not depend on how many hotels share it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.functions.keys import street_key, build_word_key
from stayweave.functions.text import trigrams
from stayweave.operators.edit_join import edit_distance_join
from stayweave.operators.joins import many_to_many_join, salted_join
from stayweave.operators.set_join import jaccard_join
from stayweave.plans.matching.names import (
    LINK_KEY,
    NAME_GROUP,
    get_keyed_listings,
    get_keyed_masters,
    build_name_links,
    named,
)
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize, materialize_all

MAX_DISTANCE = 2
MIN_SIMILARITY = 0.6


def with_fuzzy_keys(hotels: DataFrame) -> DataFrame:
    """Add ``words`` and ``street_key`` to keyed masters or listings."""
    return hotels.withColumns(
        {"words": build_word_key("name_key"), "street_key": street_key("address")}
    )


def match_by_key(sources: Sources, join_key: str) -> DataFrame:
    """Join listings to masters on province and a fuzzy key, flagging pairs whose name keys also match."""
    masters = with_fuzzy_keys(get_keyed_masters(sources))
    listings = with_fuzzy_keys(get_keyed_listings(sources))
    pairs = many_to_many_join(
        listings.select(*LISTING_KEY, "province_id", join_key, "name_key"),
        masters.selectExpr(
            "master_id", "province_id", join_key, "name_key AS master_key"
        ),
        ["province_id", join_key],
    )
    is_exact_match = F.expr("(name_key = master_key AND name_key <> '') IS TRUE")
    return pairs.select(*LINK_KEY, join_key, is_exact_match.alias("same_key"))


def materialize_name_keys(sources: Sources) -> list[DataFrame]:
    """Materialise the ids and name groups of masters and listings for reuse."""
    return materialize_all(
        named(get_keyed_masters(sources)).select("master_id", *NAME_GROUP),
        named(get_keyed_listings(sources)).select(*LISTING_KEY, *NAME_GROUP),
    )


def find_similar_names(
    masters: DataFrame, listings: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Pair master (``left_text``) and listing (``right_text``) name keys by edit distance within a province."""
    return edit_distance_join(
        _select_name_keys(masters),
        _select_name_keys(listings),
        ["province_id"],
        max_distance,
    )


def match_by_edit_distance(
    sources: Sources, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all pairs in a province whose name keys are at most ``max_distance`` edits apart."""
    if max_distance == 0:
        links = build_name_links(
            get_keyed_masters(sources), get_keyed_listings(sources)
        )
        return links.selectExpr(*LINK_KEY, "0 AS distance")
    masters, listings = materialize_name_keys(sources)
    return _join_hotel_ids(
        find_similar_names(masters, listings, max_distance),
        masters,
        listings,
        "distance",
    )


def match_by_trigrams(
    sources: Sources, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return all pairs in a province whose name keys' trigram Jaccard similarity is at least ``min_similarity``."""
    masters, listings = materialize_name_keys(sources)
    left, right = (
        _select_name_keys(hotels).distinct().withColumn("tokens", trigrams("text"))
        for hotels in (masters, listings)
    )
    similar_names = jaccard_join(left, right, ["province_id"], min_similarity)
    return _join_hotel_ids(similar_names, masters, listings, "similarity")


def _select_name_keys(hotels: DataFrame) -> DataFrame:
    return named(hotels).selectExpr("province_id", "name_key AS text")


def _join_hotel_ids(
    name_pairs: DataFrame, masters: DataFrame, listings: DataFrame, score_col: str
) -> DataFrame:
    left = masters.withColumnRenamed("name_key", "left_text")
    right = listings.withColumnRenamed("name_key", "right_text")
    with_masters = salted_join(
        left, materialize(name_pairs), ["province_id", "left_text"]
    )
    return many_to_many_join(right, with_masters, ["province_id", "right_text"]).select(
        *LINK_KEY, score_col
    )
