"""Hotel discovery beyond exact province lookup: facets, name search, similar hotels and key corrections."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions.keys import address_place
from stayweave.functions.scores import clean_guest_score, clean_star_rating
from stayweave.functions.text import to_word_set
from stayweave.operators.edit_join import edit_distance_join
from stayweave.operators.joins import broadcast_if_small, salted_join
from stayweave.operators.neighbours import find_nearest_neighbours
from stayweave.operators.set_join import containment_join
from stayweave.operators.top import count_and_top, top_rows
from stayweave.plans.matching.names import is_served_province
from stayweave.plans.prepare.enrich import get_province_names
from stayweave.plans.prepare.locate import with_province
from stayweave.plans.search.pages import best_value_first, searchable
from stayweave.plans.search.requests import deduplicate_requests, with_normalized_key
from stayweave.sources.raw import Sources
from stayweave.sources.scratch import materialize

# Price band width in VND, and the index of the open-ended top band.
_PRICE_BAND_WIDTH = 1_000_000
_TOP_PRICE_BAND = 5

_MAX_EDIT_DISTANCE = 2


def compute_facets(catalog: DataFrame) -> DataFrame:
    """Return the hotel count and top five hotels per province and facet value (stars, provider, price band)."""
    numeric_price = F.replace("price", F.lit(",")).cast("double")
    price_band = F.floor(
        F.least(numeric_price / _PRICE_BAND_WIDTH, F.lit(_TOP_PRICE_BAND))
    )
    facets = {
        "stars": F.array(F.col("star_number").cast("string")),
        "provider": F.array_remove("providers", ""),
        "price": F.array(price_band.cast("string")),
    }
    facet_map = F.map_from_arrays(F.lit(list(facets)), F.array(*facets.values()))
    facet_rows = materialize(
        searchable(catalog)
        .select(
            "province", "rank", "id", F.explode(facet_map).alias("facet", "facet_value")
        )
        .withColumn("facet_value", F.explode("facet_value"))
    )
    group_cols = ["province", "facet", "facet_value"]
    facet_counts = count_and_top(
        facet_rows, group_cols, best_value_first(), rules.PAGE_SIZE
    )
    return facet_counts.selectExpr(
        *group_cols, "count AS n_hotels", "top.id AS top_ids"
    )


def find_hotels_by_name(catalog: DataFrame, sources: Sources) -> DataFrame:
    """For each non-province search key, return the top five hotels whose names contain all its tokens.

    Hotels with the same token set are pre-aggregated to a count and a top five before the join, so a
    common name yields one match row per key regardless of how many hotels share it.
    """
    search_keys = with_normalized_key(sources.requests.select("search_key").distinct())
    keys = _exclude_province_keys(
        search_keys.select("normalized_key").distinct(), sources.provinces
    )
    keys = keys.withColumn("words", to_word_set("normalized_key"))
    hotels = materialize(
        searchable(catalog).select(
            "id", "province", "rank", to_word_set("name").alias("tokens")
        )
    )
    name_groups = materialize(
        count_and_top(
            hotels, ["tokens"], [*best_value_first(), "province"], rules.PAGE_SIZE
        )
    )
    query_tokens = keys.selectExpr("words", "words AS tokens").distinct()
    matches = materialize(
        containment_join(
            query_tokens, name_groups.withColumnRenamed("count", "n_hotels")
        )
    )
    candidates = matches.select("words", F.explode("top").alias("hotel"))
    top_candidates = top_rows(candidates, ["words"], ["hotel"], rules.PAGE_SIZE)
    results = top_candidates.groupBy("words").agg(
        F.sort_array(F.collect_list("hotel")).alias("top")
    )
    results = results.join(
        matches.groupBy("words").agg(F.sum("n_hotels").alias("n_hits")), "words"
    )
    return (
        salted_join(keys, results, ["words"])
        .selectExpr("normalized_key", "n_hits", "posexplode(top) AS (index, hotel)")
        .selectExpr(
            "normalized_key",
            "index + 1 AS position",
            "hotel.id",
            "hotel.province",
            "n_hits",
        )
    )


def find_similar_hotels(catalog: DataFrame, k: int) -> DataFrame:
    """Find each hotel's ``k`` nearest neighbours by star rating, guest score and log2 price.

    Neighbours must be in the same province and have a different name.
    """
    features = F.array(
        "star_number",
        "overall_score",
        F.log2(F.replace("price", F.lit(",")).cast("double")),
    )
    rated_hotels = searchable(catalog).where(
        F.isnotnull(clean_star_rating()) & F.isnotnull(clean_guest_score())
    )
    hotels = materialize(
        rated_hotels.select("id", "province", "name", features).toDF(
            "id", "area", "kin", "point"
        )
    )
    neighbours = find_nearest_neighbours(
        hotels, k, max_coordinate=sys.float_info.max_exp
    )
    return neighbours.withColumnRenamed("neighbour", "similar_id")


def suggest_key_corrections(sources: Sources) -> DataFrame:
    """Suggest a province for each non-province search key by address parsing, falling back to edit distance."""
    counts = deduplicate_requests(sources.requests).groupBy("normalized_key").count()
    keys = materialize(
        _exclude_province_keys(counts, sources.provinces).where("normalized_key <> ''")
    )
    targets = (
        get_province_names(sources.provinces)
        .where(is_served_province())
        .select("province")
        .distinct()
    )
    address_matches = (
        keys.withColumn("place", address_place("normalized_key"))
        .transform(with_province, sources.locality_aliases)
        .join(
            broadcast_if_small(targets.selectExpr("*", "province AS named")),
            "province",
            "left",
        )
    )
    pairs = edit_distance_join(
        targets.toDF("text"),
        keys.selectExpr("normalized_key AS text"),
        [],
        _MAX_EDIT_DISTANCE,
    )
    spelling_matches = pairs.groupBy(F.col("right_text").alias("normalized_key")).agg(
        F.min(F.struct("distance", "left_text"))["left_text"].alias("nearest")
    )
    method = F.when(F.isnotnull("named"), "address").when(
        F.isnotnull("nearest"), "spelling"
    )
    return address_matches.join(spelling_matches, "normalized_key", "left").select(
        "normalized_key",
        F.col("count").alias("n_requests"),
        method.otherwise("none").alias("method"),
        F.coalesce("named", "nearest").alias("province"),
    )


def _exclude_province_keys(keys: DataFrame, provinces: DataFrame) -> DataFrame:
    province_keys = broadcast_if_small(
        provinces.selectExpr("name_no_accent AS normalized_key")
    )
    return keys.where("normalized_key IS NOT NULL").join(
        province_keys, "normalized_key", "anti"
    )
