"""Select the best master for each listing and identify unmatched listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.operators.assignment import SMALL_UNIT_THRESHOLD, greedy_assignment
from stayweave.operators.dedupe import deduplicate
from stayweave.operators.joins import salted_join, union_all
from stayweave.plans.matching.fuzzy import (
    materialize_name_keys,
    find_similar_names,
    with_fuzzy_keys,
)
from stayweave.plans.matching.names import (
    NAME_GROUP,
    get_keyed_listings,
    get_keyed_masters,
    named,
)
from stayweave.plans.prepare.enrich import with_lowest_price
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize, materialize_all

# Match rules from strictest to loosest, each mapped to the listing column used as its lookup key.
RULE_KEYS = {
    "exact": "name_key",
    "words": "words",
    "edit": "name_key",
    "street": "street_key",
}
NO_MATCH = "none"

_LOOKUP_KEY = ["province_id", "method", "key"]


def find_best_masters(sources: Sources, *passthrough_cols: str) -> DataFrame:
    """Return each listing's strictest matching ``method`` with its lowest master id and candidate count.

    All rules share one lookup table of masters aggregated by key, which avoids generating
    master-listing pairs. ``passthrough_cols`` names additional listing columns to return.
    """
    key_cols = [*NAME_GROUP, "words", "street_key"]
    masters, listings = materialize_all(
        with_fuzzy_keys(get_keyed_masters(sources)).select("master_id", *key_cols),
        with_fuzzy_keys(get_keyed_listings(sources)).select(
            *LISTING_KEY, *key_cols, *passthrough_cols
        ),
    )
    rule_priority = F.array_position(F.lit(list(RULE_KEYS)), F.col("method"))
    best_matches = (
        salted_join(
            _explode_rule_keys(listings, LISTING_KEY),
            _build_candidate_lookup(masters, listings),
            _LOOKUP_KEY,
        )
        .groupBy(LISTING_KEY)
        .agg(
            F.min(F.struct(rule_priority, "method", "master_id", "n_candidates")).alias(
                "best"
            )
        )
        .select(*LISTING_KEY, "best.*")
    )
    return listings.join(best_matches, LISTING_KEY, "left").fillna(
        {"method": NO_MATCH, "n_candidates": 0}
    )


def find_hotels_without_master(sources: Sources) -> DataFrame:
    """Return the name keys that multiple providers list in a province but no rule matches to a master."""
    unmatched = named(find_best_masters(sources, "province", "address")).where(
        (F.col("method") == NO_MATCH) & (F.col("name_key") != F.col("province"))
    )
    by_provider = (
        with_lowest_price(unmatched, sources.prices)
        .groupBy(*NAME_GROUP, "domain_id")
        .agg(
            F.count("*").alias("n_listings"),
            F.min_by("address", "domain_hotel_id").alias("address"),
            F.min("final_amount_min").alias("min_price"),
        )
    )
    hotels = by_provider.groupBy(NAME_GROUP).agg(
        F.sum("n_listings").alias("n_listings"),
        F.count("*").alias("n_providers"),
        F.min_by("address", "domain_id").alias("address"),
        F.min("min_price").alias("min_price"),
    )
    return hotels.where("n_providers > 1")


def match_one_to_one(
    sources: Sources, small_unit: int = SMALL_UNIT_THRESHOLD
) -> DataFrame:
    """Greedily match listings to masters by ascending edit distance, one-to-one within each provider.

    Providers do not compete for a master, so each (province, provider) pair is an independent assignment
    unit. Hotels with the same name key are interchangeable apart from their sort order.
    """
    masters, listings = materialize_name_keys(sources)
    right = listings.selectExpr(
        "struct(province_id, domain_id) AS unit",
        "name_key AS right_class",
        "domain_hotel_id AS right_member",
    )
    right_classes = right.select("unit", "unit.province_id", "right_class").distinct()
    similar_names = find_similar_names(masters, listings).toDF(
        "province_id", "left_class", "right_class", "cost"
    )
    edges = materialize(
        similar_names.join(right_classes, ["province_id", "right_class"])
    )
    left = salted_join(
        masters.selectExpr(
            "province_id", "name_key AS left_class", "master_id AS left_member"
        ),
        edges.select("province_id", "left_class", "unit").distinct(),
        ["province_id", "left_class"],
    )
    left = materialize(left.drop("province_id"))
    pairs = greedy_assignment(left, right, edges.drop("province_id"), small_unit)
    return pairs.selectExpr(
        "unit.domain_id",
        "right_member AS domain_hotel_id",
        "left_member AS master_id",
        "cost AS distance",
    )


def _explode_rule_keys(hotels: DataFrame, id_cols: list[str]) -> DataFrame:
    """Unpivot the match keys into one row per hotel and rule, dropping null and empty keys."""
    rule_key_cols = [
        F.col(column).alias(method) for method, column in RULE_KEYS.items()
    ]
    return hotels.unpivot(
        [*id_cols, "province_id"], rule_key_cols, "method", "key"
    ).where("key <> ''")


def _build_candidate_lookup(masters: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the lowest master id and candidate count for each province, rule and key with a match."""
    by_key = materialize(
        _explode_rule_keys(masters, ["master_id"])
        .where("method <> 'edit'")
        .groupBy(_LOOKUP_KEY)
        .agg(F.min("master_id").alias("master_id"), F.count("*").alias("n_candidates"))
    )
    by_name = by_key.where("method = 'exact'").withColumnRenamed("key", "name_key")
    unmatched_names = (
        listings.select(NAME_GROUP).distinct().join(by_name, NAME_GROUP, "anti")
    )
    by_distance = (
        find_similar_names(by_name, unmatched_names)
        .toDF(*NAME_GROUP, "key", "distance")
        .join(by_name, NAME_GROUP)
        .groupBy("province_id", "key", "distance")
        .agg(
            F.min("master_id").alias("master_id"),
            F.sum("n_candidates").alias("n_candidates"),
        )
    )
    nearest_matches = deduplicate(by_distance, ["province_id", "key"]).drop("distance")
    return union_all([by_key, nearest_matches.withColumn("method", F.lit("edit"))])
