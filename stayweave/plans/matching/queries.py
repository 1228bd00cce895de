"""Predefined queries that match listings to masters and evaluate the resulting links."""

from pyspark.sql import DataFrame, SparkSession

from stayweave.functions.keys import name_key
from stayweave.plans.matching import choice, duplicates, fuzzy, labels
from stayweave.plans.matching.names import (
    WordRules,
    get_distinct_names,
    get_keyed_listings,
    get_keyed_masters,
    build_name_links,
)
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY


def normalize_hotel_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the match key for every distinct listing or master name."""
    names = get_distinct_names(Sources.from_files(spark, source_dir))
    return names.withColumn("name_key", name_key("name"))


def match_listings_to_masters(
    spark: SparkSession, source_dir: str, word_rules: WordRules = None
) -> DataFrame:
    """Link every listing to the masters with the same name key in its province.

    Returns one row per link. The relationship is many-to-many, and empty name keys never match.
    ``word_rules`` (for example, mined rules) replace whole words in the names on both sides.
    """
    sources = Sources.from_files(spark, source_dir)
    return build_name_links(
        get_keyed_masters(sources, word_rules), get_keyed_listings(sources, word_rules)
    )


def match_names_by_edit_distance(
    spark: SparkSession, source_dir: str, max_distance: int = fuzzy.MAX_DISTANCE
) -> DataFrame:
    """Link listings to masters by edit distance, to tolerate typos in their names.

    Returns one row per pair in a province whose name keys are at most ``max_distance``
    single-character edits apart, with that ``distance``.
    """
    return fuzzy.match_by_edit_distance(
        Sources.from_files(spark, source_dir), max_distance
    )


def match_names_any_word_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link names that have the same words, ignoring order, spacing and punctuation.

    Returns one row per pair in a province, with the shared ``words``. ``same_key`` indicates
    whether the pair is also an exact name match.
    """
    return fuzzy.match_by_key(Sources.from_files(spark, source_dir), "words")


def match_by_street_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link listings to masters at the same street address, to catch renamed hotels.

    Returns one row per pair in a province, with the shared ``street_key``. ``linked_by_name``
    indicates whether the pair is also an exact name match.
    """
    links = fuzzy.match_by_key(Sources.from_files(spark, source_dir), "street_key")
    return links.withColumnRenamed("same_key", "linked_by_name")


def approx_similar_names(
    spark: SparkSession, source_dir: str, min_similarity: float = fuzzy.MIN_SIMILARITY
) -> DataFrame:
    """Link names by trigram similarity, to catch variants such as those with added words.

    Returns one row per pair in a province whose ``similarity``, the fraction of trigrams common to
    both name keys, is at least ``min_similarity``. No qualifying pair is missed.
    """
    return fuzzy.match_by_trigrams(
        Sources.from_files(spark, source_dir), min_similarity
    )


def best_master_per_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign at most one master to each listing, trying the rules from strictest to loosest.

    ``method`` is exact, words, edit, street or none. If that rule matches several masters, the
    lowest id is chosen and ``n_candidates`` reports how many matched.
    """
    best_masters = choice.find_best_masters(Sources.from_files(spark, source_dir))
    return best_masters.select(*LISTING_KEY, "method", "master_id", "n_candidates")


def assign_one_to_one(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve fuzzy matches to one master per listing and one listing per master and provider.

    The closest names are assigned first, with ties broken by id. Returns one row per accepted
    pair.
    """
    return choice.match_one_to_one(Sources.from_files(spark, source_dir))


def new_hotel_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find master catalogue candidates: hotels listed by several providers that match no master.

    Returns one row per province and name key, with its listing and provider counts, one of its
    addresses and its lowest price.
    """
    return choice.find_hotels_without_master(Sources.from_files(spark, source_dir))


def duplicate_masters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find masters that matching cannot distinguish and that therefore show duplicate offers.

    Returns one row per shared name in a province. An ``n_streets`` of 1 suggests duplicate records
    of one hotel; a higher value suggests different hotels with the same name.
    """
    return duplicates.find_duplicate_masters(Sources.from_files(spark, source_dir))


def cluster_hotel_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster masters and listings into hotels by transitive matches on name and street.

    Returns one row per record, identified as ``m:<id>`` or ``l:<provider>:<id>``, with its
    cluster's minimum record id and size. A name consisting only of the province name adds no links.
    """
    return duplicates.cluster_hotels(Sources.from_files(spark, source_dir))


def match_rule_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the precision and recall of each match rule on the manually labelled pairs.

    Returns one row per rule. A pair labelled several times counts once, with its latest label.
    """
    return labels.evaluate_match_rules(Sources.from_files(spark, source_dir))


def sample_links_for_review(
    spark: SparkSession, source_dir: str, per_stratum: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a reproducible sample of unlabelled links for review, stratified by provider and rule.

    ``stratum_size`` is the total number of links in the stratum, which can be used to weight the
    labels later.
    """
    return labels.sample_unjudged_links(
        Sources.from_files(spark, source_dir), per_stratum, seed
    )
