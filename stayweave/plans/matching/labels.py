"""Evaluate the match rules against manual labels and sample pairs for further labelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.operators.joins import salted_join
from stayweave.operators.top import count_and_top
from stayweave.plans.matching.choice import find_best_masters
from stayweave.plans.matching.fuzzy import MAX_DISTANCE, with_fuzzy_keys
from stayweave.plans.matching.names import (
    LINK_KEY,
    get_keyed_listings,
    get_keyed_masters,
)
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize

# Each rule's SQL match predicate for a master and a listing in the same province.
_RULE_PREDICATES = {
    "exact": "master.name = listing.name",
    "words": "master.words = listing.words",
    "edit": f"levenshtein(master.name, listing.name, {MAX_DISTANCE}) >= 0",
    "street": "master.street_key = listing.street_key",
}


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_match`` label for each pair."""
    latest_label = F.max_by("is_match", F.struct("labeled_at", "label_id")).alias(
        "is_match"
    )
    return labels.where("is_match IS NOT NULL").groupBy(LINK_KEY).agg(latest_label)


def build_labelled_pairs(sources: Sources) -> DataFrame:
    """Join the latest labels to their ``master`` and ``listing`` match keys, null if not matchable."""
    match_keys = F.expr(
        "struct(province_id, nullif(name_key, '') name, words, street_key)"
    )
    masters = with_fuzzy_keys(get_keyed_masters(sources)).select(
        "master_id", match_keys.alias("master")
    )
    listings = with_fuzzy_keys(get_keyed_listings(sources)).select(
        *LISTING_KEY, match_keys.alias("listing")
    )
    pairs = salted_join(
        get_latest_labels(sources.match_labels), masters, ["master_id"], "left"
    )
    return salted_join(pairs, listings, LISTING_KEY, "left")


def evaluate_match_rules(sources: Sources) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall.

    The rules are evaluated directly on the labelled pairs, so no candidate generation is needed.
    """
    confusion_counts = build_labelled_pairs(sources).select(
        F.array(*map(_confusion_counts, _RULE_PREDICATES)).alias("rules")
    )
    return confusion_counts.select(F.inline("rules")).selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS match_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS match_recall",
    )


def sample_unjudged_links(sources: Sources, n_per_stratum: int, seed: int) -> DataFrame:
    """Draw a uniform sample of unlabelled best matches, stratified by provider and method.

    The rows with the lowest seeded hashes are selected, so the sample is deterministic regardless
    of row order or partitioning.
    """
    best_matches = (
        find_best_masters(sources)
        .where("master_id IS NOT NULL")
        .select(*LINK_KEY, "method")
    )
    unlabelled = materialize(
        best_matches.join(get_latest_labels(sources.match_labels), LINK_KEY, "anti")
    )
    sample_order = [
        F.xxhash64(F.lit(seed), *LISTING_KEY),
        "domain_hotel_id",
        "master_id",
    ]
    strata = count_and_top(
        unlabelled, ["domain_id", "method"], sample_order, n_per_stratum
    )
    sample = strata.selectExpr(
        "domain_id", "method", "count AS stratum_size", "inline(top)"
    )
    return sample.select(*LISTING_KEY, "master_id", "method", "stratum_size")


def _confusion_counts(method: str) -> Column:
    predicted_match = f"((master.province_id = listing.province_id AND {_RULE_PREDICATES[method]}) IS TRUE)"
    return F.struct(
        F.lit(method).alias("method"),
        F.expr(f"count_if({predicted_match} AND is_match) AS true_positives"),
        F.expr(f"count_if({predicted_match} AND NOT is_match) AS false_positives"),
        F.expr(f"count_if(NOT {predicted_match} AND is_match) AS false_negatives"),
        F.expr(f"count_if(NOT {predicted_match} AND NOT is_match) AS true_negatives"),
    )
