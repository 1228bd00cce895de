"""Predict a listing's province from the word n-grams (phrases) in its address.

Ward and town names recur in the addresses that the rules resolved. Each phrase votes for the province
in which it is most frequent, weighted by how specific it is to that province, and an address is assigned
the province with the highest total weight. The model is a DataFrame, so it scales with the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.functions.keys import normalize_text
from stayweave.operators.joins import salted_join
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize

# Pseudo-count of occurrences in other provinces, added to every phrase to down-weight rare ones.
_SMOOTHING = 2

# Matches a leading address segment that contains a digit. Street names repeat nationwide and only add noise.
_STREET_LINE_PATTERN = r"\A[^,.0-9]*+[0-9][^,.]*+[,.]"


def fit_phrase_model(located_listings: DataFrame) -> DataFrame:
    """Return each phrase's most likely ``province_id`` and its ``weight``, the negative log error probability."""
    phrase_counts = (
        _hash_address_ngrams(located_listings, "province_id")
        .groupBy("phrase", "province_id")
        .count()
    )
    return phrase_counts.groupBy("phrase").agg(
        F.expr("min_by(province_id, struct(-count, province_id)) AS province_id"),
        F.expr(f"-ln(1 - max(count) / (sum(count) + {_SMOOTHING})) AS weight"),
    )


def predict_provinces(listings: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each listing's ``province_id``, with lower ``confidence`` for weak or conflicting evidence."""
    votes = salted_join(
        _hash_address_ngrams(listings, *LISTING_KEY), materialize(model), ["phrase"]
    )
    province_weights = votes.groupBy(*LISTING_KEY, "province_id").agg(
        F.round(F.sum("weight"), 9).alias("weight")
    )
    return province_weights.groupBy(LISTING_KEY).agg(
        F.expr("min_by(province_id, struct(-weight, province_id)) AS province_id"),
        F.expr("(1 - exp(-max(weight))) * (max(weight) / sum(weight)) AS confidence"),
    )


def _hash_address_ngrams(listings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each address into hashed word bigrams and trigrams, plus a bias feature common to all addresses."""
    address_without_street = F.regexp_replace(
        normalize_text("address"), _STREET_LINE_PATTERN, ""
    )
    words = F.regexp_extract_all(address_without_street, F.lit("[a-z]+"), 0).alias(
        "words"
    )
    ngram_exprs = (
        f"transform(slice(words, {n}, size(words)), (_, i) -> xxhash64(slice(words, i + 1, {n})))"
        for n in (2, 3)
    )
    phrase_expr = f"explode(array_distinct(concat(array(0L), {', '.join(ngram_exprs)}))) AS phrase"
    return listings.select(*passthrough_cols, words).selectExpr(
        *passthrough_cols, phrase_expr
    )
