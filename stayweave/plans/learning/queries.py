"""Predefined queries that train a model and apply it."""

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from stayweave.plans.learning import listings
from stayweave.plans.learning.forecast import forecast_prices
from stayweave.plans.learning.provinces import fit_phrase_model, predict_provinces
from stayweave.plans.learning.rewrites import mine_rewrite_rules
from stayweave.plans.prepare.locate import resolve_listings
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize, new_scratch_location


def learn_province_from_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the province of unresolved listings, training on those that the address rules resolved.

    Returns one row per unresolved listing. An address with no informative phrases falls back to the
    most common province with a low ``confidence``.
    """
    resolution_results = resolve_listings(Sources.from_files(spark, source_dir))
    addresses = materialize(
        resolution_results.select(*LISTING_KEY, "address", "province_id", "status")
    )
    model = fit_phrase_model(addresses.where("status = 'located'"))
    return predict_provinces(addresses.where("status = 'unresolved'"), model)


def learn_service_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit weights for the service score's inputs to guests' overall scores.

    Returns one row for the intercept and one per input, or no rows if no listing has all the inputs.
    """
    return listings.fit_service_weights(Sources.from_files(spark, source_dir))


def segment_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster listings into six market segments by price, stars, guest score and service score.

    Returns one row per listing that has all four values, with its ``distance`` from the segment's
    centroid in standard deviations.
    """
    return listings.cluster_market_segments(Sources.from_files(spark, source_dir))


def learn_name_rewrite_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose synonyms and noise words for name keys, based on the names of confirmed matches."""
    return mine_rewrite_rules(Sources.from_files(spark, source_dir))
