"""Individual matching steps, for debugging why two hotels are or are not linked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.functions.keys import standard_name
from stayweave.plans.matching import fuzzy, names
from stayweave.plans.matching.labels import build_labelled_pairs
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY


def filter_block_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the masters in served provinces."""
    return Sources.from_files(spark, source_dir).masters.where(
        names.is_served_province()
    )


def rewrite_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize each distinct listing or master name and translate its lodging terms."""
    distinct_names = names.get_distinct_names(Sources.from_files(spark, source_dir))
    return distinct_names.withColumn("standard_name", standard_name("name"))


def normalize_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the name group of each listing in a served province."""
    listings = names.get_keyed_listings(Sources.from_files(spark, source_dir))
    return listings.select(*LISTING_KEY, "name", *names.NAME_GROUP)


def derive_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all match keys for each master in a served province."""
    masters = fuzzy.with_fuzzy_keys(
        names.get_keyed_masters(Sources.from_files(spark, source_dir))
    )
    return masters.select("master_id", *names.NAME_GROUP, "words", "street_key")


def edit_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the edit distance between each labelled pair's name keys, for tuning the threshold."""
    distance = F.levenshtein("master.name", "listing.name").alias("distance")
    pairs = build_labelled_pairs(Sources.from_files(spark, source_dir))
    return pairs.select(*names.LINK_KEY, "is_match", distance)


def match_names(
    spark: SparkSession, source_dir: str, max_distance: int = 0
) -> DataFrame:
    """Return the links within ``max_distance`` edits; the default of 0 uses a plain equi-join."""
    return fuzzy.match_by_edit_distance(
        Sources.from_files(spark, source_dir), max_distance
    )
