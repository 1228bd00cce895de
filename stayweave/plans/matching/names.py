"""Exact name matching: link masters and listings that share a name key and province.

Every master in a name group is linked to every listing in it, so common names cause a join
explosion. Jobs therefore aggregate the listings per name group and join the aggregates to the
group's masters. Only jobs that output the links themselves materialize every pair.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions.keys import name_key
from stayweave.operators.joins import many_to_many_join, salted_join
from stayweave.plans.prepare.locate import located_listings
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY

NAME_GROUP = ["province_id", "name_key"]
LINK_KEY = ["master_id", *LISTING_KEY]

# Phrase-to-replacement mapping applied to names in addition to the built-in synonyms.
WordRules = Mapping[str, str] | None


def is_served_province() -> Column:
    """Return whether ``province_id`` is one of the provinces that the service covers."""
    return F.col("province_id").between(*rules.SERVED_PROVINCE_IDS)


def get_distinct_names(sources: Sources) -> DataFrame:
    """Return the distinct non-null names across listings and masters."""
    names = sources.listings.select("name").union(sources.masters.select("name"))
    return names.where("name IS NOT NULL").distinct()


def with_name_key(hotels: DataFrame, word_rules: WordRules = None) -> DataFrame:
    """Filter masters or listings to served provinces and add ``name_key``."""
    return hotels.where(is_served_province()).withColumn(
        "name_key", name_key("name", word_rules=word_rules)
    )


def named(hotels: DataFrame) -> DataFrame:
    """Filter to rows with a non-empty ``name_key``."""
    return hotels.where("name_key <> ''")


def get_keyed_masters(sources: Sources, word_rules: WordRules = None) -> DataFrame:
    """Return the masters in served provinces, with ``master_id`` and ``name_key``."""
    return with_name_key(
        sources.masters.withColumnRenamed("id", "master_id"), word_rules
    )


def get_keyed_listings(sources: Sources, word_rules: WordRules = None) -> DataFrame:
    """Return the located listings in served provinces, with ``name_key``."""
    return with_name_key(located_listings(sources), word_rules)


def build_name_links(masters: DataFrame, listings: DataFrame) -> DataFrame:
    """Join keyed masters and listings on the name group, returning one row per link."""
    master_keys = named(masters).select("master_id", *NAME_GROUP)
    links = many_to_many_join(
        listings.select(*LISTING_KEY, *NAME_GROUP), master_keys, NAME_GROUP
    )
    return links.select(*LINK_KEY, *NAME_GROUP)


def expand_to_masters(summaries: DataFrame, masters: DataFrame) -> DataFrame:
    """Join name group summaries to keyed masters, replacing the group columns with ``master_id``."""
    master_keys = named(masters).select("master_id", *NAME_GROUP)
    return salted_join(master_keys, summaries, NAME_GROUP).drop(*NAME_GROUP)


def count_masters_by_name_group(sources: Sources) -> DataFrame:
    """Count the masters in each name group as ``n_masters``, omitting groups with none."""
    return (
        named(get_keyed_masters(sources))
        .groupBy(NAME_GROUP)
        .agg(F.count("*").alias("n_masters"))
    )
