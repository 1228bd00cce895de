"""Entry points for data quality queries on the source tables and hotel records."""

from pyspark.sql import DataFrame, SparkSession

from stayweave.plans.quality import attributes, coverage
from stayweave.plans.quality.stars import compute_star_consensus
from stayweave.plans.quality.validation import validate
from stayweave.sources.raw import Sources
from stayweave.sources.store import Store


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null keys, orphans, duplicates and unusable values, and quarantine the invalid rows.

    Returns one row per table that references listings. A source row may count in several categories.
    """
    return validate(Sources.from_files(spark, source_dir), Store.temporary(spark))


def listing_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how many of each provider's listings drop out at each stage from crawl to priced offer.

    The four status counts add up to ``n_listings``. ``n_linked`` counts located listings that have a
    master, and ``n_priced`` counts those that also have a price.
    """
    return coverage.compute_coverage_funnel(Sources.from_files(spark, source_dir))


def stale_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find offers with no price from the last refresh interval, so they can be recrawled.

    Returns one row per stale link. Age is measured from the latest crawl of any price, and is null
    for a listing that was never priced.
    """
    return coverage.find_stale_links(Sources.from_files(spark, source_dir))


def suggest_locality_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the places that resolve to no province, and suggest one for each based on its listings.

    A listing votes for a province if all masters with the same name are in that province. The ratio
    of ``n_votes`` to ``n_voters`` indicates the confidence of the suggestion.
    """
    return coverage.suggest_aliases(Sources.from_files(spark, source_dir))


def attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag links with conflicting star ratings or guest scores, a sign of a false match or stale data.

    Returns one row per link and attribute. Star ratings conflict on any difference, and scores on a
    difference of more than one point. Missing values never conflict.
    """
    return attributes.find_attribute_conflicts(Sources.from_files(spark, source_dir))


def complete_master_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing master attributes from listings, since missing values hide hotels from search.

    Returns one row per master. Existing valid values are never overwritten, and ``n_filled`` counts
    the imputed columns.
    """
    return attributes.impute_master_attributes(Sources.from_files(spark, source_dir))


def hotel_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate and aggregate each hotel's reviews from all providers.

    Returns one row per linked master. A recrawled review counts once, with its latest valid score.
    """
    return attributes.summarize_reviews(Sources.from_files(spark, source_dir))


def hotel_amenity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the providers' amenity flags into one list per hotel, and show where they disagree.

    Returns one row per linked master. An amenity is ``offered`` if it has more positive than negative
    flags, ``disputed`` if it has both, and ``unreported`` if it has neither.
    """
    return attributes.build_amenity_profiles(Sources.from_files(spark, source_dir))


def consensus_star_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each hotel's conflicting star ratings by a vote weighted by provider reliability.

    Returns one row per master with a rated listing. ``support`` is the winning rating's share of the
    total weight. The master's own rating is excluded from the vote.
    """
    return compute_star_consensus(Sources.from_files(spark, source_dir))
