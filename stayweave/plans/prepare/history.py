"""SCD Type 2 history of each listing's name, address and star rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.operators.dedupe import deduplicate
from stayweave.operators.ordering import (
    max_before,
    min_after,
    with_running_aggregates,
    sum_following,
    sum_preceding,
)
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.store import TableLayout

LISTING_HISTORY = TableLayout("listing_history", [*LISTING_KEY, "version"])

_TRACKED_COLUMNS = ["name", "address", "star_number"]


def build_listing_versions(listings: DataFrame) -> DataFrame:
    """Return one row per listing and sequence of consecutive crawls with unchanged tracked values.

    A listing can have an unbounded number of distinct crawls, so both passes compute their running
    aggregates in chunks. The first detects the crawls that start a new version; the second numbers
    the versions and finds when each ends.
    """
    crawls = deduplicate(
        listings.select(*LISTING_KEY, "crawled_at", "id", *_TRACKED_COLUMNS),
        [*LISTING_KEY, "crawled_at"],
    ).select(*LISTING_KEY, "crawled_at", F.struct(*_TRACKED_COLUMNS).alias("state"))
    version_starts = with_running_aggregates(
        crawls,
        LISTING_KEY,
        ["crawled_at"],
        previous=max_before(F.struct("crawled_at", "state")),
        n_later=sum_following(F.lit(1)),
    ).where("state IS DISTINCT FROM previous.state")
    return with_running_aggregates(
        version_starts.drop("previous"),
        LISTING_KEY,
        ["crawled_at"],
        n_earlier=sum_preceding(F.lit(1)),
        successor=min_after(F.struct("crawled_at", "n_later")),
    ).selectExpr(
        *LISTING_KEY,
        "int(n_earlier + 1) AS version",
        "state.*",
        "crawled_at AS valid_from",
        "successor.crawled_at AS valid_to",
        "n_later - coalesce(successor.n_later, -1) AS n_crawls",
    )
