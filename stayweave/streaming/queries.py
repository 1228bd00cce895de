"""Predefined queries that replay historical tables through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from stayweave.plans.catalog.job import create_published_store
from stayweave.sources.raw import Sources
from stayweave.sources.store import Store
from stayweave.streaming import crawls, searches
from stayweave.streaming.replay import Replay


def stream_latest_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain each listing's current and lowest price as crawls arrive.

    Returns one row per listing. The current price is the one for the latest ``price_date``,
    regardless of the order in which crawls arrive.
    """
    _, replay, store = _set_up_replay(spark, source_dir)
    replay.run(crawls.maintain_latest_prices(replay.stream("prices"), store))
    return store[crawls.LATEST_PRICES].read()


def stream_listing_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and match listings as they are crawled, inserting and retracting their links.

    After each micro-batch, the table matches the batch job's output for the crawls received so far.
    """
    sources, replay, store = _set_up_replay(spark, source_dir)
    replay.run(crawls.maintain_listing_links(replay.stream("listings"), sources, store))
    return store[crawls.LISTING_LINKS].read()


def stream_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain each listing's total and distinct review counts as reviews arrive."""
    _, replay, store = _set_up_replay(spark, source_dir)
    replay.run(crawls.maintain_review_counts(replay.stream("reviews"), store))
    return store[crawls.REVIEW_COUNTS].read()


def stream_best_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain each hotel's cheapest current offer, including when that offer's price rises.

    Returns one row per master with a priced listing, containing the currently cheapest listing and
    the number of priced listings.
    """
    sources, replay, store = _set_up_replay(spark, source_dir)
    replay.run(crawls.maintain_best_offers(replay.stream("prices"), sources, store))
    return store[crawls.BEST_OFFERS].read()


def stream_first_price_after_crawl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the listing and price streams to check whether each listing is priced within a refresh interval.

    Returns one row per listing crawl, with the first price crawled in the following 48 hours, or
    nulls if there is none.
    """
    _, replay, store = _set_up_replay(spark, source_dir)
    replay.run(
        crawls.maintain_first_prices(
            replay.stream("listings"), replay.stream("prices"), store
        )
    )
    return store[crawls.FIRST_PRICES].read()


def stream_search_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serve a stream of search requests from the published catalogue, processing each exactly once.

    Returns one row per request ID. The stored table also includes each response's JSON body.
    """
    sources, replay, _ = _set_up_replay(spark, source_dir)
    store = create_published_store(sources)
    replay.run(searches.maintain_search_answers(replay.stream("requests"), store))
    return store[searches.LIVE_ANSWERS].read().drop("body")


def stream_search_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count searches per province and hour as requests arrive.

    Hours are in UTC. Search keys that match no province are grouped under the empty string.
    """
    sources, replay, store = _set_up_replay(spark, source_dir)
    replay.run(
        searches.maintain_search_demand(
            replay.stream("requests"), sources.provinces, store
        )
    )
    return store[searches.SEARCH_DEMAND].read()


def stream_search_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize the request stream to count the locations and pages each visitor views.

    Returns one row per session; more than 30 minutes of inactivity starts a new one. Anonymous
    requests are excluded.
    """
    _, replay, store = _set_up_replay(spark, source_dir)
    replay.run(searches.maintain_sessions(replay.stream("requests"), store))
    return store[searches.SEARCH_SESSIONS].read()


def _set_up_replay(
    spark: SparkSession, source_dir: str
) -> tuple[Sources, Replay, Store]:
    sources = Sources.from_files(spark, source_dir)
    return sources, Replay(sources), Store.temporary(spark)
