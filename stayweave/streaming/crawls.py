"""Streaming jobs for crawled listings, prices and reviews."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayweave import rules
from stayweave.functions.times import shift_timestamp
from stayweave.operators.asof import asof_join
from stayweave.operators.joins import salted_join, union_all
from stayweave.plans.matching.fuzzy import materialize_name_keys
from stayweave.plans.matching.names import (
    NAME_GROUP,
    expand_to_masters,
    with_name_key,
    get_keyed_masters,
    build_name_links,
)
from stayweave.plans.prepare.enrich import valid_prices
from stayweave.plans.prepare.locate import deduplicate_crawls, assign_provinces
from stayweave.plans.pricing.daily import price_quotes
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize
from stayweave.sources.store import TableLayout, Store
from stayweave.streaming.plumbing import handle_batches, overlapping, upsert_changes

_CRAWL_KEY = [*LISTING_KEY, "crawled_at"]

# Size of the crawl bitmap filter: the number of sections (assigned by time bucket) and 64-bit words per section.
_BITMAP_SECTIONS = 16
_BITMAP_WORDS = 2**15

LATEST_PRICES = TableLayout("latest_prices", LISTING_KEY)
REVIEW_COUNTS = TableLayout("review_counts", LISTING_KEY)
LISTING_LINKS = TableLayout("listing_links", LISTING_KEY)
CURRENT_OFFERS = TableLayout("current_offers", LISTING_KEY)
BEST_OFFERS = TableLayout("best_offers", ["master_id"])
PRICE_QUOTES = TableLayout("price_quotes")
FIRST_PRICES = TableLayout("first_prices", _CRAWL_KEY)


def get_current_prices(prices: DataFrame) -> DataFrame:
    """Return each listing's most recently crawled price for its latest ``price_date``, and its all-time low."""
    amount = F.col("final_amount_min")
    recency = F.struct("price_date", "crawled_at", -amount, amount)
    by_listing = valid_prices(prices).groupBy(LISTING_KEY)
    return by_listing.agg(
        F.max(recency).alias("latest"), F.min(amount).alias("lowest_price")
    ).selectExpr(
        *LISTING_KEY,
        "latest.final_amount_min AS current_price",
        "latest.price_date",
        "latest.crawled_at",
        "lowest_price",
    )


def maintain_latest_prices(prices: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each listing's current and lowest price. An older row never overwrites a newer one."""
    return upsert_changes(get_current_prices(prices), store, LATEST_PRICES)


def maintain_review_counts(reviews: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each listing's total and distinct review counts.

    Deduplication state is keyed by review rather than stored as a set per listing, so a listing
    with millions of reviews does not cause skew.
    """
    keyed_reviews = reviews.where("domain_hotel_id IS NOT NULL").select(
        *_CRAWL_KEY, "review_id"
    )
    distinct_reviews = (
        keyed_reviews.selectExpr(*LISTING_KEY, "review_id AS new_id")
        .dropna()
        .dropDuplicates()
    )
    counts = (
        union_all([keyed_reviews, distinct_reviews])
        .groupBy(LISTING_KEY)
        .agg(
            F.count("review_id").alias("review"),
            F.count("new_id").alias("n_distinct"),
            F.max("crawled_at").alias("last_crawled_at"),
        )
    )
    return upsert_changes(counts, store, REVIEW_COUNTS)


def maintain_listing_links(
    listings: DataFrame, sources: Sources, store: Store
) -> DataStreamWriter:
    """Maintain the link table, replacing the links of every listing crawled in a micro-batch."""
    masters = materialize(get_keyed_masters(sources).select("master_id", *NAME_GROUP))

    def update_links(crawls: DataFrame, _: int) -> None:
        links = build_name_links(
            masters, with_name_key(assign_provinces(crawls, sources))
        )
        store[LISTING_LINKS].patch(links, retract=crawls)

    latest_crawls = deduplicate_crawls(
        listings.select(*_CRAWL_KEY, "id", "name", "address")
    )
    return handle_batches(latest_crawls, store, LISTING_LINKS, update_links)


def maintain_best_offers(
    prices: DataFrame, sources: Sources, store: Store
) -> DataStreamWriter:
    """Maintain each hotel's cheapest current offer.

    A minimum cannot be updated incrementally when the cheapest offer's price rises, so all current
    offers are also stored and used to recompute the hotels affected by each micro-batch.
    """
    masters, listings = materialize_name_keys(sources)

    def update_best_offers(changed_prices: DataFrame, _: int) -> None:
        new_prices = changed_prices.selectExpr(
            *LISTING_KEY, "current_price AS price", "price_date"
        )
        updated_offers = new_prices.join(listings, LISTING_KEY)
        offers = store[CURRENT_OFFERS].patch(updated_offers).read()
        candidate_offers = salted_join(
            offers, updated_offers.select(NAME_GROUP).distinct(), NAME_GROUP, "semi"
        )
        cheapest = F.min(F.struct("price", *LISTING_KEY, "price_date")).alias(
            "cheapest"
        )
        best = candidate_offers.groupBy(NAME_GROUP).agg(
            cheapest, F.count("*").alias("n_offers")
        )
        store[BEST_OFFERS].patch(
            expand_to_masters(
                best.select(*NAME_GROUP, "cheapest.*", "n_offers"), masters
            )
        )

    return handle_batches(
        get_current_prices(prices), store, BEST_OFFERS, update_best_offers
    )


def maintain_first_prices(
    listings: DataFrame,
    prices: DataFrame,
    store: Store,
    within: timedelta = rules.REFRESH_INTERVAL,
) -> DataStreamWriter:
    """Maintain the first price seen in the ``within`` interval after each listing crawl.

    Spark's stream-stream join would drop late rows and match every crawl with every price in range.
    Instead, prices are appended to a log, and each micro-batch runs an as-of join for new crawls and
    for existing crawls whose result the new prices could change.
    """
    table = store[FIRST_PRICES]

    def update_first_prices(batch_df: DataFrame, batch_id: int) -> None:
        new_quotes = price_quotes(batch_df)
        quotes = store[PRICE_QUOTES].append(new_quotes, batch_id).read()
        crawls = batch_df.where("final_amount_min IS NULL").select(_CRAWL_KEY)
        if table.exists():
            crawls = crawls.union(
                _find_crawls_to_recompute(table.read(), valid_prices(batch_df), within)
            )
        table.patch(first_prices(materialize(crawls.distinct()), quotes, within))

    events = union_all(
        [
            listings.select(_CRAWL_KEY),
            valid_prices(prices).select(*_CRAWL_KEY, "final_amount_min"),
        ]
    )
    return handle_batches(events, store, FIRST_PRICES, update_first_prices)


def first_prices(crawls: DataFrame, quotes: DataFrame, within: timedelta) -> DataFrame:
    """Add the ``priced_at`` and ``price`` of the first quote in the ``within`` interval after each crawl."""
    deadline = shift_timestamp("crawled_at", within)
    time_ranges = crawls.groupBy(LISTING_KEY).agg(
        F.min("crawled_at").alias("earliest"), F.max(deadline).alias("latest")
    )
    candidates = _prefilter_quotes_near_crawls(quotes, crawls, within)
    quotes_in_range = overlapping(
        candidates, LISTING_KEY, "priced_at", "priced_at", time_ranges
    ).select(quotes.columns)
    joined = asof_join(
        crawls, quotes_in_range, LISTING_KEY, "crawled_at", "priced_at", forward=True
    )
    meets_deadline = F.col("priced_at") <= deadline
    return joined.withColumns(
        {name: F.when(meets_deadline, F.col(name)) for name in ("priced_at", "price")}
    )


def _prefilter_quotes_near_crawls(
    quotes: DataFrame, crawls: DataFrame, within: timedelta
) -> DataFrame:
    """Prefilter quotes to those in range of a crawl without shuffling them. May return false positives.

    Each crawl's range overlaps two time buckets of length ``within``, and sets one bit per (listing, bucket)
    in a fixed-size, Bloom-style bitmap. The bitmap is sectioned by bucket, so the many recent crawls do not
    saturate the sections used by older buckets.
    """
    bucket_micros = max(within // timedelta(microseconds=1), 1)

    def get_word_and_mask(bucket: Column) -> tuple[Column, Column]:
        offset = F.pmod(
            F.xxhash64(*(F.col(name).cast("bigint") for name in LISTING_KEY), bucket),
            64 * _BITMAP_WORDS,
        )
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (offset % 64).cast("int")
        )
        return (
            F.pmod(bucket, _BITMAP_SECTIONS) * _BITMAP_WORDS + F.shiftright(offset, 6),
            mask,
        )

    crawl_buckets = crawls.selectExpr("*", "explode(array(0, 1)) AS step")
    word, mask = get_word_and_mask(
        F.expr(f"unix_micros(crawled_at) div {bucket_micros} + step")
    )
    bitmap = crawl_buckets.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    word, mask = get_word_and_mask(
        F.expr(f"unix_micros(priced_at) div {bucket_micros}")
    )
    is_set = (F.col("word") == word) & (F.col("bits").bitwiseAND(mask) != 0)
    return quotes.join(F.broadcast(bitmap), is_set, "semi")


def _find_crawls_to_recompute(
    processed_crawls: DataFrame, prices: DataFrame, within: timedelta
) -> DataFrame:
    """Return the keys of processed crawls whose first price could change given the new prices."""
    time_ranges = prices.groupBy(LISTING_KEY).agg(
        F.min("crawled_at").alias("first_new"),
        shift_timestamp(F.min("crawled_at"), -within).alias("earliest"),
        F.max("crawled_at").alias("latest"),
    )
    crawls_in_range = overlapping(
        processed_crawls, LISTING_KEY, "crawled_at", "crawled_at", time_ranges
    )
    return crawls_in_range.where("priced_at IS NULL OR first_new <= priced_at").select(
        _CRAWL_KEY
    )
