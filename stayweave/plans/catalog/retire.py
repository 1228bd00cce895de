"""Delete stale listings that the crawler no longer finds, which a refresh would retain indefinitely."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.plans.catalog.job import CATALOG, republish_groups
from stayweave.plans.matching.names import with_name_key
from stayweave.plans.prepare.job import CLEAN_LISTINGS, CLEAN_MASTERS, SERVICE_SCORES
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize
from stayweave.sources.store import Store


def retire_listings(
    store: Store, crawls: DataFrame, unseen_since: datetime
) -> DataFrame:
    """Delete stored listings not crawled since ``unseen_since`` and republish the affected hotels.

    Returns each affected hotel's offer count and price before and after. Listings are deleted last to
    keep the operation idempotent: retrying an interrupted run finds the same stale listings, and
    rerunning a completed one is a no-op.
    """
    listings = store[CLEAN_LISTINGS].read()
    is_recent_or_undated = F.isnull("crawled_at") | (
        F.col("crawled_at") >= F.lit(unseen_since)
    )
    active_keys = crawls.where(is_recent_or_undated).select(LISTING_KEY).distinct()
    stale_listings = materialize(
        listings.join(active_keys, LISTING_KEY, "anti").select(
            *LISTING_KEY, "province_id", "name"
        )
    )
    catalog_before = _read_offer_count_and_price(store, "before")
    affected_hotels = republish_groups(
        store,
        groups=with_name_key(stale_listings),
        masters=store[CLEAN_MASTERS].read(),
        listings=with_name_key(listings.join(stale_listings, LISTING_KEY, "anti")),
        service=store[SERVICE_SCORES].read(),
    )
    store[CLEAN_LISTINGS].delete(stale_listings)
    return (
        catalog_before.join(affected_hotels, "id", "semi")
        .join(_read_offer_count_and_price(store, "after"), "id", "left")
        .selectExpr(
            "id",
            "if(offers_after IS NULL, 'deleted', 'updated') AS action",
            "offers_before",
            "zeroifnull(offers_after) AS offers_after",
            "price_before",
            "price_after",
        )
    )


def _read_offer_count_and_price(store: Store, suffix: str) -> DataFrame:
    catalog = store[CATALOG].read()
    return catalog.selectExpr(
        "id", f"bigint(size(suggest)) AS offers_{suffix}", f"price AS price_{suffix}"
    )
