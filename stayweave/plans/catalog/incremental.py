"""Update the catalogue incrementally from newly crawled rows.

The store keeps three aggregates per listing: its latest crawl, its lowest price and its review
count. Each can be merged with the same aggregate of a new batch, so raw rows are never reprocessed,
and only the hotels whose listings changed are rebuilt and written.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.functions.keys import name_key
from stayweave.operators.joins import is_small, union_all
from stayweave.plans.catalog.job import CATALOG, republish_groups
from stayweave.plans.matching.names import NAME_GROUP
from stayweave.plans.prepare import enrich
from stayweave.plans.prepare.locate import latest_crawls, assign_provinces
from stayweave.plans.prepare.service import service_scores
from stayweave.sources.raw import CRAWLED_TABLES, Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize, scratch_scope
from stayweave.sources.store import TableLayout, Store

LISTING_TOTALS = TableLayout("listing_totals", LISTING_KEY)

# Crawl columns used by the catalogue. Their order breaks ties between crawls with the same timestamp.
_CRAWL_COLUMNS = [*LISTING_KEY, "id", "name", "address", "crawled_at"]

# Columns of the listing totals that an offer depends on, used for change detection.
_OFFER_CHANGE_COLUMNS = [
    *NAME_GROUP,
    "province",
    "hotel_id",
    "final_amount_min",
    "review",
]

# Ratio of batch keys to stored listings at or above which the totals are rewritten instead of patched.
_FULL_MERGE_THRESHOLD = 0.5


def apply_batch(batch: Sources, store: Store, batch_id: int) -> None:
    """Update the catalogue with one batch of listings, prices and reviews.

    The batch's other tables must be full, unchanged snapshots. Batch IDs must increase, and a batch
    that has already been applied is skipped. The catalogue is written before the totals that mark
    the batch as applied, so an update that fails between the two writes is safe to retry.

    Raises ``ValueError`` if another job built the catalogue, because the totals do not cover its offers.
    """
    totals_table = store[LISTING_TOTALS]
    catalog_table = store[CATALOG]
    if catalog_table.exists() and catalog_table.notes().get("kept_by") != "update":
        raise ValueError(
            "this catalogue was not built by updates; refresh it, or update a new store"
        )
    if totals_table.holds(batch_id):
        return
    with scratch_scope(store.spark):
        stored = totals_table.read() if totals_table.exists() else None
        if stored is None or _should_use_full_merge(batch, stored):
            with totals_table.overwriting(
                _merge_listing_totals(batch, stored, whole=True), batch_id
            ) as updated:
                _republish_changed_hotels(batch, store, updated, updated)
        else:
            updated = materialize(_merge_listing_totals(batch, stored, whole=False))
            _republish_changed_hotels(
                batch,
                store,
                updated,
                union_all([updated, stored.join(updated, LISTING_KEY, "anti")]),
            )
            totals_table.patch(
                union_all([updated, stored.limit(0)]).select(stored.columns),
                run=batch_id,
            )


def _republish_changed_hotels(
    batch: Sources, store: Store, updated: DataFrame, all_totals: DataFrame
) -> None:
    """Rebuild from ``all_totals`` the hotels that have a changed offer in ``updated``."""
    republish_groups(
        store,
        groups=updated.where("changed").select(
            F.inline(F.array(F.struct(*NAME_GROUP), "former_group"))
        ),
        masters=batch.masters,
        listings=enrich.zero_for_missing_numbers(all_totals),
        service=service_scores(batch),
        finish=partial(enrich.finish_listings, sources=batch),
        kept_by="update",
    )


def _should_use_full_merge(batch: Sources, stored: DataFrame) -> bool:
    """Return whether a full merge would shuffle less than filtering large totals to the batch's keys."""
    if is_small(stored):
        return False
    keys = union_all(batch.table(name).select(LISTING_KEY) for name in CRAWLED_TABLES)
    n_keys = keys.select(F.approx_count_distinct(F.xxhash64(*LISTING_KEY))).first()[0]
    return n_keys >= _FULL_MERGE_THRESHOLD * stored.count()


def _merge_listing_totals(
    batch: Sources, stored: DataFrame | None, whole: bool
) -> DataFrame:
    """Return the merged totals for the batch's listing keys, or for all keys if ``whole`` is set.

    ``changed`` flags keys whose offer changed, and ``former_group`` holds the previous name group if it differs.
    Prices and reviews can arrive before a key's first crawl, so they are retained until it does.
    """
    crawls = batch.listings.select(_CRAWL_COLUMNS)
    incoming = union_all(
        [
            crawls,
            enrich.get_lowest_prices(batch.prices),
            enrich.count_reviews(batch.reviews),
        ]
    )
    if stored is None:
        stored = _with_province_and_name_key(incoming, batch).limit(0)
    elif not whole:
        stored = stored.join(
            incoming.select(LISTING_KEY).distinct(), LISTING_KEY, "semi"
        )
    stored_as_crawls = stored.withColumns(
        {"id": F.col("hotel_id"), "former": F.struct(*_OFFER_CHANGE_COLUMNS)}
    )
    merged = latest_crawls(
        union_all([incoming, stored_as_crawls.select(*incoming.columns, "former")]),
        final_amount_min=F.min("final_amount_min"),
        review=F.sum("review"),
        former=F.max("former"),
    )
    former_group = F.struct(*(f"former.{name}" for name in NAME_GROUP))
    return (
        _with_province_and_name_key(merged, batch)
        .withColumn(
            "changed", ~F.col("former").eqNullSafe(F.struct(*_OFFER_CHANGE_COLUMNS))
        )
        .withColumn("former_group", F.nullif(former_group, F.struct(*NAME_GROUP)))
        .drop("former")
    )


def _with_province_and_name_key(crawls: DataFrame, batch: Sources) -> DataFrame:
    return assign_provinces(crawls, batch).withColumn("name_key", name_key("name"))
