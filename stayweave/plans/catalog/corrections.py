"""Correct name-matching errors in a published catalogue.

Both jobs are idempotent and write only the hotels that they change. Run them after a refresh, because
a refresh rebuilds hotels by name matching alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.functions.keys import street_key
from stayweave.functions.scores import clean_hotel_attributes
from stayweave.operators.joins import many_to_many_join, salted_join
from stayweave.plans.catalog.job import CATALOG, uses_legacy_rules, to_catalog_rows
from stayweave.plans.catalog.offers import (
    MASTER_COLUMNS,
    OFFER_INPUT_COLUMNS,
    aggregate_offers,
)
from stayweave.plans.matching.labels import get_latest_labels
from stayweave.plans.matching.names import NAME_GROUP, with_name_key, named
from stayweave.plans.prepare.enrich import zero_for_missing_numbers
from stayweave.plans.prepare.job import CLEAN_LISTINGS, CLEAN_MASTERS, SERVICE_SCORES
from stayweave.plans.prepare.service import with_value_for_money
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.scratch import materialize, materialize_all
from stayweave.sources.store import TableLayout, Store

REDIRECTS = TableLayout("redirects", ["id"])


def apply_verdicts(store: Store, labels: DataFrame) -> DataFrame:
    """Remove offers labelled as non-matches, and add labelled matches from the hotel's province.

    Returns each hotel whose links change, with the action taken and its new first offer.
    """
    legacy = uses_legacy_rules(store)
    masters, listings = materialize_all(
        with_name_key(store[CLEAN_MASTERS].read()).select(
            "id", *NAME_GROUP, *MASTER_COLUMNS
        ),
        with_name_key(store[CLEAN_LISTINGS].read()).select(OFFER_INPUT_COLUMNS),
    )
    overrides = materialize(
        _find_link_overrides(get_latest_labels(labels), masters, listings, legacy)
    )
    override_counts = overrides.groupBy("id").agg(
        F.count_if("is_match").alias("n_added"),
        F.count_if(~F.col("is_match")).alias("n_removed"),
    )
    affected_masters = materialize(masters.join(override_counts, "id"))

    matchable_masters = (
        affected_masters if legacy else named(affected_masters)
    ).select("id", *NAME_GROUP)
    retained_links = many_to_many_join(listings, matchable_masters, NAME_GROUP).join(
        overrides, ["id", *LISTING_KEY], "anti"
    )
    added_links = salted_join(
        overrides.where("is_match").drop("is_match"), listings, LISTING_KEY
    )
    offers = with_value_for_money(
        materialize(retained_links.unionByName(added_links)),
        store[SERVICE_SCORES].read(),
    )
    summaries = aggregate_offers(offers, legacy, by=["id"])
    hotels = materialize(
        zero_for_missing_numbers(affected_masters).join(summaries, "id", "left")
    )
    rebuilt_hotels = hotels.where("n_offers > 0").withColumnRenamed("name_key", "name")
    store[CATALOG].patch(to_catalog_rows(rebuilt_hotels), retract=hotels)
    return hotels.selectExpr(
        "id",
        """CASE WHEN n_offers IS NULL THEN 'deleted' WHEN n_offers + n_removed = n_added THEN 'inserted'
                ELSE 'updated' END AS action""",
        "n_added",
        "n_removed",
        "provider",
        "price",
        "rank",
        "zeroifnull(n_offers) AS n_offers",
    )


def merge_duplicates(store: Store) -> DataFrame:
    """Deduplicate masters by name group and street, keeping the lowest id and redirecting the others.

    The survivor takes each attribute from the lowest id with a valid value. Returns every merged master
    with its survivor. The masters are written last, so a retry after a failure finds the same duplicates.
    """
    masters = store[CLEAN_MASTERS].read()
    attributes = clean_hotel_attributes()
    dedup_key = [*NAME_GROUP, "street_key"]
    keyed_masters = named(with_name_key(masters)).withColumn(
        "street_key", street_key("address")
    )
    keyed_masters = materialize(
        keyed_masters.where("street_key IS NOT NULL").select(
            "id", *dedup_key, *attributes
        )
    )
    attribute_aggs = (
        F.min_by(name, F.struct(F.isnull(value), "id")).alias(name)
        for name, value in attributes.items()
    )
    groups = keyed_masters.groupBy(dedup_key).agg(
        F.count("*").alias("count"), F.min("id").alias("survivor_id"), *attribute_aggs
    )
    groups = materialize(groups.where("count > 1"))
    merged = salted_join(
        keyed_masters.drop(*attributes), groups, dedup_key, counts=groups
    )
    merged = materialize(merged.select("id", "survivor_id", *attributes))
    survivors = merged.where("id = survivor_id").drop("survivor_id")
    duplicates = merged.where("id <> survivor_id").select("id", "survivor_id")

    def deduplicate_table(layout: TableLayout, survivor_values: DataFrame) -> None:
        df = store[layout].read()
        store[layout].patch(
            df.drop(*attributes).join(survivor_values, "id").select(df.columns),
            retract=duplicates,
        )

    _upsert_redirects(store, duplicates)
    deduplicate_table(CATALOG, zero_for_missing_numbers(survivors))
    deduplicate_table(CLEAN_MASTERS, survivors)
    return merged


def _find_link_overrides(
    labels: DataFrame, masters: DataFrame, listings: DataFrame, legacy: bool
) -> DataFrame:
    """Return the labelled same-province pairs whose label disagrees with name matching."""
    master_keys = masters.selectExpr("id", "province_id", "name_key AS master_key")
    pairs = salted_join(
        labels.withColumnRenamed("master_id", "id"), master_keys, ["id"]
    )
    pairs = salted_join(pairs, listings, [*LISTING_KEY, "province_id"], costly=True)
    is_name_match = (F.col("name_key") == F.col("master_key")) & (
        (F.col("name_key") != "") | F.lit(legacy)
    )
    return pairs.where(F.col("is_match") != is_name_match.eqNullSafe(True)).select(
        "id", *LISTING_KEY, "is_match"
    )


def _upsert_redirects(store: Store, redirects: DataFrame) -> None:
    """Upsert redirects, and repoint existing ones whose target has now been merged into another master."""
    table = store[REDIRECTS]
    if table.exists():
        repointed = salted_join(
            table.read().toDF("id", "via"),
            redirects.toDF("via", "survivor_id"),
            ["via"],
        )
        redirects = redirects.unionByName(repointed.drop("via"))
    table.patch(redirects)
