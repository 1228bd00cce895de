"""The match job, which publishes the catalogue, and the refresh entry point for schedulers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.functions.formats import offer_as_map, offer_as_struct
from stayweave.operators.joins import salted_join
from stayweave.plans.catalog.offers import (
    CATALOG_COLUMNS,
    PostProcessor,
    build_catalog_from_sources,
    select_catalog_masters,
    consolidate,
)
from stayweave.plans.matching.names import NAME_GROUP, with_name_key
from stayweave.plans.prepare.job import (
    CLEAN_LISTINGS,
    CLEAN_MASTERS,
    PREPARED_TABLES,
    SERVICE_SCORES,
    prepare,
    with_last_run,
)
from stayweave.session import run_concurrently
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import SchemaError
from stayweave.sources.scratch import materialize
from stayweave.sources.store import TableLayout, Store

CATALOG = TableLayout("catalog", ["id"], partition_by="province")


def publish_catalog(store: Store, run: int | None = None, legacy: bool = False) -> None:
    """Match the stored prepared tables and upsert the catalogue, all provinces in one commit.

    With ``legacy``, empty name keys match each other and prices are compared as strings.
    """
    masters = select_catalog_masters(store[CLEAN_MASTERS].read(), legacy)
    listings = with_name_key(store[CLEAN_LISTINGS].read())
    hotels = consolidate(masters, listings, store[SERVICE_SCORES].read(), legacy)
    store[CATALOG].noting(kept_by="refresh", legacy=legacy).upsert(
        to_catalog_rows(hotels, run), run
    )


def refresh(
    sources: Sources, store: Store, run: int | None = None, legacy: bool = False
) -> None:
    """Run the prepare job, then publish the catalogue. After a failure, retry with the same arguments."""
    prepare(sources, store, run)
    publish_catalog(store, run, legacy)


def republish_groups(
    store: Store,
    groups: DataFrame,
    masters: DataFrame,
    listings: DataFrame,
    service: DataFrame,
    finish: PostProcessor | None = None,
    **metadata: object,
) -> DataFrame:
    """Rebuild only the hotels in the given name groups, deleting those with no remaining offers.

    ``listings`` must contain all clean listings of those groups with their name keys, but may omit columns
    that ``finish`` adds. Reuses the catalogue's ``legacy`` setting. Returns the ids of the affected hotels.
    """
    target_groups = groups.select(NAME_GROUP).distinct()
    legacy = uses_legacy_rules(store)
    matchable_masters = select_catalog_masters(masters, legacy)
    affected_masters = materialize(
        salted_join(matchable_masters, target_groups, NAME_GROUP, "semi", grouped=True)
    )
    hotels = to_catalog_rows(
        consolidate(affected_masters, listings, service, legacy, finish)
    )
    store[CATALOG].noting(**metadata).patch(hotels, retract=affected_masters)
    return affected_masters.select("id")


def uses_legacy_rules(store: Store) -> bool:
    """Return whether the stored catalogue was last published with ``legacy``."""
    return bool(store[CATALOG].notes().get("legacy"))


def copy_store(source: Store, target: Store) -> None:
    """Copy the prepared tables and the catalogue so that later runs can continue in ``target``."""

    def copy_table(layout: TableLayout) -> None:
        table = source[layout]
        target[layout].noting(**table.notes()).overwrite(table.read(), table.last_run())

    run_concurrently(
        source.spark,
        *(partial(copy_table, layout) for layout in (*PREPARED_TABLES, CATALOG)),
    )


def read_catalog(store: Store) -> DataFrame:
    """Read the catalogue with its offers as structs. Raises ``SchemaError`` if a column is missing."""
    catalog = store[CATALOG].read()
    missing_columns = [
        column for column in CATALOG_COLUMNS if column not in catalog.columns
    ]
    if missing_columns:
        raise SchemaError(
            f"table {CATALOG.name} lacks column {', '.join(missing_columns)}"
        )
    return catalog.withColumn("suggest", F.transform("suggest", offer_as_struct))


def create_refreshed_store(sources: Sources, legacy: bool = False) -> Store:
    """Create a temporary store and populate it with one refresh."""
    store = Store.temporary(sources.spark)
    refresh(sources, store, legacy=legacy)
    return store


def create_published_store(sources: Sources) -> Store:
    """Create a temporary store with only the catalogue, built in one query plan without prepared tables."""
    store = Store.temporary(sources.spark)
    store[CATALOG].overwrite(to_catalog_rows(build_catalog_from_sources(sources)))
    return store


def to_catalog_rows(hotels: DataFrame, run: int | None = None) -> DataFrame:
    """Convert consolidated hotels to the schema of the stored catalogue."""
    df = hotels.select(CATALOG_COLUMNS).withColumn(
        "suggest", F.transform("suggest", offer_as_map)
    )
    return with_last_run(df, run)
