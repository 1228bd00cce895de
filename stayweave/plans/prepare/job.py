"""The prepare job, which builds five stored tables from the raw sources."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.plans.prepare import enrich
from stayweave.plans.prepare.service import build_service_table
from stayweave.session import run_concurrently
from stayweave.sources.raw import SOURCE_TABLES, Sources
from stayweave.sources.schemas import LISTING_KEY
from stayweave.sources.store import TableLayout, Store

CLEAN_LISTINGS = TableLayout("clean_listings", LISTING_KEY)
CLEAN_MASTERS = TableLayout("clean_masters", ["id"])
SERVICE_SCORES = TableLayout("service_scores", ["hotel_id"])
PROVINCE_DIM = TableLayout("province_dim", ["province_id"])
PROVIDER_DIM = TableLayout("provider_dim", ["domain_id"])
PREPARED_TABLES = (
    CLEAN_LISTINGS,
    CLEAN_MASTERS,
    SERVICE_SCORES,
    PROVINCE_DIM,
    PROVIDER_DIM,
)


def prepare(sources: Sources, store: Store, run: int | None = None) -> None:
    """Upsert the five prepared tables concurrently. Rows are never deleted.

    If the scheduler passes a ``run`` number, a restarted run skips the tables it has already
    written, and each clean listing records the run that produced it in ``last_run``.
    """
    sources.require(*SOURCE_TABLES, "locality_aliases")
    tables = [
        (CLEAN_LISTINGS, lambda: with_last_run(enrich.clean_listings(sources), run)),
        (CLEAN_MASTERS, lambda: clean_masters(sources)),
        (SERVICE_SCORES, lambda: build_service_table(sources)),
        (PROVINCE_DIM, lambda: enrich.get_province_names(sources.provinces)),
        (PROVIDER_DIM, lambda: enrich.get_provider_names(sources.providers)),
    ]

    def upsert(layout: TableLayout, build: Callable[[], DataFrame]) -> None:
        if not store[layout].holds(run):
            store[layout].upsert(build(), run)

    run_concurrently(store.spark, *(partial(upsert, *table) for table in tables))


def clean_masters(sources: Sources) -> DataFrame:
    """Return the masters with a non-null ``province_id``, which matching requires."""
    return sources.masters.where("province_id IS NOT NULL")


def with_last_run(df: DataFrame, run: int | None) -> DataFrame:
    """Add ``last_run``, used to identify stale rows that a later refresh no longer produces."""
    return df.withColumn("last_run", F.lit(run).cast("int"))


def classify_upsert_outcomes(
    before: DataFrame, after: DataFrame, run: int
) -> DataFrame:
    """Return the clean listings after ``run``, each with its upsert ``outcome``."""
    row_values = F.struct(*enrich.CLEAN_LISTING_COLUMNS)
    previous_rows = before.select(*LISTING_KEY, row_values.alias("earlier"))
    outcome = (
        F.when(F.isnull("earlier"), "inserted")
        .when(~F.col("last_run").eqNullSafe(run), "retained")
        .when(row_values == F.col("earlier"), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(previous_rows, LISTING_KEY, "left")
    return joined.select(*enrich.CLEAN_LISTING_COLUMNS, outcome.alias("outcome"))
