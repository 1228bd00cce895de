"""Ranking and pagination of hotel search results within each province."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions.keys import search_key
from stayweave.operators.ordering import with_position
from stayweave.plans.catalog.job import read_catalog
from stayweave.plans.catalog.offers import CATALOG_COLUMNS
from stayweave.sources.store import TableLayout, Store

# Search result fields, in the order they are returned to clients.
RESULT_FIELDS = [
    "id",
    "provider",
    "name",
    "address",
    "price",
    "rank",
    "review",
    "star_number",
    "overall_score",
    "checkin_time",
    "checkout_time",
    "suggest",
]
RANKING_COLUMNS = ["province", "id", "rank"]
PAGE_KEY = ["province", "page"]
EMPTY_BODY = "[]"

PAGE_EXPORT = TableLayout(
    "search_pages",
    partition_by="province",
    file_format="json",
    options={"mode": "FAILFAST"},
)

# Pages ending at or before this position use a top-k query, where each task keeps only its top k rows.
_DEEPEST_TOP_K = 1000


def is_priced() -> Column:
    """Return a predicate for catalog rows that have a price."""
    return F.col("price") != rules.NO_PRICE


def is_complete() -> Column:
    """Return a predicate for catalog rows with no null columns. ``suggest`` is never null, so it is skipped."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in CATALOG_COLUMNS if name != "suggest"
        )
    )


def searchable(catalog: DataFrame) -> DataFrame:
    """Filter to priced, complete hotels. This runs before pagination so that pages have no gaps."""
    return catalog.where(is_priced() & is_complete())


def best_value_first() -> list[Column]:
    """Return ascending sort keys that order results by highest rounded ``rank``, then by ``id``."""
    return [-F.round("rank", rules.RANK_DECIMALS), F.col("id")]


def with_page(hotels: DataFrame, within: tuple[str, ...] = ("province",)) -> DataFrame:
    """Add a 1-based ``position`` and 0-based ``page``, without sorting each province in a single task."""
    page = F.expr(f"int((position - 1) div {rules.PAGE_SIZE})")
    return with_position(hotels, within, best_value_first()).withColumn("page", page)


def result_json() -> Column:
    """Serialize a hotel's result fields as the JSON object returned to clients."""
    return F.to_json(F.struct(*RESULT_FIELDS))


def split_payload(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the catalog into the ranking columns of searchable hotels and the result payload keyed by ``id``.

    The sort shuffles only the ranking columns. Offers are read and rendered last, for the requested pages.
    """
    return searchable(catalog).select(RANKING_COLUMNS), catalog.select(RESULT_FIELDS)


def page_places(catalog: DataFrame) -> DataFrame:
    """Return the ``RANKING_COLUMNS``, ``position`` and ``page`` of every searchable hotel."""
    ranking, _ = split_payload(catalog)
    return with_page(ranking)


def join_payload(places: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join the result fields back onto ranked hotels."""
    _, payload = split_payload(catalog)
    return places.join(payload.drop("rank"), "id")


def rendered_pages(places: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate ranked hotels into pages with ``hotel_ids``, ``n_offers`` and a JSON ``body``."""
    hotel = F.struct("position", "id", result_json().alias("json"))
    pages = (
        join_payload(places, catalog)
        .groupBy(PAGE_KEY)
        .agg(
            F.sort_array(F.collect_list(hotel)).alias("hotels"),
            F.sum(F.size("suggest")).alias("n_offers"),
        )
    )
    body_expr = "concat('[', array_join(hotels.json, ','), ']') AS body"
    return pages.selectExpr(*PAGE_KEY, "hotels.id AS hotel_ids", "n_offers", body_expr)


def group_into_pages(places: DataFrame) -> DataFrame:
    """Aggregate ranked hotels into pages with only their ordered ``hotel_ids``."""
    sorted_hotels = F.sort_array(F.collect_list(F.struct("position", "id")))
    return places.groupBy(PAGE_KEY).agg(sorted_hotels["id"].alias("hotel_ids"))


def find_page(catalog: DataFrame, key: str, page: int) -> DataFrame:
    """Return one page of sorted results for the province matching ``key``. Pages are 0-based."""
    if key is None or page is None or page < 0:
        raise ValueError("a search needs a key and a page of 0 or more")
    province_hotels = in_province(catalog, key)
    offset = page * rules.PAGE_SIZE
    if offset + rules.PAGE_SIZE <= _DEEPEST_TOP_K:
        sort_keys = best_value_first()
        position = (
            F.row_number().over(Window.partitionBy("province").orderBy(sort_keys))
            + offset
        )
        page_hotels = (
            searchable(province_hotels)
            .orderBy(sort_keys)
            .offset(offset)
            .limit(rules.PAGE_SIZE)
        )
        results = page_hotels.withColumn("position", position.cast("bigint"))
    else:
        results = join_payload(
            page_places(province_hotels).where(F.col("page") == page), province_hotels
        )
    return results.select("position", *RESULT_FIELDS).orderBy("position")


def in_province(catalog: DataFrame, key: str) -> DataFrame:
    """Filter the catalog to the province matching a raw search key, reading only that partition."""
    return catalog.where(
        F.col("province") == normalize_province_key(catalog.sparkSession, key)
    )


def search(store: Store, key: str, page: int) -> DataFrame:
    """Return one page of results from the stored catalog."""
    return find_page(read_catalog(store), key, page)


def search_json(store: Store, key: str, page: int) -> str:
    """Return one page of results from the stored catalog as a JSON array."""
    hotels = search(store, key, page).select(result_json()).take(rules.PAGE_SIZE)
    return f"[{','.join(hotel[0] for hotel in hotels)}]"


@contextmanager
def cached_hotels(store: Store) -> Iterator[DataFrame]:
    """Cache the searchable hotels for repeated ``find_page`` calls and unpersist them on exit."""
    hotels = searchable(read_catalog(store)).cache()
    try:
        yield hotels
    finally:
        hotels.unpersist()


def export_pages(store: Store) -> str:
    """Overwrite the JSON Lines export of all pages, partitioned by province, and return its directory."""
    catalog = read_catalog(store)
    return (
        store[PAGE_EXPORT]
        .overwrite(rendered_pages(page_places(catalog), catalog))
        .folders()[0]
    )


def normalize_province_key(spark: SparkSession, key: str) -> str:
    """Normalize a search key. It is evaluated eagerly because partition pruning requires a constant."""
    return spark.sql("VALUES (0)").select(search_key(F.lit(key))).first()[0]
