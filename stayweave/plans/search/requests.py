"""Batch processing of logged search requests."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.keys import search_key
from stayweave.operators.joins import salted_join
from stayweave.plans.catalog.job import read_catalog
from stayweave.plans.search.pages import (
    EMPTY_BODY,
    PAGE_KEY,
    page_places,
    rendered_pages,
)
from stayweave.session import run_concurrently
from stayweave.sources.scratch import materialize
from stayweave.sources.store import TableLayout, Store

SEARCH_ANSWERS = TableLayout("search_answers", ["request_id"])

REQUESTED_PAGE_KEY = ["normalized_key", "page"]


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``normalized_key``. Rows sharing a request ID are assumed identical."""
    return with_normalized_key(requests.distinct())


def with_normalized_key(requests: DataFrame) -> DataFrame:
    """Add ``normalized_key``, the search key normalized to the format of province names."""
    return requests.withColumn("normalized_key", search_key("search_key"))


def is_well_formed() -> Column:
    """Return a predicate for requests with a search key and a non-negative page. It is never null."""
    return F.expr("search_key IS NOT NULL AND page IS NOT NULL AND page >= 0")


def answers(requests: DataFrame, places: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``status``, ``hotel_ids`` and JSON ``body`` for each deduplicated request.

    Only requested pages are rendered, once each. ``requests`` is scanned twice.
    """
    requested_pages = requests.select(REQUESTED_PAGE_KEY).distinct().toDF(*PAGE_KEY)
    return with_pages(
        requests,
        rendered_pages(places.join(requested_pages, PAGE_KEY, "semi"), catalog),
    )


def with_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Join requests to their pages, returning ``status``, ``hotel_ids`` and, if present, ``body``.

    The join is salted because requests are heavily skewed towards the capital's first page.
    """
    is_valid = is_well_formed()
    defaults = {"hotel_ids": F.array(), "body": F.lit(EMPTY_BODY)}
    content_cols = [name for name in defaults if name in pages.columns]
    pages_by_key = pages.selectExpr("province AS normalized_key", "page", *content_cols)
    return salted_join(requests, pages_by_key, REQUESTED_PAGE_KEY, "left").select(
        "request_id",
        F.when(is_valid, "ok").otherwise("rejected").alias("status"),
        *(
            F.when(is_valid, F.coalesce(name, defaults[name])).alias(name)
            for name in content_cols
        ),
    )


def answer_requests(requests: DataFrame, store: Store) -> DataFrame:
    """Answer all requests from one catalog snapshot, upsert the answers and return the stored table."""
    catalog = read_catalog(store)
    unique_requests, positions = run_concurrently(
        store.spark,
        partial(materialize, deduplicate_requests(requests)),
        partial(page_places, catalog),
    )
    return (
        store[SEARCH_ANSWERS]
        .upsert(answers(unique_requests, positions, catalog))
        .read()
    )
