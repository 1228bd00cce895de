"""Test the streaming jobs per micro-batch, including late data and crash recovery. All data is synthetic."""

import json
from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stayweave.plans.catalog.job import refresh
from stayweave.plans.pricing.daily import price_quotes
from stayweave.session import configured
from stayweave.sources.raw import Sources
from stayweave.sources.store import Table
from stayweave.streaming import crawls, searches
from stayweave.streaming.plumbing import handle_batches, read_stream
from stayweave.streaming.replay import Replay
from tests import tables
from tests.support import collect_sorted_rows
from tests.tables import at, listing, price, make_request, review


class StreamingJobHarness:
    """Writes input files and runs a streaming job until it has processed them."""

    def __init__(self, spark, base_dir, monkeypatch):
        self._spark = spark
        self._folder = base_dir
        self._monkeypatch = monkeypatch
        self._numbers = count()

    def stream(self, table):
        (self._folder / table).mkdir()
        return read_stream(self._spark, str(self._folder / table), table)

    def run(self, job, **rows_by_table):
        for table, rows in rows_by_table.items():
            file = self._folder / table / f"{next(self._numbers)}.parquet"
            pq.write_table(tables.to_arrow(table, rows), file)
        job.trigger(availableNow=True).start().awaitTermination()

    def crash_and_restart(self, job, **rows_by_table):
        """Fail the job after the batch's first table commit but before its checkpoint, then restart it."""

        def commit_then_fail(*args, commit=Table._commit):
            commit(*args)
            raise InterruptedError

        with self._monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException
        ):
            patcher.setattr(Table, "_commit", commit_then_fail)
            self.run(job, **rows_by_table)
        self.run(job)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return StreamingJobHarness(spark, tmp_path, monkeypatch)


def test_late_price_updates_lowest_price_but_not_current_price(feed, store):
    job = crawls.maintain_latest_prices(feed.stream("prices"), store)
    feed.run(job, prices=[price((1, 1), 900.0, at(20))])
    feed.crash_and_restart(job, prices=[price((1, 1), 400.0, at(25), night=19)])
    latest_prices = store[crawls.LATEST_PRICES].read()
    assert collect_sorted_rows(
        latest_prices, "current_price", "crawled_at", "lowest_price"
    ) == [(900.0, at(20), 400.0)]


def test_reviews_are_not_double_counted_after_restart(feed, store):
    job = crawls.maintain_review_counts(feed.stream("reviews"), store)
    feed.run(job, reviews=[review((1, 1), 7), review((1, 2), None)])
    feed.crash_and_restart(
        job, reviews=[review((1, 1), 7), review((1, 1), 8, crawled_at=at(5))]
    )
    assert collect_sorted_rows(store[crawls.REVIEW_COUNTS].read()) == [
        (1, 1, 3, 2, at(20)),
        (1, 2, 0, 0, at(20)),
    ]


def test_listing_links_use_latest_crawl_with_address(feed, example, store):
    job = crawls.maintain_listing_links(feed.stream("listings"), example, store)
    late = listing("1", (1, 1), "X", crawled_at=at(5))
    no_address = listing("1", (1, 1), "Y", None, at(30))
    for batch, expected_masters in [
        ([listing("1", (1, 1), "Hotel Hoa Sen", crawled_at=at(10))], [("100",)]),
        ([late, no_address], [("100",)]),
        ([listing("1", (1, 1), "Ho Guom Inn", crawled_at=at(11))], [("103",)]),
        ([listing("1", (1, 1), "Ho Guom Inn", "Nowhere", at(12))], []),
    ]:
        feed.run(job, listings=batch)
        assert (
            collect_sorted_rows(store[crawls.LISTING_LINKS].read(), "master_id")
            == expected_masters
        )


def test_best_offer_is_replaced_when_its_price_increases(feed, example, store):
    job = crawls.maintain_best_offers(feed.stream("prices"), example, store)
    feed.run(job, prices=[price((1, 11), 500.0), price((2, 21), 600.0)])
    feed.crash_and_restart(job, prices=[price((1, 11), 700.0, at(21))])
    best_offers = store[crawls.BEST_OFFERS].read()
    assert collect_sorted_rows(
        best_offers, "master_id", "price", "domain_id", "n_offers"
    ) == [("100", 600.0, 2, 2)]


def test_first_prices_are_independent_of_stream_arrival_order(feed, store):
    job = crawls.maintain_first_prices(
        feed.stream("listings"), feed.stream("prices"), store
    )
    table = store[crawls.FIRST_PRICES]
    feed.run(
        job,
        prices=[price((1, 1), 300.0, at(12)), price((1, 1), 100.0, at(22, seconds=1))],
    )
    feed.run(
        job,
        listings=[listing("1", (1, 1), "Sen", crawled_at=at(day)) for day in (10, 20)],
    )
    assert collect_sorted_rows(table.read(), "crawled_at", "price") == [
        (at(10), 300.0),
        (at(20), None),
    ]
    feed.crash_and_restart(
        job, prices=[price((1, 1), 800.0, at(10)), price((1, 1), 50.0, at(19))]
    )
    assert collect_sorted_rows(table.read(), "crawled_at", "price") == [
        (at(10), 800.0),
        (at(20), None),
    ]


def test_prices_far_outside_crawl_windows_are_filtered_before_join(
    make_sources, monkeypatch
):
    sources = make_sources(
        listings=[listing("1", (1, 1), "Sen", crawled_at=at(day)) for day in (1, 26)],
        prices=[
            price((1, n), 100.0 + day, at(day))
            for n in range(10)
            for day in range(3, 31)
        ],
    )
    join_inputs = []
    original_join = crawls.overlapping
    monkeypatch.setattr(
        crawls,
        "overlapping",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    crawls_df = sources.listings.select("domain_id", "domain_hotel_id", "crawled_at")
    actual_df = crawls.first_prices(
        crawls_df, price_quotes(sources.prices), timedelta(hours=48)
    )
    assert collect_sorted_rows(actual_df, "crawled_at", "price") == [
        (at(1), 103.0),
        (at(26), 126.0),
    ]
    assert len(collect_sorted_rows(*join_inputs)) <= 8


def test_search_requests_are_processed_exactly_once(feed, example, store):
    refresh(example, store)
    job = searches.maintain_search_answers(feed.stream("requests"), store)
    feed.run(job, requests=[make_request(1, "Hà Nội"), make_request(2, None)])
    feed.crash_and_restart(
        job, requests=[make_request(1, "Hà Nội"), make_request(3, "Huế")]
    )
    first, *others = collect_sorted_rows(store[searches.LIVE_ANSWERS].read())
    assert (
        first[:3] == (1, "ok", ["100"])
        and json.loads(first[3])[0]["price"] == "950,000"
    )
    assert others == [(2, "rejected", None, None), (3, "ok", [], "[]")]


def test_late_searches_are_counted_in_their_event_time_window(feed, example, store):
    job = searches.maintain_search_demand(
        feed.stream("requests"), example.provinces, store
    )
    feed.run(
        job,
        requests=[
            make_request(1, "Hà Nội"),
            make_request(2, None, requested_at=at(30)),
        ],
    )
    late = make_request(3, "ha noi", page=2, requested_at=at(20, minutes=59))
    feed.crash_and_restart(job, requests=[make_request(1, "Hà Nội"), late])
    assert collect_sorted_rows(store[searches.SEARCH_DEMAND].read()) == [
        ("", at(30), 1, 1),
        ("ha noi", at(20), 2, 1),
    ]


def test_late_request_merges_two_sessions(feed, store):
    job = searches.maintain_sessions(feed.stream("requests"), store)
    feed.run(
        job,
        requests=[
            make_request(1, "Huế"),
            make_request(2, "HUE", 3, requested_at=at(20, minutes=60)),
        ],
    )
    assert store[searches.SEARCH_SESSIONS].read().count() == 2
    feed.crash_and_restart(
        job, requests=[make_request(3, None, -1, requested_at=at(20, minutes=30))]
    )
    assert collect_sorted_rows(store[searches.SEARCH_SESSIONS].read()) == [
        (1, at(20), at(20, minutes=60), 3, 1, 3)
    ]


def test_replay_delivers_rows_exactly_once_with_late_arrivals(spark, odd_dir, store):
    sources = Sources.from_files(spark, odd_dir)
    batches = []
    replay = Replay(sources)

    def record_batch(batch_df, _):
        batches.append(collect_sorted_rows(batch_df, "crawled_at"))

    with configured(spark, {"spark.sql.shuffle.partitions": "500"}):
        replay.run(
            handle_batches(
                replay.stream("reviews"), store, crawls.REVIEW_COUNTS, record_batch
            )
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    first, second, last = batches
    assert sorted(first + second + last) == collect_sorted_rows(
        sources.reviews, "crawled_at"
    )
    assert min(last) < max(first) < min(second)


def test_stream_uses_rocksdb_state_store_and_fails_on_missing_column(
    spark, store, tmp_path
):
    input_dir = tmp_path / "inbox"
    prices = tables.to_arrow("prices", [price((1, 1), 500.0), price((1, 2), None)])
    input_dir.mkdir()
    stream = read_stream(spark, str(input_dir), "prices")
    job = crawls.maintain_latest_prices(stream, store).trigger(availableNow=True)
    pq.write_table(prices, input_dir / "whole.parquet")
    query = job.start()
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    pq.write_table(
        prices.drop_columns("final_amount_min"), input_dir / "narrow.parquet"
    )
    with pytest.raises(
        StreamingQueryException,
        match="prices lacks column final_amount_min in .*narrow",
    ):
        job.start().awaitTermination()
