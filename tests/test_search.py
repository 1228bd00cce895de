"""Test search pagination and JSON responses. All hotels and requests are synthetic."""

import json
from pathlib import Path

import pytest

from stayweave.plans.catalog.job import CATALOG, create_refreshed_store
from stayweave.plans.catalog.steps import collect_offers
from stayweave.plans.search import pages, queries, requests, steps
from stayweave.session import configured
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import SchemaError
from stayweave.specs import load_specification
from tests import tables
from tests.support import (
    create_duckdb_connection,
    plan_of,
    recorded_writes,
    collect_sorted_rows,
)

IDS = [f"h{number:02}" for number in range(1, 13)]


@pytest.fixture(scope="module")
def twelve_hotels(spark, tmp_path_factory):
    """Return a store with twelve hotels in descending rank order, with the fifth and sixth tied."""
    hotels = list(enumerate(IDS, start=1))
    rows_by_table = {
        "provinces": tables.PROVINCES,
        "providers": tables.PROVIDERS,
        "masters": [tables.master(name, name) for name in IDS],
        "listings": [
            tables.listing(name, (1, -number), name) for number, name in hotels
        ],
        "prices": [
            tables.price((1, -number), 1e5 * (number - (number == 6)))
            for number, _ in hotels
        ],
        "amenities": [tables.amenities(name, 1, 1, 1, 1) for name in IDS],
        "quality": [tables.quality(name, 8, 8) for name in IDS],
    }
    data_dir = tables.write(tmp_path_factory.mktemp("paging"), rows_by_table)
    return create_refreshed_store(Sources.from_files(spark, data_dir))


def collect_positions_and_ids(page_df):
    return [(row.position, row.id) for row in page_df.collect()]


@pytest.mark.parametrize("deepest_top_k", [1000, 0])
def test_pagination_has_no_overlaps_or_gaps(twelve_hotels, monkeypatch, deepest_top_k):
    monkeypatch.setattr(pages, "_DEEPEST_TOP_K", deepest_top_k)
    results = [
        collect_positions_and_ids(pages.search(twelve_hotels, " HÀ NỘI", page))
        for page in (0, 1, 2, 3, 2**31 - 1)
    ]
    expected = list(enumerate(IDS, start=1))
    assert results == [expected[:5], expected[5:10], expected[10:], [], []]


def test_search_uses_partition_pruning_and_top_k_sort(spark, twelve_hotels):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(pages.search(twelve_hotels, "Hà Nội", 1))
    assert "ha noi" in plan.partition("PartitionFilters")[2].partition("]")[0]
    assert "TakeOrderedAndProject(limit=10, offset=5" in plan


@pytest.mark.parametrize("key, page", [(None, 0), ("ha noi", None), ("ha noi", -1)])
def test_search_rejects_invalid_arguments(twelve_hotels, key, page):
    with pytest.raises(ValueError):
        pages.search(twelve_hotels, key, page)


def test_search_rejects_catalog_with_missing_result_column(twelve_hotels, store):
    store[CATALOG].overwrite(twelve_hotels[CATALOG].read().drop("review"))
    with pytest.raises(SchemaError, match="review"):
        pages.search(store, "ha noi", 0)


def test_cached_hotels_serves_searches_and_unpersists_on_exit(twelve_hotels):
    with pages.cached_hotels(twelve_hotels) as hotels:
        last_page = pages.find_page(hotels, "ha noi", 2)
        assert "InMemory" in plan_of(last_page)
        assert collect_positions_and_ids(last_page) == [(11, "h11"), (12, "h12")]
    assert not hotels.is_cached


def test_exported_pages_match_search_json(twelve_hotels):
    for _ in range(2):
        export_dir = Path(pages.export_pages(twelve_hotels))
    files = export_dir.glob("province=ha noi/*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    bodies = sorted((record["page"], record["body"]) for record in records)
    assert bodies == [
        (page, pages.search_json(twelve_hotels, "Hà Nội", page)) for page in range(3)
    ]
    assert pages.search_json(twelve_hotels, "nowhere", 0) == "[]"


def test_offers_are_sorted_and_rendered_only_for_requested_pages(
    twelve_hotels, make_sources, monkeypatch
):
    captured_dfs, original = [], pages.rendered_pages
    monkeypatch.setattr(
        requests,
        "rendered_pages",
        lambda *args: captured_dfs.append(args[0]) or original(*args),
    )
    requests_df = make_sources(requests=[tables.make_request(1, "ha noi", 2)]).requests
    with recorded_writes() as written:
        assert collect_sorted_rows(
            requests.answer_requests(requests_df, twelve_hotels), "hotel_ids"
        ) == [(IDS[10:],)]
    assert not any({"json", "suggest"} & set(df.columns) for df in written)
    assert collect_sorted_rows(*captured_dfs, "id") == [("h11",), ("h12",)]


@pytest.mark.parametrize("step", [steps.search_batch, collect_offers])
def test_steps_skip_offer_list_aggregation_when_not_in_output(spark, tmp_path, step):
    with recorded_writes() as written:
        result = step(spark, tables.write(tmp_path, tables.make_worked_example()))
    assert not any(
        "collect_list(struct(unpriced" in plan_of(df) for df in [*written, result]
    )


def test_preview_search_pushes_down_province_filter(spark, tmp_path):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(
            steps.search(
                spark, tables.write(tmp_path, tables.make_worked_example()), "Lâm Đồng"
            )
        )
    assert "EqualTo(province_id,2)" in plan and "collect_list(struct(unpriced" in plan


@pytest.fixture(scope="module")
def stated(odd_dir):
    connection = create_duckdb_connection(odd_dir)
    return (
        lambda name: connection.sql(load_specification(name))
        .to_arrow_table()
        .to_pylist()
    )


@pytest.fixture(scope="module")
def assert_describes(stated):
    records_by_id = {hotel["id"]: hotel for hotel in stated("conform_record")}

    def assert_hotels_match_spec(hotels, ids):
        expected = [
            {**records_by_id[key], "rank": pytest.approx(records_by_id[key]["rank"])}
            for key in ids
        ]
        assert hotels == expected
        assert all(list(hotel) == pages.RESULT_FIELDS for hotel in hotels)

    return assert_hotels_match_spec


def test_search_responses_match_spec(spark, odd_dir, stated, assert_describes):
    responses = collect_sorted_rows(queries.answer_search_requests(spark, odd_dir))
    assert [row[:3] for row in responses] == sorted(
        tuple(row.values()) for row in stated("search_batch")
    )
    for _, status, ids, body in responses:
        if status == "ok":
            assert_describes(json.loads(body), ids)
        else:
            assert body is None


def test_exported_pages_match_spec(spark, odd_dir, stated, assert_describes):
    exported = collect_sorted_rows(queries.export_search_pages(spark, odd_dir))
    assert [row[:3] for row in exported] == sorted(
        tuple(row.values()) for row in stated("paginate")
    )
    for _, _, ids, n_offers, body in exported:
        hotels = json.loads(body)
        assert_describes(hotels, ids)
        assert n_offers == sum(len(hotel["suggest"]) for hotel in hotels)


def test_json_export_round_trips_every_hotel(spark, odd_dir, stated, assert_describes):
    hotels = [
        json.loads(text)
        for _, text in collect_sorted_rows(steps.json_export(spark, odd_dir))
    ]
    assert_describes(hotels, sorted(hotel["id"] for hotel in stated("conform_record")))
