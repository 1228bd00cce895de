"""Tests for the catalog jobs against a hand-computed example. All hotels are synthetic."""

import random
import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayweave.plans.catalog.corrections import (
    REDIRECTS,
    apply_verdicts,
    merge_duplicates,
)
from stayweave.plans.catalog.drill import run_interrupted_refresh
from stayweave.plans.catalog.feed import export_masters, read_master_feed
from stayweave.plans.catalog.incremental import LISTING_TOTALS, apply_batch
from stayweave.plans.catalog.job import (
    CATALOG,
    copy_store,
    publish_catalog,
    read_catalog,
    refresh,
)
from stayweave.plans.catalog.offers import CATALOG_COLUMNS, build_catalog_from_sources
from stayweave.plans.catalog.retire import retire_listings
from stayweave.plans.prepare import job as prepared
from stayweave.plans.pricing.daily import DAILY_PRICES, upsert_daily_prices
from stayweave.plans.search.pages import search, searchable
from stayweave.session import configured
from stayweave.sources.connector import ConnectorStore
from stayweave.sources.raw import Sources, get_built_in_aliases
from stayweave.sources.schemas import DATED_COLUMNS, SchemaError
from stayweave.sources.store import Table
from tests import tables
from tests.support import (
    assert_same_rows,
    plan_of,
    recorded_writes,
    collect_sorted_rows,
)
from tests.tables import at, make_label, listing, master, price, review

EXPECTED = [
    ("100", "hotel hoa sen", "alpha", "950,000", 1.0717, 2, 2),
    ("101", "mini hotel thong xanh", "alpha", "800,000", 0.8352, 0, 2),
    ("102", "bien xanh resort", "alpha", "2,000,000", 0.0, 0, 1),
    ("103", "ho guom inn", "alpha", "1,000,000", 0.0, 0, 1),
]
PREPARED = prepared.PREPARED_TABLES


def summarize_catalog(store):
    columns = [
        "id",
        "name",
        "provider",
        "price",
        F.round("rank", 4),
        "review",
        F.size("suggest"),
    ]
    return collect_sorted_rows(read_catalog(store), *columns)


def found(store, *search_keys):
    return [[row.id for row in search(store, key, 0).collect()] for key in search_keys]


def test_refresh_builds_expected_catalog_and_is_idempotent(example, store):
    refresh(example, store)
    assert summarize_catalog(store) == EXPECTED
    assert found(store, "Hà Nội", "lâm đồng", "Kiên Giang", "da lat") == [
        ["100"],
        ["101"],
        ["102"],
        [],
    ]
    assert store[CATALOG].read().where("id = '100'").first().suggest == [
        {"provider": "alpha", "price": "950,000", "url": "https://alpha.example/11"},
        {"provider": "beta", "price": "1,200,000", "url": ""},
    ]
    first_run = [collect_sorted_rows(store[layout].read()) for layout in PREPARED]
    assert list(map(len, first_run)) == [6, 5, 5, 3, 2]
    with recorded_writes() as written:
        refresh(example, store)
    assert len(written) == len([*PREPARED, CATALOG])
    assert [
        collect_sorted_rows(store[layout].read()) for layout in PREPARED
    ] == first_run
    assert summarize_catalog(store) == EXPECTED


def test_legacy_rules_compare_prices_as_strings_and_keep_misspelled_alias(
    spark, example, store
):
    refresh(
        example.replacing(locality_aliases=get_built_in_aliases(spark, legacy=True)),
        store,
        legacy=True,
    )
    expected_prices = [("100", "1,200,000"), ("101", "0"), ("103", "1,000,000")]
    assert collect_sorted_rows(read_catalog(store), "id", "price") == expected_prices
    assert found(store, "Hà Nội", "lâm đồng", "Kiên Giang") == [["100"], [], []]


def test_catalog_is_independent_of_row_order_and_partitioning(spark, odd_dir):
    sources = Sources.from_files(spark, odd_dir)
    shuffled = Sources(spark, lambda name: sources.table(name).repartition(3))
    assert_same_rows(
        *(
            build_catalog_from_sources(inputs).select(CATALOG_COLUMNS)
            for inputs in (shuffled, sources)
        )
    )


def test_offer_aggregation_and_urls_are_pruned_when_offers_are_not_selected(example):
    plan = plan_of(
        searchable(build_catalog_from_sources(example)).select("id", "rank", "n_offers")
    )
    assert "collect_list" not in plan and "url#" not in plan


def test_interrupted_refresh_hides_partial_writes_and_resumes(example, store):
    run_interrupted_refresh(example, store, run=1, stop_in=[prepared.SERVICE_SCORES])
    assert [store[layout].exists() for layout in PREPARED] == [
        True,
        True,
        False,
        True,
        True,
    ]
    committed_dirs = store[prepared.CLEAN_LISTINGS].folders()
    run_interrupted_refresh(example, store, run=1, stop_in=[CATALOG])
    (uncommitted_dir,) = store[CATALOG].obsolete_folders()
    assert 0 < len(list(Path(uncommitted_dir).glob("province=*"))) < 3
    assert not store[CATALOG].exists()
    refresh(example, store, run=1)
    assert summarize_catalog(store) == EXPECTED
    assert store[prepared.CLEAN_LISTINGS].folders() == committed_dirs


@pytest.fixture
def changing(make_sources):
    """Sources where one listing is renamed, then changes province; the other is priced before its first crawl."""
    return make_sources(
        provinces=tables.PROVINCES,
        providers=tables.PROVIDERS,
        masters=[master("sen", "Sen"), master("mai", "Mai"), master("far", "Mai", 2)],
        listings=[
            listing("1", (1, 1), "Sen", crawled_at=at(5)),
            listing("1", (1, 1), "Mai", crawled_at=at(15)),
            listing("2", (2, 1), "Mai", crawled_at=at(15)),
            listing("1", (1, 1), "Mai", "Lâm Đồng", at(25)),
        ],
        prices=[
            price((1, 1), 500.0, at(5)),
            price((2, 1), 700.0, at(5)),
            price((1, 1), 900.0, at(25)),
        ],
        reviews=[review((1, 1), 1, crawled_at=at(day)) for day in (5, 15, 25)],
    )


def test_batches_insert_update_and_delete_hotels_exactly_once(
    changing, store, monkeypatch
):
    first_batch, second_batch, third_batch = (
        changing.crawled(*bounds) for bounds in pairwise([None, at(10), at(20), None])
    )

    def collect_offers():
        return collect_sorted_rows(read_catalog(store), "id", "suggest.price", "review")

    apply_batch(first_batch, store, 1)
    assert collect_offers() == [("sen", ["500"], 1)]
    apply_batch(second_batch, store, 2)
    assert collect_offers() == [("mai", ["500", "700"], 2)]

    def fail_on_listing_totals(table, *args, original_patch=Table.patch, **kwargs):
        if table.layout == LISTING_TOTALS:
            raise InterruptedError
        return original_patch(table, *args, **kwargs)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Table, "patch", fail_on_listing_totals)
        apply_batch(third_batch, store, 3)
    for _ in range(2):
        apply_batch(third_batch, store, 3)
        assert collect_offers() == [("far", ["500"], 3), ("mai", ["700"], 0)]


def test_batch_writes_large_totals_once_and_only_changed_hotels(
    make_sources, store, as_if_huge
):
    names = ["sen", "mai", "lan"]
    sources = make_sources(
        provinces=tables.PROVINCES,
        masters=[master(name, name) for name in names],
        listings=[
            listing(str(n), (1, n), name, crawled_at=at(5))
            for n, name in enumerate(names)
        ],
        prices=[price((1, n), 500.0, at(5)) for n in range(3)]
        + [price((1, n), 400.0 + 100 * n, at(15)) for n in range(3)],
    )
    apply_batch(sources.crawled(before=at(10)), store, 1)
    with recorded_writes() as written:
        apply_batch(sources.crawled(since=at(10)), store, 2)
    assert sum("crawled_at" in df.columns for df in written) == 1
    assert set(
        collect_sorted_rows(
            store.spark.read.parquet(store[CATALOG].folders()[-1]), "id"
        )
    ) == {("sen",)}
    assert collect_sorted_rows(read_catalog(store), "id", "price") == [
        ("lan", "500"),
        ("mai", "500"),
        ("sen", "400"),
    ]


def test_retire_listings_deletes_stale_listings_and_is_idempotent(changing, store):
    refresh(changing, store)
    report = retire_listings(store, changing.listings, unseen_since=at(20))
    assert collect_sorted_rows(report) == [("mai", "deleted", 1, 0, "700", None)]
    assert (
        collect_sorted_rows(
            retire_listings(store, changing.listings, unseen_since=at(20))
        )
        == []
    )
    assert collect_sorted_rows(read_catalog(store), "id") == [("far",)]
    assert collect_sorted_rows(store[prepared.CLEAN_LISTINGS].read(), "hotel_id") == [
        ("1",)
    ]


def test_refreshed_store_keeps_legacy_rules_and_rejects_incremental_updates(
    make_sources, store
):
    sources = make_sources(
        provinces=tables.PROVINCES,
        masters=[master("blank", "()")],
        listings=[
            listing("1", (1, day), "()", crawled_at=at(day)) for day in (5, 20, 21)
        ],
        prices=[price((1, 5), 100.0), price((1, 20), 900.0), price((1, 21), 2000.0)],
    )
    refresh(sources, store, legacy=True)
    retire_listings(store, sources.listings, unseen_since=at(20))
    assert collect_sorted_rows(read_catalog(store), "id", "price") == [
        ("blank", "2,000")
    ]
    with pytest.raises(
        ValueError, match="not built by updates"
    ), recorded_writes() as written:
        apply_batch(sources.crawled(since=at(21)), store, 1)
    assert written == []


def test_sources_without_date_columns_require_undated_flag(spark, example, store):
    def read_undated_table(name):
        return example.table(name).drop(*DATED_COLUMNS.get(name, []))

    with pytest.raises(SchemaError, match="listings lacks column crawled_at"):
        refresh(Sources(spark, read_undated_table), store)
    refresh(Sources(spark, read_undated_table, undated=True), store)
    assert summarize_catalog(store) == EXPECTED
    with pytest.raises(SchemaError, match="crawled_at"):
        Sources(spark, read_undated_table, undated=True).crawled(since=at(5))


def test_province_filter_is_pushed_down_to_scan_before_name_normalization(
    spark, example, store
):
    prepared.prepare(example, store)
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), recorded_writes() as written:
        publish_catalog(store)
        scans = re.findall(r"FileScan.*clean_(?:masters|listings).*", plan_of(*written))
    assert scans and all("LessThanOrEqual(province_id,63)" in scan for scan in scans)


def test_upserting_new_date_does_not_rewrite_price_history(changing, store):
    upsert_daily_prices(changing.crawled(before=at(20)).prices, store)
    history_dirs = store[DAILY_PRICES].folders()
    with recorded_writes() as written:
        assert (
            upsert_daily_prices(changing.crawled(since=at(20)).prices, store).count()
            == 3
        )
    assert [df.count() for df in written] == [1] and store[DAILY_PRICES].folders()[
        :1
    ] == history_dirs


def test_jobs_run_after_migration_to_connector_store(spark, example, store, tmp_path):
    spark.sql(f"CREATE NAMESPACE moved LOCATION '{tmp_path}/moved'")
    connector_store = ConnectorStore(spark, "json", "moved", {"compression": "gzip"})
    refresh(example, store, run=1)
    copy_store(store, connector_store)
    assert connector_store[CATALOG].holds(1) and list(
        tmp_path.glob("moved/catalog__*/*/*.json.gz")
    )
    publish_catalog(connector_store, run=2)
    assert summarize_catalog(connector_store) == EXPECTED and found(
        connector_store, "Hà Nội"
    ) == [["100"]]
    assert collect_sorted_rows(
        spark.table("moved.catalog").select("last_run").distinct()
    ) == [(2,)]
    assert len(connector_store[CATALOG].obsolete_folders()) == 1
    connector_store[CATALOG].delete(example.masters.where("id <> '101'"))
    assert summarize_catalog(connector_store) == EXPECTED[1:2]


def test_apply_verdicts_changes_only_affected_hotels_and_is_idempotent(
    example, make_sources, store
):
    rejected = [
        make_label(1, "100", (1, 11), False),
        make_label(2, "102", (1, 13), False),
    ]
    confirmed = [
        make_label(3, "105", (1, 12), True),
        make_label(4, "105", (1, 11), True),
    ]
    labels = make_sources(match_labels=rejected + confirmed).match_labels
    refresh(example, store)
    for _ in range(2):
        report = apply_verdicts(store, labels)
        actions = dict(collect_sorted_rows(report, "id", "action"))
        assert actions == {"100": "updated", "102": "deleted", "105": "inserted"}
        assert collect_sorted_rows(
            read_catalog(store), "id", "name", "suggest.price"
        ) == [
            ("100", "hotel hoa sen", ["1,200,000"]),
            ("101", "mini hotel thong xanh", ["800,000", "0"]),
            ("103", "ho guom inn", ["1,000,000"]),
            ("105", "hotel hoa sen", ["800,000"]),
        ]


def test_merge_duplicates_keeps_one_hotel_and_updates_redirects_on_later_merges(
    make_sources, store
):
    sources = make_sources(
        provinces=tables.PROVINCES,
        masters=[
            *(
                master(master_id, "Sen", star_number=stars)
                for master_id, stars in {"a": 0, "b": None, "c": 4}.items()
            ),
            master("d", "Sen", address="2 Hàng Gai, Hà Nội"),
        ],
        listings=[listing("1", (1, 1), "Sen")],
    )
    for master_filter, survivor_id, merged_ids in [
        ("id <> 'a'", "b", "c"),
        ("id = 'a'", "a", "bc"),
    ]:
        refresh(sources.replacing(masters=sources.masters.where(master_filter)), store)
        merge_duplicates(store)
        assert collect_sorted_rows(read_catalog(store), "id", "star_number") == [
            (survivor_id, 4),
            ("d", 3),
        ]
        assert collect_sorted_rows(store[REDIRECTS].read()) == [
            (master_id, survivor_id) for master_id in merged_ids
        ]
    assert merge_duplicates(store).isEmpty() and store[REDIRECTS].read().count() == 2


def test_master_feed_round_trips_special_characters(make_sources, store):
    rng, special_chars = random.Random(4), [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "ệ",
        "\0",
    ]
    names = ["".join(rng.choices(special_chars, k=n % 6)) for n in range(3000)]
    masters = make_sources(
        masters=[master(f"#{n}", name) for n, name in enumerate(names)]
    ).masters
    for _ in range(2):
        export_dir = export_masters(masters, store)
    assert collect_sorted_rows(
        read_master_feed(store), "id", "name"
    ) == collect_sorted_rows(masters, "id", "name")
    assert (
        next(Path(export_dir).glob("*.csv"))
        .read_text()
        .startswith('"id","province_id","name"')
    )
