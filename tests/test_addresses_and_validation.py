"""Tests for address parsing and source validation. All addresses and rows are synthetic."""

import json

from stayweave.plans.prepare.addresses import ADDRESS_PARTS, with_address_parts
from stayweave.plans.prepare.queries import parse_address_parts
from stayweave.plans.quality.validation import QUARANTINE, validate
from tests import tables
from tests.support import plan_of, query, recorded_writes, collect_sorted_rows

EXPECTED_PARTS = {
    "Số 12/3B Ngõ 45 Đội Cấn, Phường Cống Vị, Ba Đình, Hà Nội, Việt Nam": (
        "12/3b|45|doi can|cong vi|ba dinh|ha noi|1"
    ),
    "7 Hoa Lan Street, Kim Ma Ward, Ba Dinh District, Hanoi 100000": "7||hoa lan|kim ma|ba dinh|ha noi|1",
    "9 Hàng Bạc, P. 4,\r\nTp.Hà Nội (024)": "9||hang bac|4||ha noi|1",
    "2 Trần Phú. Đà Lạt.": "2||tran phu||da lat|lam dong|2",
    "2 Trần Phú, Đà Lạt, Lâm Đnồg": "2||tran phu||da lat|lam dong|2",
    "1 Hùng Vương, Việt Hưng, Hà Nội": "1||hung vuong||viet hung|ha noi|1",
    "3 Bãi Dài, Phượng An (Kiên Giang)": "3||bai dai||phuong an|kien giang|3",
    "Lâm Đồng (tỉnh)": "|||||lam dong|2",
    "": "||||||",
    None: "||||||",
}


def test_addresses_are_parsed_into_parts(spark, example):
    addresses = spark.createDataFrame(
        [(address,) for address in EXPECTED_PARTS], "address string"
    )
    parsed = collect_sorted_rows(
        with_address_parts(addresses, example), "address", *ADDRESS_PARTS
    )
    assert {
        address: "|".join(str(part or "") for part in parts)
        for address, *parts in parsed
    } == EXPECTED_PARTS


def test_parser_agrees_with_province_rules_and_has_higher_coverage(spark, odd_dir):
    ((agreement, n_parsed, n_located),) = query(
        odd_dir,
        """SELECT count_if(parts.province_id = located.province_id) / count(located.province_id),
                  count(parts.province_id), count(located.province_id)
           FROM parts LEFT JOIN ${located_listings} located USING (domain_id, domain_hotel_id)""",
        parts=parse_address_parts(spark, odd_dir).toArrow(),
    )
    assert agreement >= 0.97 and n_parsed > n_located


def test_invalid_rows_are_quarantined_with_all_failure_reasons(make_sources, store):
    urls = [
        tables.url((1, 1), "fine"),
        *[tables.url((2, 1), "")] * 2,
        tables.url((1, None), "lost"),
    ]
    report = validate(
        make_sources(listings=[tables.listing("1", (1, 1), "Sen")], urls=urls), store
    )
    assert collect_sorted_rows(report.where("n_rows > 0")) == [("urls", 4, 1, 2, 1, 2)]
    quarantined = collect_sorted_rows(store[QUARANTINE].read())
    assert [
        (table, reasons, json.loads(record)) for table, reasons, record in quarantined
    ] == [
        ("urls", ["null_key"], urls[3]),
        *[("urls", ["orphan", "unusable"], urls[1])] * 2,
    ]


def test_validation_scans_prices_twice_and_joins_listings_to_aggregates_only(
    example, store
):
    with recorded_writes() as written:
        report = validate(example, store)
    plans = [plan_of(df).splitlines() for df in (*written, report)]
    assert (
        sum(
            "FileScan" in line and "final_amount_min" in line
            for plan in plans
            for line in plan
        )
        == 2
    )
    assert "listings.parquet" not in " ".join(
        written[-1].inputFiles() + report.inputFiles()
    )
