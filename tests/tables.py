"""Builders for small raw test tables. All hotels, addresses, URLs and visitors are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path
from unicodedata import normalize

import pyarrow as pa
import pyarrow.parquet as pq

from stayweave.sources.schemas import AMENITY_FLAGS, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_DEFAULT_ATTRIBUTES = {
    "star_number": 3,
    "overall_score": 8.0,
    "checkin_time": "14:00",
    "checkout_time": "12:00",
}
CAPITAL_ADDRESS = "1 Hàng Bạc, Hà Nội"

PROVINCES = [
    {"id": province_id, "name_no_accent": name}
    for province_id, name in enumerate(["ha noi", "lam dong", "kien giang"], start=1)
]
PROVIDERS = [{"id": 1, "name": "alpha"}, {"id": 2, "name": "beta"}]


def at(day: int, **offset: float) -> datetime:
    """Return midnight UTC on the given day of March 2024, plus an optional offset."""
    return datetime(2024, 3, day, tzinfo=timezone.utc) + timedelta(**offset)


def _key(key: tuple[int, int | None]) -> dict:
    return {"domain_id": key[0], "domain_hotel_id": key[1]}


def listing(
    hotel_id, key, name, address=CAPITAL_ADDRESS, crawled_at=at(20), **overrides
) -> dict:
    row = {
        "id": hotel_id,
        **_key(key),
        "name": name,
        "address": address,
        "crawled_at": crawled_at,
    }
    return {**row, **_DEFAULT_ATTRIBUTES, **overrides}


def master(
    master_id, name, province_id=1, address=CAPITAL_ADDRESS, **overrides
) -> dict:
    row = {
        "id": master_id,
        "name": name,
        "province_id": province_id,
        "address": address,
    }
    return {**row, **_DEFAULT_ATTRIBUTES, **overrides}


def price(key, amount, crawled_at=at(20), night: int | None = None) -> dict:
    night = date(2024, 3, night or crawled_at.day)
    return {
        **_key(key),
        "final_amount_min": amount,
        "price_date": night,
        "crawled_at": crawled_at,
    }


def review(key, review_id, score=8.0, crawled_at=at(20)) -> dict:
    return {
        **_key(key),
        "review_id": review_id,
        "score": score,
        "crawled_at": crawled_at,
    }


def url(key, link) -> dict:
    return {**_key(key), "url": link}


def amenities(hotel_id, spa, massage, pool, sauna) -> dict:
    return {
        "hotel_id": hotel_id,
        **dict(zip(AMENITY_FLAGS, (0, spa, massage, 0, pool, sauna))),
    }


def quality(hotel_id, cleanliness, meal) -> dict:
    return {"hotel_id": hotel_id, "cleanliness_score": cleanliness, "meal_score": meal}


def make_request(request_id, key, page=0, visitor_id=1, requested_at=at(20)) -> dict:
    row = {
        "request_id": request_id,
        "search_key": key,
        "page": page,
        "visitor_id": visitor_id,
    }
    return {**row, "requested_at": requested_at}


def make_label(label_id, master_id, key, is_match, labeled_at=at(20)) -> dict:
    row = {
        "label_id": label_id,
        "master_id": master_id,
        **_key(key),
        "is_match": is_match,
    }
    return {**row, "labeled_at": labeled_at}


def to_arrow(table: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the named raw table."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write(
    output_dir: Path, *datasets: dict[str, list[dict]], on_top_of: Path | None = None
) -> str:
    """Write all raw tables as Parquet, combining ``datasets`` with any rows in the ``on_top_of`` directory."""
    for table in SCHEMAS:
        file_name = f"{table}.parquet"
        rows = pq.read_table(on_top_of / file_name).to_pylist() if on_top_of else []
        rows += [row for dataset in datasets for row in dataset.get(table, [])]
        pq.write_table(to_arrow(table, rows), output_dir / file_name)
    return str(output_dir)


def make_worked_example() -> dict[str, list[dict]]:
    """Build a dataset of six masters and eight listings whose catalog can be computed by hand."""
    duplicate_listing = listing(
        "1", (1, 11), "Hotel Hoa Sen", "1 Hang Bac, Hanoi, Vietnam"
    )
    amounts = {
        (1, 11): 950e3,
        (2, 21): 1200e3,
        (1, 12): 800e3,
        (1, 13): 2000e3,
        (1, 14): 1000e3,
    }
    return {
        "provinces": PROVINCES,
        "providers": PROVIDERS,
        "masters": [
            master("100", "Khách sạn Hoa Sen"),
            master("101", "Nhà nghỉ Thông Xanh", 2),
            master("102", "Biển Xanh Resort", 3),
            master("103", "Hồ Gươm Inn", checkin_time=None),
            master("104", "Khách sạn Hoa Sen", None),
            master("105", "Khách sạn Hoa Sen", 2),
        ],
        "listings": [
            duplicate_listing,
            duplicate_listing,
            listing(
                "2",
                (2, 21),
                "Lotus Hotel (Khách Sạn Hoa Sen)",
                f"{CAPITAL_ADDRESS}, Việt Nam",
            ),
            listing("3", (1, 12), "Mini Hotel Thong Xanh", "2 Trần Phú, Đà Lạt"),
            listing("4", (2, 22), "Nhà Nghỉ Thông Xanh", "2 Trần Phú, Tỉnh Lâm Đồng"),
            listing("5", (1, 13), "Bien Xanh Resort", "3 Bãi Dài, Phú Quốc"),
            listing("6", (1, 14), "Ho Guom Inn", "4 Lê Thái Tổ, Hà Nội"),
            listing("7", (1, 15), "Border Inn", "Hekou, Trung Quốc"),
            listing("8", (2, 23), "Lost Inn", None),
        ],
        "prices": [price(key, amount) for key, amount in amounts.items()],
        "urls": [url((1, 11), "https://alpha.example/11")],
        "amenities": [
            amenities("1", 1, 1, -1, 0),
            amenities("2", 1, 1, 1, 1),
            amenities("3", -1, -1, -1, -1),
            amenities("4", 0, 0, 0, 0),
            amenities("5", 1, 1, 1, 1),
        ],
        "quality": [
            quality(str(n), score, score)
            for n, score in enumerate((9, 10, -1, 0), start=1)
        ],
        "reviews": [
            *(review((1, 11), review_id) for review_id in (1, 2, None)),
            review((2, 21), 3),
        ],
    }


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build rows with ties, boundary values, duplicates and malformed text to add to the sample tables.

    In the sample tables, the capital (Hanoi) has province id 2.
    """
    tied_key = (1, 1)
    shared_id_key = (2, 1)
    low_price_key = (9, 2**40)
    moved_key = (3, -5)
    stale_key = (77, 1)
    names = [
        "Sen (cũ",
        "",
        ", ",
        None,
        "★",
        "ab",
        "b",
        "Ðảo 🏖 Xanh",
        "Dao 🏝 Xanh",
        "Hà Nội",
    ]
    generic_name = "Nhà nghỉ Bình Dân"
    return {
        "provinces": [{"id": 200, "name_no_accent": "ha noi"}],
        "locality_aliases": [{"locality": "trung quoc", "province": "ha noi"}],
        "masters": [
            master(
                "m1",
                "Khách sạn Lẻ",
                2,
                ' 5 "A",\r\nB\r',
                overall_score=nan,
                star_number=None,
            ),
            master(
                "m10",
                normalize("NFD", "KHÁCH SẠN LẺ"),
                2,
                "",
                description="<a <b>>\n<i\n>x",
            ),
            master(
                "m2", "Giá Rẻ", 2, checkin_time="", description="< <A>y</a><article>"
            ),
            *(master(f"n{n}", name, 2, f"{n} Phố Lạ") for n, name in enumerate(names)),
            *(master(f"g{n}", generic_name, 2, f"{n} Phố Chung") for n in range(6)),
        ],
        "listings": [
            listing("x2", tied_key, "Hotel Le"),
            listing("x1", tied_key, None),
            listing("x1", tied_key, "Hotel Le", overall_score=nan),
            listing("x1", tied_key, "Hotel Le", overall_score=None),
            listing("x1", tied_key, "Hotel Le", overall_score=9.5),
            listing("x0", tied_key, "Hotel Le", None, at(30)),
            listing(
                "x1",
                shared_id_key,
                "\tHotel Le\n",
                "TP. Hà Nội.",
                star_number=5,
                checkin_time="",
            ),
            listing("x3", low_price_key, "Gia Re"),
            listing("x4", moved_key, "Hotel Le", crawled_at=at(18, microseconds=-1)),
            listing("x4", moved_key, "Hotel Le", "Hekou, Trung Quốc", at(18)),
            listing(
                "x5", stale_key, "Hotel Le", crawled_at=at(5), star_number=2**31 - 1
            ),
            *(
                listing(f"y{n}", (4, n), name, f"{n + 1} Phố Lạ, Hanoi")
                for n, name in enumerate(names)
            ),
            *(
                listing(
                    "z",
                    (1 + n % 3, 10 + n),
                    generic_name + "s" * (n % 4),
                    f"{n} Phố Chung, Hà Nội",
                )
                for n in range(40)
            ),
        ],
        "prices": [
            *(
                price(tied_key, amount)
                for amount in (nan, inf, -inf, 0.0, -1.0, None, 950e3, 951e3)
            ),
            price(tied_key, 960e3, at(22)),
            price(shared_id_key, 1_200_000.5, at(22, microseconds=1)),
            price(low_price_key, 0.4),
            price(moved_key, 950e3, at(10)),
            price((1, None), 5.0),
            *(
                price((1, 10), amount, at(21))
                for amount in (9.0, 10.0, 100.0, 100.0, 1e3, 1001.0)
            ),
            *(
                price((1 + n % 3, 10 + n % 40), 3e5 + n % 7, at(4, hours=n))
                for n in range(600)
            ),
        ],
        "urls": [
            url(tied_key, ""),
            url(tied_key, None),
            url(tied_key, "b"),
            url((1, None), "c"),
        ],
        "amenities": [
            amenities("x1", 1, None, 1, 1),
            amenities("x1", 1, 7, -1, -3),
            amenities("z", *[2**31 - 1] * 4),
            amenities("x3", 0, 0, 0, 0),
            amenities(None, 1, 1, 1, 1),
        ],
        "quality": [
            quality("x1", -inf, 1.0),
            quality("x1", 9.0, -1.0),
            quality("z", 8.0, 8.0),
            quality("x3", nan, 2.0),
        ],
        "reviews": [
            review(tied_key, 1, 9.0),
            review(tied_key, 1, 7.0),
            review(tied_key, 1, nan, at(21)),
            review(tied_key, None),
            review(shared_id_key, 1, 11.0),
            review((1, None), 2),
        ],
        "requests": [
            *[make_request(1, "\tHÀ NỘI\n")] * 3,
            make_request(2, "Hà Nội", 2**31 - 1, requested_at=at(20, minutes=30)),
            make_request(3, "Ha\nNoi", requested_at=at(20, minutes=60, microseconds=1)),
            make_request(4, None),
            make_request(5, "Hà Nội", None, None),
            make_request(6, "Hà Nội", -1),
            *(
                make_request(7 + n, key)
                for n, key in enumerate(["", " ", "le HOTEL le", "hotel", "★"])
            ),
            make_request(20, "Trung Quốc"),
        ],
        "match_labels": [
            make_label(-1, "m1", tied_key, True),
            make_label(-2, "m1", tied_key, False),
            make_label(-3, "m1", tied_key, None, at(30)),
            make_label(-4, "n3", (4, 3), True, at(30)),
            make_label(-5, "gone", tied_key, True),
            *(make_label(-10 - n, f"g{n}", (2, 11), True) for n in range(3)),
        ],
    }


def make_random_rows(seed: int) -> dict[str, list[dict]]:
    """Generate random rows with low-cardinality values, so ties, duplicates and conflicts are common."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def random_key(nullable=False):
        return pick(1, 2, 3, 9), (
            None if nullable and rng.random() < 0.05 else rng.randrange(900, 925)
        )

    def random_hotel_id():
        return f"t{rng.randrange(40)}"

    def random_timestamp():
        return at(
            pick(9, 10, 11, 16, 18, 19, 20, 25, 29, 31), minutes=pick(0, 0, 30, 61)
        )

    def random_score():
        return pick(7.0, 8.0, 8.1, 9.1, 10.0, 7.0, 8.0, 10.5, 0.0, -1.0, nan, None)

    def random_name():
        words = [
            pick("Sen", "Sén", "Sem", "Mai", "Lan Đỏ"),
            pick("Hotel", "Khách sạn", "Inn", "Villa 2"),
        ]
        return pick(
            *[" ".join(words)] * 5, " ".join(reversed(words)), "Sen, Hà Nội", "(", None
        )

    def random_address():
        locality = pick(
            *["Hà Nội"] * 4, "TP. Hồ Chí Minh", "Xa Xôi", "Trung Quốc", "Đào Thiên"
        )
        return pick(
            *[f"{rng.randrange(60)} Phố Rối, {locality}"] * 6, locality, "", None
        )

    def random_attributes():
        return {
            "name": random_name(),
            "address": random_address(),
            "star_number": pick(0, 3, 4, 5, 6, None),
            "overall_score": random_score(),
            "checkin_time": pick("14:00", "14:00", "9h", "", None),
            "checkout_time": pick("12:00", "12:00", "9h", "", None),
        }

    def random_amount():
        return pick(9e5, 9e5, 1e6, 1.2e6, 999_999.5, 9e4, 1.3e7, 0.0, nan, None)

    def random_flags():
        return (pick(*[0, 1] * 5, -1, 2, None) for _ in range(4))

    def random_request(request_id):
        search_key = pick(
            "Hà Nội",
            "ha noi",
            "Hồ Chí Minh",
            "ha nol",
            "Hanoi",
            "sen",
            "inn mai",
            "",
            None,
        )
        return make_request(
            request_id,
            search_key,
            pick(0, 0, 1, 9, -1, None),
            pick(7, 8, None),
            random_timestamp(),
        )

    def random_label(n):
        return make_label(
            -n,
            pick("t0", "t1", "t2"),
            random_key(),
            pick(True, False, None),
            random_timestamp(),
        )

    return {
        "masters": [
            master(
                f"t{n}", province_id=pick(2, 2, 2, 21, 64, None), **random_attributes()
            )
            for n in range(70)
        ],
        "listings": [
            listing(
                random_hotel_id(),
                random_key(),
                crawled_at=random_timestamp(),
                **random_attributes(),
            )
            for _ in range(400)
        ],
        "prices": [
            price(
                random_key(True),
                random_amount(),
                random_timestamp(),
                random_timestamp().day,
            )
            for _ in range(900)
        ],
        "urls": [
            url(random_key(True), pick("a", "B", "é", "", None)) for _ in range(150)
        ],
        "amenities": [amenities(random_hotel_id(), *random_flags()) for _ in range(80)],
        "quality": [
            quality(random_hotel_id(), random_score(), random_score())
            for _ in range(80)
        ],
        "reviews": [
            review(
                random_key(True),
                pick(1, 2, 3, None),
                random_score(),
                random_timestamp(),
            )
            for _ in range(500)
        ],
        "requests": rng.choices([random_request(n) for n in range(100, 200)], k=150),
        "match_labels": [random_label(n) for n in range(100, 400)],
    }
