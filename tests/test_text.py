"""Test text normalization with explicit cases and against reference implementations on random input.

All names and addresses are synthetic, and many are intentionally malformed.
"""

import random
import re
import time
import unicodedata

import pytest
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions import keys, text

ASCII_CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(0x21)))

NAME_KEY_CASES = {
    "Khách sạn Hoa Sen": "hotel hoa sen",
    "Nhà nghỉ Đông Đô": "mini hotel dong do",
    "Nhà dân Sa Pa": "home stay sa pa",
    "Nhà Đan": "nha dan",
    "Lotus Hotel (Khách Sạn Hoa Sen)": "hotel hoa sen",
    "A (B) (C)": "c",
    "Sen Hotel, Hà Nội": "ha noi",
    "Sen  Hotel, , ": "sen  hotel",
    "Sen Hotel (old": "",
    ", ": "",
    None: None,
}

PLACE_CASES = {
    "1 Hàng Bạc, Hà Nội, Việt Nam": "ha noi",
    "1 Hang Bac, Hanoi, 100000": "ha noi",
    "5 Lê Lợi, TP. Hồ Chí Minh": "ho chi minh",
    "5 Le Loi, Ho Chi Minh City, Vietnam": "ho chi minh",
    "9 Thùy Vân, Bà Rịa - Vũng Tàu": "ba ria vung tau",
    "7 Trần Phú. Nha Trang": "nha trang",
    "2 Trần Phú,\nĐà Lạt\t": "da lat",
    "Lâm Đồng (tỉnh)": "lam dong",
    "Phú Quốc (Kiên Giang)": "kien giang",
    "Đồng Nai, Xã Trảng Bom": "dong nai",
    "An Giang, Phum Banteai Dek": "an giang",
    "1 Hùng Vương, Việt Trì, Phú Thọ": "hung vuong",
    "Ha Tinh Province": "ha province",
    "Hekou, Trung Quốc": "trung quoc",
    None: None,
}

DISPLAY_TEXT_CASES = {
    '<p>See <a href="x">map</a></p>': 'See <a href="x">map</a>',
    "<article>a<br>b &amp; c</article>": "ab &amp; c",
    "<A>x</A>": "x",
    " 1 < 2\n3 > 2 ": "1 < 2\n3 > 2",
    None: "",
}

SEARCH_KEY_CASES = {
    " Hà Nội\n": "ha noi",
    "Đà Nẵng": "da nang",
    "Hanoi": "hanoi",
    "a\nb": "a\nb",
    None: None,
}

STREET_KEY_CASES = {
    "Số 12/3B  Đội Cấn, Hà Nội": "so 12 3b doi can",
    "Hà Nội": None,
    "12, A": None,
    None: None,
}


def apply(spark, column_fn, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "number int, text string")
    return [
        result for _, result in sorted(df.select("number", column_fn("text")).collect())
    ]


@pytest.mark.parametrize(
    "function, cases",
    [
        (keys.name_key, NAME_KEY_CASES),
        (keys.address_place, PLACE_CASES),
        (text.strip_html, DISPLAY_TEXT_CASES),
        (keys.search_key, SEARCH_KEY_CASES),
        (keys.street_key, STREET_KEY_CASES),
    ],
)
def test_normalization_returns_expected_values(spark, function, cases):
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def folded(value):
    decomposed = unicodedata.normalize("NFD", re.sub("[\r\n]", " ", value))
    return "".join(
        char for char in decomposed if not 0x300 <= ord(char) <= 0x36F
    ).lower()


def extract_last_segment(value):
    return next((part for part in reversed(value.split(", ")) if part), "")


def extract_parenthesized_text(value):
    return value.rpartition("(")[2].rpartition(")")[0] if "(" in value else value


def slow_name_key(name):
    value = folded(name).replace("khach san", "hotel").replace("nha nghi", "mini hotel")
    value = re.sub("[đð]", "d", value.replace("nha dan", "home stay"))
    return extract_parenthesized_text(extract_last_segment(value)).strip(
        ASCII_CONTROL_AND_SPACE_CHARS
    )


def slow_place(address):
    value = (
        folded(address).replace("hanoi", "ha noi").replace("h chi minh", "ho chi minh")
    )
    value = re.sub("|".join(rules.ADDRESS_NOISE), "", value)
    value = (
        re.sub("[đð]", "d", value.replace(" -", ""))
        .replace(".", ", ")
        .rsplit(", viet", 1)[0]
    )
    has_commune = ", xa trang bom" in value or ", xa tam phuoc" in value
    value = extract_last_segment(
        value.rsplit(", xa" if has_commune else ", phum banteai dek", 1)[0]
    )
    if any(qualifier in value for qualifier in rules.PLACE_QUALIFIERS):
        return value.rpartition("(")[0].strip(ASCII_CONTROL_AND_SPACE_CHARS)
    return extract_parenthesized_text(value).strip(ASCII_CONTROL_AND_SPACE_CHARS)


def slow_display_text(html):
    line_terminators = "\n\r" + chr(0x85) + chr(0x2028) + chr(0x2029)
    output = ""
    while html:
        tag, closing_bracket, rest = html.partition(">")
        is_tag = (
            html[0] == "<"
            and closing_bracket
            and not any(char in tag for char in line_terminators)
        )
        if is_tag and not re.match(r"</?a[>\s]", html, re.ASCII):
            html = rest
        else:
            output, html = output + html[0], html[1:]
    return output.strip(ASCII_CONTROL_AND_SPACE_CHARS)


UNICODE_SAMPLES = [
    "Đ",
    "Ð",
    "ệ",
    "İ",
    "й",
    "デ",
    "한",
    "🏖",
    chr(0x301),
    chr(0xA0),
    chr(0x85),
    chr(0x2028),
]
PUNCTUATION = [
    ", ",
    ",",
    " ",
    "(",
    ")",
    ".",
    " -",
    "\n",
    "\r",
    "\t",
    "\0",
    "$1",
    "\\",
    "7",
    "x",
]
NAME_FRAGMENTS = ["Khách Sạn", "nhà nghỉ", "Nhà Đan", "nha dan", "khach", "san"]
ADDRESS_FRAGMENTS = [
    *[
        "Hanoi",
        "H Chi Minh",
        "Tỉnh ",
        "ti",
        "nh ",
        " Province",
        "TP",
        "City",
        "khu vực tp. ",
    ],
    *[
        "s1-1516 ",
        ", Việt",
        ", Xã",
        ", xã Trảng Bom",
        ", Phum Banteai Dek",
        "(tỉnh)",
        "()",
    ],
]
HTML_FRAGMENTS = ["<", ">", "<", ">", "<a", "</a", "<A", "<article", "<p>", "\v", "\f"]


@pytest.mark.parametrize(
    "function, slow, pieces",
    [
        (keys.name_key, slow_name_key, NAME_FRAGMENTS),
        (keys.address_place, slow_place, ADDRESS_FRAGMENTS),
        (text.strip_html, slow_display_text, HTML_FRAGMENTS),
    ],
)
def test_matches_reference_implementation_on_random_input(
    spark, function, slow, pieces
):
    rng = random.Random(1)
    fragments = 3 * pieces + 2 * PUNCTUATION + UNICODE_SAMPLES
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    results = zip(texts, apply(spark, function, texts))
    assert [(value, result) for value, result in results if result != slow(value)] == []


def test_fold_handles_all_decomposable_characters(spark):
    chars = (
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    decomposable_chars = [
        char for char in chars if not unicodedata.is_normalized("NFD", char)
    ]
    assert apply(spark, text.fold, decomposable_chars) == list(
        map(folded, decomposable_chars)
    )


def test_trigrams_split_on_code_points(spark):
    assert apply(spark, text.trigrams, ["a🏖b\nc", "aaaa", "ab"]) == [
        ["a🏖b", "🏖b\n", "b\nc"],
        ["aaa"],
        [],
    ]


def test_long_adversarial_input_is_processed_quickly_without_truncation(spark):
    def repeat_fragment(fragment, suffix=""):
        return F.concat(
            F.repeat(F.lit(fragment), F.col("id").cast("int")), F.lit(suffix)
        )

    start_time = time.monotonic()
    result_df = spark.range(300_000, 300_001).select(
        F.length(text.strip_html(repeat_fragment("<"))),
        F.length(text.strip_html(repeat_fragment("<a ", ">"))),
        keys.name_key(repeat_fragment(", ", "Sen")),
        keys.name_key(repeat_fragment("(", "Sen)")),
        keys.address_place(repeat_fragment(", xa (", ", Hà Nội")),
    )
    assert tuple(result_df.first()) == (300_000, 900_001, "sen", "sen", "ha noi")
    assert time.monotonic() - start_time < 30
