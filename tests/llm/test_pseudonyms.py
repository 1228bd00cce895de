"""Test that pseudonyms are format-preserving, consistent and reversible. All keys and PII are synthetic."""

import re
from datetime import date, timedelta
from ipaddress import IPv6Address

import pytest

from stayweave.llm.feistel import FeistelCipher
from stayweave.llm.pseudonyms import (
    KEY_ENV_VAR,
    PII_TYPES,
    get_configured_key,
    pseudonymise,
    depseudonymise,
)
from tests.llm.support import generate_words, table, text
from tests.support import plan_of, collect_sorted_rows

KEY = b"made-up key"
VALUES = {
    "Ann.Lee42@mail.example.com": "email",
    "ann.lee42@mail.example.com": "email",
    "GB82WEST12345698765432": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "192.0.2.17": "ipv4",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "4111111111111112": "card",
    "378282246310005": "card",
    "123-45-6789": "ssn",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
}
TEXT_WITHOUT_PII = "Version 2.0, 1.2.3.4.5, 999.1.1.1, 1985-02-29, 666-45-6789, 1234567890123, a4111111111111111 @ 5"


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", value)))


def digits(value):
    return re.sub("[^0-9]", "", value)


def passes_luhn(number):
    return (
        sum(
            int("0246813579"[int(c)] if i % 2 else c)
            for i, c in enumerate(number[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def images(spark):
    documents = table(
        spark,
        [(value, f"See ({value}).") for value in VALUES],
        "value string, text string",
    )
    rows = pseudonymise(documents, KEY, counts="count").collect()
    assert {row.value: row["count"] for row in rows} == {
        value: {pii_type: 1} for value, pii_type in VALUES.items()
    }
    return {
        row.value: row.text.removeprefix("See (").removesuffix(").") for row in rows
    }


def test_replaces_every_value_and_preserves_format(images):
    for value, pseudonym in images.items():
        assert pseudonym != value and (
            VALUES[value] == "ipv4" or shape(pseudonym) == shape(value)
        )
    assert all(int(octet) < 256 for octet in images["192.0.2.17"].split("."))
    cards = ["4111111111111111", "378282246310005", "4111111111111112"]
    assert [passes_luhn(images[card]) for card in cards] == [True, True, False]
    iban = images["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_pseudonyms_are_consistent_across_formats(images):
    assert (
        images["Ann.Lee42@mail.example.com"].lower()
        == images["ann.lee42@mail.example.com"]
    )
    assert (
        images["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
        == images["GB82WEST12345698765432"]
    )
    assert digits(images["4111-1111-1111-1111"]) == images["4111111111111111"]
    assert digits(images["+1 (202) 555-0143"]) == "1" + digits(images["202.555.0143"])
    assert (
        date.fromisoformat(images["1984-02-29"]).strftime("%d.%m.%Y")
        == images["29.02.1984"]
    )


def test_non_pii_rows_are_unchanged_and_round_trip_requires_same_key(spark):
    pii_text = text(
        generate_words(1, 100_000), [" and ".join(VALUES), "4111111111111111expires"]
    )
    oversized_token = "x" * 10**5 + "@" + "1" * 10**5
    rows = [
        (1, None),
        (2, ""),
        (3, TEXT_WITHOUT_PII),
        (4, pii_text),
        (4, pii_text),
        (None, oversized_token),
    ]
    documents = table(spark, rows)
    pseudonymised = pseudonymise(documents, KEY)
    assert pseudonymised.columns == documents.columns and "Exchange" not in plan_of(
        pseudonymised
    )
    assert pseudonymise(documents.limit(0), KEY).isEmpty()
    changed_rows = [
        row
        for row in collect_sorted_rows(pseudonymised, "doc_id", "text")
        if row not in rows
    ]
    assert [doc_id for doc_id, _ in changed_rows] == [4, 4] and not any(
        value in changed_rows[0][1] for value in VALUES
    )
    assert (
        collect_sorted_rows(depseudonymise(pseudonymised, KEY))
        == collect_sorted_rows(documents)
        != collect_sorted_rows(depseudonymise(pseudonymised, b"another key"))
    )


def test_detects_pii_adjacent_to_codes_and_amounts(spark):
    cases = [
        ("", "BE68 5390 0754 7034", " 100 EUR"),
        ("", "ES91 2100 0418 4502 0005 1332", " SWIFT"),
        ("", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "."),
        ("booking AB12 ", "4111 1111 1111 1111", ""),
    ]
    texts = [variant for case in cases for variant in (case[1], "".join(case))]
    documents = table(spark, enumerate(texts))
    pseudonymised = pseudonymise(documents, KEY)
    outputs = [
        output for _, output in collect_sorted_rows(pseudonymised, "doc_id", "text")
    ]
    for (prefix, value, suffix), standalone, in_context in zip(
        cases, outputs[::2], outputs[1::2]
    ):
        assert (
            standalone != value
            and shape(standalone) == shape(value)
            and in_context == prefix + standalone + suffix
        )
    assert collect_sorted_rows(
        depseudonymise(pseudonymised, KEY)
    ) == collect_sorted_rows(documents)


def test_equivalent_date_and_ipv6_formats_get_same_pseudonym(spark):
    dates = ["1984-04-03", "3/4/1984", "3.4.1984", "3 April 1984", "April 3, 1984"]
    addresses = ["2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8A2E:0370:7334"]
    non_pii = ["31 April 1984", "May 1984", "10.0.1.1984", "2024:10:30", "abc::def"]
    pseudonymised = pseudonymise(
        table(spark, enumerate(dates + addresses + non_pii)), KEY
    )
    outputs = [
        output for _, output in collect_sorted_rows(pseudonymised, "doc_id", "text")
    ]
    day = date.fromisoformat(outputs[0])
    numeric_dates = [
        separator.join(map(str, (day.day, day.month, day.year))) for separator in "/."
    ]
    assert (
        outputs[1:5]
        == [*numeric_dates, f"{day.day} {day:%B %Y}", f"{day:%B} {day.day}, {day.year}"]
        != dates[1:]
    )
    assert (
        IPv6Address(outputs[5]) == IPv6Address(outputs[6]) != IPv6Address(addresses[0])
    )
    assert outputs[7:] == non_pii
    restored = [
        value
        for _, value in collect_sorted_rows(
            depseudonymise(pseudonymised, KEY), "doc_id", "text"
        )
    ]
    assert (
        restored[1] in ("3/4/1984", "03/04/1984")
        and restored[3:7] == dates[3:] + addresses[:1] * 2
    )


def test_replaces_only_selected_pii_types(spark, images):
    documents = table(spark, [(1, "1984-02-29T10:00 from 192.0.2.17")])
    pseudonymised = pseudonymise(documents, KEY, ["date"])
    assert collect_sorted_rows(pseudonymised, "text") == [
        (f"{images['1984-02-29']}T10:00 from 192.0.2.17",)
    ]
    with pytest.raises(ValueError):
        pseudonymise(documents, KEY, ["name"])


@pytest.mark.parametrize("layout", ["%Y/%m/%d", "%d-%m-%Y", "%m/%d/%Y"])
def test_every_date_in_leap_year_round_trips(layout):
    _, permute = PII_TYPES["date"]
    days = [(date(2000, 1, 1) + timedelta(n)).strftime(layout) for n in range(366)]
    assert [
        permute(permute(day, FeistelCipher(KEY)), FeistelCipher(KEY, inverse=True))
        for day in days
    ] == days


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1001])
def test_cipher_is_a_permutation_for_any_domain_size(size):
    ciphertexts = [
        FeistelCipher(KEY).number(value, size, "test") for value in range(size)
    ]
    assert sorted(ciphertexts) == [
        FeistelCipher(KEY, inverse=True).number(ciphertext, size, "test")
        for ciphertext in ciphertexts
    ]
    assert sorted(ciphertexts) == list(range(size))


def test_key_is_read_from_environment_and_not_exposed(monkeypatch, caplog):
    monkeypatch.setenv(KEY_ENV_VAR, KEY.decode())
    assert (
        get_configured_key() == KEY
        and "made-up" not in repr(FeistelCipher(KEY))
        and not caplog.text
    )
    monkeypatch.delenv(KEY_ENV_VAR)
    assert get_configured_key() and KEY_ENV_VAR in caplog.text
