"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value is validated, then mapped by a keyed permutation to a valid value of the same PII type, so
card numbers still pass their checksum and dates remain valid dates. Equal values get equal pseudonyms
across documents and runs regardless of punctuation, and distinct values never collide. No mapping
table is stored or shuffled; the key alone is enough to restore the originals.
"""

import logging
import os
import re
from collections import Counter
from collections.abc import Collection
from datetime import date
from ipaddress import IPv6Address, IPv6Network
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.llm.batches import apply_text_udf, build_struct_array
from stayweave.llm.feistel import FeistelCipher

KEY_ENV_VAR = "STAYWEAVE_PSEUDONYM_KEY"

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_SSN_AREAS = [area for area in range(1, 900) if area != 666]
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_PUBLIC_IPV6 = IPv6Network("2000::/3")
_MONTHS = "January February March April May June July August September October November December".split()

# Country codes by IBAN length. The length is the only way to tell where a space-separated IBAN ends.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    """Permute an email address, preserving case and TLD. A given host always maps to the same new host."""
    local_part, _, host = value.translate(_TO_LOWER).partition("@")
    domain, _, tld = host.rpartition(".")
    local_part, domain = (
        cipher.text(part, (ascii_lowercase, digits), "email")
        for part in (local_part, domain)
    )
    char_pairs = zip(value, f"{local_part}@{domain}.{tld}")
    return "".join(
        new.upper() if old in ascii_uppercase else new for old, new in char_pairs
    )


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""

    def compute_check_digits(account: str) -> str:
        return f"{98 - int(''.join(str(int(char, 36)) for char in account + value[:2])) * 100 % 97:02}"

    account = value[4:].replace(" ", "")
    if value[2:4] != compute_check_digits(account):
        return None
    account = cipher.text(account, (ascii_uppercase, digits), f"iban {value[:2]}")
    return _apply_layout(value[:2] + compute_check_digits(account) + account, value)


def _permute_card(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number, preserving the first digit (the card network) and the Luhn checksum.

    A 16-digit number that fails the check is probably a mistyped card, so it gets a pseudonym that also fails.
    """

    def luhn_sum(number: str) -> int:
        return (
            sum(
                sum(divmod(int(char) << index % 2, 10))
                for index, char in enumerate(number[::-1])
            )
            % 10
        )

    number = _extract_digits(value)
    if luhn_sum(number) and len(number) != 16:
        return None
    payload = number[0] + cipher.text(
        number[1:-1], [digits], f"card {number[0]} {luhn_sum(number)}"
    )
    return _apply_layout(
        f"{payload}{(luhn_sum(number) - luhn_sum(payload + '0')) % 10}", value
    )


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    area, group, serial = map(int, value.split("-"))
    if area not in _SSN_AREAS or not group or not serial:
        return None
    indices = [_SSN_AREAS.index(area), group - 1, serial - 1]
    area, group, serial = cipher.digits(indices, [len(_SSN_AREAS), 99, 9999], "ssn")
    return f"{_SSN_AREAS[area]:03}-{group + 1:02}-{serial + 1:04}"


def _permute_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a phone number, preserving calling code +1 or +7, or the first two digits of any other."""
    number = _extract_digits(value)
    if not 8 <= len(number) <= 15:
        return None
    prefix_length = 0 if value[0] != "+" else 1 if number[0] in "17" else 2
    return _apply_layout(
        number[:prefix_length] + cipher.text(number[prefix_length:], [digits], "phone"),
        value,
    )


def _permute_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets = value.split(".")
    if any(int(octet) > 255 or octet != str(int(octet)) for octet in octets):
        return None
    return ".".join(
        map(str, cipher.digits([int(octet) for octet in octets], [256] * 4, "ipv4"))
    )


def _permute_ipv6(value: str, cipher: FeistelCipher) -> str | None:
    """Map a public IPv6 address to another public address, in compressed form."""
    try:
        offset = int(IPv6Address(value)) - int(_PUBLIC_IPV6[0])
    except ValueError:
        return None
    return str(_PUBLIC_IPV6[cipher.number(offset, _PUBLIC_IPV6.num_addresses, "ipv6")])


def _permute_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a date. Numeric dates ending in the year are parsed day-first, falling back to month-first.

    Numeric month-first dates are cycle-walked until the day exceeds 12, so the pseudonym also parses month-first.
    """
    parts = re.split(r"(\W+)", value)
    order = _infer_date_order(*parts[:3:2])
    raw_fields = dict(zip(order, parts[::2]))
    has_month_name = raw_fields["month"] in _MONTHS
    month = (
        _MONTHS.index(raw_fields["month"]) + 1
        if has_month_name
        else int(raw_fields["month"])
    )
    try:
        day_index = _DATE_ORDINALS.index(
            date(int(raw_fields["year"]), month, int(raw_fields["day"])).toordinal()
        )
    except ValueError:
        return None
    day_index = cipher.number(day_index, len(_DATE_ORDINALS), "date")
    while (
        order[0] == "month"
        and not has_month_name
        and date.fromordinal(_DATE_ORDINALS[day_index]).day <= 12
    ):
        day_index = cipher.number(day_index, len(_DATE_ORDINALS), "date")
    new_date = date.fromordinal(_DATE_ORDINALS[day_index])
    zero_padded = (
        raw_fields["day"][0] == "0"
        if has_month_name
        else min(map(len, raw_fields.values())) > 1
    )
    new_fields = {
        name: str(getattr(new_date, name)).zfill(2 if zero_padded else 1)
        for name in order
    }
    if has_month_name:
        new_fields["month"] = _MONTHS[new_date.month - 1]
    parts[::2] = new_fields.values()
    return "".join(parts)


def _infer_date_order(first: str, second: str) -> tuple[str, str, str]:
    if first in _MONTHS or second.isdigit() and len(first) < 4 and int(second) > 12:
        return "month", "day", "year"
    return ("year", "month", "day") if len(first) == 4 else ("day", "month", "year")


def _extract_digits(value: str) -> str:
    return "".join(char for char in value if char in digits)


def _apply_layout(replacements: str, layout: str) -> str:
    """Return ``layout`` with its letters and digits replaced, in order, by ``replacements``."""
    remaining = iter(replacements)
    return "".join(
        next(remaining) if char in ascii_letters + digits else char for char in layout
    )


def _build_grouped_iban_pattern(length: int, countries: str) -> str:
    last_group = rf" [A-Z\d]{{{length % 4}}}" if length % 4 else ""
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}{last_group}"


_IBAN_PATTERNS = (
    *(
        _build_grouped_iban_pattern(length, countries)
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
)
_DATE_PATTERNS = (
    r"\d{4}(?:-\d\d-|/\d\d/)\d\d",
    r"\d\d(?:-\d\d-|/\d\d/|\.\d\d\.)\d{4}",
    r"(?<!\d[./])\d\d?(?:/\d\d?/|\.\d\d?\.)\d{4}",
    rf"\d\d? (?:{'|'.join(_MONTHS)}) \d{{4}}",
    rf"(?=[A-Z])(?:{'|'.join(_MONTHS)}) \d\d?,? \d{{4}}",
)

# Maps each PII type to its regex and the function that pseudonymises a valid match, in priority order.
PII_TYPES = {
    "email": (
        r"(?u:\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8})[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (rf"(?=[A-Z][A-Z]\d)(?:{'|'.join(_IBAN_PATTERNS)})", _permute_iban),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _permute_ipv4),
    "ipv6": (r"[23][\dA-Fa-f]{3}(?:::?[\dA-Fa-f]{1,4}){2,7}", _permute_ipv6),
    "card": (
        r"(?<!\d\.)\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _permute_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "date": ("|".join(_DATE_PATTERNS), _permute_date),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        _permute_phone,
    ),
}


def get_configured_key() -> bytes:
    """Read the key from the ``KEY_ENV_VAR`` environment variable, or warn and return an insecure trial key."""
    if key := os.environ.get(KEY_ENV_VAR):
        return key.encode()
    logging.getLogger(__name__).warning(
        "%s is not set, so anybody can undo the pseudonyms", KEY_ENV_VAR
    )
    return b"public key for trial runs"


def pseudonymise(
    documents: DataFrame,
    key: bytes,
    pii_types: Collection[str] = tuple(PII_TYPES),
    counts: str | None = None,
) -> DataFrame:
    """Replace all valid values of the selected ``PII_TYPES`` in the ``text`` column with pseudonyms.

    If ``counts`` is given, that column is added or overwritten with a map from each PII type found to its
    count. Null, empty and PII-free texts are unchanged and get an empty map. Other columns and duplicate
    rows are preserved, and empty input produces empty output.
    """
    return _permute_values(documents, FeistelCipher(key), pii_types, counts)


def depseudonymise(
    documents: DataFrame, key: bytes, pii_types: Collection[str] = tuple(PII_TYPES)
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and PII types.

    Formatting does not always round-trip: IPv6 addresses are restored in compressed form, and a date may
    gain or lose a leading zero unless it was fully numeric with a two-digit day and month.
    """
    return _permute_values(documents, FeistelCipher(key, inverse=True), pii_types)


def _permute_values(
    documents: DataFrame,
    cipher: FeistelCipher,
    pii_types: Collection[str],
    counts: str | None = None,
) -> DataFrame:
    if not cipher.key or not pii_types or set(pii_types) - PII_TYPES.keys():
        raise ValueError(
            f"a key and some of the kinds {', '.join(PII_TYPES)} are needed"
        )
    alternation = "|".join(
        f"(?P<{name}>{PII_TYPES[name][0]})" for name in PII_TYPES if name in pii_types
    )
    # A match must not be part of a longer identifier, but a word may follow it, and a time may follow a date.
    pattern = re.compile(
        rf"(?<![A-Za-z\d])(?:{alternation})(?:(?![A-Za-z]*+\d)|(?=T\d\d:))", re.ASCII
    )

    def permute_batch(texts: pa.Array) -> pa.StructArray:
        results = [_permute_text(text, pattern, cipher) for text in texts.to_pylist()]
        return build_struct_array(
            text=pa.array([text for text, _ in results], pa.string()),
            counts=pa.array(
                [type_counts for _, type_counts in results],
                pa.map_(pa.string(), pa.int64()),
            ),
        )

    # Only texts that could contain PII are sent to the Python UDF, and only modified texts are returned.
    candidate_text = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    result = apply_text_udf(
        permute_batch, "text string, counts map<string, bigint>", candidate_text
    )
    temp_col = f"rewritten_{uuid4().hex}"
    columns = {"text": F.coalesce(F.col(temp_col).text, "text")} | (
        {counts: F.col(temp_col).counts} if counts else {}
    )
    return documents.withColumn(temp_col, result).withColumns(columns).drop(temp_col)


def _permute_text(
    text: str | None, pattern: re.Pattern, cipher: FeistelCipher
) -> tuple[str | None, list]:
    """Return the text with valid PII values permuted (None if there are none) and the counts by type."""
    counts = Counter()
    parts = []
    last_end = 0
    position = 0
    while match := pattern.search(text or "", position):
        _, permute = PII_TYPES[match.lastgroup]
        if (replacement := permute(match[0], cipher)) is None:
            # A false positive may overlap a valid value, e.g. a booking code followed by a card number.
            position = match.start() + 1
            continue
        counts[match.lastgroup] += 1
        parts += text[last_end : match.start()], replacement
        last_end = position = match.end()
    return "".join([*parts, text[last_end:]]) if counts else None, sorted(
        counts.items()
    )
