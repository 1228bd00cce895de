"""Normalised match keys for names, addresses and search queries."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions import text
from stayweave.functions.text import Text


def normalize_text(value: Text) -> Column:
    """Fold case and accents, and replace stroked letters with d."""
    return text.rewrite(text.fold(value), rules.STROKED_LETTER_REPLACEMENTS)


def standard_name(
    name: Text, synonyms: Iterable[tuple[str, str]] = rules.NAME_SYNONYMS
) -> Column:
    """Normalise a full hotel name by folding case and accents and translating its lodging terms.

    Synonyms are applied before đ is replaced with d, so "Nhà Đan" is not mistaken for a homestay.
    """
    return text.rewrite(
        text.fold(name), (*synonyms, *rules.STROKED_LETTER_REPLACEMENTS)
    )


def name_key(
    name: Text,
    synonyms: Iterable[tuple[str, str]] = rules.NAME_SYNONYMS,
    word_rules: Mapping[str, str] | None = None,
) -> Column:
    """Build a hotel name's match key from its last segment, or the parenthesised text in that segment.

    ``word_rules`` are whole-word replacements applied after the synonyms, as mined rules expect.
    """
    segment = text.extract_last_segment(
        text.replace_phrases(standard_name(name, synonyms), word_rules)
    )
    return text.trim(
        text.extract_first_match(segment, text.build_last_bracket_pattern())
    )


def build_word_key(key: Text) -> Column:
    """Reduce a name key to its sorted distinct words without punctuation; null if it has no words."""
    return F.nullif(F.array_join(text.to_word_set(key), " "), F.lit(""))


def normalize_address(address: Text) -> Column:
    """Fold a full address, strip administrative titles and digits, and normalise separators to commas."""
    standardized = text.rewrite(text.fold(address), rules.CITY_SPELLINGS)
    cleaned = text.remove_patterns(standardized, rules.ADDRESS_NOISE)
    return text.rewrite(
        cleaned, (*rules.ADDRESS_PUNCTUATION, *rules.STROKED_LETTER_REPLACEMENTS)
    )


def strip_trailing_regions(address: Text) -> Column:
    """Strip the country, commune or village that follows the province in a normalised address."""
    return text.extract_first_match(
        text.extract_first_match(
            address, text.build_before_last_pattern(rules.COUNTRY_MARKER)
        ),
        text.build_before_last_pattern(
            rules.COMMUNE_MARKER, if_any_of=rules.TRAILING_COMMUNES
        ),
        text.build_before_last_pattern(rules.TRAILING_VILLAGE),
    )


def extract_place_name(segment: Text) -> Column:
    """Extract an address segment's place name, preferring parenthesised text unless it is a qualifier."""
    qualifier_pattern = text.build_before_last_pattern(
        "(", if_any_of=rules.PLACE_QUALIFIERS
    )
    return text.trim(
        text.extract_first_match(
            segment, qualifier_pattern, text.build_last_bracket_pattern()
        )
    )


def address_place(address: Text) -> Column:
    """Extract the province or town from the end of a free-text address."""
    return extract_place_name(
        text.extract_last_segment(strip_trailing_regions(normalize_address(address)))
    )


def street_key(address: Text) -> Column:
    """Return the normalised words before the first comma; null unless they contain a digit and a letter."""
    street = F.array_join(
        text.words(normalize_text(F.substring_index(address, ",", 1))), " "
    )
    return F.nullif(
        F.regexp_extract(street, r"\A(?=.*[0-9])(?=.*[a-z]).*", 0), F.lit("")
    )


def search_key(typed: Text) -> Column:
    """Normalise a user's search query to match the spelling of the province names."""
    return text.trim(
        text.rewrite(text.unaccent(typed), rules.STROKED_LETTER_REPLACEMENTS)
    )


def price_key(hotel_id: Text, provider_id: Text, night: Text) -> Column:
    """Build the composite key of a nightly price, such as ``100372_1_20240329``; null if any part is null."""
    return F.concat(
        hotel_id, F.lit("_"), provider_id, F.date_format(night, "_yyyyMMdd")
    )
