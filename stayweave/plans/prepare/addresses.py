"""Parse free-text addresses into house number, lane, street, ward, town and province.

Segments are ordered from most to least specific. The first is the street line if it contains a
number, and wards are identified by keyword. Of the remaining places, the last is the province and
the one before it is the town. A missing or misspelt province is resolved from the town's alias.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave import rules
from stayweave.functions import text
from stayweave.functions.keys import normalize_text
from stayweave.plans.prepare.locate import with_province, with_province_id
from stayweave.sources.raw import Sources

ADDRESS_PARTS = [
    "house_number",
    "lane",
    "street",
    "ward",
    "town",
    "province",
    "province_id",
]

# Full stops delimit segments, except in the abbreviations for ward, district and city.
_ABBREVIATION_PATTERN = r"\b(p|q|tp)\."
_SEPARATOR_PATTERN = r"[,.()]"

# A street line is a house number, an optional lane and a street. Wards are matched by keyword.
_STREET_LINE_PATTERN = (
    r"\A(?:so )?(\d[\w/-]*+)(?: (?:ngo|hem|kiet) ([\d/]++))? ?(.*?)(?: street)?\z"
)
_WARD_PATTERN = r"\A(?:phuong(?= \S+ \S| [0-9])|p|xa) | ward\z"

# Administrative terms, postcodes and dashes to strip from place names, and non-place segments to drop.
_PLACE_AFFIX_PATTERNS = (
    r"\A(?:khu vuc )?(?:thanh pho|tp|tinh|huyen|q) ",
    r" (?:city|district|province|municipality)\b",
    r" ?\b[0-9]{4,}\b",
    " -",
)
_NON_PLACE_PATTERN = r"\A(?:viet ?nam|vn|tinh|va vung (?:lan|phu) can|[0-9]*)\z"


def with_address_parts(hotels: DataFrame, sources: Sources) -> DataFrame:
    """Parse ``address`` into normalized ``ADDRESS_PARTS`` columns, with null for missing parts."""
    segmented = hotels.withColumn("_segments", _segments(F.col("address"))).withColumn(
        "_line", F.regexp_extract(F.get("_segments", 0), _STREET_LINE_PATTERN, 0)
    )
    non_street_segments = F.array_remove("_segments", F.col("_line"))
    wards = F.filter(non_street_segments, lambda segment: segment.rlike(_WARD_PATTERN))
    places = F.filter(
        F.transform(F.array_except(non_street_segments, wards), _strip_place_affixes),
        lambda place: ~place.rlike(_NON_PLACE_PATTERN),
    )
    street_columns = {
        name: F.nullif(
            F.regexp_extract("_line", _STREET_LINE_PATTERN, group), F.lit("")
        )
        for group, name in enumerate(("house_number", "lane", "street"), start=1)
    }
    parsed = segmented.withColumns(
        {
            **street_columns,
            "ward": F.regexp_replace(F.get(wards, 0), _WARD_PATTERN, ""),
            "_places": places,
        }
    )
    resolved = _resolve_place(
        _resolve_place(parsed, -1, "_outer", sources), -2, "_inner", sources
    )
    return resolved.selectExpr(
        *hotels.columns,
        *street_columns,
        "ward",
        "coalesce(_inner.place, nullif(_outer.place, _outer.province)) AS town",
        "coalesce(_outer.province, _inner.province) AS province",
        "coalesce(_outer.province_id, _inner.province_id) AS province_id",
    )


def _segments(address: Column) -> Column:
    normalized = text.rewrite(normalize_text(address), rules.CITY_SPELLINGS)
    cleaned = F.regexp_replace(
        F.regexp_replace(normalized, _ABBREVIATION_PATTERN, "$1 "), r"[\s\xa0]+", " "
    )
    return F.array_remove(
        F.transform(F.split(cleaned, _SEPARATOR_PATTERN), text.trim), ""
    )


def _strip_place_affixes(segment: Column) -> Column:
    return text.trim(F.regexp_replace(segment, "|".join(_PLACE_AFFIX_PATTERNS), ""))


def _resolve_place(
    parsed: DataFrame, index: int, output_column: str, sources: Sources
) -> DataFrame:
    """Add a struct with the place at ``index`` and the known province it resolves to, if any."""
    place_struct = F.expr(
        "struct(place, if(province_id IS NULL, NULL, province) province, province_id)"
    )
    return (
        parsed.withColumn("place", F.try_element_at("_places", F.lit(index)))
        .transform(with_province, sources.locality_aliases)
        .transform(with_province_id, sources.provinces)
        .select(*parsed.columns, place_struct.alias(output_column))
    )
