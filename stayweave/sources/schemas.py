"""Schema definitions for the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# Hotel IDs are only unique within a provider, so a listing needs a composite key.
LISTING_KEY = ["domain_id", "domain_hotel_id"]

AMENITY_FLAGS = [
    "night_club",
    "relax_spa",
    "relax_massage",
    "relax_steam_room",
    "relax_outdoor_pool",
    "relax_sauna",
]
QUALITY_SCORES = ["cleanliness_score", "meal_score"]

HOTEL_ATTRIBUTES: Schema = {
    "name": "string",
    "address": "string",
    "star_number": "int",
    "overall_score": "double",
    "checkin_time": "string",
    "checkout_time": "string",
}

SCHEMAS: dict[str, Schema] = {
    "listings": {
        "id": "string",
        "domain_hotel_id": "bigint",
        "domain_id": "bigint",
        **HOTEL_ATTRIBUTES,
        "crawled_at": "timestamp",
    },
    "masters": {
        "id": "string",
        "province_id": "bigint",
        **HOTEL_ATTRIBUTES,
        "description": "string",
    },
    "prices": {
        "domain_id": "bigint",
        "domain_hotel_id": "bigint",
        "final_amount_min": "double",
        "price_date": "date",
        "crawled_at": "timestamp",
    },
    "urls": {"domain_hotel_id": "bigint", "domain_id": "bigint", "url": "string"},
    "amenities": {"hotel_id": "string", **dict.fromkeys(AMENITY_FLAGS, "int")},
    "quality": {"hotel_id": "string", **dict.fromkeys(QUALITY_SCORES, "double")},
    "reviews": {
        "review_id": "bigint",
        "domain_id": "bigint",
        "domain_hotel_id": "bigint",
        "score": "double",
        "crawled_at": "timestamp",
    },
    "provinces": {"id": "bigint", "name_no_accent": "string"},
    "providers": {"id": "bigint", "name": "string"},
    "locality_aliases": {"locality": "string", "province": "string"},
    "requests": {
        "request_id": "bigint",
        "search_key": "string",
        "page": "int",
        "visitor_id": "bigint",
        "requested_at": "timestamp",
    },
    "match_labels": {
        "label_id": "bigint",
        "master_id": "string",
        "domain_id": "bigint",
        "domain_hotel_id": "bigint",
        "is_match": "boolean",
        "labeled_at": "timestamp",
    },
}

# Columns missing from undated sources. The prepare and publish steps do not require them.
DATED_COLUMNS = {
    "listings": ["crawled_at"],
    "prices": ["price_date", "crawled_at"],
    "reviews": ["score", "crawled_at"],
}


class SchemaError(ValueError):
    """Raised when a required table or column is missing or unreadable."""


class MissingTableError(SchemaError):
    """Raised when the source is reachable but the table does not exist."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select the declared columns and cast them to their types; values that fail to cast become null.

    Raises ``SchemaError`` on a missing column, whereas passing the schema to a reader would fill it with nulls.
    ``star_number`` may arrive as a decimal string, which is truncated to an integer.
    """
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [column for column in schema if column not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"table {table_name} lacks column {', '.join(missing_columns)}"
        )
    source_exprs = {name: name for name in schema} | {
        "star_number": "try_cast(star_number AS double)"
    }
    cast_exprs = (
        f"try_cast({source_exprs[name]} AS {dtype}) AS {name}"
        for name, dtype in schema.items()
    )
    return df.selectExpr(*cast_exprs)
