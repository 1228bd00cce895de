"""Export the master catalogue as a CSV feed of string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.functions.formats import format_decimal, to_string_or_zero
from stayweave.sources.schemas import HOTEL_ATTRIBUTES
from stayweave.sources.store import TableLayout, Store

# RFC 4180 quoting, preserving whitespace and line breaks inside values.
MASTER_FEED = TableLayout(
    "master_feed",
    file_format="csv",
    options={
        "header": "true",
        "mode": "FAILFAST",
        "encoding": "UTF-8",
        "quoteAll": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def format_master_feed(masters: DataFrame) -> DataFrame:
    """Return every column except the description as a string, replacing nulls with "0"."""
    formatted = masters.withColumn(
        "overall_score", format_decimal(F.col("overall_score"))
    )
    columns = ["id", "province_id", *HOTEL_ATTRIBUTES]
    return formatted.select(
        [to_string_or_zero(F.col(name)).alias(name) for name in columns]
    )


def export_masters(masters: DataFrame, store: Store) -> str:
    """Overwrite the feed and return its output directory."""
    return store[MASTER_FEED].overwrite(format_master_feed(masters)).folders()[0]


def read_master_feed(store: Store) -> DataFrame:
    """Read the exported feed. It has no nulls, so any that the CSV reader returns were empty strings."""
    return store[MASTER_FEED].read().fillna("")
