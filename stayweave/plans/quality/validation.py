"""Pre-refresh validation of the tables that reference listings.

Each table is shuffled once to detect duplicates, then aggregated to counts per key. Only those counts
are joined to the listings. A second scan selects the invalid rows, joining only the orphaned keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayweave.functions.formats import get_matching_condition_names
from stayweave.functions.scores import is_finite, is_valid_price
from stayweave.operators.joins import salted_join, union_all
from stayweave.sources.raw import Sources
from stayweave.sources.schemas import AMENITY_FLAGS, LISTING_KEY
from stayweave.sources.scratch import materialize_all
from stayweave.sources.store import TableLayout, Store

QUARANTINE = TableLayout("quarantine")

_QUARANTINE_REASONS = ("null_key", "orphan", "unusable")


@dataclass(frozen=True)
class _TableCheck:
    table: str
    listing_columns: Sequence[str]
    is_usable: Column

    @property
    def lacks_key(self) -> Column:
        return ~_all_not_null(self.listing_columns)

    @property
    def is_unusable(self) -> Column:
        return ~self.is_usable.eqNullSafe(True)


def validate(sources: Sources, store: Store) -> DataFrame:
    """Count each table's total, duplicate and invalid rows, and overwrite the quarantine table.

    The quarantine table holds each invalid row's ``table_name``, ``reasons`` and full ``record`` as JSON.
    """
    checks = [
        _TableCheck("urls", LISTING_KEY, F.col("url") != ""),
        _TableCheck("prices", LISTING_KEY, is_valid_price()),
        _TableCheck("reviews", LISTING_KEY, F.isnotnull("review_id")),
        _TableCheck("amenities", ["hotel_id"], _all_not_null(AMENITY_FLAGS)),
        _TableCheck(
            "quality",
            ["hotel_id"],
            is_finite("cleanliness_score") & is_finite("meal_score"),
        ),
    ]
    sources.require("listings", *(check.table for check in checks))
    totals = materialize_all(*(_count_by_key(check, sources) for check in checks))
    orphans = materialize_all(*(key_counts.where("orphan") for key_counts in totals))
    tables = (sources.table(check.table) for check in checks)
    store[QUARANTINE].overwrite(
        union_all(map(_find_invalid_rows, checks, tables, totals, orphans))
    )
    return union_all(map(_summarize_check, checks, totals))


def _all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")))


def _count_by_key(check: _TableCheck, sources: Sources) -> DataFrame:
    """Count total, duplicate and unusable rows per key, and flag keys with no listing as ``orphan``."""
    rows = sources.table(check.table)
    key_columns = list(check.listing_columns)
    totals = (
        rows.groupBy(rows.columns)
        .count()
        .groupBy(key_columns)
        .agg(
            F.sum("count").alias("count"),
            F.sum(F.col("count") - 1).alias("n_repeated"),
            _count_rows_where(check.is_unusable).alias("n_unusable"),
        )
    )
    listing_keys = sources.listings.withColumnRenamed("id", "hotel_id").select(
        *key_columns, F.lit(True).alias("listed")
    )
    joined = totals.join(listing_keys.distinct(), key_columns, "left")
    return joined.withColumn("orphan", ~check.lacks_key & F.isnull("listed")).drop(
        "listed"
    )


def _find_invalid_rows(
    check: _TableCheck, rows: DataFrame, totals: DataFrame, orphans: DataFrame
) -> DataFrame:
    key_columns = check.listing_columns
    failure_conditions = (check.lacks_key, F.isnotnull("orphan"), check.is_unusable)
    return (
        salted_join(
            rows,
            orphans.select(*key_columns, "orphan"),
            key_columns,
            "left",
            counts=totals,
        )
        .where(F.greatest(*failure_conditions))
        .select(
            F.lit(check.table).alias("table_name"),
            get_matching_condition_names(
                dict(zip(_QUARANTINE_REASONS, failure_conditions))
            ).alias("reasons"),
            F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias(
                "record"
            ),
        )
    )


def _summarize_check(check: _TableCheck, totals: DataFrame) -> DataFrame:
    counts = {
        "n_rows": F.sum("count"),
        "n_null_key": _count_rows_where(check.lacks_key),
        "n_orphan": _count_rows_where(F.col("orphan")),
        "n_repeated": F.sum("n_repeated"),
        "n_unusable": F.sum("n_unusable"),
    }
    count_columns = (F.zeroifnull(count).alias(name) for name, count in counts.items())
    return totals.select(F.lit(check.table).alias("table_name"), *count_columns)
