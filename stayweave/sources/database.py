"""Parallel JDBC reads of the raw tables from a SQL database."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from os.path import commonprefix

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from stayweave.sources.schemas import MissingTableError

# JDBC partition column for each large table.
SPLIT_COLUMNS = {
    "listings": "crawled_at",
    "prices": "crawled_at",
    "reviews": "crawled_at",
    "urls": "domain_hotel_id",
    "masters": "id",
    "amenities": "hotel_id",
    "quality": "hotel_id",
}

# "Table not found" SQLSTATE codes for ODBC-style databases, PostgreSQL, Derby, Db2 and SQL Server.
_TABLE_NOT_FOUND_STATES = ("42S02", "42P01", "42X05", "42704", "S0002")


@dataclass(frozen=True)
class Database:
    """Connection and partitioning settings for a JDBC source.

    ``options`` are passed unchanged to Spark's JDBC reader; the caller supplies any credentials.
    ``table_names`` maps logical table names to physical ones where they differ. A table listed in
    ``split_columns`` is read in up to ``parts`` partitions, using range predicates that can use an index.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=SPLIT_COLUMNS.copy)
    parts: int = 10

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a full table. Filters and column selections are pushed down to the database."""
        dbtable = self.table_names.get(table, table)
        column = self.split_columns.get(table)
        try:
            unpartitioned_df = self._load(spark, dbtable)
        except Py4JJavaError as error:
            if _get_sql_state(spark, error) in _TABLE_NOT_FOUND_STATES:
                raise MissingTableError(
                    f"table {table} is not in the database"
                ) from error
            raise
        if column is None or column.lower() not in map(
            str.lower, unpartitioned_df.columns
        ):
            return unpartitioned_df
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {dbtable}) bounds"
        min_value, max_value = (
            self._load(spark, bounds_query)
            .selectExpr("string(lowest)", "string(highest)")
            .first()
        )
        if min_value is None:
            return unpartitioned_df
        if isinstance(unpartitioned_df.select(column).schema[0].dataType, StringType):
            return self._load(
                spark, dbtable, self._text_ranges(column, min_value, max_value)
            )
        partition_options = {
            "lowerBound": min_value,
            "upperBound": max_value,
            "numPartitions": str(self.parts),
        }
        return self._load(spark, dbtable, partitionColumn=column, **partition_options)

    def _text_ranges(self, column: str, min_value: str, max_value: str) -> list[str]:
        """Build disjoint, exhaustive range predicates for a string column, splitting numeric IDs evenly.

        The boundaries differ only in their digits, so they sort the same way under any collation.
        """
        prefix = re.match("[A-Za-z0-9]*", commonprefix([min_value, max_value]))[0]
        start, end = (
            int(
                re.match("[0-9]{0,6}", bound.removeprefix(prefix))[0].ljust(6, pad_char)
            )
            for bound, pad_char in ((min_value, "0"), (max_value, "9"))
        )
        split_points = {
            start + (end - start) * i // self.parts for i in range(1, self.parts)
        }
        boundaries = [f"'{prefix}{point:06}'" for point in sorted(split_points)]
        if not boundaries:
            return ["1 = 1"]
        inner_ranges = (
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(boundaries)
        )
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_ranges,
            f"{column} >= {boundaries[-1]}",
        ]

    def _load(
        self,
        spark: SparkSession,
        dbtable: str,
        predicates: list[str] | None = None,
        **options: str,
    ) -> DataFrame:
        properties = {**self.options, **options}
        return spark.read.jdbc(
            self.url, dbtable, predicates=predicates, properties=properties
        )


def _get_sql_state(spark: SparkSession, error: Py4JJavaError) -> str | None:
    cause = error.java_exception
    while cause is not None and not is_instance_of(
        spark._sc._gateway, cause, "java.sql.SQLException"
    ):
        cause = cause.getCause()
    return None if cause is None else cause.getSQLState()
