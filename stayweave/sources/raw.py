"""Load raw tables from files or a database and conform them to their declared schemas."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayweave import rules
from stayweave.session import create_literal_df, run_concurrently
from stayweave.sources.database import Database
from stayweave.sources.files import Location
from stayweave.sources.schemas import (
    DATED_COLUMNS,
    SCHEMAS,
    MissingTableError,
    SchemaError,
    conform_to_schema,
    to_ddl,
)

# Tables supplied by the crawler and the master catalogue.
SOURCE_TABLES = (
    "listings",
    "masters",
    "prices",
    "urls",
    "amenities",
    "quality",
    "reviews",
    "provinces",
    "providers",
)

# Tables that grow with every crawl and have a crawl timestamp on each row.
CRAWLED_TABLES = ("listings", "prices", "reviews")

# Last inferred schema per path, with the path's (modification time, size) for cache invalidation.
_file_schema_cache: dict[str, tuple[tuple[int, int], StructType]] = {}


class Sources:
    """Exposes the raw tables as lazily loaded attributes, such as ``sources.prices``.

    If ``undated`` is set, the ``DATED_COLUMNS`` are set to null instead of being read, so all
    crawls of a listing are treated as equally recent.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        undated: bool = False,
    ):
        self.spark = spark
        self._read = read_table
        self._undated = undated
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        undated: bool = False,
    ) -> "Sources":
        """Create sources backed by self-describing files or folders named ``<table>.<file_format>``."""
        return cls(
            spark,
            partial(_read_files, Location(spark, str(folder)), file_format),
            undated,
        )

    @classmethod
    def from_database(
        cls, spark: SparkSession, database: Database, undated: bool = False
    ) -> "Sources":
        """Create sources backed by a SQL database, falling back to the built-in locality aliases."""
        return cls(spark, partial(database.read, spark), undated).with_some_aliases()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Return a table cast to its declared schema. Raises ``SchemaError`` if it does not conform."""
        if name not in self._opened:
            try:
                df = self._read(name)
            except (AnalysisException, Py4JJavaError) as error:
                raise SchemaError(f"table {name} cannot be read") from error
            if self._undated and name in DATED_COLUMNS:
                df = df.withColumns(dict.fromkeys(DATED_COLUMNS[name], F.lit(None)))
            self._opened[name] = conform_to_schema(df, SCHEMAS[name], name)
        return self._opened[name]

    def require(self, *names: str) -> "Sources":
        """Open the given tables eagerly, so a missing table fails the job before it writes anything."""
        run_concurrently(self.spark, *(partial(self.table, name) for name in names))
        return self

    def replacing(self, **overrides: DataFrame) -> "Sources":
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
            self._undated,
        )

    def with_some_aliases(self) -> "Sources":
        """Return these sources, using the built-in aliases if the ``locality_aliases`` table is missing."""
        try:
            return self.require("locality_aliases")
        except MissingTableError:
            return self.replacing(locality_aliases=get_built_in_aliases(self.spark))

    def crawled(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> "Sources":
        """Filter the crawled tables to ``since <= crawled_at < before``, leaving other tables unchanged."""
        if self._undated:
            raise SchemaError(
                "undated sources lack column crawled_at, so they have no periods"
            )
        in_period = F.lit(True)
        if since is not None:
            in_period &= F.col("crawled_at") >= F.lit(since)
        if before is not None:
            in_period &= F.col("crawled_at") < F.lit(before)
        return self.replacing(
            **{name: self.table(name).where(in_period) for name in CRAWLED_TABLES}
        )


def get_built_in_aliases(spark: SparkSession, legacy: bool = False) -> DataFrame:
    """Return the built-in town-to-province mapping as a ``locality_aliases`` table."""
    province_by_town = {
        town: province
        for province, towns in rules.TOWNS_BY_PROVINCE.items()
        for town in towns
    }
    if legacy:
        province_by_town |= rules.LEGACY_TOWN_PROVINCES
    return create_literal_df(
        spark, province_by_town.items(), to_ddl(SCHEMAS["locality_aliases"])
    )


def _read_files(folder: Location, file_format: str, table: str) -> DataFrame:
    """Read a table from files. Schema inference runs a Spark job, so its result is cached until they change."""
    location = folder / f"{table}.{file_format}"
    if not location.exists():
        raise MissingTableError(f"table {table} is not in {folder.uri}")
    reader = location.spark.read.format(file_format)
    fingerprint = location.stamp()
    cached_fingerprint, cached_schema = _file_schema_cache.get(
        location.uri, (None, None)
    )
    df = reader.load(
        location.uri,
        schema=cached_schema if fingerprint == cached_fingerprint else None,
    )
    _file_schema_cache[location.uri] = fingerprint, df.schema
    return df
