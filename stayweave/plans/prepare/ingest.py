"""Ingest the sources into a typed snapshot.

Downstream jobs read the snapshot, which gives them consistent data and reduces load on the source.
"""

from functools import partial

from pyspark.sql import DataFrame

from stayweave.operators.joins import union_all
from stayweave.session import run_concurrently
from stayweave.sources.raw import SOURCE_TABLES, Sources
from stayweave.sources.store import TableLayout, Store, Table


def ingest(sources: Sources, store: Store) -> DataFrame:
    """Overwrite the snapshot of the nine source tables and return their row and null counts.

    All tables are validated first, so a missing table or column fails the job before any write.
    Locality aliases are stored with the snapshot but not counted, because they are mapping rules.
    """
    aliases = sources.require(*SOURCE_TABLES).with_some_aliases().locality_aliases
    _get_snapshot_table(store, "locality_aliases").overwrite(aliases)

    def ingest_table(name: str) -> DataFrame:
        return _count_rows_and_nulls(
            _get_snapshot_table(store, name).overwrite(sources.table(name)).read(), name
        )

    return union_all(
        run_concurrently(
            store.spark, *(partial(ingest_table, name) for name in SOURCE_TABLES)
        )
    )


def read_snapshot_sources(store: Store) -> Sources:
    """Return ``Sources`` backed by the snapshot, for use by downstream jobs."""
    return Sources(store.spark, lambda name: _get_snapshot_table(store, name).read())


def _get_snapshot_table(store: Store, name: str) -> Table:
    return store[TableLayout(f"snapshot/{name}")]


def _count_rows_and_nulls(df: DataFrame, table_name: str) -> DataFrame:
    null_count_exprs = (
        f"count_if({column} IS NULL) AS {column}" for column in df.columns
    )
    counts = df.selectExpr(
        f"'{table_name}' AS table_name", "count(*) AS n_rows", *null_count_exprs
    )
    counts_by_column = counts.unpivot(
        ["table_name", "n_rows"], df.columns, "column_name", "n_null"
    )
    return counts_by_column.select("table_name", "column_name", "n_rows", "n_null")
