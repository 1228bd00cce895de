"""A store backed by named tables in any Spark data source connector.

Few connectors can overwrite a table while a job is reading it, so each write creates a new versioned
table in the Spark catalog and then repoints a view with the unversioned name at it. External consumers
read that view, and a failed write leaves it unchanged.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stayweave.sources.store import Commit, TableLayout, Table

_COMMIT_PROPERTY = "stayweave.commit"


class ConnectorStore:
    """A replacement for ``Store`` in batch jobs that keeps its tables in an existing ``namespace``.

    ``connector`` and ``options`` are passed unchanged to Spark's writer; the caller supplies any credentials.
    """

    def __init__(
        self,
        spark: SparkSession,
        connector: str,
        namespace: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.connector = connector
        self.namespace = namespace
        self.options = options or {}

    def __getitem__(self, layout: TableLayout) -> Table:
        return _NamedTable(self, layout)


class _NamedTable(Table):
    """A ``Table`` whose folders are tables in the namespace. Each commit has one folder and no patches."""

    def __init__(self, store: ConnectorStore, layout: TableLayout):
        self.spark = store.spark
        self.layout = layout
        self._store = store
        self._new_notes = {}
        self._name = layout.name.replace("/", "_")

    def append(self, df: DataFrame, run: int | None = None) -> Table:
        return self.overwrite(self.read().unionByName(df) if self.exists() else df, run)

    def patch(
        self, df: DataFrame, retract: DataFrame | None = None, run: int | None = None
    ) -> Table:
        if retract is None or not self.exists():
            return self.upsert(df, run)
        key_cols = list(self.layout.key)
        unchanged_df = self.read().join(
            df.select(key_cols).union(retract.select(key_cols)), key_cols, "anti"
        )
        return self.overwrite(unchanged_df.unionByName(df).select(df.columns), run)

    def folders(self) -> list[str]:
        return [self._qualified(name) for name in self._latest().folders]

    def obsolete_folders(self) -> list[str]:
        versions = self.spark.catalog.listTables(
            self._store.namespace, f"{self._name}__*"
        )
        return sorted(
            {self._qualified(table.name) for table in versions} - {*self.folders()}
        )

    def write_folder(self, df: DataFrame) -> str:
        name = f"{self._name}__{uuid4().hex}"
        writer = self._writer(df)
        writer.options(**self._store.options).saveAsTable(
            self._qualified(name), self._store.connector
        )
        return name

    def _latest(self) -> Commit:
        view = self._qualified(self._name)
        if not self.spark.catalog.tableExists(view):
            return Commit()
        commit_json = (
            self.spark.sql(f"SHOW TBLPROPERTIES {view} ('{_COMMIT_PROPERTY}')")
            .first()
            .value
        )
        return Commit(**json.loads(commit_json))

    def _publish(self, commit: Commit) -> None:
        (table,) = map(self._qualified, commit.folders)
        # Unicode-escape single quotes so the JSON can be embedded in a raw SQL string literal.
        commit_json = json.dumps(asdict(replace(commit, schema=None))).replace(
            "'", r"\u0027"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(self._name)} "
            f"TBLPROPERTIES ('{_COMMIT_PROPERTY}' = r'{commit_json}') AS SELECT * FROM {table}"
        )

    def _rows(self, commit: Commit) -> DataFrame:
        df = self.spark.table(self._qualified(*commit.folders))
        partition_col = self.layout.partition_by
        return df.fillna("", partition_col) if partition_col else df

    def _qualified(self, name: str) -> str:
        return f"{self._store.namespace}.{name}"
