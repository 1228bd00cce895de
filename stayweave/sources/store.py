"""File-based keyed tables with atomic commits.

Spark's writers cannot upsert or safely overwrite data that a job is reading. Each write therefore
goes to a new folder, followed by a small commit file listing the folders that make up the table. A
failed write leaves the table unchanged, and a DataFrame keeps reading the same snapshot.
Concurrent writers to the same table are not supported.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayweave.sources.files import Location
from stayweave.sources.schemas import SchemaError
from stayweave.sources.scratch import new_scratch_location

# A table is compacted when it reaches either limit, which bounds read amplification.
MAX_PATCHES = 16
MAX_FOLDERS = 1000


@dataclass(frozen=True)
class TableLayout:
    """Storage configuration for a table. ``partition_by`` must be a string column with no nulls."""

    name: str
    key: Sequence[str] = ()
    partition_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its base folders, patches, last run number and metadata (``notes``)."""

    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    run: int | None = None
    notes: Mapping[str, object] = field(default_factory=dict)


class Table:
    """A table backed by data folders and a commit log.

    Passing a ``run`` number makes a write idempotent: writes from already committed runs are ignored,
    so a restarted job skips completed work and never applies a batch twice.
    """

    def __init__(self, location: Location, layout: TableLayout):
        self.spark = location.spark
        self.layout = layout
        self._data = location / "data"
        self._commits = location / "commits"
        self._new_notes: dict[str, object] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().number > 0

    def last_run(self) -> int | None:
        """Return the last committed run number, or None if there is none."""
        return self._latest().run

    def holds(self, run: int | None) -> bool:
        """Return whether this run or a later one has been committed."""
        if run is None:
            return False
        last_run = self.last_run()
        return last_run is not None and run <= last_run

    def notes(self) -> Mapping[str, object]:
        """Return the commit metadata that writers recorded about how the data was produced."""
        return self._latest().notes

    def noting(self, **notes: object) -> "Table":
        """Set metadata to be committed atomically with the next write."""
        self._new_notes = notes
        return self

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        commit = self._latest()
        if not commit.number:
            raise SchemaError(f"table {self.layout.name} has not been stored yet")
        return self._rows(commit)

    def folders(self) -> list[str]:
        """Return the URIs of the folders referenced by the latest commit."""
        commit = self._latest()
        return [(self._data / name).uri for name in (*commit.folders, *commit.patches)]

    def obsolete_folders(self) -> list[str]:
        """Return folders left by old snapshots and uncommitted writes, for a retention policy to delete."""
        return sorted(
            {(self._data / name).uri for name in self._data.names()} - {*self.folders()}
        )

    def overwrite(self, df: DataFrame, run: int | None = None) -> "Table":
        """Replace the contents of the table with ``df``."""
        if not self.holds(run):
            self._commit(self._written_whole(df), run)
        return self

    @contextmanager
    def overwriting(self, df: DataFrame, run: int | None = None) -> Iterator[DataFrame]:
        """Stage ``df`` and yield the staged data, committing the overwrite only if the block succeeds."""
        snapshot = self._written_whole(df)
        yield self._rows(snapshot)
        if not self.holds(run):
            self._commit(snapshot, run)

    def append(self, df: DataFrame, run: int | None = None) -> "Table":
        """Append rows. The caller must ensure that their keys are not already in the table."""
        base = self._latest()
        if not base.number or self.holds(run):
            return self.overwrite(df, run)
        self._commit(replace(base, folders=[*base.folders, self.write_folder(df)]), run)
        return self.compact() if len(base.folders) + 1 >= MAX_FOLDERS else self

    def upsert(self, df: DataFrame, run: int | None = None) -> "Table":
        """Upsert ``df`` by key, rewriting the whole table (copy-on-write).

        Existing and new rows are each read once and written together, which suits updates to most keys.
        """
        if not self.exists() or self.holds(run):
            return self.overwrite(df, run)
        combined = (
            self.read()
            .withColumn("_age", F.lit(1))
            .unionByName(df.withColumn("_age", F.lit(0)))
        )
        recency_rank = F.rank().over(
            Window.partitionBy(*self.layout.key).orderBy("_age")
        )
        return self.overwrite(
            combined.withColumn("_age", recency_rank).where("_age = 1").drop("_age"),
            run,
        )

    def patch(
        self, df: DataFrame, retract: DataFrame | None = None, run: int | None = None
    ) -> "Table":
        """Delete the keys in ``retract``, then upsert ``df``, which may contain duplicate keys.

        Only the changes are written (merge-on-read), which suits frequent updates to a large table.
        """
        base = self._latest()
        if not base.number or self.holds(run):
            return self.overwrite(df, run)
        changes = df.withColumn("_live", F.lit(True))
        if retract is not None:
            changes = changes.unionByName(retract.select(*self.layout.key), True)
        name = f"patch-{uuid4().hex}"
        changes.withColumn("_patch", F.lit(base.number)).write.parquet(
            (self._data / name).uri
        )
        self._commit(replace(base, patches=[*base.patches, name]), run)
        return self.compact() if len(base.patches) + 1 >= MAX_PATCHES else self

    def delete(self, keys: DataFrame) -> "Table":
        """Delete the rows with the given keys."""
        return self.patch(self.read().limit(0), retract=keys)

    def compact(self) -> "Table":
        """Rewrite the table into a single folder, so reads need no join to apply patches."""
        return self.overwrite(self.read())

    def write_folder(self, df: DataFrame) -> str:
        """Write ``df`` to a new, uncommitted folder and return the folder name."""
        layout, name = self.layout, f"rows-{uuid4().hex}"
        self._writer(df).options(**layout.options).save(
            (self._data / name).uri, layout.file_format
        )
        return name

    def _written_whole(self, df: DataFrame) -> Commit:
        base = self._latest()
        folders = [self.write_folder(df)]
        return replace(base, schema=df.schema.jsonValue(), folders=folders, patches=())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_col = self.layout.partition_by
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        return (
            df.hint("rebalance", partition_col).write.partitionBy(partition_col)
            if partition_col
            else df.write
        )

    def _latest(self) -> Commit:
        name = self._commits.last_name("*.json")
        return (
            Commit(**json.loads((self._commits / name).read_text()))
            if name
            else Commit()
        )

    def _commit(self, snapshot: Commit, run: int | None) -> None:
        run = snapshot.run if run is None else run
        notes = {**snapshot.notes, **self._new_notes}
        self._publish(
            replace(snapshot, number=snapshot.number + 1, run=run, notes=notes)
        )

    def _publish(self, commit: Commit) -> None:
        self._commits.add_file(f"{commit.number:010}.json", json.dumps(asdict(commit)))

    def _rows(self, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        df = self._read_folders(commit.folders, schema)
        if commit.patches:
            changes = self._latest_changes(commit.patches, schema)
            unchanged = df.join(changes, list(self.layout.key), "anti")
            df = unchanged.unionByName(changes.where("_live").select(schema.names))
        return df.select(schema.names)

    def _latest_changes(self, patches: Sequence[str], schema: StructType) -> DataFrame:
        """Return each key's rows from the most recent patch that contains it."""
        key_cols = list(self.layout.key)
        patch_schema = (
            StructType(list(schema)).add("_live", "boolean").add("_patch", "integer")
        )
        paths = [(self._data / name).uri for name in patches]
        last_patch = self.spark.read.schema(patch_schema).parquet(paths[-1])
        if len(patches) == 1:
            return last_patch
        earlier_patches = self.spark.read.schema(patch_schema).parquet(*paths[:-1])
        latest_versions = (
            earlier_patches.union(last_patch)
            .groupBy(key_cols)
            .agg(F.max("_patch").alias("_patch"))
        )
        return last_patch.unionByName(
            earlier_patches.join(latest_versions, [*key_cols, "_patch"], "semi")
        )

    def _read_folders(self, names: Sequence[str], schema: StructType) -> DataFrame:
        layout = self.layout
        reader = (
            self.spark.read.format(layout.file_format)
            .schema(schema)
            .options(**layout.options)
        )
        paths = [(self._data / name).uri for name in names]
        if not layout.partition_by:
            return reader.load(paths)
        # Partition discovery handles one root path at a time and reads empty partition values as null.
        return reduce(DataFrame.unionByName, map(reader.load, paths)).fillna(
            "", layout.partition_by
        )


class Store:
    """The root folder for job tables. Use ``store[layout]`` to access a table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.location = Location(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch folder."""
        return cls(spark, new_scratch_location(spark, "store").uri)

    def __getitem__(self, layout: TableLayout) -> Table:
        return Table(self.location / layout.name, layout)
