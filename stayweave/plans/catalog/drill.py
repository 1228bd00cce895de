"""Fault injection: interrupt a refresh mid-write to verify that restarting it is safe."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.plans.catalog.job import refresh
from stayweave.sources.raw import Sources
from stayweave.sources.store import TableLayout, Store, Table


class SimulatedCrash(RuntimeError):
    """Raised to simulate a crash during a table write."""


def run_interrupted_refresh(
    sources: Sources, store: Store, run: int, stop_in: Collection[TableLayout]
) -> None:
    """Run a refresh that fails after writing files for the ``stop_in`` tables, but before committing them.

    The uncommitted files are left in place, as they would be after a real crash.
    """
    try:
        refresh(sources, _FailingStore(store, stop_in), run)
    except SimulatedCrash:
        return
    raise RuntimeError("the refresh never wrote a table in which it was to be stopped")


class _FailingTable(Table):
    def write_folder(self, df: DataFrame) -> str:
        partition_col = self.layout.partition_by
        # Simulate a partial write: the sign of the hash selects the partitions that finished first.
        super().write_folder(
            df.where(F.hash(partition_col) < 0) if partition_col else df
        )
        raise SimulatedCrash(f"stopped while writing {self.layout.name}")


class _FailingStore(Store):
    def __init__(self, store: Store, stop_in: Collection[TableLayout]):
        super().__init__(store.spark, store.location.uri)
        self._stop_in = stop_in

    def __getitem__(self, layout: TableLayout) -> Table:
        table_cls = _FailingTable if layout in self._stop_in else Table
        return table_cls(self.location / layout.name, layout)
