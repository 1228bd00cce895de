"""Materialize intermediate tables to shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stayweave.session import run_concurrently
from stayweave.sources.files import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_current_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayweave-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path that is cleaned up when the application or the enclosing ``scratch_scope`` exits."""
    parent = _current_scope.get() or _get_application_folder(spark)
    return Location(spark, parent.uri) / f"{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using ``spark`` if given or else their own session.

    This truncates the lineage like a checkpoint, but also gives the optimizer accurate size
    statistics and enables column pruning for downstream reads.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_location(spark, "table").uri
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so streaming jobs do not accumulate them."""
    folder = TemporaryFolder.within(_get_application_folder(spark), "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> Location:
    root = get_shared_folder(spark)
    if root not in _application_folders:
        _application_folders[root] = TemporaryFolder.within(
            Location(spark, root), "stayweave"
        ).uri
    return Location(spark, _application_folders[root])
