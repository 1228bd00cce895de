"""Shared file source and ``foreachBatch`` sinks for the streaming jobs.

Every job returns a configured writer; the caller sets the trigger and starts it. No job uses a
watermark, because crawls can arrive days late and must still be processed. State therefore grows
with the result, so it is stored in RocksDB unless the session configures another state store.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stayweave.operators.joins import salted_join
from stayweave.sources.schemas import SCHEMAS, to_ddl
from stayweave.sources.scratch import materialize, scratch_scope
from stayweave.sources.store import TableLayout, Store

BatchHandler = Callable[[DataFrame, int], object]

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Arbitrary sentinel value per data type, returned by the reader when a file is missing a column.
_MISSING_COLUMN_SENTINELS = {
    "string": "'absent-7c1d0e52b9a4'",
    "int": "-1873904651",
    "bigint": "-8173904651927340517L",
    "double": "-1.8739046519273E-301D",
    "date": "DATE '1601-07-19'",
    "timestamp": "TIMESTAMP '1901-07-19 03:17:41.739046Z'",
}


def read_stream(
    spark: SparkSession, folder: str, table_name: str, **options: str
) -> DataFrame:
    """Stream the Parquet files under ``folder`` using a raw table's schema.

    If a file is missing a column that the job reads, the job fails with the column name and file path.
    The reader would normally fill it with nulls, so a sentinel default value is used to detect this.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None) is None:
        for name, value in _ROCKSDB_SETTINGS.items():
            spark.conf.set(name, value)
    schema = StructType.fromDDL(to_ddl(SCHEMAS[table_name]))
    validated_columns = {}
    for field in schema:
        if sentinel := _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString()):
            field.metadata = {"CURRENT_DEFAULT": sentinel, "EXISTS_DEFAULT": sentinel}
            error_prefix = F.lit(f"table {table_name} lacks column {field.name} in ")
            value = F.col(field.name)
            error = F.raise_error(F.concat(error_prefix, "_metadata.file_path"))
            validated_columns[field.name] = F.when(
                value == F.expr(sentinel), error
            ).otherwise(value)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.options(**options).parquet(folder).withColumns(validated_columns)


def upsert_changes(
    aggregated_df: DataFrame, store: Store, layout: TableLayout
) -> DataStreamWriter:
    """Upsert the rows of a streaming aggregation that change in each micro-batch.

    The rows hold totals rather than deltas, so retrying a batch after a failure is idempotent.
    """
    return _writer(
        aggregated_df, store, layout, lambda changes, _: store[layout].patch(changes)
    )


def handle_batches(
    stream: DataFrame, store: Store, layout: TableLayout, handler: BatchHandler
) -> DataStreamWriter:
    """Pass each micro-batch and its batch ID to ``handler``, which maintains the ``layout`` table.

    The batch is materialized first, so the handler can read it repeatedly and use adaptive query execution.
    The handler must be idempotent, because the last batch is retried with the same ID after a failure.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            handler(materialize(batch_df, store.spark), batch_id)

    return _writer(stream, store, layout, process_batch)


def overlapping(
    rows: DataFrame, key: Sequence[str], start: str, end: str, spans: DataFrame
) -> DataFrame:
    """Join ``rows`` to ``spans`` on ``key`` where ``[start, end]`` overlaps ``[earliest, latest]``.

    The global minimum of ``earliest`` is pushed down to the scan to skip files with older data.
    """
    recent_rows = rows.where(F.col(end) >= spans.select(F.min("earliest")).scalar())
    return salted_join(recent_rows, spans, key).where(
        f"{start} <= latest AND earliest <= {end}"
    )


def _writer(
    stream: DataFrame, store: Store, layout: TableLayout, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that checkpoints in the table's folder, so both are retained, copied and deleted together."""
    checkpoint_path = (store.location / layout.name / "progress").uri
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(handler)
