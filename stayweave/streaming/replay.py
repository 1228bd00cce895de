"""Replay historical tables as streams to backfill or test a streaming job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stayweave.operators.joins import estimate_size_in_bytes
from stayweave.session import configured, run_concurrently
from stayweave.sources.raw import Sources
from stayweave.sources.scratch import new_scratch_location
from stayweave.streaming.plumbing import read_stream

_BYTES_PER_STATE_PARTITION = 16 * 2**20


class Replay:
    """Feeds tables to a streaming job in batches, restarting the query between batches.

    Rows are batched in event-time order, except for a ``late_fraction`` of them, which are delayed
    until the final batch to simulate late data.
    """

    def __init__(
        self, sources: Sources, n_batches: int = 3, late_fraction: float = 0.03
    ):
        self._spark = sources.spark
        self._sources = sources
        self._n_deliveries = n_batches
        self._late_share = late_fraction
        self._folder = new_scratch_location(sources.spark, "replay")
        self._tables: list[str] = []

    def stream(self, table: str) -> DataFrame:
        """Register a table for replay and return the streaming DataFrame that ``run`` will feed."""
        input_dir = self._folder / "inbox" / table
        input_dir.make_folder()
        self._tables.append(table)
        return read_stream(self._spark, input_dir.uri, table)

    def run(self, job: DataStreamWriter) -> None:
        """Replay all registered tables through ``job``, blocking until every row is processed."""
        run_concurrently(
            self._spark, *(partial(self._divide, table) for table in self._tables)
        )
        settings = self._sized_state()
        for batch_index in range(self._n_deliveries):
            for table in self._tables:
                self._deliver(table, batch_index)
            with configured(self._spark, settings):
                query = job.trigger(availableNow=True).start()
            query.awaitTermination()

    def _sized_state(self) -> dict[str, str]:
        """Return settings with fewer shuffle partitions for small replays; Spark never coalesces state partitions."""
        conf_key = "spark.sql.shuffle.partitions"
        n_bytes = sum(
            estimate_size_in_bytes(self._sources.table(table)) for table in self._tables
        )
        n_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            n_bytes // _BYTES_PER_STATE_PARTITION,
        )
        return (
            {conf_key: str(n_partitions)}
            if n_partitions < int(self._spark.conf.get(conf_key))
            else {}
        )

    def _divide(self, table: str) -> None:
        df = self._sources.table(table)
        last_batch = self._n_deliveries - 1
        (time_col,) = (column for column, dtype in df.dtypes if dtype == "timestamp")
        quantiles = [
            (batch_index + 1) / self._n_deliveries
            for batch_index in range(self._n_deliveries)
        ]
        cutoffs = (
            df.select(
                F.percentile_approx(F.unix_micros(time_col), quantiles, 100)
            ).first()[0]
            or []
        )
        on_time_batch = sum(
            (
                (F.unix_micros(time_col) > end).cast("int")
                for end in cutoffs[:last_batch]
            ),
            F.lit(0),
        )
        batch_index = F.when(F.rand(seed=0) < self._late_share, last_batch).otherwise(
            on_time_batch
        )
        writer = df.withColumn("delivery", batch_index).write.partitionBy("delivery")
        writer.parquet((self._folder / "waiting" / table).uri)

    def _deliver(self, table: str, batch_index: int) -> None:
        """Move a staged batch to the stream's input folder.

        An empty batch still gets a file, so that the job runs and creates its table.
        """
        staged_dir = self._folder / "waiting" / table / f"delivery={batch_index}"
        target_dir = self._folder / "inbox" / table / str(batch_index)
        if staged_dir.exists():
            staged_dir.move_to(target_dir)
        else:
            self._sources.table(table).limit(0).write.parquet(target_dir.uri)
