"""Base classes for streaming jobs: checkpointing, triggers and exactly-once publishing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tallywick.arguments import require_at_least
from tallywick.plans.workspace import temporarily
from tallywick.sources.versions import DraftVersion, VersionedStore

# With map-side partial aggregation, a small aggregate needs few partitions at any input volume.
SMALL_STATE_PARTITIONS = 4

# Use RocksDB to keep unbounded state off the executor heap. Row count tracking is disabled
# because it adds a lookup to every write.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that ingests every new file regardless of its modification time.

    By default Spark silently skips files more than a week older than the newest, such as
    backfilled files. The trade-off is that this reader tracks the name of every processed file.
    """
    reader = spark.readStream.option("maxFileAge", "365000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger every ``interval`` (e.g. ``"1 minute"``), or use ``availableNow`` if it is None."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


class AppendOnlyTable:
    """An append-only streaming table stored at ``<path>/<name>``.

    Backed by a Spark file sink, whose metadata log provides exactly-once output across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        schema: str,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = f"{path}/{name}"
        self._checkpoint = f"{path}/checkpoint/{name}"
        self._schema = schema
        self._format = file_format

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        writer = df.writeStream.option("checkpointLocation", self._checkpoint)
        return _with_trigger(writer, interval).start(self._folder, self._format)

    def read(self) -> DataFrame:
        return self._spark.read.load(self._folder, self._format, self._schema)

    def read_stream(self) -> DataFrame:
        return create_file_stream_reader(self._spark).load(
            self._folder, self._format, self._schema
        )


class StreamJob(ABC):
    """A streaming job that publishes one version of its tables under ``path`` per micro-batch.

    Spark replays the last batch on restart. Versions are keyed by batch ID for idempotency:
    a published batch is not republished, and a partially written one is rewritten.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.store = VersionedStore(spark, f"{path}/tables")
        self._checkpoint = f"{path}/checkpoint"

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return df

    @abstractmethod
    def publish(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        """Update the tables in ``draft`` with one micro-batch of :meth:`prepare` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest batch."""

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a streaming DataFrame, or resume it from the checkpoint."""
        writer = (
            self.prepare(df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._publish_once)
        )
        return _with_trigger(writer, interval).start()

    def catch_up(self, df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(df).awaitTermination()

    def _publish_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.is_finished(batch_id):
            # Force evaluation: Spark's state store only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with self.store.new_version(batch_id) as draft:
                self.publish(batch_df, draft)


class AggregatingStreamJob(StreamJob):
    """A stateful streaming aggregation that uses complete output mode by default.

    The state store is RocksDB unless the session configures another provider. ``state_partitions``
    defaults to the session's shuffle partitions and can't change after the first run.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, path: str, state_partitions: int | None = None
    ):
        super().__init__(spark, path)
        self._settings = {
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_CONF.items()
        }
        if state_partitions is not None:
            require_at_least(1, state_partitions=state_partitions)
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        # A query copies the session config at startup, so a temporary override is enough.
        with temporarily(df.sparkSession, self._settings):
            return super().start(df, interval)
