"""Persisted tables that are incrementally updated by a streaming query."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quotelake.operators.dedupe import keep_last
from quotelake.schema import LONG, build_schema
from quotelake.session import setting
from quotelake.sources.filesystem import FileSystem
from quotelake.sources.folders import PartitionedFolder
from quotelake.sources.tables import empty_table

# Use RocksDB because state without a watermark outgrows the heap. Changelog checkpointing avoids
# a full state snapshot on every batch.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each open state store holds its own buffers, so idle stores must be unloaded.
_UNLOAD_ON_COMMIT_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}

# A task sorts its state store's partition of a batch in memory, at about 20x its Parquet size.
INPUT_BYTES_PER_STORE = 2**22


def estimate_state_store_count(spark: SparkSession, *locations: str) -> int:
    """Estimate the number of state stores needed to bound per-task input from ``locations``."""
    total_bytes = sum(
        FileSystem(spark, location).size(location) for location in locations
    )
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / INPUT_BYTES_PER_STORE),
    )


def start_stream(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a stream, triggering a micro-batch every ``interval`` (e.g. "1 minute").

    Without an interval, the stream processes all available data and then stops.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class KeyedSink:
    """Parquet upsert sink that keeps the latest row per key by ``order`` (default: batch ID).

    Each batch writes only its own rows to one of ``compact_every`` directories, used round-robin.
    That number is fixed for the table's lifetime. Before each new cycle, the directories are
    compacted into the target partitions. Both steps are idempotent: a replayed batch overwrites
    its own directory, and repeating a compaction has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        partition_column: str = "ref_date",
        order: Sequence[str] = ("batch_id",),
        compact_every: int = 16,
    ):
        self._spark = spark
        self._keys = keys
        self._order = order
        self._turns = compact_every
        self._schema = StructType([*schema, *build_schema(batch_id=LONG)])
        self._recent = f"{location}/recent"
        self._compacted = PartitionedFolder(
            spark,
            f"{location}/compacted",
            self._schema,
            [partition_column],
            sort_by=keys,
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be called for every batch, including empty ones."""
        slot = batch_id % self._turns
        if batch_id and not slot:
            self._compacted.merge(self._read_recent(), self._latest)
        output_df = df.withColumn("batch_id", F.lit(batch_id)).to(self._schema)
        output_df.write.mode("overwrite").parquet(f"{self._recent}/{slot}")

    def recover(self) -> None:
        """Complete an interrupted compaction. Call this first if a batch reads before writing."""
        self._compacted.recover()

    def read(self, **filters: Sequence) -> DataFrame:
        """Return the latest row per key. Optional ``filters`` map columns to allowed values.

        Filters are pushed down to the scans. Compacted files are sorted by key for data skipping.
        """
        values = filters.get(self._compacted.partition_by[0])
        partitions = None if values is None else [(str(value),) for value in values]
        dfs = self._compacted.read(partitions), self._read_recent()
        for name, values in filters.items():
            dfs = [df.filter(F.col(name).isin(*values)) for df in dfs]
        return self._latest(*dfs).drop("batch_id")

    def _latest(self, compacted_df: DataFrame, recent_df: DataFrame) -> DataFrame:
        return keep_last(compacted_df.unionByName(recent_df), self._keys, self._order)

    def _read_recent(self) -> DataFrame:
        if not FileSystem(self._spark, self._recent).exists(self._recent):
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._recent)


def collect_distinct_time_values(df: DataFrame, *columns: str) -> dict[str, list]:
    """Collect the distinct values of date or time columns, whose cardinality is bounded."""
    return (
        df.agg(*(F.collect_set(name).alias(name) for name in columns)).first().asDict()
    )


class LiveTable(ABC):
    """Base class for a stream-maintained table, stored with its checkpoint under ``root``."""

    schema: StructType
    keys: tuple[str, ...]
    order: tuple[str, ...] = ("batch_id",)
    partition_column = "ref_date"
    compact_every = 16

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.removesuffix("/")
        options = self.keys, self.partition_column, self.order, self.compact_every
        self.table = KeyedSink(spark, f"{self.root}/table", self.schema, *options)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the update stream whose batches go to ``apply``."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch into the table. Implementations must be idempotent."""
        self.table.write(batch_df, batch_id)

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        state_stores: int | None = None,
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        The number of ``state_stores`` is fixed on the first start and defaults to one per core.
        A large backlog needs more: see ``estimate_state_store_count``.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        num_stores = state_stores or num_cores
        settings = {
            **_ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_stores),
        }
        if num_stores > num_cores and interval is None:
            settings |= _UNLOAD_ON_COMMIT_SETTINGS
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        with ExitStack() as stack:
            for name, value in settings.items():
                stack.enter_context(setting(self.spark, name, value))
            return start_stream(writer, f"{self.root}/checkpoint", interval)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read().drop(self.partition_column)

    def catch_up(
        self, *streams: DataFrame, state_stores: int | None = None
    ) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(*streams, state_stores=state_stores).awaitTermination()
        return self.read()
