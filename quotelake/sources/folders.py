"""Partitioned Parquet datasets with partition-level reads, overwrites and upserts."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.schema import require_columns
from quotelake.session import parallel_listing_settings, parallel_write_settings
from quotelake.sources.filesystem import READY_MARKER, FileSystem
from quotelake.sources.scratch import cached
from quotelake.sources.tables import empty_table

# A partition's column values, as parsed from its directory names.
Partition = tuple[str, ...]

# Spark's directory name for an empty partition value, which it reads back as null.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DEFAULT_SHARDS = 8


def shard(key: str, num_shards: int) -> Column:
    """Build a hash partition column for tables that have no date to partition by."""
    return F.pmod(F.xxhash64(key), F.lit(num_shards)).cast("int")


def parse_partition(path: str) -> Partition:
    """Parse the partition values from a relative ``name=value/name=value`` path."""
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/"))
    return tuple("" if value == HIVE_DEFAULT_PARTITION else value for value in values)


class PartitionedFolder:
    """A Hive-partitioned Parquet table with an explicit schema. Supports one writer at a time.

    Partition columns have low cardinality (dates or shards, never tickers), so partition lists
    stay small regardless of table size and are handled on the driver. Rows are never collected.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location.removesuffix("/")
        self.schema = schema.toNullable()
        self.partition_by = tuple(partition_by)
        self._file_order = list(dict.fromkeys([*partition_by, *sort_by]))
        self._files = FileSystem(spark, self.location)
        self._staging = f"{self.location}/_staging"

    def is_partitioned(self) -> bool:
        """Return whether the location has partition directories, rather than flat files or none."""
        name = self._files.first_data_name(self.location) or ""
        return name.startswith(f"{self.partition_by[0]}=")

    def partitions(self) -> list[Partition]:
        """List the non-empty partitions in lexicographic order, without opening data files."""
        return sorted(self._folders())

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing other partitions' files.

        A prefix of partition values selects all matching partitions. Missing ones are ignored.
        """
        if partitions is None:
            paths = [self.location] if self._files.holds_data(self.location) else []
        else:
            paths = list(self._folders(set(partitions)).values())
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        with parallel_listing_settings(self.spark):
            return reader.parquet(*paths).to(self.schema).fillna("", self.partition_by)

    def append(self, df: DataFrame) -> list[Partition]:
        """Append ``df`` as new files and return the partitions written."""
        return self._write(df, "append")

    def replace(self, df: DataFrame, clustered: bool = False) -> list[Partition]:
        """Overwrite only the partitions present in ``df`` and return them.

        Set ``clustered`` to skip the shuffle when each task already holds few table partitions.
        """
        return self._write(df, "overwrite", clustered)

    def rewrite(self, df: DataFrame, clustered: bool = False) -> list[Partition]:
        """Like ``replace``, but safe when ``df`` is read from the partitions being overwritten.

        The directory swap is not atomic, so a failure partway could lose the only copy of the data.
        ``df`` is therefore fully staged first, which lets ``recover`` complete the swap.
        """
        df = self._conform(df)
        if clustered:
            df = df.sortWithinPartitions(self._file_order)
        with self._files.staging_folder(self._staging) as staging_dir:
            df.write.parquet(staging_dir, compression="zstd")
            self._files.touch(f"{staging_dir}/{READY_MARKER}")
            return self._publish(staging_dir, clustered)

    def recover(self) -> list[Partition]:
        """Complete any interrupted ``rewrite``. Writers call this before reading the table."""
        recovered_partitions = []
        for name in self._files.names(self._staging):
            staging_dir = f"{self._staging}/{name}"
            ready_path = f"{staging_dir}/{READY_MARKER}"
            recovered_path = f"{staging_dir}/_RECOVERED"
            if self._files.exists(ready_path) and not self._files.exists(
                recovered_path
            ):
                recovered_partitions += self._publish(staging_dir)
                self._files.touch(recovered_path)
        return recovered_partitions

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> list[Partition]:
        """Overwrite the partitions present in ``df`` with ``merge_fn(existing_df, df)``."""
        self.recover()
        if not self._files.holds_data(self.location):
            return self.replace(merge_fn(self.read(), df))
        with cached(df):
            partitions = df.select(self._partition_values()).distinct().collect()
            return (
                self.rewrite(merge_fn(self.read(map(tuple, partitions)), df))
                if partitions
                else []
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list[Partition]:
        """Upsert ``df`` on ``keys``. A given key must always map to the same partition."""

        def upsert_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
                self._conform(updates_df)
            )

        return self.merge(df, upsert_rows)

    def _partition_values(self) -> list[Column]:
        return [F.col(name).cast("string").alias(name) for name in self.partition_by]

    def _publish(self, staging_dir: str, clustered: bool = False) -> list[Partition]:
        staged_df = self.spark.read.schema(self.schema).parquet(staging_dir)
        return (
            self.replace(staged_df, clustered) if clustered else self.replace(staged_df)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Enforce the table schema: drop extra columns and raise if any are missing."""
        require_columns(df.columns, self.schema.names, f"the data for {self.location}")
        return df.to(self.schema)

    def _write(
        self, df: DataFrame, mode: str, clustered: bool = False
    ) -> list[Partition]:
        df, observation = self._conform(df), Observation()
        if not clustered:
            # Rebalance to write one file per small partition and split large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        partitions = F.collect_set(F.struct(self._partition_values())).alias(
            "partitions"
        )
        writer = (
            df.observe(observation, partitions)
            .sortWithinPartitions(self._file_order)
            .write.mode(mode)
            .options(partitionOverwriteMode="dynamic", compression="snappy")
            .partitionBy(*self.partition_by)
        )
        with nullcontext() if clustered else parallel_write_settings(df.sparkSession):
            writer.parquet(self.location)
        return sorted(map(tuple, observation.get["partitions"]))

    def _folders(
        self, partitions: set[Partition] | None = None
    ) -> dict[Partition, str]:
        depth = (
            len(self.partition_by)
            if partitions is None
            else max(map(len, partitions), default=1)
        )
        paths = {(): self.location}
        for level, column in enumerate(self.partition_by[:depth], start=1):
            paths = {
                values + parse_partition(name): f"{parent}/{name}"
                for values, parent in paths.items()
                for name in self._files.names(parent)
                if name.startswith(f"{column}=")
            }
            if partitions is not None:
                prefixes = {partition[:level] for partition in partitions}
                paths = {
                    values: path for values, path in paths.items() if values in prefixes
                }
        return {
            values: path
            for values, path in paths.items()
            if self._files.holds_data(path)
        }
