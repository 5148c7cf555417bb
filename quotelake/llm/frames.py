"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.llm.arrays import CHUNK_BYTES, split_batches
from quotelake.session import setting
from quotelake.sources.filesystem import FileSystem
from quotelake.sources.scratch import materialize, get_shared_folder

BROADCAST_BYTES = 16 * 2**20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Columns = Mapping[str, object]
BatchFunction = Callable[[pa.RecordBatch], Columns]


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def body() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the document text with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(body()).alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with null or duplicate IDs."""
    return F.xxhash64(body()).alias("text_hash")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id`` and ``text_hash``, preserving columns."""
    keys = checkpoint_and_cleanup(
        excluded.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    )
    keyed_docs = docs.select(
        F.struct(doc_id(), text_hash()).alias("key"), F.struct("*").alias("row")
    )
    return keyed_docs.join(
        broadcast_if_small(keys, 48 * keys.count()), "key", "anti"
    ).select("row.*")


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in ``BROADCAST_BYTES``; otherwise leave it to shuffle."""
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def deterministic_sample(df: DataFrame, limit: int, *keys: Column | str) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``keys``, so the result is reproducible."""
    sample_key = hash_uniform(*keys)
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(limit)


def hash_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def _shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager:
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def checkpoint_by_key(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint large rows, about one per partition, so grouping by ``key`` needs no shuffle.

    The rows are written out before repartitioning because a retried task could produce different
    keys.
    """
    spark = df.sparkSession
    shared_path = get_shared_folder(df.sparkSession)
    with FileSystem(spark, shared_path).staging_folder(shared_path) as staging_path:
        staged_df = write_table(df, staging_path)
        # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            return checkpoint_and_cleanup(
                staged_df.repartition(max(staged_df.count(), 1), key)
            )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table, clean up its shuffle files and read the table back."""
    options = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_batches(
    df: DataFrame,
    func: BatchFunction,
    schema: str | StructType,
    rebatch: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of ``df``, with batch boundaries set by ``rebatch``.

    ``func`` returns a mapping of names to columns. Any ``schema`` columns it omits are passed
    through from the input batch.
    """
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            result = func(batch)
            columns = [
                result[name] if name in result else batch[name]
                for name in output_schema.names
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=output_schema)

    return df.mapInArrow(map_partition, schema)


def map_text_batches(
    df: DataFrame,
    func: BatchFunction,
    schema: str | StructType,
    batch_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches with about ``batch_bytes`` of ``text``, which must be non-null."""
    return map_batches(
        df, func, schema, lambda batches: split_batches(batches, batch_bytes)
    )


def map_groups(
    df: DataFrame,
    key: str,
    order_by: list[str],
    func: BatchFunction,
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups. Group sizes must be bounded."""

    def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            keys = batch[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start:
                yield batch.slice(0, last_group_start)
            pending = [batch.slice(last_group_start)]
        yield from pending

    grouped = df.repartition(key).sortWithinPartitions(key, *order_by)
    return map_batches(grouped, func, schema, rebatch_by_group)
