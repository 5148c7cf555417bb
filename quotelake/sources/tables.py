"""Batch and streaming readers that load the lake's input tables with their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake.schema import TABLES

# Caps the micro-batch size so that retries stay cheap while a stream processes a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30

# By default, a file stream silently skips files over a week older than the newest file seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir.removesuffix('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole table as a batch DataFrame."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    return stream_files(
        spark, table_path(data_dir, f"{{{name}}}"), TABLES[name], files_per_batch
    )


def stream_files(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Recursively stream the Parquet files under ``location``, regardless of modification time."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.range(0).limit(0).to(schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid running Python tasks."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
