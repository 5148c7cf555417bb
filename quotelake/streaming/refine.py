"""Streaming loads into the refined table, triggered by new raw files or file notifications."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelake.jobs.load import load, load_files
from quotelake.jobs.refine import FILE_ORDER, rebuild, snapshot_date
from quotelake.operators.arrivals import triggered_objects
from quotelake.operators.dedupe import keep_last
from quotelake.operators.joins import look_up
from quotelake.schema import CAPTURE_ORDER, RAW_QUOTES, TABLES, require_columns
from quotelake.sources.filesystem import FileSystem, escape_glob
from quotelake.sources.raw_files import decode_files, has_failed
from quotelake.sources.refined_table import RefinedTable
from quotelake.sources.rejects import report_rejects
from quotelake.sources.scratch import cached
from quotelake.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from quotelake.streaming.live_table import start_stream

# Ordering columns that determine the latest load of a ticker on a given day.
DELIVERY_ORDER = ("received_at", "delivery_id", "file_id")


def refine_arriving_files(
    raw_df: DataFrame, table: RefinedTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of raw quotes into ``table`` by capture date.

    The table must retain the ``CAPTURE_ORDER`` columns to ignore late-arriving older captures.
    This makes the table the stream's only state and the result independent of arrival order.
    """
    require_columns(table.files.schema.names, CAPTURE_ORDER, table.catalog.sql_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rebuild(table, batch_df)

    return start_stream(
        raw_df.writeStream.foreachBatch(process_batch), checkpoint, interval
    )


def watch_raw_folder(
    raw_location: str,
    table: RefinedTable,
    rejects_location: str,
    checkpoint: str,
    date_mode: str = "path",
    interval: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Load new Parquet files under ``raw_location`` into ``table`` by their ``snapshot_date``.

    Unlike ``refine_arriving_files``, this accepts files from any writer, with any column types.
    Files that are corrupt, undated or missing a column are reported per batch under
    ``rejects_location`` without blocking the rest. The table must retain the ``CAPTURE_ORDER``
    columns.
    """
    require_columns(table.files.schema.names, CAPTURE_ORDER, table.catalog.sql_name)
    new_files_df = (
        table.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
            **UNLIMITED_FILE_AGE_OPTIONS,
        )
        .option("maxFilesPerTrigger", files_per_batch)
        .load(escape_glob(raw_location))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        problem = F.coalesce("problem", F.when(F.col("ref_date").isNull(), "undated"))
        dated_df = batch_df.withColumn("ref_date", snapshot_date(date_mode))
        with cached(dated_df.withColumn("problem", problem)) as checked_df:
            rejects_df = (
                checked_df.filter(has_failed())
                .select("file_path", "problem", "reason")
                .distinct()
            )
            _report_rejects_once(
                rejects_df, rejects_location, batch_id, "files could not be refined"
            )
            load(table, checked_df.filter(~has_failed()), FILE_ORDER)

    writer = decode_files(new_files_df).writeStream.foreachBatch(process_batch)
    return start_stream(writer, checkpoint, interval)


def refine_notified_files(
    messages_df: DataFrame,
    landing_log_location: str,
    raw_location: str,
    table: RefinedTable,
    rejects_location: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the file referenced by each message, dated by when the message was received.

    The table must retain the ``DELIVERY_ORDER`` columns. Messages that are malformed or reference
    objects missing from the landing log are reported per batch under ``rejects_location``.
    """
    require_columns(table.files.schema.names, DELIVERY_ORDER, table.catalog.sql_name)
    spark = table.spark

    def process_batch(deliveries_df: DataFrame, batch_id: int) -> None:
        # Reread both inputs on every batch to pick up newly landed files.
        landed_df = spark.read.schema(TABLES["landed_files"]).parquet(
            landing_log_location
        )
        files_df = landed_df.select(
            F.col("uri").alias("object_uri"), "file_id", "landed_at"
        )
        raw_df = spark.read.schema(RAW_QUOTES).parquet(raw_location)
        with cached(deliveries_df), cached(
            _get_files_to_load(deliveries_df, files_df)
        ) as loads_df:
            unmatched_df = _find_unmatched_deliveries(deliveries_df, loads_df)
            _report_rejects_once(
                unmatched_df, rejects_location, batch_id, "messages name no file"
            )
            load_files(
                table,
                raw_df.filter(_build_file_pruning_filter(loads_df)),
                loads_df.drop("object_uri"),
                DELIVERY_ORDER,
            )

    writer = triggered_objects(messages_df).writeStream.foreachBatch(process_batch)
    return start_stream(writer, checkpoint, interval)


def _report_rejects_once(
    df: DataFrame, location: str, batch_id: int, description: str
) -> None:
    report_path = f"{location}/batch_id={batch_id}"
    if not FileSystem(df.sparkSession, report_path).exists(f"{report_path}/_SUCCESS"):
        report_rejects(df, report_path, description)


def _build_file_pruning_filter(files_df: DataFrame) -> Column:
    """Build a predicate that prunes most unrelated files, using one ID range per landing date.

    File IDs increase over time, so a late message adds a narrow range instead of widening another.
    """
    id_ranges_df = files_df.groupBy(F.col("landed_at").cast("date")).agg(
        F.min("file_id"), F.max("file_id")
    )
    predicates = [
        F.col("file_id").between(min_id, max_id)
        for _, min_id, max_id in id_ranges_df.collect()
    ]
    while len(predicates) > 1:
        predicates = [
            reduce(or_, predicates[i : i + 2]) for i in range(0, len(predicates), 2)
        ]
    return predicates[0] if predicates else F.lit(False)


def _find_unmatched_deliveries(
    deliveries_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    problem = F.when(F.col("object_uri").isNull(), "unreadable").otherwise(
        "unknown_object"
    )
    known_uris_df = files_df.select("object_uri").distinct()
    return look_up(
        deliveries_df, known_uris_df, ["object_uri"], "left_anti"
    ).withColumn("problem", problem)


def _get_files_to_load(deliveries_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the files to load for each day.

    Only a file's latest delivery of the day can take effect, so deduplicate before the join.
    """
    dated_df = deliveries_df.withColumn("ref_date", F.col("received_at").cast("date"))
    latest_df = keep_last(
        dated_df, ["object_uri", "ref_date"], ["received_at", "delivery_id"]
    )
    return look_up(files_df, latest_df, ["object_uri"])
