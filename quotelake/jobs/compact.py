"""Compaction of small files into a few files per day partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import date_from_parts, day_parts
from quotelake.functions.numeric import nan_to_null
from quotelake.operators.dedupe import deduplicate_quotes
from quotelake.schema import RAW_DATE_COLUMNS, REFINED_DATE_COLUMNS, Day
from quotelake.sources.raw_zone import raw_zone, with_capture_day
from quotelake.sources.refined_table import RefinedTable
from quotelake.sources.rejects import report_rejects


class CompactionError(RuntimeError):
    """Raised when the written and rejected row counts do not sum to the input row count."""


def compact_refined(
    refined_df: DataFrame, table: RefinedTable, rejects_location: str
) -> list[Day]:
    """Compact refined rows into the day partitions of ``table``, zero-padding partition values.

    If a ticker appears under several formats of the same date, the zero-padded one takes
    precedence. Superseded rows and rows with invalid dates are rejected with all their columns.
    Price changes are not recomputed. Partitions are registered only after the written and
    rejected row counts reconcile with the input.
    """
    # A date has at most four padding variants, so these window partitions are tiny.
    dedup_window = Window.partitionBy("ticker", "ref_date").orderBy(
        *REFINED_DATE_COLUMNS
    )
    reject_reason = F.when(F.col("ref_date").isNull(), "unusable_date").when(
        F.row_number().over(dedup_window) > 1, "superseded"
    )
    flagged_df = refined_df.withColumn(
        "ref_date", date_from_parts(*REFINED_DATE_COLUMNS)
    )
    flagged_df = flagged_df.withColumn("reason", reject_reason)
    is_valid = F.col("reason").isNull()

    table.recover()
    padded_df = flagged_df.filter(is_valid).withColumns(
        day_parts(F.col("ref_date"), REFINED_DATE_COLUMNS)
    )
    days = table.files.replace(padded_df)
    rejected_count = report_rejects(
        flagged_df.filter(~is_valid), rejects_location, "rows were set aside"
    )

    input_count = refined_df.count()
    written_count = table.stored(days).count()
    if written_count + rejected_count != input_count:
        raise CompactionError(
            f"read {input_count} rows, but wrote {written_count} and set aside {rejected_count}"
        )
    table.register(days)
    return days


def compact_raw(raw_df: DataFrame, location: str) -> DataFrame:
    """Deduplicate raw quotes, write them by capture date and return statistics per stored day.

    Matching day partitions are overwritten, so ``raw_df`` must contain complete days.
    """
    zone = raw_zone(raw_df.sparkSession, location)
    zone.replace(with_capture_day(deduplicate_quotes(raw_df)))
    grouped_by_day = zone.read().groupBy(*RAW_DATE_COLUMNS)
    return grouped_by_day.agg(
        F.count("*").alias("quotes"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("file_id").alias("source_files"),
        F.count_if(nan_to_null(F.col("regularMarketPrice")).isNull()).alias(
            "null_prices"
        ),
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
    )
