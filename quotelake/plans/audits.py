"""Data quality checks for file arrivals, raw quotes, snapshots and the stored table."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import arrivals as arrival_logs
from quotelake.plans.workspace import Workspace
from quotelake.quality import arrivals, corrections, quotes, snapshots, stored_table
from quotelake.sources.tables import read_table


def manifest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw object's bucket, key, partition date and landing date."""
    return arrival_logs.manifest_dates(read_table(spark, data_dir, "landed_files"))


def notification_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object referenced by each record of each arrival notification."""
    objects = arrival_logs.announced_objects(
        read_table(spark, data_dir, "notifications")
    )
    return objects.select(
        "delivery_id", "pos", "object_uri", "event_name", "size_bytes"
    )


def notification_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw objects that triggered too few or too many refine runs, and unknown objects."""
    landed_files = read_table(spark, data_dir, "landed_files")
    return arrivals.reconcile_notifications(
        landed_files, read_table(spark, data_dir, "notifications")
    )


def landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture's expected landing path and whether it landed there."""
    raw_df = read_table(spark, data_dir, "raw_quotes")
    return arrivals.check_landing_paths(
        raw_df, read_table(spark, data_dir, "landed_files")
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival latency for raw files and how many landed on a later day."""
    raw_df = read_table(spark, data_dir, "raw_quotes")
    return arrivals.compute_arrival_delays(
        raw_df, read_table(spark, data_dir, "landed_files")
    )


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled days on which a feed delivered no files."""
    return arrivals.missed_runs(read_table(spark, data_dir, "landed_files"))


def quote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw quotes and list the validation rules they fail."""
    location = Workspace(spark, "validate").path("checked_quotes")
    return quotes.validate_quotes(read_table(spark, data_dir, "raw_quotes"), location)


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report uploaded values that cannot be cast to numbers, by day and column."""
    return quotes.find_cast_failures(read_table(spark, data_dir, "text_quotes"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and JSON type of each provider payload attribute per run."""
    return quotes.detect_payload_schema_drift(
        read_table(spark, data_dir, "provider_replies")
    )


def feed_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between uploaded and fetched prices for the same ticker and day."""
    raw_df = read_table(spark, data_dir, "raw_quotes")
    return quotes.find_feed_mismatches(
        raw_df, read_table(spark, data_dir, "text_quotes")
    )


def capture_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last price of tickers captured more than once in a day."""
    return quotes.find_capture_revisions(read_table(spark, data_dir, "raw_quotes"))


def frequent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 1% of the raw rows."""
    return quotes.find_frequent_tickers(read_table(spark, data_dir, "raw_quotes"))


def snapshot_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleventh quote of every snapshot as JSON, for a spot check."""
    return snapshots.snapshot_preview(read_table(spark, data_dir, "raw_quotes"))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's capture and price coverage of the watch lists."""
    watch_lists = read_table(spark, data_dir, "symbols")
    return snapshots.compute_universe_coverage(
        watch_lists, read_table(spark, data_dir, "raw_quotes")
    )


def zero_change_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each zero price change as an unchanged price or a default for a missing price."""
    return snapshots.classify_zero_changes(read_table(spark, data_dir, "raw_quotes"))


def ticker_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive snapshots in which a ticker is missing."""
    return snapshots.find_ticker_gaps(read_table(spark, data_dir, "raw_quotes"))


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are unchanged for five or more consecutive daily quotes."""
    return snapshots.find_stale_prices(read_table(spark, data_dir, "raw_quotes"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers added, removed or with changed metadata between consecutive snapshots."""
    return snapshots.diff_snapshots(read_table(spark, data_dir, "raw_quotes"))


def stored_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored price changes that were computed against the wrong baseline snapshot."""
    return stored_table.audit_stored_changes(
        read_table(spark, data_dir, "refined_quotes")
    )


def price_scale_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily prices that are off by a power of ten and suggest corrected values."""
    return corrections.find_price_scale_errors(
        read_table(spark, data_dir, "raw_quotes")
    )


def sector_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant sector spellings to their canonical spelling."""
    return corrections.map_sector_spellings(read_table(spark, data_dir, "raw_quotes"))


def recoverable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and parse uploaded values that fail casting due to locale-specific number formats."""
    return corrections.find_recoverable_numbers(
        read_table(spark, data_dir, "text_quotes")
    )


def files_to_retrigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files that never triggered a refine run, leaving their quotes out of the table."""
    table_names = ("raw_quotes", "landed_files", "notifications")
    return corrections.find_files_to_retrigger(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
