"""Extract raw quotes for the watch lists, replaying recorded replies in place of the provider."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.jobs.extract import (
    extract,
    extract_and_refine,
    build_fetch_requests,
    get_scheduled_runs,
)
from quotelake.jobs.load import Baseline
from quotelake.operators import reshape
from quotelake.operators.fetch import UNTHROTTLED_POLICY, fetch
from quotelake.plans.workspace import Workspace, price_report
from quotelake.quality import extraction as extraction_audits
from quotelake.schema import QUOTE_COLUMNS, RAW_DATE_COLUMNS
from quotelake.sources.providers import recorded_provider
from quotelake.sources.tables import read_table


def _load_recorded_extraction(spark: SparkSession, data_dir: str) -> tuple:
    watch_lists = read_table(spark, data_dir, "symbols")
    runs = get_scheduled_runs(read_table(spark, data_dir, "extraction_runs"))
    return (
        watch_lists,
        runs,
        recorded_provider(read_table(spark, data_dir, "provider_replies")),
    )


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch lists' provider symbols, showing which map to the same ticker."""
    return reshape.build_symbol_universe(read_table(spark, data_dir, "symbols"))


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each symbol in each run with up to three attempts and return the outcomes."""
    watch_lists, runs, provider = _load_recorded_extraction(spark, data_dir)
    log_location = Workspace(spark, "fetch").path("fetch_log")
    return fetch(
        build_fetch_requests(watch_lists, runs),
        provider,
        log_location,
        UNTHROTTLED_POLICY,
    )


def extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request outcomes, retry overhead and requests recovered by retries per run."""
    return extraction_audits.build_extraction_report(fetch_with_retry(spark, data_dir))


def dead_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watch list symbols that never returned data, with a working variant if one exists."""
    return extraction_audits.find_dead_symbols(fetch_with_retry(spark, data_dir))


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute every extraction run and read back the landed quotes."""
    root = Workspace(spark, "extract").root
    extraction = extract(
        *_load_recorded_extraction(spark, data_dir), root, "quotes", UNTHROTTLED_POLICY
    )
    landed_quotes = extraction.zone.read().withColumnRenamed("file_id", "run_id")
    return landed_quotes.select(
        "run_id", *QUOTE_COLUMNS, "captured_at", *RAW_DATE_COLUMNS
    )


def extract_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and refine each run in sequence, then read the table as published to SQL users."""
    workspace = Workspace(spark, "extract")
    table = workspace.table()
    inputs = _load_recorded_extraction(spark, data_dir)
    extract_and_refine(
        *inputs, workspace.root, "quotes", table, UNTHROTTLED_POLICY, Baseline.LATEST
    )
    return price_report(table.published(), "setor")


def payload_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot provider payloads to long format, with one row per attribute."""
    return reshape.unpivot_payloads(read_table(spark, data_dir, "provider_replies"))


def attribute_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot stored attribute rows into one raw quote per batch and ticker."""
    return reshape.pivot_attributes(read_table(spark, data_dir, "quote_attributes"))
