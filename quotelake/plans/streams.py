"""Streaming plans that process all available input files and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans.workspace import Workspace, price_report, read_published_table
from quotelake.schema import CAPTURE_ORDER
from quotelake.sources.tables import stream_table, table_path
from quotelake.streaming import refine, requests
from quotelake.streaming.arrivals import (
    LandingSessions,
    NewObjects,
    ProviderHealth,
    TriggerLatency,
)
from quotelake.streaming.live_table import LiveTable, estimate_state_store_count
from quotelake.streaming.quotes import (
    CurrentQuotes,
    HourlyBars,
    PriceAlerts,
    SectorTotals,
)


def _refresh_live_table(
    kind: type[LiveTable], spark: SparkSession, data_dir: str, *inputs: str
) -> DataFrame:
    live_table = kind(spark, Workspace(spark, "stream").root)
    streams = [stream_table(spark, data_dir, name) for name in inputs]
    num_stores = estimate_state_store_count(
        spark, *(table_path(data_dir, name) for name in inputs)
    )
    return live_table.catch_up(*streams, state_stores=num_stores)


def dispatch_refine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refine run request for each delivered notification."""
    workspace = Workspace(spark, "dispatch")
    requests.dispatch_refine_runs(
        stream_table(spark, data_dir, "notifications"),
        workspace.database,
        workspace.table_name,
        workspace.path("requests"),
        workspace.path("checkpoint"),
    ).awaitTermination()
    run_requests = spark.read.schema(requests.RUN_REQUESTS).parquet(
        workspace.path("requests")
    )
    return run_requests.select("delivery_id", "status", "object_uri", "dt_ref")


def stream_refine(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Merge raw files into the refined table as they arrive and return the table."""
    workspace = Workspace(spark, "stream")
    table = workspace.table(keep=CAPTURE_ORDER)
    raw = stream_table(spark, data_dir, "raw_quotes", files_per_batch)
    refine.refine_arriving_files(
        raw, table, workspace.path("checkpoint")
    ).awaitTermination()
    return read_published_table(table)


def stream_refine_on_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each notified file under its notification's date and return the resulting prices."""
    workspace = Workspace(spark, "stream")
    table = workspace.table(keep=refine.DELIVERY_ORDER)
    refine.refine_notified_files(
        stream_table(spark, data_dir, "notifications"),
        table_path(data_dir, "landed_files"),
        table_path(data_dir, "raw_quotes"),
        table,
        workspace.path("rejected_messages"),
        workspace.path("checkpoint"),
    ).awaitTermination()
    return price_report(table.stored(), "file_id")


def stream_current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid quote for each ticker."""
    return _refresh_live_table(CurrentQuotes, spark, data_dir, "raw_quotes")


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly price bars per ticker."""
    return _refresh_live_table(HourlyBars, spark, data_dir, "raw_quotes")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price moves of at least 10% between a ticker's consecutive captures."""
    return _refresh_live_table(PriceAlerts, spark, data_dir, "raw_quotes")


def stream_sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sector totals, with later captures superseding earlier ones."""
    return _refresh_live_table(SectorTotals, spark, data_dir, "raw_quotes")


def stream_new_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate notifications to one event per object write, counting redeliveries."""
    return _refresh_live_table(NewObjects, spark, data_dir, "notifications")


def stream_provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate provider failures and throttling over five-minute sliding windows."""
    return _refresh_live_table(ProviderHealth, spark, data_dir, "provider_replies")


def stream_landing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bucket's file arrivals into sessions."""
    return _refresh_live_table(LandingSessions, spark, data_dir, "landed_files")


def stream_trigger_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's latency from landing to refine trigger, if within fifteen minutes."""
    return _refresh_live_table(
        TriggerLatency, spark, data_dir, "landed_files", "notifications"
    )
