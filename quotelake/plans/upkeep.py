"""Data lake maintenance: partitions, publishing, storage layouts, compaction and dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import capture_date
from quotelake.jobs import partitions
from quotelake.jobs.compact import compact_raw, compact_refined
from quotelake.jobs.company_history import CompanyHistory
from quotelake.jobs.load import repair_changes
from quotelake.jobs.price_versions import PriceVersions
from quotelake.operators import snapshots
from quotelake.plans.workspace import Workspace, read_published_table
from quotelake.quality import stored_table
from quotelake.sources.partition_list import PartitionList
from quotelake.sources.positional import read_positional, write_positional
from quotelake.sources.refined_table import RefinedTable, to_day_partition
from quotelake.sources.tables import read_table

# Base path of the locations in the partition list. Nothing is read from it.
CATALOG_TABLE_ROOT = "s3://quotes-refined.example/daily/"


def _build_compacted_table(spark: SparkSession, data_dir: str) -> RefinedTable:
    workspace = Workspace(spark, "compact")
    table = workspace.table()
    refined = read_table(spark, data_dir, "refined_quotes")
    compact_refined(refined, table, workspace.path("set_aside"))
    return table


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registered snapshot's prices, the baseline for the next daily load."""
    entries = read_table(spark, data_dir, "catalog_partitions")
    return snapshots.latest_snapshot(
        entries, read_table(spark, data_dir, "refined_quotes")
    )


def catalog_reconcile(
    spark: SparkSession, data_dir: str, root: str = CATALOG_TABLE_ROOT
) -> DataFrame:
    """Find partitions that are unregistered, orphaned or registered at the wrong location."""
    refined = read_table(spark, data_dir, "refined_quotes")
    entries = read_table(spark, data_dir, "catalog_partitions")
    return stored_table.reconcile_catalog(refined, entries, root)


def register_partitions(
    spark: SparkSession, data_dir: str, root: str = CATALOG_TABLE_ROOT
) -> DataFrame:
    """Register missing day and ticker partitions and return the updated partition list."""
    workspace = Workspace(spark, "register")
    partition_list = PartitionList(spark, workspace.path("partitions"))
    partition_list.add(read_table(spark, data_dir, "catalog_partitions"))
    refined = read_table(spark, data_dir, "refined_quotes")
    return partitions.register_partitions(
        partition_list, refined, root, workspace.path("failed")
    )


def publish_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the registered rows as an external table and return its contents."""
    workspace = Workspace(spark, "publish")
    table = partitions.publish_registered(
        read_table(spark, data_dir, "refined_quotes"),
        read_table(spark, data_dir, "catalog_partitions"),
        workspace.database,
        workspace.table_name,
        workspace.path("published"),
    )
    return table.published()


def positional_layout_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest stored snapshot to YEAR/MONTH/DAY/TICKER directories and read it back."""
    workspace = Workspace(spark, "positional")
    refined = read_table(spark, data_dir, "refined_quotes")
    day = snapshots.latest_day(refined)
    root = workspace.path("daily")
    write_positional(
        refined.filter(snapshots.on_day(day)), root, workspace.path("rejected")
    )
    return read_positional(spark, root, day) if day else read_positional(spark, root)


def compact_refined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the table into daily partitions, merging unpadded dates into zero-padded ones."""
    return read_published_table(_build_compacted_table(spark, data_dir))


def repair_stored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compacted table after recomputing the days with incorrect price changes."""
    table = _build_compacted_table(spark, data_dir)
    affected_dates = (
        stored_table.audit_stored_changes(table.stored()).select("ref_date").distinct()
    )
    repair_changes(
        table, [to_day_partition(row.ref_date) for row in affected_dates.collect()]
    )
    return read_published_table(table)


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw quotes, rewrite them partitioned by date and return a daily summary."""
    location = Workspace(spark, "compact").path("quotes")
    return compact_raw(read_table(spark, data_dir, "raw_quotes"), location)


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version each ticker's name, sector and asset type: load history, then merge the last day."""
    raw = read_table(spark, data_dir, "raw_quotes")
    last_date = raw.agg(F.max(capture_date())).first()[0]
    history = CompanyHistory(
        spark, Workspace(spark, "companies").path("company_history")
    )
    history.merge(raw.filter(capture_date() < last_date))
    history.merge(raw.filter(capture_date() == last_date))
    return history.read()


def point_in_time_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily price versions with validity intervals, using an initial load and a merge."""
    raw, files = (
        read_table(spark, data_dir, name) for name in ("raw_quotes", "landed_files")
    )
    landed_on = F.col("landed_at").cast("date")
    last_date = raw.agg(F.max(capture_date())).first()[0]
    versions = PriceVersions(spark, Workspace(spark, "versions").path("price_versions"))
    versions.merge(raw, files.filter(landed_on < last_date))
    versions.merge(raw, files.filter(landed_on >= last_date))
    return versions.read()
