"""Backfill of the volume column for tables that were loaded without it."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import day_parts
from quotelake.functions.text import fill_null_text
from quotelake.jobs.refine import FILE_ORDER, dated_captures
from quotelake.operators.dedupe import keep_last
from quotelake.operators.snapshots import listed_days
from quotelake.schema import REFINED_DATE_COLUMNS, REFINED_KEY, Day
from quotelake.sources.refined_table import RefinedTable


def fill_volume(
    spark: SparkSession,
    raw_locations: Sequence[str],
    database: str,
    table_name: str,
    own_files: bool = False,
) -> list[Day]:
    """Set each stored row's volume from the last capture for its ticker and day, or null if none.

    No rows are added or dropped, no other values change, and partitions without captures are not
    rewritten. Subsequent loads also store the volume. The job is safe to interrupt and rerun.
    Returns the rewritten day partitions.
    """
    table = RefinedTable(spark, database, table_name).keeping("volume")
    table.recover()
    join_keys = {
        **day_parts(F.col("ref_date"), REFINED_DATE_COLUMNS),
        "ticker": fill_null_text("ticker"),
    }
    captures_df = dated_captures(spark, raw_locations, "capture", own_files=own_files)
    captures_df = captures_df.withColumns(join_keys).select(
        *REFINED_KEY, *FILE_ORDER, "volume"
    )
    days = set(listed_days(captures_df)) & set(table.stored_days())
    if not days:
        return []
    latest_df = keep_last(captures_df, REFINED_KEY, FILE_ORDER)
    volumes_df = latest_df.select(*REFINED_KEY, F.col("volume").cast("string"))
    backfilled_df = (
        table.stored(days).drop("volume").join(volumes_df, list(REFINED_KEY), "left")
    )
    rewritten_days = table.files.rewrite(backfilled_df)
    table.catalog.refresh()
    return rewritten_days
