"""Bitemporal daily prices for point-in-time reports without look-ahead bias."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import capture_date
from quotelake.functions.numeric import nan_to_null
from quotelake.operators.dedupe import keep_last
from quotelake.operators.ordering import with_preceding_max, with_positions
from quotelake.schema import (
    CAPTURE_ORDER,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from quotelake.sources.folders import PartitionedFolder

_KEY_COLUMNS = ["ref_date", "ticker"]
_SCHEMA = build_schema(
    ref_date=DATE,
    ticker=TEXT,
    version=INT,
    file_id=LONG,
    price=DOUBLE,
    known_from=TIMESTAMP,
    known_to=TIMESTAMP,
    captured_at=TIMESTAMP,
)


class PriceVersions:
    """One row per quote that was ever the latest known capture for its ticker and date.

    ``known_from`` is the arrival time of the quote's file. ``known_to`` is exclusive, and null
    for the current version.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = PartitionedFolder(spark, location, _SCHEMA, ["ref_date"])

    def read(self) -> DataFrame:
        """Return all versions."""
        return self._table.read().drop("captured_at")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return each date's prices as known at ``timestamp``, a naive UTC datetime."""
        cutoff = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        is_expired = F.coalesce(F.col("known_to") <= cutoff, F.lit(False))
        current_df = self.read().filter((F.col("known_from") <= cutoff) & ~is_expired)
        return current_df.select(*_KEY_COLUMNS, "file_id", "price")

    def merge(self, raw_df: DataFrame, landed_files_df: DataFrame) -> None:
        """Merge quotes from additional files. The merge is idempotent and order-independent.

        Additional files cannot promote a quote that was never current, so the merge only needs to
        read the stored versions of the affected dates.
        """
        quotes_df = raw_df.join(landed_files_df, "file_id").select(
            capture_date().alias("ref_date"),
            "ticker",
            *CAPTURE_ORDER,
            nan_to_null(F.col("regularMarketPrice")).alias("price"),
            F.col("landed_at").alias("known_from"),
        )
        self._table.merge(
            quotes_df,
            lambda old, new: _build_versions(old.select(new.columns).union(new)),
        )


def _build_versions(quotes_df: DataFrame) -> DataFrame:
    """Version the quotes that supersede all earlier arrivals. A ticker may have very many."""
    capture_key = F.struct(*CAPTURE_ORDER)
    preceding_max = F.col("greatest_before")
    latest_per_arrival_df = keep_last(
        quotes_df, [*_KEY_COLUMNS, "known_from"], CAPTURE_ORDER
    )
    with_max_df = with_preceding_max(
        latest_per_arrival_df, _KEY_COLUMNS, ["known_from"], capture_key
    )
    superseding_df = with_max_df.filter(
        preceding_max.isNull() | (capture_key > preceding_max)
    ).select(quotes_df.columns)
    versions_df = with_positions(superseding_df, _KEY_COLUMNS, ["known_from"])
    end_times_df = versions_df.select(
        *_KEY_COLUMNS,
        (F.col("position") - 1).alias("position"),
        F.col("known_from").alias("known_to"),
    )
    intervals_df = versions_df.join(end_times_df, [*_KEY_COLUMNS, "position"], "left")
    return intervals_df.withColumn("version", F.col("position").cast("int"))
