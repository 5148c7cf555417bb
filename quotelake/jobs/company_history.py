"""Type 2 slowly changing dimension (SCD2) of each ticker's company name, sector and quote type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.daily import daily_quotes, ticker_history_window
from quotelake.schema import DATE, INT, TEXT, build_schema
from quotelake.sources.folders import DEFAULT_SHARDS, PartitionedFolder, shard

_TRACKED_COLUMNS = {
    "company_name": "longName",
    "sector": "sector",
    "quote_type": "quoteType",
}
_SCHEMA = build_schema(
    ticker=TEXT,
    version=INT,
    **dict.fromkeys(_TRACKED_COLUMNS, TEXT),
    valid_from=DATE,
    valid_to=DATE,
    merged_through=DATE,
    shard=INT,
)


class CompanyHistory:
    """One row per ticker and version. ``valid_to`` is exclusive, and null for the current one."""

    def __init__(
        self, spark: SparkSession, location: str, shards: int = DEFAULT_SHARDS
    ):
        self._shard = shard("ticker", shards)
        self._table = PartitionedFolder(spark, location, _SCHEMA, ["shard"])

    def read(self) -> DataFrame:
        """Return all versions."""
        return self._table.read().drop("merged_through", "shard")

    def merge(self, raw_df: DataFrame) -> None:
        """Merge newer, complete days of raw quotes and close the versions they supersede.

        Days up to and including a ticker's high-water mark are skipped, so the merge is idempotent.
        """
        self._table.recover()
        current_df = self._table.read().filter(F.col("valid_to").isNull())
        attributes = [
            F.col(source).alias(name) for name, source in _TRACKED_COLUMNS.items()
        ]
        versions_df = _build_scd2_versions(
            current_df, daily_quotes(raw_df, *attributes)
        )
        self._table.upsert(
            versions_df.withColumn("shard", self._shard), ["ticker", "version"]
        )


def _build_scd2_versions(current_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Return each ticker's current and new versions, seeding its quotes with the current one."""
    ticker_window = Window.partitionBy("ticker")
    history_window = ticker_history_window()
    seed_df = current_df.select(
        "ticker",
        F.col("valid_from").alias("ref_date"),
        *_TRACKED_COLUMNS,
        "version",
        "merged_through",
    )
    is_seed = F.col("version").isNotNull()
    is_new = F.coalesce(
        F.col("ref_date") > F.max("merged_through").over(ticker_window), F.lit(True)
    )
    merge_state_columns = {
        "counts": is_seed | is_new,
        "first_version": F.coalesce(F.max("version").over(ticker_window), F.lit(1)),
        "merged_through": F.max(F.greatest("ref_date", "merged_through")).over(
            ticker_window
        ),
    }
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(history_window)
        for name in _TRACKED_COLUMNS
    }
    attributes = F.struct(*_TRACKED_COLUMNS)
    return (
        quotes_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(merge_state_columns)
        .filter("counts")
        .withColumns(forward_filled)
        .withColumn(
            "starts_version",
            ~attributes.eqNullSafe(F.lag(attributes).over(history_window)),
        )
        .filter("starts_version")
        .select(
            "ticker",
            (F.col("first_version") + F.row_number().over(history_window) - 1).alias(
                "version"
            ),
            *_TRACKED_COLUMNS,
            F.col("ref_date").alias("valid_from"),
            F.lead("ref_date").over(history_window).alias("valid_to"),
            "merged_through",
        )
    )
