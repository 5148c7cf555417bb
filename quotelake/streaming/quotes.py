"""Live tables derived from the raw quote stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import capture_date, period_number, start_of_hour
from quotelake.functions.numeric import finite_or_null, is_positive, positive_or_null
from quotelake.functions.text import fill_null_text
from quotelake.operators.dedupe import keep_last
from quotelake.operators.ordering import with_previous
from quotelake.schema import (
    BOOLEAN,
    CAPTURE_ORDER,
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from quotelake.sources.folders import DEFAULT_SHARDS, PartitionedFolder, shard
from quotelake.sources.scratch import cached, materialize
from quotelake.streaming.live_table import (
    KeyedSink,
    LiveTable,
    collect_distinct_time_values,
)


def _filter_valid_prices(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumnRenamed("regularMarketPrice", "price").filter(
        is_positive(F.col("price"))
    )


def _select_priced_captures(raw_df: DataFrame) -> DataFrame:
    return _filter_valid_prices(raw_df).select(
        "ticker", *CAPTURE_ORDER, "price", capture_date().alias("ref_date")
    )


class CurrentQuotes(LiveTable):
    """Latest quote with a valid price per ticker. Late-arriving older quotes never replace it."""

    schema = build_schema(
        ticker=TEXT,
        captured_at=TIMESTAMP,
        file_id=LONG,
        company_name=TEXT,
        price=DOUBLE,
        day_range=DOUBLE,
        volume=LONG,
        shard=INT,
    )
    keys = ("ticker",)
    order = CAPTURE_ORDER
    partition_column = "shard"

    def __init__(self, spark: SparkSession, root: str, shards: int = DEFAULT_SHARDS):
        super().__init__(spark, root)
        self.shards = shards

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        derived_columns = {
            "company_name": F.col("longName"),
            "day_range": finite_or_null(F.col("dayHigh"))
            - finite_or_null(F.col("dayLow")),
            "shard": shard("ticker", self.shards),
        }
        return (
            _filter_valid_prices(raw_df)
            .withColumns(derived_columns)
            .select(self.schema.names)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(keep_last(batch_df, self.keys, self.order), batch_id)


class HourlyBars(LiveTable):
    """Open, high, low and close (OHLC) prices per ticker and clock hour."""

    schema = build_schema(
        ticker=TEXT,
        hour_start=TIMESTAMP,
        captures=LONG,
        open_price=DOUBLE,
        high_price=DOUBLE,
        low_price=DOUBLE,
        close_price=DOUBLE,
        ref_date=DATE,
    )
    keys = ("hour_start", "ticker")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        hour_start = start_of_hour(F.col("captured_at")).alias("hour_start")
        captures_df = _select_priced_captures(raw_df).dropDuplicates(
            ["file_id", "ticker"]
        )
        hourly_groups = captures_df.groupBy("ticker", hour_start, "ref_date")
        return hourly_groups.agg(
            F.count("*").alias("captures"),
            F.min_by("price", F.struct(*CAPTURE_ORDER)).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", F.struct(*CAPTURE_ORDER)).alias("close_price"),
        )


class SectorTotals(LiveTable):
    """Daily ticker count, market cap and traded value per sector, based on the latest captures.

    Subtracting a superseded capture from a floating-point sum would leave rounding error. Instead,
    each ticker's latest capture is stored and totals are recomputed for the dates in each batch.
    """

    schema = build_schema(
        ref_date=DATE,
        ticker=TEXT,
        captured_at=TIMESTAMP,
        file_id=LONG,
        sector=TEXT,
        market_cap=DOUBLE,
        traded_value=DOUBLE,
    )
    keys = ("ref_date", "ticker")
    order = CAPTURE_ORDER
    # Every batch rereads its dates, so compact often to remove superseded captures.
    compact_every = 2

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        totals_schema = build_schema(
            ref_date=DATE,
            sector=TEXT,
            tickers=LONG,
            market_cap=DOUBLE,
            traded_value=DOUBLE,
        )
        self._totals = PartitionedFolder(
            spark, f"{self.root}/totals", totals_schema, ["ref_date"]
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        traded_value = positive_or_null(F.col("regularMarketPrice")) * positive_or_null(
            F.col("volume")
        )
        return raw_df.select(
            "ticker",
            *CAPTURE_ORDER,
            fill_null_text("sector").alias("sector"),
            positive_or_null(F.col("marketCap")).alias("market_cap"),
            traded_value.alias("traded_value"),
            capture_date().alias("ref_date"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(keep_last(batch_df, self.keys, self.order)) as latest_df:
            self.table.write(latest_df, batch_id)
            quotes_df = self.table.read(
                **collect_distinct_time_values(latest_df, "ref_date")
            )
        totals_df = quotes_df.groupBy("ref_date", "sector").agg(
            F.count("*").alias("tickers"),
            F.sum("market_cap").alias("market_cap"),
            F.sum("traded_value").alias("traded_value"),
        )
        self._totals.replace(totals_df.fillna(0.0))

    def read(self) -> DataFrame:
        return self._totals.read()


class PriceAlerts(LiveTable):
    """Captures whose price moved by at least ``min_move`` relative to the ticker's previous one.

    A late-arriving capture is placed in event-time order and may add, update or withdraw the next
    capture's alert. Adjacent captures can fall on any date, so the streaming state tracks the
    hours in which each ticker was captured. Each batch then rereads only the hours it needs.
    """

    schema = build_schema(
        ticker=TEXT,
        file_id=LONG,
        captured_at=TIMESTAMP,
        price=DOUBLE,
        previous_captured_at=TIMESTAMP,
        previous_price=DOUBLE,
        price_move=DOUBLE,
        withdrawn=BOOLEAN,
        ref_date=DATE,
    )
    keys = ("file_id", "ticker")

    def __init__(self, spark: SparkSession, root: str, min_move: float = 0.1):
        super().__init__(spark, root)
        self.min_move = min_move
        capture_schema = build_schema(
            ticker=TEXT,
            captured_at=TIMESTAMP,
            file_id=LONG,
            price=DOUBLE,
            ref_date=DATE,
            hour=LONG,
        )
        self._captures = KeyedSink(
            spark, f"{self.root}/captures", capture_schema, ["hour", *self.keys]
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        hour = period_number(F.col("captured_at"), timedelta(hours=1))
        captures_df = _select_priced_captures(raw_df).withColumn("hour", hour)
        history_df = captures_df.groupBy("ticker").agg(
            F.collect_set("hour").alias("all_hours")
        )
        return captures_df.unionByName(history_df, allowMissingColumns=True)

    def read(self) -> DataFrame:
        """Return active alerts. Withdrawn ones are soft-deleted, as consumers may have used them."""
        return super().read().filter(~F.col("withdrawn")).drop("withdrawn")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            is_capture = F.col("all_hours").isNull()
            self._captures.write(batch_df.filter(is_capture), batch_id)
            hours_df = materialize(
                _get_required_ticker_hours(
                    batch_df.filter(~is_capture), batch_df.filter(is_capture)
                )
            )
        filters = collect_distinct_time_values(hours_df, "ref_date", "hour")
        captures_df = self._captures.read(**filters).join(
            hours_df, ["ticker", "hour", "ref_date"]
        )
        self.table.recover()
        existing_alerts_df = self.table.read(ref_date=filters["ref_date"])
        # Materialize first: the write may replace files that ``existing_alerts_df`` reads.
        self.table.write(
            materialize(self._alerts(captures_df, existing_alerts_df)), batch_id
        )

    def _alerts(
        self, captures_df: DataFrame, existing_alerts_df: DataFrame
    ) -> DataFrame:
        """Compute alerts for affected captures, withdrawing existing ones that no longer apply."""
        capture = F.struct("captured_at", "price")
        alert_keys_df = existing_alerts_df.select(
            "ticker", "file_id", F.lit(True).alias("was_raised")
        )
        return (
            with_previous(captures_df, ["ticker"], CAPTURE_ORDER, capture)
            .filter(F.col("affected") & F.col("previous").isNotNull())
            .withColumn("previous_captured_at", F.col("previous.captured_at"))
            .withColumn("previous_price", F.col("previous.price"))
            .withColumn("price_move", F.col("price") / F.col("previous_price") - 1)
            .withColumn("withdrawn", F.abs("price_move") < self.min_move)
            .join(alert_keys_df, ["ticker", "file_id"], "left")
            .filter(~F.col("withdrawn") | F.col("was_raised"))
        )


def _get_required_ticker_hours(
    history_df: DataFrame, new_captures_df: DataFrame
) -> DataFrame:
    """Return the ``(ticker, hour)`` pairs whose captures a batch must read.

    An hour is ``affected`` if it, or the ticker's previous captured hour, has new captures. The
    hour preceding one with new captures is needed only for its last price.
    """
    is_new = F.col("is_new")
    ticker_window = Window.partitionBy("ticker").orderBy("hour")
    new_hours_df = new_captures_df.groupBy("ticker").agg(
        F.collect_set("hour").alias("new_hours")
    )
    ref_date = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias(
        "ref_date"
    )
    return (
        history_df.join(new_hours_df, "ticker")
        .select("ticker", "new_hours", F.explode("all_hours").alias("hour"))
        .withColumn("is_new", F.array_contains("new_hours", F.col("hour")))
        .withColumn("affected", is_new | F.lag(is_new, 1, False).over(ticker_window))
        .withColumn("precedes_new", F.lead(is_new, 1, False).over(ticker_window))
        .filter(F.col("affected") | F.col("precedes_new"))
        .select("ticker", "hour", ref_date, "affected")
    )
