"""Price history transformations: forward fill, split adjustment and OHLCV bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import non_negative_or_null, positive_or_null
from quotelake.operators.daily import (
    get_daily_prices,
    daily_quotes,
    build_snapshot_calendar,
    ticker_history_window,
)


def forward_fill_prices(raw_df: DataFrame) -> DataFrame:
    """Forward-fill prices for every snapshot from a ticker's first price to its last capture.

    Missing prices use the last known value; ``age_days`` is the age of that value.
    """
    calendar = build_snapshot_calendar(raw_df)
    last_capture = F.max("snapshot_no").over(Window.partitionBy("ticker"))
    valid_until = F.coalesce(
        F.lead("snapshot_no").over(ticker_history_window()) - 1, "last_capture"
    )
    covered_snapshots = F.explode(F.sequence("snapshot_no", "holds_until")).alias(
        "snapshot_no"
    )
    age_days = F.datediff("ref_date", "price_date").alias("age_days")
    return (
        daily_quotes(
            raw_df, positive_or_null(F.col("regularMarketPrice")).alias("price")
        )
        .join(calendar, "ref_date", "left")
        .withColumn("last_capture", last_capture)
        .filter(F.col("price").isNotNull())
        .withColumn("holds_until", valid_until)
        .select(
            "ticker", "price", F.col("ref_date").alias("price_date"), covered_snapshots
        )
        .join(calendar, "snapshot_no", "left")
        .select("ticker", "ref_date", "price", "price_date", age_days)
    )


def adjust_prices_for_splits(
    raw_df: DataFrame, min_price_jump: float = 1.8, max_cap_jump: float = 1.25
) -> DataFrame:
    """Back-adjust daily prices for stock splits to the latest share basis.

    A split or reverse split is inferred from a price jump with no matching change in market cap.
    """
    price = F.col("price")
    market_cap = F.col("market_cap")

    def previous(value: Column) -> Column:
        return F.lag(value).over(ticker_history_window())

    def jump_ratio(value: Column) -> Column:
        return F.greatest(value / previous(value), previous(value) / value)

    is_split = (jump_ratio(price) >= min_price_jump) & (
        jump_ratio(market_cap) <= max_cap_jump
    )
    share_count_ratio = F.try_divide(
        market_cap / price, previous(market_cap) / previous(price)
    )
    date_desc_window = Window.partitionBy("ticker").orderBy(F.desc("ref_date"))
    adjustment_factor = F.product(F.when(F.col("is_split"), F.col("ratio"))).over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_daily_prices(
            raw_df, positive_or_null(F.col("marketCap")).alias("market_cap")
        )
        .filter(market_cap.isNotNull())
        .withColumns(
            {"is_split": F.coalesce(is_split, F.lit(False)), "ratio": share_count_ratio}
        )
        .withColumn("factor", F.coalesce(adjustment_factor, F.lit(1.0)))
        .withColumn("adjusted_price", F.try_divide(price, "factor"))
        .select("ticker", "ref_date", "price", "is_split", "factor", "adjusted_price")
    )


def build_ohlcv_bars(raw_df: DataFrame) -> DataFrame:
    """Build weekly and monthly OHLCV bars per ticker. Weeks start on Monday."""
    price_cols = [
        positive_or_null(F.col(name)).alias(name)
        for name in ("open", "dayLow", "dayHigh")
    ]
    periods = [
        F.struct(
            F.lit(period).alias("period"),
            F.trunc("ref_date", period).alias("period_start"),
        )
        for period in ("week", "month")
    ]
    return (
        get_daily_prices(
            raw_df, *price_cols, non_negative_or_null(F.col("volume")).alias("volume")
        )
        .select("*", F.inline(F.array(periods)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.count("*").alias("quotes"),
            F.min_by(F.coalesce("open", "price"), "ref_date").alias("open_price"),
            F.max(F.greatest("dayHigh", "price")).alias("high_price"),
            F.min(F.least("dayLow", "price")).alias("low_price"),
            F.max_by("price", "ref_date").alias("close_price"),
            F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
        )
    )
