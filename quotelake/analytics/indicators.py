"""Technical indicators computed from each ticker's daily history."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import non_negative_or_null
from quotelake.operators.daily import (
    collect_sorted_by_date,
    get_daily_prices,
    daily_quotes,
    ticker_history_window,
)


def moving_averages(raw_df: DataFrame) -> DataFrame:
    """Compute 5- and 20-period simple moving averages and the 20-period price channel.

    Each value is null until its window is full.
    """
    ticker_window = ticker_history_window()
    row_number = F.row_number().over(ticker_window)

    def rolling_agg(periods: int, aggregate: Column) -> Column:
        return F.when(
            row_number >= periods,
            aggregate.over(ticker_window.rowsBetween(1 - periods, 0)),
        )

    averages = get_daily_prices(raw_df).select(
        "ticker",
        "ref_date",
        "price",
        rolling_agg(5, F.avg("price")).alias("sma_5"),
        rolling_agg(20, F.avg("price")).alias("sma_20"),
        rolling_agg(20, F.max("price")).alias("high_20"),
        rolling_agg(20, F.min("price")).alias("low_20"),
    )
    is_breakout = F.col("price") > F.lag("high_20").over(ticker_window)
    return averages.withColumn("new_high", F.coalesce(is_breakout, F.lit(False)))


def _exponential_smoothing(series: Column, alpha: float) -> Column:
    """Exponentially smooth each array with factor ``alpha``, seeded with its first value.

    Window functions cannot express this recurrence, so it runs in a UDF that is vectorised
    across all arrays in a batch.
    """

    @F.arrow_udf("array<double>")
    def smooth(arrays: pa.Array) -> pa.Array:
        values = arrays.flatten().to_numpy(zero_copy_only=False, writable=True)
        offsets = arrays.offsets.to_numpy() - arrays.offsets[0].as_py()
        starts, lengths = offsets[:-1], np.diff(offsets)
        for step in range(1, lengths.max(initial=0)):
            idx = starts[lengths > step] + step
            values[idx] = values[idx - 1] + alpha * (values[idx] - values[idx - 1])
        return pa.ListArray.from_arrays(offsets, values)

    return smooth(series)


def compute_ema_and_rsi(raw_df: DataFrame) -> DataFrame:
    """Compute 12- and 26-period exponential moving averages and the 14-period RSI."""
    price_change = F.col("price") - F.lag("price").over(ticker_history_window())
    gain_loss_cols = {
        "gain": F.greatest(price_change, F.lit(0.0)),
        "loss": F.greatest(-price_change, F.lit(0.0)),
    }

    def apply_wilder_smoothing(col_name: str) -> Column:
        after_first_price = F.slice(f"days.{col_name}", 2, F.size("days"))
        return F.array_prepend(
            _exponential_smoothing(after_first_price, 1 / 14), 0.0
        ).alias(col_name)

    series = (
        get_daily_prices(raw_df)
        .withColumns(gain_loss_cols)
        .groupBy("ticker")
        .agg(collect_sorted_by_date("price", *gain_loss_cols).alias("days"))
        .select(
            "ticker",
            "days.ref_date",
            "days.price",
            _exponential_smoothing(F.col("days.price"), 2 / 13).alias("ema_12"),
            _exponential_smoothing(F.col("days.price"), 2 / 27).alias("ema_26"),
            apply_wilder_smoothing("gain"),
            apply_wilder_smoothing("loss"),
        )
    )
    rsi = F.try_divide(100 * F.col("gain"), F.col("gain") + F.col("loss"))
    return (
        series.select("ticker", F.inline(F.arrays_zip(*series.columns[1:])))
        .withColumn("rsi_14", rsi)
        .drop(*gain_loss_cols)
    )


def detect_volume_spikes(
    raw_df: DataFrame,
    multiplier: int = 3,
    lookback_days: int = 28,
    min_quotes: int = 10,
) -> DataFrame:
    """Find days when a ticker's volume exceeds ``multiplier`` times its trailing average."""
    date_window = Window.partitionBy("ticker").orderBy(F.unix_date("ref_date"))
    lookback_window = date_window.rangeBetween(-lookback_days, -1)
    volume = F.col("volume")
    quote_count = F.col("history_quotes")
    total_volume = F.col("history_volume")
    decimal_type = "decimal(19, 0)"
    return (
        daily_quotes(raw_df, non_negative_or_null(volume).alias("volume"))
        .filter(volume.isNotNull())
        .select(
            "*",
            F.count("*").over(lookback_window).alias("history_quotes"),
            F.sum(volume).over(lookback_window).alias("history_volume"),
        )
        .filter((quote_count >= min_quotes) & (total_volume > 0))
        .filter(
            volume.cast(decimal_type) * quote_count
            > total_volume.cast(decimal_type) * multiplier
        )
        .select(
            "ticker",
            "ref_date",
            volume,
            quote_count,
            (total_volume / quote_count).alias("usual_volume"),
        )
        .withColumn("ratio", volume / F.col("usual_volume"))
    )
