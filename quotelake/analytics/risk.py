"""Per-ticker risk metrics: volatility, drawdown and beta."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.daily import (
    collect_sorted_by_date,
    get_daily_prices,
    daily_returns,
    build_snapshot_calendar,
    ticker_history_window,
)
from quotelake.sources.scratch import materialize

TRADING_DAYS_PER_YEAR = 252


def compute_rolling_volatility(raw_df: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each ticker's rolling annualised volatility and worst daily return.

    Each window covers the last ``window_size`` daily returns.
    """
    rolling_window = ticker_history_window().rowsBetween(1 - window_size, 0)
    volatility = F.stddev_samp("daily_return").over(rolling_window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    rolling_stats = daily_returns(raw_df).select(
        "ticker",
        "ref_date",
        "daily_return",
        F.lag("ref_date", window_size - 1)
        .over(ticker_history_window())
        .alias("window_start"),
        volatility.alias("volatility"),
        F.min("daily_return").over(rolling_window).alias("worst_return"),
    )
    return rolling_stats.filter(F.col("window_start").isNotNull())


def compute_max_drawdown(raw_df: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    price = F.col("price")
    ref_date = F.col("ref_date")
    ticker_window = ticker_history_window()
    is_new_peak = ~F.col("peak").eqNullSafe(F.lag("peak").over(ticker_window))
    drawdown = F.struct(
        (price / F.col("peak") - 1).alias("drawdown"), ref_date, "peak", "peak_date"
    )
    has_recovered = (ref_date > F.col("trough.ref_date")) & (
        price >= F.col("trough.peak")
    )

    def min_date_if_drawdown(date_col: Column) -> Column:
        return F.min(F.when(F.col("trough.drawdown") < 0, date_col))

    return (
        get_daily_prices(raw_df)
        .withColumn("peak", F.max(price).over(ticker_window))
        .withColumn("new_peak_on", F.when(is_new_peak, ref_date))
        .withColumn("peak_date", F.max("new_peak_on").over(ticker_window))
        .withColumn("trough", F.min(drawdown).over(Window.partitionBy("ticker")))
        .groupBy("ticker")
        .agg(
            F.min("trough.drawdown").alias("max_drawdown"),
            min_date_if_drawdown(F.col("trough.peak_date")).alias("peak_date"),
            min_date_if_drawdown(F.col("trough.ref_date")).alias("trough_date"),
            min_date_if_drawdown(F.when(has_recovered, ref_date)).alias(
                "recovery_date"
            ),
        )
    )


def compute_ticker_beta(
    raw_df: DataFrame, benchmark: str, min_dates: int = 20
) -> DataFrame:
    """Regress each ticker's daily returns on those of the ``benchmark`` ticker."""
    calendar = F.broadcast(materialize(build_snapshot_calendar(raw_df)))
    is_benchmark = F.col("ticker") == benchmark
    ticker_return = F.col("daily_return")
    market_return = F.col("market_return")
    benchmark_returns = daily_returns(raw_df.filter(is_benchmark), calendar=calendar)
    # Safe to broadcast: the benchmark has at most one return per date.
    market_df = F.broadcast(
        benchmark_returns.select("ref_date", ticker_return.alias("market_return"))
    )

    def variance(returns: Column) -> Column:
        return F.when(F.min(returns) < F.max(returns), F.var_pop(returns))

    beta = F.try_divide(
        F.covar_pop(ticker_return, market_return), variance(market_return)
    )
    correlation = F.try_divide(
        F.covar_pop(ticker_return, market_return),
        F.sqrt(variance(ticker_return) * variance(market_return)),
    )
    return (
        daily_returns(raw_df.filter(~is_benchmark), calendar=calendar)
        .join(market_df, "ref_date")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("common_dates"),
            beta.alias("beta"),
            (F.avg(ticker_return) - beta * F.avg(market_return)).alias("alpha"),
            correlation.alias("correlation"),
        )
        .filter(F.col("common_dates") >= min_dates)
    )


def compute_clipped_volatility(
    raw_df: DataFrame, sigmas: float = 3.0, min_returns: int = 20
) -> DataFrame:
    """Compute each ticker's log-return volatility before and after sigma clipping.

    Returns more than ``sigmas`` standard deviations from the mean are removed iteratively until
    no outliers remain. ``rounds`` counts the iterations that removed at least one value.
    """
    log_return = F.log(F.col("price") / F.lag("price").over(ticker_history_window()))
    series = (
        get_daily_prices(raw_df)
        .withColumn("log_return", log_return)
        .filter(F.col("log_return").isNotNull())
        .groupBy("ticker")
        .agg(collect_sorted_by_date("log_return")["log_return"].alias("returns"))
        .filter(F.size("returns") >= min_returns)
    )

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"ticker": batch["ticker"], **_sigma_clip(batch["returns"], sigmas)}
            )

    return series.mapInArrow(
        clip_batches,
        "ticker string, return_count bigint, kept bigint, rounds int, "
        "raw_volatility double, clipped_volatility double",
    )


def _sigma_clip(series: pa.ListArray, sigmas: float) -> dict[str, np.ndarray]:
    """Sigma-clip all series in a batch at once, so iterations need no shuffle or per-row loop."""
    values = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy().astype(np.int64)
    series_ids = np.repeat(np.arange(len(series)), lengths)
    iterations = np.zeros(len(series), np.int32)
    raw_volatility = None
    while True:
        inlier_counts = np.bincount(series_ids, minlength=len(series))
        # Subtract each series' first value so a constant series has exactly zero deviation.
        shifted = values - values[np.cumsum(inlier_counts) - inlier_counts][series_ids]
        deviations = (
            shifted - (np.bincount(series_ids, shifted) / inlier_counts)[series_ids]
        )
        volatility = np.sqrt(
            np.bincount(series_ids, deviations**2) / (inlier_counts - 1)
        )
        raw_volatility = volatility if raw_volatility is None else raw_volatility
        is_outlier = np.abs(deviations) > sigmas * volatility[series_ids]
        if not is_outlier.any():
            return {
                "return_count": lengths,
                "kept": inlier_counts,
                "rounds": iterations,
                "raw_volatility": raw_volatility,
                "clipped_volatility": volatility,
            }
        iterations[np.unique(series_ids[is_outlier])] += 1
        values = values[~is_outlier]
        series_ids = series_ids[~is_outlier]
