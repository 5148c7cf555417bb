"""Derive daily quotes, prices and returns from raw captures.

Captures are first deduplicated by date and ticker. Each ticker then has at most one row per
calendar day, regardless of capture frequency, so per-ticker windows and arrays stay small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.dates import capture_date
from quotelake.functions.numeric import positive_or_null
from quotelake.operators.dedupe import keep_last
from quotelake.schema import CAPTURE_ORDER

# An absolute return at or above this threshold is treated as a split or a bad tick.
MAX_RETURN = 0.3


def ticker_history_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("ref_date")


def collect_sorted_by_date(*columns: Column | str) -> Column:
    """Aggregate a group's daily rows into an array of ``(ref_date, *columns)`` in date order."""
    return F.sort_array(F.collect_list(F.struct("ref_date", *columns)))


def daily_quotes(raw_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``ref_date``, ``ticker`` and ``columns`` from each ticker's latest capture per day."""
    captures = raw_df.select(
        capture_date().alias("ref_date"), "ticker", *CAPTURE_ORDER, *columns
    )
    return keep_last(captures, ["ticker", "ref_date"], CAPTURE_ORDER).drop(
        *CAPTURE_ORDER
    )


def get_daily_prices(raw_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the daily quotes that have a valid ``price``.

    If the latest capture's price is invalid, the row is dropped with no fallback to earlier ones.
    """
    price = positive_or_null(F.col("regularMarketPrice")).alias("price")
    return daily_quotes(raw_df, price, *columns).filter(F.col("price").isNotNull())


def daily_ranges(raw_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Compute ``relative_range``, (high - low) / price, for daily quotes with valid inputs."""
    low = positive_or_null(F.col("dayLow"))
    high = positive_or_null(F.col("dayHigh"))
    relative_range = F.when(low <= high, high - low) / positive_or_null(
        F.col("regularMarketPrice")
    )
    ranges = daily_quotes(raw_df, relative_range.alias("relative_range"), *columns)
    return ranges.filter(F.col("relative_range").isNotNull())


def build_snapshot_calendar(
    df: DataFrame, snapshot_date: Column | None = None
) -> DataFrame:
    """Build a calendar with one row per distinct snapshot date and a broadcast hint.

    ``snapshot_no`` is the zero-based date index and ``snapshots_left`` counts the later dates.
    ``baseline_date``, ``next_date`` and ``final_date`` are the previous, next and last dates.
    The calendar has at most 366 rows per year regardless of data volume, so it is safe to broadcast.
    """
    dates = F.col("dates")

    def build_entry(ref_date: Column, index: Column) -> Column:
        return F.struct(
            ref_date.alias("ref_date"),
            index.alias("snapshot_no"),
            (F.size(dates) - index - 1).alias("snapshots_left"),
            F.get(dates, index - 1).alias("baseline_date"),
            F.get(dates, index + 1).alias("next_date"),
            F.element_at(dates, -1).alias("final_date"),
        )

    date_col = capture_date() if snapshot_date is None else snapshot_date
    distinct_dates = df.agg(F.sort_array(F.collect_set(date_col)).alias("dates"))
    return F.broadcast(distinct_dates.select(F.inline(F.transform(dates, build_entry))))


def with_baseline(daily_df: DataFrame, calendar: DataFrame, *columns: str) -> DataFrame:
    """Join the calendar and add ``baseline_<column>``, the value in the previous snapshot.

    The previous snapshot date is the same for all tickers. Unlike a plain lag, the baseline is
    null for a ticker missing from that snapshot, even if the ticker has older rows.
    """
    has_baseline = F.lag("ref_date").over(ticker_history_window()) == F.col(
        "baseline_date"
    )
    baselines = {
        f"baseline_{name}": F.when(
            has_baseline, F.lag(name).over(ticker_history_window())
        )
        for name in columns
    }
    return daily_df.join(calendar, "ref_date", "left").withColumns(baselines)


def daily_returns(
    raw_df: DataFrame, *columns: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Compute ``daily_return`` against the previous snapshot, dropping nulls and outliers.

    The result includes ``columns`` and their baselines. Pass the full table's ``calendar`` if
    ``raw_df`` contains only a subset of its tickers.
    """
    calendar = build_snapshot_calendar(raw_df) if calendar is None else calendar
    return (
        with_baseline(get_daily_prices(raw_df, *columns), calendar, "price", *columns)
        .withColumn("daily_return", F.col("price") / F.col("baseline_price") - 1)
        .filter(F.abs("daily_return") < MAX_RETURN)
    )
