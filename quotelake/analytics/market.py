"""Market-wide analytics per snapshot: top movers, breadth, rankings and portfolios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import positive_or_null
from quotelake.operators.daily import (
    collect_sorted_by_date,
    get_daily_prices,
    daily_quotes,
    daily_returns,
    build_snapshot_calendar,
    with_baseline,
)
from quotelake.operators.joins import look_up
from quotelake.operators.ordering import interpolated_percentile, with_positions
from quotelake.operators.reshape import get_watchlist_members


def top_movers(raw_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each snapshot's ``top_n`` gainers and losers relative to the previous snapshot."""
    daily_return = F.col("daily_return")
    # Spark applies the rank limit before the shuffle, so no task receives an entire snapshot.
    rank_window = Window.partitionBy("ref_date", "side").orderBy(
        F.abs(daily_return).desc(), "ticker"
    )
    price_change = (F.col("price") - F.col("baseline_price")).alias("price_change")
    return (
        daily_returns(raw_df)
        .filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gain").otherwise("loss"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "ref_date",
            "side",
            "position",
            "ticker",
            "price",
            price_change,
            daily_return,
        )
    )


def compute_market_breadth(raw_df: DataFrame) -> DataFrame:
    """Compute advancing, declining and unchanged counts and the advance-decline line by date."""
    prices = daily_quotes(
        raw_df, positive_or_null(F.col("regularMarketPrice")).alias("price")
    )
    change = F.col("price") - F.col("baseline_price")
    daily_counts = (
        with_baseline(prices, build_snapshot_calendar(raw_df), "price")
        .groupBy("ref_date")
        .agg(
            F.count_if(change > 0).alias("advancing"),
            F.count_if(change < 0).alias("declining"),
            F.count_if(change == 0).alias("unchanged"),
            F.count_if(change.isNull()).alias("not_comparable"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    ad_line = F.sum(F.col("advancing") - F.col("declining")).over(
        Window.orderBy("ref_date")
    )
    return daily_counts.withColumn("ad_line", ad_line)


def rank_by_market_cap(raw_df: DataFrame) -> DataFrame:
    """Rank tickers by market cap per snapshot, including share of the total and change in rank."""
    market_cap = F.col("market_cap")
    total_cap = F.col("group_sum")
    market_caps = daily_quotes(
        raw_df, positive_or_null(F.col("marketCap")).alias("market_cap")
    )
    market_caps = market_caps.filter(market_cap.isNotNull())
    ranked = with_positions(
        market_caps, ["ref_date"], [market_cap.desc(), "ticker"], "market_cap"
    )
    return with_baseline(ranked, build_snapshot_calendar(raw_df), "position").select(
        "ref_date",
        "ticker",
        market_cap,
        "position",
        (market_cap / total_cap).alias("share"),
        (F.col("running_sum") / total_cap).alias("cumulative_share"),
        (F.col("baseline_position") - F.col("position")).alias("places_gained"),
    )


def compute_momentum_quintiles(raw_df: DataFrame) -> DataFrame:
    """Compute the median monthly return for each quintile of prior-month return."""
    month_window = Window.partitionBy("ticker").orderBy("month_start")
    price, price_lag_1, price_lag_2 = (
        F.lag("price", offset).over(month_window) for offset in range(3)
    )
    has_consecutive_months = F.lag("month_start", 2).over(month_window) == F.add_months(
        "month_start", -2
    )
    returns = (
        get_daily_prices(raw_df)
        .groupBy("ticker", F.trunc("ref_date", "month").alias("month_start"))
        .agg(F.max_by("price", "ref_date").alias("price"))
        .select(
            "ticker",
            "month_start",
            F.when(has_consecutive_months, price_lag_1 / price_lag_2 - 1).alias("past"),
            (price / price_lag_1 - 1).alias("current"),
        )
        .filter(F.col("past").isNotNull())
    )
    quintile_keys = ["month_start", "quintile"]
    measures = (
        with_positions(returns, ["month_start"], ["past", "ticker"])
        .withColumn(
            "quintile", F.expr("5 * (position - 1) div group_size + 1").cast("int")
        )
        .unpivot([*quintile_keys, "ticker"], ["past", "current"], "measure", "value")
    )
    medians = (
        with_positions(measures, [*quintile_keys, "measure"], ["value", "ticker"])
        .groupBy(*quintile_keys, "measure")
        .agg(
            F.count("*").alias("tickers"),
            interpolated_percentile("value", 50).alias("median"),
        )
    )
    return medians.groupBy(*quintile_keys, "tickers").agg(
        F.max(F.when(F.col("measure") == "past", F.col("median"))).alias(
            "median_past_return"
        ),
        F.max(F.when(F.col("measure") == "current", F.col("median"))).alias(
            "median_return"
        ),
    )


def compute_watchlist_returns(watchlists: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Compute each watchlist's equal-weighted daily return, top performer and cumulative growth."""
    members = get_watchlist_members(watchlists)
    member_counts = members.groupBy("list_id").agg(F.count("*").alias("members"))
    # Join one history row per ticker so a hot key (a ticker on every list) can span many tasks.
    histories = (
        daily_returns(raw_df)
        .groupBy("ticker")
        .agg(collect_sorted_by_date("daily_return").alias("days"))
    )
    growth = F.product(1 + F.col("mean_return"))
    return (
        look_up(members, histories, ["ticker"])
        .select("list_id", "ticker", F.inline("days"))
        .groupBy("list_id", "ref_date")
        .agg(
            F.count("*").alias("members_with_return"),
            F.avg("daily_return").alias("mean_return"),
            F.min_by("ticker", F.struct(-F.col("daily_return"), "ticker")).alias(
                "best_ticker"
            ),
        )
        .withColumn(
            "growth", growth.over(Window.partitionBy("list_id").orderBy("ref_date"))
        )
        .join(member_counts, "list_id")
        .select(
            "list_id",
            "ref_date",
            "members",
            "members_with_return",
            "mean_return",
            "best_ticker",
            "growth",
        )
    )
