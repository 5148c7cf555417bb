"""Sector summaries, indices and weights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import (
    is_positive,
    non_negative_or_null,
    positive_or_null,
)
from quotelake.functions.text import ALL, fill_null_text
from quotelake.operators.daily import daily_quotes, daily_ranges, daily_returns
from quotelake.operators.joins import look_up
from quotelake.operators.ordering import interpolated_percentile, with_positions
from quotelake.sources.scratch import materialize


def build_sector_rollup(raw_df: DataFrame) -> DataFrame:
    """Aggregate each snapshot by sector and quote type, with sector subtotals and market totals."""
    low = positive_or_null(F.col("dayLow"))
    high = positive_or_null(F.col("dayHigh"))
    quotes = daily_quotes(
        raw_df,
        fill_null_text("sector").alias("sector"),
        fill_null_text("quoteType").alias("quote_type"),
        positive_or_null(F.col("marketCap")).alias("market_cap"),
        non_negative_or_null(F.col("volume")).alias("volume"),
        F.when(low <= high, high - low).alias("day_range"),
    )
    group_keys = ["ref_date", "sector", "quote_type"]
    totals = quotes.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(
        F.count("*").alias("tickers"),
        F.sum("market_cap").alias("market_cap"),
        F.sum("volume").alias("volume"),
        F.avg("day_range").alias("mean_range"),
    )
    level = (
        F.when(F.col("sector").isNull(), "market")
        .when(F.col("quote_type").isNull(), "sector")
        .otherwise("kind")
    )
    return totals.select("ref_date", level.alias("level"), *totals.columns[1:]).fillna(
        ALL
    )


def compute_range_percentiles(raw_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of the intraday range relative to price, per sector and month."""
    group_keys = ["sector", "month_start"]
    ranges = daily_ranges(raw_df, fill_null_text("sector").alias("sector")).select(
        "sector",
        F.trunc("ref_date", "month").alias("month_start"),
        "relative_range",
        F.hash("ticker", "ref_date").alias("spread_ties"),
    )
    percentiles = [
        interpolated_percentile("relative_range", percent).alias(f"p{percent}")
        for percent in (25, 50, 75, 99)
    ]
    ranked = with_positions(ranges, group_keys, ["relative_range", "spread_ties"])
    return ranked.groupBy(*group_keys).agg(F.count("*").alias("quotes"), *percentiles)


def compute_sector_index(raw_df: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute a chain-linked price index per sector, weighted by prior-snapshot market cap."""
    weight = F.col("baseline_marketCap")
    growth = F.product(1 + F.col("index_return"))
    sector_window = Window.partitionBy("sector").orderBy("ref_date")
    return (
        daily_returns(raw_df, "sector", "marketCap")
        .filter(is_positive(weight))
        .groupBy(fill_null_text("baseline_sector").alias("sector"), "ref_date")
        .agg(
            F.count("*").alias("members"),
            (F.sum(weight * F.col("daily_return")) / F.sum(weight)).alias(
                "index_return"
            ),
        )
        .withColumn("index_level", base_level * growth.over(sector_window))
    )


def compute_sector_correlation(raw_df: DataFrame, min_dates: int = 20) -> DataFrame:
    """Correlate mean daily returns for sector pairs with at least ``min_dates`` dates in common."""
    sector_returns = materialize(
        daily_returns(raw_df, "sector")
        .filter(F.col("sector").isNotNull())
        .groupBy("ref_date", "sector")
        .agg(F.avg("daily_return"))
    )
    left, right = (
        sector_returns.toDF("ref_date", f"sector_{side}", side) for side in "ab"
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    stddev_product = F.when(both_have_variance, F.stddev_pop("a") * F.stddev_pop("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), stddev_product)
    return (
        left.join(right, "ref_date")
        .filter(F.col("sector_a") < F.col("sector_b"))
        .groupBy("sector_a", "sector_b")
        .agg(F.count("*").alias("common_dates"), correlation.alias("correlation"))
        .filter(F.col("common_dates") >= min_dates)
    )


def compute_capped_index_weights(
    raw_df: DataFrame, cap_multiple: float = 2.0
) -> DataFrame:
    """Compute capped market-cap weights per snapshot and sector.

    Each weight is ``min(cap, scale * market_cap)``, where ``cap`` is ``cap_multiple`` times the
    equal weight. Excess weight is redistributed without iteration: for each market-cap cutoff, a
    running sum gives the scale at which the weights sum to 1 if only constituents up to that
    cutoff are uncapped. A wrong cutoff can only underestimate the scale, so the maximum is correct.
    """
    group_keys = ["ref_date", "sector"]
    market_cap = F.col("market_cap")
    member_count = F.col("group_size")
    market_caps = daily_quotes(
        raw_df,
        fill_null_text("sector").alias("sector"),
        positive_or_null(F.col("marketCap")).alias("market_cap"),
    ).filter(market_cap.isNotNull())
    ranked = with_positions(
        market_caps, group_keys, ["market_cap", "ticker"], "market_cap"
    )
    remaining_weight = (
        member_count - cap_multiple * (member_count - F.col("position"))
    ) / member_count
    index_stats = ranked.groupBy(*group_keys).agg(
        F.max(remaining_weight / F.col("running_sum")).alias("scale"),
        F.max(cap_multiple / member_count).alias("cap"),
        F.max("group_sum").alias("total"),
    )
    return look_up(ranked.select(market_caps.columns), index_stats, group_keys).select(
        *market_caps.columns,
        (market_cap / F.col("total")).alias("uncapped_weight"),
        F.least("cap", F.col("scale") * market_cap).alias("weight"),
    )
