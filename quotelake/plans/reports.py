"""Price, sector, risk and company reports."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import (
    comovement,
    indicators,
    issuers,
    market,
    prices,
    risk,
    sectors,
    sketches,
)
from quotelake.plans.workspace import Workspace
from quotelake.sources.tables import read_table

# Index fund used as the market proxy.
BENCHMARK = "ZESAVO11"


def filled_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price for every ticker and snapshot, forward-filling gaps."""
    return prices.forward_fill_prices(read_table(spark, data_dir, "raw_quotes"))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices adjusted for subsequent stock splits."""
    return prices.adjust_prices_for_splits(read_table(spark, data_dir, "raw_quotes"))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly and monthly OHLCV bars."""
    return prices.build_ohlcv_bars(read_table(spark, data_dir, "raw_quotes"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers in each snapshot."""
    return market.top_movers(read_table(spark, data_dir, "raw_quotes"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining tickers per snapshot and compute the advance-decline line."""
    return market.compute_market_breadth(read_table(spark, data_dir, "raw_quotes"))


def market_cap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by market cap per snapshot, with their share of the total and rank change."""
    return market.rank_by_market_cap(read_table(spark, data_dir, "raw_quotes"))


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare performance across quintiles of the previous month's return."""
    return market.compute_momentum_quintiles(read_table(spark, data_dir, "raw_quotes"))


def watchlist_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily returns of each watchlist as an equal-weight portfolio."""
    watchlists = read_table(spark, data_dir, "symbols")
    return market.compute_watchlist_returns(
        watchlists, read_table(spark, data_dir, "raw_quotes")
    )


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each snapshot by sector and asset type, with subtotals."""
    return sectors.build_sector_rollup(read_table(spark, data_dir, "raw_quotes"))


def range_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the relative intraday range per sector and month."""
    return sectors.compute_range_percentiles(read_table(spark, data_dir, "raw_quotes"))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market-cap-weighted price index per sector."""
    return sectors.compute_sector_index(read_table(spark, data_dir, "raw_quotes"))


def sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily sector returns."""
    return sectors.compute_sector_correlation(read_table(spark, data_dir, "raw_quotes"))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector index weights by market cap, capped at twice the equal weight."""
    return sectors.compute_capped_index_weights(
        read_table(spark, data_dir, "raw_quotes")
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short and long moving averages and the rolling price channel."""
    return indicators.moving_averages(read_table(spark, data_dir, "raw_quotes"))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMA) and the relative strength index (RSI)."""
    return indicators.compute_ema_and_rsi(read_table(spark, data_dir, "raw_quotes"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a ticker traded more than three times its typical volume."""
    return indicators.detect_volume_spikes(read_table(spark, data_dir, "raw_quotes"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling annualised volatility and the worst recent daily return."""
    return risk.compute_rolling_volatility(read_table(spark, data_dir, "raw_quotes"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return risk.compute_max_drawdown(read_table(spark, data_dir, "raw_quotes"))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volatility, excluding outliers from bad ticks and splits."""
    return risk.compute_clipped_volatility(read_table(spark, data_dir, "raw_quotes"))


def ticker_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each ticker's beta, alpha and correlation against the benchmark."""
    return risk.compute_ticker_beta(
        read_table(spark, data_dir, "raw_quotes"), benchmark
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with highly correlated returns."""
    return comovement.find_correlated_pairs(read_table(spark, data_dir, "raw_quotes"))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the dominant common factor of returns."""
    return comovement.compute_market_factor_loadings(
        read_table(spark, data_dir, "raw_quotes")
    )


def share_class_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily premium of an issuer's other share classes over its most traded one."""
    return issuers.compute_share_class_spreads(
        read_table(spark, data_dir, "raw_quotes")
    )


def ticker_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticker changes and compute the price change that the table records as zero."""
    return issuers.detect_ticker_changes(read_table(spark, data_dir, "raw_quotes"))


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers by issuer across share classes, ticker changes and name changes."""
    return issuers.group_tickers_by_issuer(read_table(spark, data_dir, "raw_quotes"))


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct priced tickers per sector and month from stored daily sketches."""
    sketch_store = sketches.TickerSketches(
        spark, Workspace(spark, "sketches").path("tickers")
    )
    sketch_store.add(read_table(spark, data_dir, "raw_quotes"))
    return sketch_store.distinct_tickers()


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each sector's daily returns."""
    return sketches.estimate_return_quantiles(read_table(spark, data_dir, "raw_quotes"))
