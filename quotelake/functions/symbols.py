"""Conversions between tickers and provider symbols."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider's suffix for the Sao Paulo exchange.
EXCHANGE_SUFFIX = ".SA"


def to_symbol(ticker: Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Append the exchange suffix, even if the ticker already has it."""
    return F.concat(ticker, F.lit(suffix))


def to_ticker(symbol: Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Remove every literal occurrence of the exchange suffix."""
    return F.replace(symbol, F.lit(suffix), F.lit(""))
