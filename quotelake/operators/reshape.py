"""Reshape watch lists, provider payloads, attribute rows and raw quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import parse_decimal, parse_integer
from quotelake.functions.payloads import json_entries, json_members, last_entry
from quotelake.functions.symbols import EXCHANGE_SUFFIX, to_symbol, to_ticker
from quotelake.operators.dedupe import keep_first
from quotelake.schema import ATTRIBUTES, NUMERIC_ATTRIBUTES, QUOTE_COLUMNS


def get_provider_symbols(
    watch_lists: DataFrame, suffix: str = EXCHANGE_SUFFIX
) -> DataFrame:
    """Return the distinct provider symbols to request across all watch lists."""
    non_null_entries = watch_lists.filter(F.col("ticker").isNotNull())
    return non_null_entries.select(
        to_symbol(F.col("ticker"), suffix).alias("symbol")
    ).distinct()


def get_watchlist_members(
    watch_lists: DataFrame, suffix: str = EXCHANGE_SUFFIX
) -> DataFrame:
    """Return distinct ``(list_id, ticker)`` pairs, with tickers normalized to match the quotes."""
    non_null_entries = watch_lists.filter(F.col("ticker").isNotNull())
    return non_null_entries.select(
        "list_id", to_ticker(F.col("ticker"), suffix).alias("ticker")
    ).distinct()


def build_symbol_universe(
    watch_lists: DataFrame, suffix: str = EXCHANGE_SUFFIX
) -> DataFrame:
    """For each provider symbol, count its entries, its lists and the symbols sharing its ticker."""
    non_null_entries = watch_lists.filter(F.col("ticker").isNotNull())
    return (
        non_null_entries.groupBy(to_symbol(F.col("ticker"), suffix).alias("id_ticker"))
        .agg(F.count("*").alias("entries"), F.count_distinct("list_id").alias("lists"))
        .withColumn("ticker", to_ticker(F.col("id_ticker"), suffix))
        .withColumn("spellings", F.count("*").over(Window.partitionBy("ticker")))
        .select("id_ticker", "ticker", "entries", "lists", "spellings")
    )


def parse_payload_quotes(
    outcomes: DataFrame, suffix: str = EXCHANGE_SUFFIX
) -> DataFrame:
    """Parse successful fetch outcomes into one typed quote per run and ticker.

    If several symbols map to one ticker, keep the earliest reply, breaking ties by lowest symbol.
    """
    order_by = ["reply_id", "symbol"]
    quotes = (
        outcomes.filter(F.col("status") == "ok")
        .withColumn("ticker", to_ticker(F.col("symbol"), suffix))
        .withColumn("entries", json_entries(F.col("body")))
        .withColumns({name: last_entry(F.col("entries"), name) for name in ATTRIBUTES})
        .withColumns({name: parse_decimal(F.col(name)) for name in NUMERIC_ATTRIBUTES})
        .withColumn("volume", parse_integer(F.col("volume")))
        .select("run_id", *QUOTE_COLUMNS, *order_by)
    )
    return keep_first(quotes, ["ticker", "run_id"], order_by).drop(*order_by)


def unpivot_payloads(replies: DataFrame) -> DataFrame:
    """Unpivot each reply into one row per top-level attribute, with its position and text value."""
    members = F.posexplode(json_members(F.col("body"))).alias("pos", "member")
    return replies.select("reply_id", "symbol", members).select(
        "reply_id", "symbol", "pos", "member.attribute", "member.value"
    )


def pivot_attributes(attributes: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """Pivot ``(symbol, pos, attribute, value)`` rows into one quote per batch and ticker.

    Values remain strings. A repeated attribute takes its last value, even if null. If several
    symbols map to one ticker, keep the one that appears first in the batch.
    """
    last_values = [
        F.max_by("value", F.when(F.col("attribute") == name, F.col("pos"))).alias(name)
        for name in ATTRIBUTES
    ]
    pivoted = (
        attributes.groupBy("batch_id", "symbol")
        .agg(F.min("pos").alias("first_pos"), *last_values)
        .withColumn("ticker", to_ticker(F.col("symbol"), suffix))
    )
    deduplicated = keep_first(pivoted, ["batch_id", "ticker"], ["first_pos"])
    return deduplicated.select("batch_id", "ticker", "symbol", *ATTRIBUTES)
