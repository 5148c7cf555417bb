"""Data quality checks for extraction runs, based on logged fetch outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.symbols import to_symbol, to_ticker
from quotelake.operators.joins import look_up


def _count_status(status: str) -> Column:
    return F.count_if(F.col("status") == status)


def build_extraction_report(outcomes: DataFrame) -> DataFrame:
    """Count each run's requests by status, total calls and requests that succeeded on retry."""
    succeeded_on_retry = (F.col("status") == "ok") & (F.col("attempts") > 1)
    return outcomes.groupBy("run_id").agg(
        F.count("*").alias("requested"),
        _count_status("ok").alias("obtained"),
        _count_status("empty").alias("empty"),
        _count_status("failed").alias("failed"),
        F.sum("attempts").alias("calls"),
        F.count_if(succeeded_on_retry).alias("rescued"),
    )


def find_dead_symbols(outcomes: DataFrame) -> DataFrame:
    """Find symbols that never returned data and should be fixed or removed from the watchlists.

    ``working_symbol`` is the normalised form (trimmed, upper-case, one suffix) if it returned data.
    """
    error_run_id = F.when(F.col("last_error").isNotNull(), F.col("run_id"))
    symbol_stats = outcomes.groupBy("symbol").agg(
        _count_status("ok").alias("obtained"),
        F.count("*").alias("runs"),
        F.sum("attempts").alias("wasted_calls"),
        F.max_by("last_error", error_run_id).alias("last_error"),
    )
    working_symbols = symbol_stats.filter(F.col("obtained") > 0).select(
        F.col("symbol").alias("tidied"), F.col("symbol").alias("working_symbol")
    )
    normalised = to_symbol(F.trim(to_ticker(F.upper("symbol"))))
    dead_symbols = symbol_stats.filter(F.col("obtained") == 0).withColumn(
        "tidied", normalised
    )
    return look_up(dead_symbols, working_symbols, ["tidied"], "left").drop(
        "tidied", "obtained"
    )
