"""Proposed corrections for data quality issues. These functions do not modify stored data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numeric import parse_brazilian_number, parse_number
from quotelake.operators.arrivals import triggered_objects
from quotelake.operators.daily import (
    MAX_RETURN,
    get_daily_prices,
    daily_quotes,
    ticker_history_window,
)
from quotelake.operators.joins import look_up
from quotelake.schema import NUMERIC_ATTRIBUTES
from quotelake.sources.scratch import materialize


def find_price_scale_errors(raw: DataFrame) -> DataFrame:
    """Find daily prices that are off by a power of ten, such as cents read as whole units.

    After dividing by ``scale``, the price must be within tolerance of both the previous and next
    prices. This excludes stock splits, which match only one.
    """
    scale = F.pow(10, F.floor(F.log10(F.col("price") / F.col("previous_price")) + 0.5))

    def is_close_to(price_col: str) -> Column:
        return F.abs(F.col("corrected_price") / F.col(price_col) - 1) < MAX_RETURN

    return (
        get_daily_prices(raw)
        .withColumn("previous_price", F.lag("price").over(ticker_history_window()))
        .withColumn("next_price", F.lead("price").over(ticker_history_window()))
        .withColumn("scale", scale)
        .withColumn("corrected_price", F.try_divide("price", "scale"))
        .filter(
            (F.col("scale") != 1)
            & is_close_to("previous_price")
            & is_close_to("next_price")
        )
    )


def map_sector_spellings(raw: DataFrame) -> DataFrame:
    """Map sector names that differ only in case or padding to their most frequent spelling."""
    spellings = materialize(
        raw.filter(F.trim("sector") != "")
        .groupBy("sector")
        .agg(F.count("*").alias("raw_rows"))
        .withColumn("folded", F.lower(F.trim("sector")))
    )
    canonical = F.min_by("sector", F.struct(-F.col("raw_rows"), "sector")).alias(
        "usual_sector"
    )
    return (
        look_up(spellings, spellings.groupBy("folded").agg(canonical), ["folded"])
        .filter(F.col("sector") != F.col("usual_sector"))
        .select("sector", "usual_sector", "raw_rows")
    )


def find_recoverable_numbers(text_quotes: DataFrame) -> DataFrame:
    """Find uploaded values that load as null but parse as Brazilian-formatted numbers."""
    text = F.col("text")
    id_cols = ["file_id", "row_no", "ticker"]
    return (
        text_quotes.unpivot(id_cols, NUMERIC_ATTRIBUTES, "column_name", "text")
        .filter(parse_number(text).isNull())
        .withColumn("value", parse_brazilian_number(text))
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def find_files_to_retrigger(
    raw: DataFrame, landed_files: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Find files that contain a ticker's last quote of the day but never triggered a refine run.

    A notification received before a file landed refers to an earlier write to the same URI. Other
    untriggered files need no run, as later captures supersede them. ``uri`` is null for files
    missing from the landing log.
    """
    triggers_by_uri = triggered_objects(notifications).groupBy(
        F.col("object_uri").alias("uri")
    )
    latest_triggers = triggers_by_uri.agg(F.max("received_at").alias("last_trigger"))
    return (
        daily_quotes(raw, F.col("file_id").alias("source_file"))
        .groupBy(F.col("source_file").alias("file_id"))
        .agg(F.min("ref_date").alias("ref_date"), F.count("*").alias("daily_quotes"))
        .join(landed_files, "file_id", "left")
        .transform(look_up, latest_triggers, ["uri"], "left")
        .filter(F.coalesce(F.col("last_trigger") < F.col("landed_at"), F.lit(True)))
        .select("file_id", "uri", "ref_date", "daily_quotes")
    )
