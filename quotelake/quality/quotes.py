"""Data quality checks for values in raw quotes, uploads and provider payloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import capture_date
from quotelake.functions.numeric import (
    finite_or_null,
    nan_to_null,
    parse_decimal,
    parse_number,
    positive_or_null,
)
from quotelake.functions.payloads import json_members
from quotelake.operators.daily import daily_quotes, build_snapshot_calendar
from quotelake.operators.dedupe import deduplicate_quotes, keep_last
from quotelake.operators.joins import look_up
from quotelake.schema import CAPTURE_ORDER, NUMERIC_ATTRIBUTES
from quotelake.sources.scratch import materialize


def get_rule_violations() -> Column:
    """Return the names of the rules a raw quote violates. Nulls never violate comparison rules."""
    price, low, high = (
        finite_or_null(F.col(name))
        for name in ("regularMarketPrice", "dayLow", "dayHigh")
    )
    rules = {
        "no_price": price.isNull(),
        "price_not_positive": price <= 0,
        "no_range": low.isNull() | high.isNull(),
        "low_above_high": low > high,
        "price_outside_range": (low <= high) & ~price.between(low, high),
        "negative_volume": F.col("volume") < 0,
    }
    return F.array_compact(
        F.array([F.when(violated, name) for name, violated in rules.items()])
    )


def validate_quotes(raw: DataFrame, location: str) -> DataFrame:
    """Deduplicate and validate quotes, then write them to a new directory partitioned by verdict.

    A single write populates ``verdict=sound`` and ``verdict=quarantine``, so each quote is in
    exactly one. Returns one row per quarantined quote and violated rule, read back from storage.
    """
    verdict = F.when(F.size("rules") == 0, "sound").otherwise("quarantine")
    validated = deduplicate_quotes(raw).withColumn("rules", get_rule_violations())
    validated = validated.withColumn("verdict", verdict)
    validated.write.partitionBy("verdict").parquet(location)
    stored = raw.sparkSession.read.schema(validated.schema).parquet(location)
    return stored.filter(F.col("verdict") == "quarantine").select(
        "file_id", "ticker", "captured_at", F.explode("rules").alias("rule")
    )


def find_cast_failures(text_quotes: DataFrame) -> DataFrame:
    """Summarise uploaded strings that fail numeric casting, per capture date and column."""
    keys = ["ref_date", "column_name"]
    text = F.col("text")
    cast_failed = text.isNotNull() & parse_number(text).isNull()
    # Null and valid values aggregate to two rows per date and column; only failures keep detail.
    value_counts = materialize(
        text_quotes.withColumn("ref_date", capture_date())
        .select("file_id", "row_no", "ref_date", *NUMERIC_ATTRIBUTES)
        .distinct()
        .unpivot(["ref_date", "file_id"], NUMERIC_ATTRIBUTES, "column_name", "text")
        .withColumn("failure", F.when(cast_failed, text))
        .withColumn("file_id", F.when(F.col("failure").isNotNull(), F.col("file_id")))
        .groupBy(*keys, text.isNull().alias("is_null"), "failure", "file_id")
        .agg(F.count("*").alias("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_failure = F.col("failure").isNotNull()
    totals = value_counts.groupBy(*keys).agg(
        count_rows_where(F.col("is_null")).alias("null_values"),
        count_rows_where(~F.col("is_null") & ~is_failure).alias("numbers"),
        count_rows_where(is_failure).alias("failures"),
        F.count_distinct("file_id").alias("files_affected"),
    )
    top_failures = (
        value_counts.filter(is_failure)
        .groupBy(*keys, "failure")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*keys)
        .agg(
            F.min_by("failure", F.struct(-F.col("rows"), "failure")).alias(
                "top_failure"
            )
        )
    )
    return totals.join(top_failures, keys, "left")


def detect_payload_schema_drift(responses: DataFrame) -> DataFrame:
    """Count payloads by attribute and JSON type per run, with the run each pair first appeared."""
    fields = F.transform(
        json_members(F.col("body")), lambda member: member.dropFields("value")
    )
    exploded_fields = F.posexplode(F.array_distinct(fields)).alias("pos", "shape")
    profile = materialize(
        responses.select("run_id", "symbol", exploded_fields)
        .groupBy("run_id", "shape.attribute", "shape.json_type")
        .agg(
            F.count("*").alias("payloads"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.count_if(F.col("pos") == 0).alias("leading"),
        )
    )
    # Each payload has one attribute at position 0, so these counts sum to the run's payload count.
    run_totals = profile.groupBy("run_id").agg(F.sum("leading").alias("run_payloads"))
    return look_up(profile, run_totals, ["run_id"]).select(
        "run_id",
        "attribute",
        "json_type",
        "payloads",
        "symbol_count",
        (F.col("payloads") / F.col("run_payloads")).alias("share"),
        F.min("run_id")
        .over(Window.partitionBy("attribute", "json_type"))
        .alias("first_run_id"),
    )


def find_feed_mismatches(
    raw: DataFrame, text_quotes: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """On dates both feeds cover, find prices missing from one or differing beyond ``tolerance``."""
    keys = ["ticker", "ref_date"]
    text_order = [*CAPTURE_ORDER, "row_no"]
    price, raw_price, text_price = map(
        F.col, ("regularMarketPrice", "raw_price", "text_price")
    )

    def filter_to_shared_dates(df: DataFrame, other: DataFrame) -> DataFrame:
        dated = df.withColumn("ref_date", capture_date())
        return dated.join(build_snapshot_calendar(other), "ref_date", "left_semi")

    fetched = daily_quotes(
        filter_to_shared_dates(raw, text_quotes),
        positive_or_null(price).alias("raw_price"),
    )
    uploads = filter_to_shared_dates(text_quotes, raw).filter(
        F.col("ticker").isNotNull()
    )
    uploads = uploads.select(
        *keys, *text_order, positive_or_null(parse_decimal(price)).alias("text_price")
    )
    mismatch_type = (
        F.when(raw_price.isNotNull() & text_price.isNull(), "only_raw")
        .when(raw_price.isNull() & text_price.isNotNull(), "only_text")
        .when(F.abs("gap") > tolerance, "differs")
    )
    return (
        fetched.join(keep_last(uploads, keys, text_order), keys, "full")
        .select("ref_date", "ticker", raw_price, text_price)
        .withColumn("gap", text_price / raw_price - 1)
        .withColumn("finding", mismatch_type)
        .filter(F.col("finding").isNotNull())
    )


def find_capture_revisions(raw: DataFrame) -> DataFrame:
    """Compare the first and last capture for tickers captured more than once in a day."""
    price = nan_to_null(F.col("regularMarketPrice")).alias("price")
    capture = F.struct(*CAPTURE_ORDER, "price")
    return (
        raw.select("ticker", *CAPTURE_ORDER, price)
        .distinct()
        .groupBy("ticker", capture_date().alias("ref_date"))
        .agg(
            F.count("*").alias("captures"),
            F.min(capture).alias("first"),
            F.max(capture).alias("last"),
            F.count_distinct("price").alias("distinct_prices"),
        )
        .filter(F.col("captures") > 1)
        .select(
            "ref_date",
            "ticker",
            "captures",
            F.col("first.file_id").alias("first_file_id"),
            F.col("first.price").alias("first_price"),
            F.col("last.file_id").alias("last_file_id"),
            F.col("last.price").alias("last_price"),
            (~F.col("first.price").eqNullSafe(F.col("last.price"))).alias("revised"),
            "distinct_prices",
        )
    )


def find_frequent_tickers(raw: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find tickers that account for at least ``min_percent`` of raw rows, including duplicates.

    Counts are exact. Partial aggregation runs before the shuffle, so frequent tickers do not
    cause skew.
    """
    total_rows = raw.agg(F.count("*")).scalar()
    return (
        raw.groupBy("ticker")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", total_rows)
        .filter(F.col("estimated_rows") * 100 >= F.col("total_rows") * min_percent)
    )
