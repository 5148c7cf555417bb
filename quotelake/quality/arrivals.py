"""Data quality checks for raw file arrivals and their notifications."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import capture_date, seconds_between
from quotelake.functions.paths import landing_path
from quotelake.operators.arrivals import announced_objects
from quotelake.operators.ordering import nearest_rank_percentile, with_positions

# Feeds are fetched from Tuesday to Saturday. Monday is 0.
SCHEDULED_WEEKDAYS = (1, 2, 3, 4, 5)


def check_landing_paths(raw: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return each capture's expected landing path and whether its file URI matches."""
    path_matches = F.col("uri").endswith(F.concat(F.lit("/"), "expected_path"))
    return (
        raw.groupBy("file_id", "captured_at")
        .agg(F.count_distinct("ticker").alias("tickers"))
        .join(landed_files, "file_id", "left")
        .withColumn("expected_path", landing_path(F.col("captured_at")))
        .withColumn("in_place", F.coalesce(path_matches, F.lit(False)))
        .select("file_id", "captured_at", "expected_path", "tickers", "uri", "in_place")
    )


def reconcile_notifications(
    landed_files: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Find objects that did not trigger exactly one refine run per landing, with the reason."""
    notified = announced_objects(notifications).select(
        F.col("object_uri").alias("uri"), "pos"
    )
    events = landed_files.select("uri").unionByName(notified, allowMissingColumns=True)
    landing_count = F.col("landings")
    trigger_count = F.col("triggers")
    problem = (
        # Filter out unparseable records here, not earlier, to avoid decoding every URI twice.
        F.when(F.col("uri").isNull(), None)
        .when(landing_count == 0, "unknown_object")
        .when(F.col("mentions") == 0, "never_announced")
        .when(trigger_count == 0, "skipped_record")
        .when(trigger_count < landing_count, "too_few_runs")
        .when(trigger_count > landing_count, "too_many_runs")
    )
    return (
        events.groupBy("uri")
        .agg(
            F.count_if(F.col("pos").isNull()).alias("landings"),
            F.count("pos").alias("mentions"),
            F.count_if(F.col("pos") == 0).alias("triggers"),
        )
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
    )


def compute_arrival_delays(raw: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per capture date, summarise delays in seconds and count files that landed on a later day."""
    landed_at = F.col("landed_at")
    file_delays = (
        raw.groupBy("file_id")
        .agg(F.min("captured_at").alias("captured_at"))
        .join(landed_files, "file_id", "left")
        .select(
            "file_id",
            capture_date().alias("ref_date"),
            landed_at.isNotNull().alias("listed"),
            (landed_at.cast("date") > capture_date()).alias("late"),
            seconds_between(F.col("captured_at"), landed_at).alias("delay"),
        )
    )
    ranked = with_positions(file_delays, ["ref_date", "listed"], ["delay", "file_id"])
    return ranked.groupBy("ref_date").agg(
        F.count("*").alias("files"),
        F.count_if(~F.col("listed")).alias("unlisted_files"),
        F.count_if("late").alias("late_files"),
        nearest_rank_percentile("delay", 50).alias("median_delay"),
        nearest_rank_percentile("delay", 95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def missed_runs(landed_files: DataFrame) -> DataFrame:
    """Find scheduled days with no files between each feed's first and last landing."""
    uri, landed_at = F.col("uri"), F.col("landed_at")
    feed = F.substring_index(uri, "/year=", 1).alias("feed")
    feed_window = Window.partitionBy("feed").orderBy("landed_on")
    next_landing_date = F.col("next_landed_at").cast("date")
    gap_dates = F.sequence(F.date_add("landed_on", 1), F.date_sub(next_landing_date, 1))
    return (
        landed_files.filter(uri.contains("/year=") & uri.endswith(".parquet"))
        .groupBy(feed, landed_at.cast("date").alias("landed_on"))
        .agg(
            F.min(landed_at).alias("first_landed_at"),
            F.max(landed_at).alias("last_landed_at"),
        )
        .withColumn("next_landed_at", F.lead("first_landed_at").over(feed_window))
        .filter(F.datediff(next_landing_date, "landed_on") > 1)
        .withColumn("missed_date", F.explode(gap_dates))
        .filter(F.weekday("missed_date").isin(*SCHEDULED_WEEKDAYS))
        .select("feed", "missed_date", "last_landed_at", "next_landed_at")
    )
