"""Data quality checks for the refined table written by previous loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import date_from_parts
from quotelake.functions.numeric import finite_or_null
from quotelake.functions.paths import partition_location
from quotelake.operators.daily import build_snapshot_calendar, with_baseline
from quotelake.operators.dedupe import keep_first
from quotelake.schema import PRICE, PRICE_CHANGE, REFINED_DATE_COLUMNS, REFINED_KEY


def reconcile_catalog(
    refined: DataFrame, entries: DataFrame, table_root: str
) -> DataFrame:
    """Find partitions that are unregistered, orphaned or registered at the wrong location."""
    stored = refined.select(*REFINED_KEY, F.lit(True).alias("stored"))
    registered = entries.dropna(subset=REFINED_KEY).withColumn(
        "registered", F.lit(True)
    )
    problem = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("stored").isNull(), "orphan")
        .when(
            ~F.col("location").eqNullSafe(F.col("expected_location")), "wrong_location"
        )
    )
    return (
        stored.join(registered, list(REFINED_KEY[::-1]), "full")
        .withColumn("expected_location", partition_location(table_root))
        .select(*REFINED_KEY, problem.alias("problem"), "location", "expected_location")
        .filter(F.col("problem").isNotNull())
    )


def audit_stored_changes(refined: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Find stored price changes that do not match the change from the preceding snapshot.

    Partition values are parsed as dates. If a ticker is stored under both the zero-padded and
    unpadded form of a date, the zero-padded row takes precedence.
    """
    parsed_date = date_from_parts(*REFINED_DATE_COLUMNS)
    stored = F.col("stored_change")
    expected = F.col("expected_change")
    quotes = refined.select(
        parsed_date.alias("ref_date"),
        *REFINED_KEY,
        finite_or_null(F.col(PRICE)).alias("price"),
        F.col(PRICE_CHANGE).alias("stored_change"),
    ).filter(F.col("ref_date").isNotNull())
    calendar = build_snapshot_calendar(
        refined.select(*REFINED_DATE_COLUMNS).distinct(), parsed_date
    )
    change = F.coalesce(F.col("price") - F.col("baseline_price"), F.lit(0.0))
    return (
        with_baseline(
            keep_first(quotes, ["ticker", "ref_date"], REFINED_DATE_COLUMNS),
            calendar,
            "price",
        )
        .select(
            "ref_date",
            "ticker",
            "baseline_date",
            stored,
            change.alias("expected_change"),
        )
        .filter(
            finite_or_null(stored).isNull() | (F.abs(stored - expected) > tolerance)
        )
    )
