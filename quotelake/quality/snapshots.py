"""Data quality checks for daily snapshots: ticker coverage, gaps and stale prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import capture_date
from quotelake.functions.numeric import (
    finite_or_null,
    is_positive,
    non_negative_or_null,
)
from quotelake.operators.daily import (
    get_daily_prices,
    daily_quotes,
    build_snapshot_calendar,
    ticker_history_window,
)
from quotelake.operators.reshape import get_watchlist_members
from quotelake.schema import ATTRIBUTES, NUMERIC_ATTRIBUTES


def _get_ticker_dates(raw: DataFrame) -> DataFrame:
    return raw.select("ticker", capture_date().alias("ref_date")).distinct()


def snapshot_preview(raw: DataFrame, position: int = 11) -> DataFrame:
    """Return each snapshot's quote at ``position`` in ticker order as JSON for manual review."""
    # Spark applies the rank limit before the shuffle, so no task gets a whole snapshot.
    snapshot_window = Window.partitionBy("ref_date").orderBy("ticker")
    ranked = _get_ticker_dates(raw).withColumn(
        "position", F.row_number().over(snapshot_window)
    )
    sample_keys = F.broadcast(ranked.filter(F.col("position") == position))
    captures = raw.withColumn("ref_date", capture_date())
    captures = captures.join(sample_keys, ["ticker", "ref_date"], "left_semi")
    value_cols = [
        finite_or_null(F.col(name)).alias(name) if name in NUMERIC_ATTRIBUTES else name
        for name in ATTRIBUTES
    ]
    record = F.to_json(F.struct("ticker", *value_cols), {"ignoreNullFields": "false"})
    return daily_quotes(captures, *ATTRIBUTES).select(
        "ref_date", "ticker", record.alias("record")
    )


def compute_universe_coverage(watchlists: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the watchlist tickers that were captured and priced in each snapshot."""
    universe = get_watchlist_members(watchlists).select("ticker").distinct()
    is_listed = F.col("is_listed").isNotNull()
    listed = F.col("listed")
    captured = F.col("captured")
    return (
        daily_quotes(raw, is_positive(F.col("regularMarketPrice")).alias("has_price"))
        .join(universe.withColumn("is_listed", F.lit(True)), "ticker", "left")
        .groupBy("ref_date")
        .agg(
            F.count_if(is_listed).alias("captured"),
            F.count_if(is_listed & F.col("has_price")).alias("priced"),
            F.count_if(~is_listed).alias("unlisted"),
        )
        .withColumn("listed", universe.agg(F.count("*")).scalar())
        .withColumns(
            {"missing": listed - captured, "coverage": F.try_divide(captured, listed)}
        )
        .select(
            "ref_date",
            "listed",
            "captured",
            "priced",
            "missing",
            "unlisted",
            "coverage",
        )
    )


def classify_zero_changes(raw: DataFrame) -> DataFrame:
    """Classify zero price changes by cause and add the change from the ticker's last price."""
    price = F.col("price")
    window = ticker_history_window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    previous_date = F.lag("ref_date").over(window)
    previous_price = F.lag(price).over(window)
    reason = (
        F.when(F.col("baseline_date").isNull(), "first_load")
        .when(price.isNull(), "no_price")
        .when(previous_date.isNull(), "new_ticker")
        .when(previous_date != F.col("baseline_date"), "absent")
        .when(previous_price.isNull(), "no_baseline_price")
        .when(price == previous_price, "flat")
    )
    price_date = F.when(price.isNotNull(), F.col("ref_date"))
    return (
        daily_quotes(raw, finite_or_null(F.col("regularMarketPrice")).alias("price"))
        .join(build_snapshot_calendar(raw), "ref_date", "left")
        .select(
            "ref_date",
            "ticker",
            reason.alias("reason"),
            F.max(price_date).over(preceding_window).alias("last_price_date"),
            (price - F.last(price, ignorenulls=True).over(preceding_window)).alias(
                "own_change"
            ),
        )
        .filter(F.col("reason").isNotNull())
    )


def find_ticker_gaps(raw: DataFrame) -> DataFrame:
    """Find ranges of consecutive snapshots missing a ticker after its first appearance."""

    def get_next_value(column: str) -> Column:
        return F.lead(column).over(ticker_history_window())

    gap_size = F.coalesce(
        get_next_value("snapshot_no") - F.col("snapshot_no") - 1, "snapshots_left"
    )
    return (
        _get_ticker_dates(raw)
        .join(build_snapshot_calendar(raw), "ref_date", "left")
        .select(
            "ticker",
            F.col("next_date").alias("gap_start"),
            F.coalesce(get_next_value("baseline_date"), "final_date").alias("gap_end"),
            gap_size.cast("bigint").alias("snapshots_missed"),
            F.col("ref_date").alias("last_seen"),
            get_next_value("ref_date").alias("back_on"),
        )
        .filter(F.col("snapshots_missed") > 0)
    )


def find_stale_prices(raw: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Find runs of at least ``min_quotes`` equal daily prices (a trading halt or stale feed)."""
    window = ticker_history_window()
    price_changed = F.col("price") != F.lag("price").over(window)
    return (
        get_daily_prices(raw, non_negative_or_null(F.col("volume")).alias("volume"))
        .withColumns(
            {
                "moved": price_changed,
                "is_last": F.lead("ref_date").over(window).isNull(),
            }
        )
        .withColumn("run_no", F.count_if("moved").over(window))
        .groupBy("ticker", "run_no")
        .agg(
            F.min("ref_date").alias("first_date"),
            F.max("ref_date").alias("last_date"),
            F.count("*").alias("quotes"),
            F.min("price").alias("price"),
            F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.col("quotes") >= min_quotes)
        .drop("run_no")
    )


def diff_snapshots(raw: DataFrame) -> DataFrame:
    """Build a change feed of tickers added, removed or updated between consecutive snapshots."""
    fields = ("longName", "sector", "quoteType")
    window = ticker_history_window()

    def build_change(
        change_type: str,
        date_col: str,
        baseline_col: str,
        changed_fields: Column | None = None,
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("ref_date"),
            F.col(baseline_col).alias("baseline_date"),
            F.lit(change_type).alias("change"),
            F.lit(changed_fields).cast("string").alias("changed_fields"),
        )

    def is_absent_on(snapshot_col: str, adjacent_date: Column) -> Column:
        return F.col(snapshot_col).isNotNull() & ~adjacent_date.eqNullSafe(
            F.col(snapshot_col)
        )

    field_diffs = [
        F.when(~F.lag(name).over(window).eqNullSafe(F.col(name)), name)
        for name in fields
    ]
    diff_cols = {
        "added": is_absent_on("baseline_date", F.lag("ref_date").over(window)),
        "leaves": is_absent_on("next_date", F.lead("ref_date").over(window)),
        "differing": F.concat_ws(",", *field_diffs),
    }
    # A quote can emit a change on its own date, plus a removal if the next snapshot lacks it.
    current_change = F.when(
        F.col("added"), build_change("added", "ref_date", "baseline_date")
    ).when(
        F.col("baseline_date").isNotNull() & (F.col("differing") != ""),
        build_change("changed", "ref_date", "baseline_date", F.col("differing")),
    )
    removal = F.when(F.col("leaves"), build_change("removed", "next_date", "ref_date"))
    return (
        daily_quotes(raw, *fields)
        .join(build_snapshot_calendar(raw), "ref_date", "left")
        .withColumns(diff_cols)
        .select("ticker", F.inline(F.array(current_change, removal)))
        .filter(F.col("change").isNotNull())
        .select("ref_date", "ticker", "baseline_date", "change", "changed_fields")
    )
