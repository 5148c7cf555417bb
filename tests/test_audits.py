"""Example-based tests for data quality audits and their suggested corrections."""

from datetime import date
from quotelake.operators.fetch import OUTCOME_SCHEMA
from quotelake.quality import (
    arrivals,
    corrections,
    extraction,
    quotes,
    snapshots,
    stored_table,
)
from tests.builders import (
    parse_timestamp,
    make_df,
    make_message,
    make_quote,
    make_refined_row,
)
from tests.comparison import assert_rows

THIRD, FOURTH = date(2025, 1, 3), date(2025, 1, 4)


def make_landed_files_df(spark, *files):
    """Build a landed_files DataFrame from (URI, timestamp) pairs, with file IDs starting at 0."""
    rows = [
        {"file_id": n, "uri": uri, "landed_at": parse_timestamp(t)}
        for n, (uri, t) in enumerate(files)
    ]
    return make_df(spark, "landed_files", rows)


def make_notifications_df(spark, *bodies, time="2025-01-03 12:01"):
    rows = [
        {"delivery_id": n, "received_at": parse_timestamp(time), "body": b}
        for n, b in enumerate(bodies)
    ]
    return make_df(spark, "notifications", rows)


def make_text_quotes_df(spark, *ticker_prices):
    """Build one day of text_quotes from (ticker, price) pairs, two per file, with the first row duplicated."""
    rows = [
        make_quote(ticker, "2025-01-03", price, index // 2, row_no=index % 2)
        for index, (ticker, price) in enumerate(ticker_prices)
    ]
    return make_df(spark, "text_quotes", rows + rows[:1])


def outcomes(spark):
    rows = [
        (1, "A3.SA", "ok", 2, 1, "{}", "429"),
        (1, " a3.SA", "failed", 3, None, None, "404"),
        (1, "GONE3.SA", "failed", 3, None, None, "503"),
        (2, "A3.SA", "failed", 3, None, None, "500"),
        (2, " a3.SA", "empty", 1, 2, "{}", None),
        (2, "GONE3.SA", "failed", 3, None, None, "404"),
    ]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def test_extraction_report_counts_every_request(spark):
    expected = [(1, 3, 1, 0, 2, 8, 1), (2, 3, 0, 1, 2, 7, 0)]
    assert_rows(extraction.build_extraction_report(outcomes(spark)), expected)


def test_symbol_is_dead_only_if_it_never_returned_data(spark):
    expected = [(" a3.SA", 2, 4, "404", "A3.SA"), ("GONE3.SA", 2, 6, "404", None)]
    assert_rows(extraction.find_dead_symbols(outcomes(spark)), expected)


def test_sector_variants_map_to_most_frequent_spelling(spark):
    names = ["Ores", "Ores", "ORES", " Ores", "Grids", "GRIDS", "", " ", None]
    raw_df = make_df(
        spark,
        "raw_quotes",
        [make_quote("A3", "2025-01-03", 1.0, sector=n) for n in names],
    )
    expected = [("ORES", "Ores", 1), (" Ores", "Ores", 1), ("Grids", "GRIDS", 1)]
    assert_rows(corrections.map_sector_spellings(raw_df), expected)


def test_only_unambiguous_locale_formatted_numbers_are_recoverable(spark):
    text_df = make_text_quotes_df(
        spark, ("A3", "1.234,50"), ("B3", "9.10"), ("C3", "R$ 1.234"), ("D3", "R$ 2")
    )
    result_df = corrections.find_recoverable_numbers(text_df).select(
        "ticker", "column_name", "value"
    )
    assert_rows(
        result_df,
        [("A3", "regularMarketPrice", 1234.5), ("D3", "regularMarketPrice", 2.0)],
    )


def test_overwrite_without_notification_requires_retrigger(spark):
    files = [("a", "03 12:00", "A3"), ("a", "04 12:00", "A3"), ("b", "03 11:00", "A3")]
    files.append(("c", "03 11:00", "B3"))
    landed_df = make_landed_files_df(
        spark, *((f"s3://raw/{key}", f"2025-01-{time}") for key, time, _ in files)
    )
    raw_quotes = [
        make_quote(ticker, f"2025-01-{time}", 1.0, n)
        for n, (_, time, ticker) in enumerate(files)
    ]
    raw_quotes = make_df(
        spark, "raw_quotes", [*raw_quotes, make_quote("C3", "2025-01-03", 1.0, 9)]
    )
    result_df = corrections.find_files_to_retrigger(
        raw_quotes, landed_df, make_notifications_df(spark, make_message("a", "c"))
    )
    expected = [
        (1, "s3://raw/a", FOURTH, 1),
        (3, "s3://raw/c", THIRD, 1),
        (9, None, THIRD, 1),
    ]
    assert_rows(result_df, expected)


def test_notification_reconciliation_reports_each_mismatch_type(spark):
    keys = ["sound", "silent", "second", "rewritten", "rewritten", "repeated"]
    landed_df = make_landed_files_df(
        spark, *((f"s3://raw/{key}", "2025-01-03") for key in keys)
    )
    message_keys = [
        ("sound", "second"),
        ("rewritten",),
        ("repeated",),
        ("repeated",),
        ("ghost",),
    ]
    result_df = arrivals.reconcile_notifications(
        landed_df,
        make_notifications_df(spark, *(make_message(*k) for k in message_keys)),
    )
    expected = {
        "silent": (1, 0, 0, "never_announced"),
        "second": (1, 1, 0, "skipped_record"),
        "rewritten": (2, 1, 1, "too_few_runs"),
        "repeated": (1, 2, 2, "too_many_runs"),
        "ghost": (0, 1, 1, "unknown_object"),
    }
    assert_rows(result_df, [(f"s3://raw/{key}", *row) for key, row in expected.items()])


def test_catalog_reconciliation_reports_each_mismatch_type(spark):
    stored_rows = [
        make_refined_row("2025/01/04", ticker, 1.0)
        for ticker in ("OK3", "NEW3", "OFF3", "NUL3")
    ]
    locations = {
        "OK3": "t/2025/01/04/OK3/",
        "OFF3": "x",
        "NUL3": None,
        "OLD3": "y",
        None: "z",
    }
    entries = [
        make_refined_row("2025/01/04", t, 1.0) | {"location": path}
        for t, path in locations.items()
    ]
    result_df = stored_table.reconcile_catalog(
        make_df(spark, "refined_quotes", stored_rows),
        make_df(spark, "catalog_partitions", entries),
        "t",
    )
    wrong_locations = [(ticker, "wrong_location") for ticker in ("OFF3", "NUL3")]
    expected = [("NEW3", "unregistered"), ("OLD3", "orphan"), *wrong_locations]
    assert_rows(result_df.select("ticker", "problem"), expected)


def test_missed_runs_exclude_sundays_and_mondays(spark):
    thursday = "2025-01-02 12:00"
    wednesday = "2025-01-08 13:00"
    files = [("f/year=1/a.parquet", thursday), ("f/year=1/_SUCCESS", "2025-01-03")]
    result_df = arrivals.missed_runs(
        make_landed_files_df(spark, *files, ("f/year=2/b.parquet", wednesday))
    )
    expected = [
        ("f", date(2025, 1, day), parse_timestamp(thursday), parse_timestamp(wednesday))
        for day in (3, 4, 7)
    ]
    assert_rows(result_df, expected)


def test_delay_percentiles_use_only_files_in_landing_log(spark):
    times = ["03 23:58:59.5", "03 23:59:10", "03 23:59:30", "04 00:01"]
    landed_df = make_landed_files_df(
        spark, *(("uri", f"2025-01-{time}") for time in times)
    )
    raw_df = make_df(
        spark,
        "raw_quotes",
        [make_quote("A3", "2025-01-03 23:59", 1.0, n) for n in range(5)],
    )
    assert_rows(
        arrivals.compute_arrival_delays(raw_df, landed_df),
        [(THIRD, 5, 1, 1, 10.0, 120.0, 120.0)],
    )


def test_cast_failures_report_most_frequent_invalid_value(spark):
    text_df = make_text_quotes_df(
        spark, *(("A3", text) for text in ["N/A", "1,5", " 2 ", "inf", None, ""])
    )
    result_df = quotes.find_cast_failures(text_df).filter(
        "column_name IN ('regularMarketPrice', 'open')"
    )
    expected = [("regularMarketPrice", 1, 2, 3, 2, ""), ("open", 6, 0, 0, 0, None)]
    assert_rows(result_df.drop("ref_date"), expected)


def test_feeds_are_compared_only_on_overlapping_dates(spark):
    raw_rows = [
        make_quote(ticker, "2025-01-03", 100.0) for ticker in ("NEAR3", "FAR3", "BAD3")
    ]
    raw_df = make_df(
        spark, "raw_quotes", [*raw_rows, make_quote("NEAR3", "2025-01-04", 1.0)]
    )
    text_df = make_text_quotes_df(
        spark, ("NEAR3", "100.5"), ("FAR3", "125"), ("BAD3", "1,5"), ("OWN3", "2")
    )
    result_df = quotes.find_feed_mismatches(raw_df, text_df).select(
        "ticker", "gap", "finding"
    )
    expected = [
        ("FAR3", 0.25, "differs"),
        ("BAD3", None, "only_raw"),
        ("OWN3", None, "only_text"),
    ]
    assert_rows(result_df, expected)


def test_snapshot_diff_reports_added_removed_and_changed_tickers(spark):
    before = [
        make_quote(ticker, "2025-01-03", 1.0, sector="Ores")
        for ticker in ("A3", "B3", "OLD3")
    ]
    after = [
        make_quote(ticker, "2025-01-04", 2.0, sector="Ores")
        for ticker in ("A3", "NEW3")
    ]
    after.append(make_quote("B3", "2025-01-04", 1.0, longName="Bee", sector="ORES"))
    result_df = snapshots.diff_snapshots(make_df(spark, "raw_quotes", before + after))
    changes = {"NEW3": ("added", None), "OLD3": ("removed", None)}
    changes["B3"] = "changed", "longName,sector"
    assert_rows(
        result_df,
        [(FOURTH, ticker, THIRD, *change) for ticker, change in changes.items()],
    )
