"""Tests for partition registration, publishing, compaction, validation and the company dimension."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from quotelake.functions.dates import capture_date
from quotelake.jobs.compact import CompactionError, compact_raw, compact_refined
from quotelake.jobs.company_history import CompanyHistory
from quotelake.jobs.price_versions import PriceVersions
from quotelake.jobs.volume import fill_volume
from quotelake.quality.quotes import validate_quotes
from quotelake.quality.stored_table import audit_stored_changes
from quotelake.schema import PRICE, PRICE_CHANGE, RAW_QUOTES
from quotelake.sources.tables import read_table
from tests.builders import (
    parse_timestamp,
    list_data_files,
    make_df,
    make_quote,
    make_refined_row,
    write_file,
)
from tests.comparison import assert_matches_statement, assert_rows


@pytest.fixture
def misspelt_days(spark):
    prices = {"2024/12/05": 1.0, "2024/12/5": 2.0, "2024/9/9": 3.0, "2024/02/30": 4.0}
    return make_df(
        spark,
        "refined_quotes",
        [make_refined_row(day, "A3", price) for day, price in prices.items()],
    )


def test_compaction_quarantines_superseded_and_invalid_rows(
    spark, table, misspelt_days, tmp_path
):
    compact_refined(misspelt_days, table, str(tmp_path / "aside"))
    published_df = table.published().select("dat_mes_rffc", "dat_dia_rffc", PRICE)
    assert_rows(published_df, [("12", "05", 1.0), ("09", "09", 3.0)])
    quarantined_df = spark.read.parquet(str(tmp_path / "aside")).select(PRICE, "reason")
    assert_rows(quarantined_df, [(2.0, "superseded"), (4.0, "unusable_date")])


def test_compaction_raises_on_row_count_mismatch(
    table, misspelt_days, tmp_path, monkeypatch
):
    original_replace = table.files.replace
    monkeypatch.setattr(
        table.files, "replace", lambda df: original_replace(df.limit(1))
    )
    with pytest.raises(
        CompactionError, match="read 4 rows, but wrote 1 and set aside 2"
    ):
        compact_refined(misspelt_days, table, str(tmp_path / "aside"))
    assert table.registered_days() == []


def test_compact_raw_is_idempotent(spark, tmp_path):
    quotes = [
        make_quote("A3", "2025-01-03 12:00", 1.0),
        make_quote("A3", "2025-01-03 13:00", None),
    ] * 2
    for _ in range(2):
        summary_df = compact_raw(
            make_df(spark, "raw_quotes", quotes), str(tmp_path / "zone")
        )
    assert_rows(
        summary_df.select("month", "quotes", "tickers", "null_prices"),
        [("01", 2, 1, 1)],
    )
    assert len(list_data_files(tmp_path / "zone")) == 1


def test_every_distinct_quote_is_either_valid_or_quarantined(spark, odd_lake, tmp_path):
    raw_df = read_table(spark, odd_lake, "raw_quotes")
    validate_quotes(raw_df, str(tmp_path / "checked"))
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / f"checked/verdict={status}"))
        for status in ("sound", "quarantine")
    )
    assert valid_df.filter(F.size("rules") > 0).isEmpty()
    assert quarantined_df.filter(F.size("rules") == 0).isEmpty()
    assert_rows(
        valid_df.union(quarantined_df).select(RAW_QUOTES.names),
        raw_df.distinct().collect(),
    )


def test_company_history_merge_is_incremental_and_idempotent(spark, odd_lake, tmp_path):
    raw_df = read_table(spark, odd_lake, "raw_quotes")
    history = CompanyHistory(spark, str(tmp_path / "history"))
    before_cutoff = capture_date() < date(2025, 2, 10)
    for predicate in (
        before_cutoff,
        before_cutoff,
        capture_date() < date(2025, 4, 1),
        ~before_cutoff,
    ):
        history.merge(raw_df.filter(predicate))
    assert_matches_statement(history.read(), "company_history", odd_lake)


def test_company_version_closes_on_change_but_not_on_null(spark, tmp_path):
    names = {3: "Old", 4: None, 7: "New", 8: "Old"}
    quotes = [
        make_quote("A3", f"2025-01-0{day}", 1.0, longName=name)
        for day, name in names.items()
    ]
    history = CompanyHistory(spark, str(tmp_path / "history"), shards=2)
    history.merge(make_df(spark, "raw_quotes", quotes))
    validity_columns = F.day("valid_from"), F.day("valid_to")
    versions_df = history.read().select("version", "company_name", *validity_columns)
    assert_rows(versions_df, [(1, "Old", 3, 7), (2, "New", 7, 8), (3, "Old", 8, None)])


def test_fill_volume_backfills_only_partitions_with_captures(spark, table, tmp_path):
    keys = [("03", "A3"), ("04", "A3"), ("04", "B3"), ("4", "A3")]
    existing_rows = [
        make_refined_row(f"2025/01/{day}", ticker, 1.0, 7.0) for day, ticker in keys
    ]
    table.publish(make_df(spark, "refined_quotes", existing_rows))
    files_before = list_data_files(table.files.location)
    captures = [
        ("A3", "04 12:00", 5),
        ("A3", "04 13:00", -6),
        ("C3", "04", 1),
        ("A3", "07", 2),
    ]
    raw = [
        make_quote(ticker, f"2025-01-{time}", 2.0, volume=volume)
        for ticker, time, volume in captures
    ]
    raw = write_file(tmp_path / "raw/a.parquet", "raw_quotes", raw)
    for _ in range(2):
        assert fill_volume(spark, [raw], "lake", table.view.name) == [
            ("2025", "01", "04")
        ]
    backfilled_df = table.published().select(
        "dat_dia_rffc", "ticker", PRICE, PRICE_CHANGE, "volume"
    )
    assert_rows(
        backfilled_df,
        [(*key, 1.0, 7.0, "-6" if key == ("04", "A3") else None) for key in keys],
    )
    assert (
        len(files_before.items() & list_data_files(table.files.location).items()) == 2
    )


def test_late_merge_closes_or_retracts_price_versions(spark, tmp_path):
    # Maps capture hour (also used as the file ID and price) to landing hour.
    landing_hours = {10: 11, 12: 15, 13: 14, 16: 17, 9: 18}
    raw_df = make_df(
        spark,
        "raw_quotes",
        [make_quote("A3", f"2025-01-03 {n:02d}", n, n) for n in landing_hours],
    )
    landing_log = [
        {"file_id": n, "landed_at": parse_timestamp(f"2025-01-03 {hour}")}
        for n, hour in landing_hours.items()
    ]
    versions = PriceVersions(spark, str(tmp_path / "versions"))
    for files in (landing_log[:2], landing_log[1:]):
        versions.merge(raw_df, make_df(spark, "landed_files", files))
    periods_df = versions.read().select(
        "version", "price", F.hour("known_from"), F.hour("known_to")
    )
    assert_rows(periods_df, [(1, 10.0, 11, 14), (2, 13.0, 14, 17), (3, 16.0, 17, None)])
    for hour, expected in {10: [], 14: [(13.0,)], 23: [(16.0,)]}.items():
        assert_rows(
            versions.as_of(parse_timestamp(f"2025-01-03 {hour}")).select("price"),
            expected,
        )
