"""Tests that streams match batch results despite out-of-order data, restarts and batch replays."""

from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotelake.plans.streams import stream_hourly_bars
from quotelake.plans.workspace import price_report, read_published_table
from quotelake.schema import (
    CAPTURE_ORDER,
    LONG,
    PRICE,
    PRICE_CHANGE,
    MissingColumnsError,
    build_schema,
)
from quotelake.sources.tables import stream_table, table_path
from quotelake.streaming import live_table, refine
from quotelake.streaming.arrivals import (
    LandingSessions,
    NewObjects,
    ProviderHealth,
    TriggerLatency,
)
from quotelake.streaming.live_table import KeyedSink
from quotelake.streaming.quotes import (
    CurrentQuotes,
    HourlyBars,
    PriceAlerts,
    SectorTotals,
)
from tests.builders import (
    parse_timestamp,
    backdate,
    write_corrupt_files,
    list_data_files,
    write_external_file,
    make_quote,
    write_file,
)
from tests.comparison import assert_matches_statement, assert_rows

NUM_BATCHES = 3
TIME_COLUMNS = {
    "raw_quotes": "captured_at",
    "landed_files": "landed_at",
    "notifications": "received_at",
}


class StreamingInputFolder:
    """A source folder that receives January data from ``odd_lake`` in out-of-order batches.

    Each file's modification time is backdated to a month before that of the previous file.
    """

    def __init__(self, lake, folder):
        self.lake, self.folder = lake, str(folder)

    def deliver(self, batch_index, *table_names):
        for table_name in table_names:
            table = pq.read_table(table_path(self.lake, table_name))
            if table_name in TIME_COLUMNS:
                table = table.filter(
                    pc.field(TIME_COLUMNS[table_name]) < parse_timestamp("2025-02-01")
                )
            self.add(table_name, table.to_pylist()[batch_index::NUM_BATCHES])

    def add(self, name, rows):
        folder = Path(table_path(self.folder, name))
        file_index = len(list_data_files(folder))
        backdate(
            write_file(folder / f"{file_index}.parquet", name, rows),
            days=30 * file_index,
        )


@pytest.fixture
def inbox(odd_lake, tmp_path):
    return StreamingInputFolder(odd_lake, tmp_path / "inbox")


def run_with_injected_failure(monkeypatch, target, method_name, run_stream):
    """Fail just after ``method_name`` returns, so the next run replays the uncommitted batch."""
    original_method = getattr(target, method_name)

    def fail_after_call(*args):
        original_method(*args)
        raise OSError("stopped before the batch was committed")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(target, method_name, fail_after_call)
        run_stream()


LIVE_TABLES = {
    "stream_current_quotes": (CurrentQuotes, ["raw_quotes"]),
    "stream_hourly_bars": (HourlyBars, ["raw_quotes"]),
    "stream_price_alerts": (PriceAlerts, ["raw_quotes"]),
    "stream_sector_totals": (SectorTotals, ["raw_quotes"]),
    "stream_new_objects": (NewObjects, ["notifications"]),
    "stream_provider_health": (ProviderHealth, ["provider_replies"]),
    "stream_landing_sessions": (LandingSessions, ["landed_files"]),
    "stream_trigger_latency": (TriggerLatency, ["landed_files", "notifications"]),
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_table_matches_batch_result_after_replay(
    spark, inbox, tmp_path, monkeypatch, name
):
    table_cls, sources = LIVE_TABLES[name]
    monkeypatch.setattr(table_cls, "compact_every", 2)
    table = table_cls(spark, str(tmp_path / "live"))

    def run_stream():
        return table.catch_up(
            *(stream_table(spark, inbox.folder, source) for source in sources)
        )

    inbox.deliver(0, *sources)
    run_stream()
    inbox.deliver(1, *sources)
    run_with_injected_failure(monkeypatch, table, "apply", run_stream)
    inbox.deliver(2, *sources)
    assert_matches_statement(run_stream(), name, inbox.folder)


def test_state_store_count_scales_with_backlog_size(spark, inbox, monkeypatch):
    for batch_index in range(NUM_BATCHES):
        inbox.deliver(batch_index, "raw_quotes")
    input_bytes = sum(
        file.stat().st_size for file in Path(inbox.folder).glob("*/*.parquet")
    )
    num_stores = spark.sparkContext.defaultParallelism + 3
    monkeypatch.setattr(
        live_table,
        "INPUT_BYTES_PER_STORE",
        input_bytes / (num_stores - 0.5),
        raising=False,
    )
    bars_df = stream_hourly_bars(spark, inbox.folder)
    assert_matches_statement(bars_df, "stream_hourly_bars", inbox.folder)
    root = Path(bars_df.inputFiles()[0].removeprefix("file:").partition("/table/")[0])
    assert len(list(root.glob("checkpoint/state/0/[0-9]*"))) == num_stores


def test_refine_arriving_files_is_idempotent(
    spark, inbox, new_table, tmp_path, monkeypatch
):
    table = new_table(keep=CAPTURE_ORDER)

    def run_stream():
        raw_df = stream_table(spark, inbox.folder, "raw_quotes", files_per_batch=1)
        refine.refine_arriving_files(
            raw_df, table, str(tmp_path / "checkpoint")
        ).awaitTermination()

    for batch_index in range(NUM_BATCHES):
        inbox.deliver(batch_index, "raw_quotes")
    run_with_injected_failure(monkeypatch, table.files, "replace", run_stream)
    run_stream()
    assert_matches_statement(read_published_table(table), "stream_refine", inbox.folder)
    files_before = list_data_files(table.files.location)
    run_stream()
    assert list_data_files(table.files.location) == files_before


def test_watch_raw_folder_handles_external_files(spark, new_table, tmp_path):
    table = new_table(keep=CAPTURE_ORDER)
    raw_dir = tmp_path / "mesa três 100%"
    rejects_dir = str(tmp_path / "rejects")
    checkpoint_dir = str(tmp_path / "checkpoint")
    write_external_file(raw_dir / "undated.parquet", ticker="B3")
    write_corrupt_files(raw_dir / "year=2025/month=1/day=7")
    # (day, hour, price): an integer price, a late day with a string price, then a late, older capture.
    for file_index, (day, hour, price) in enumerate(
        [(7, 15, 12), (4, 12, "10.5"), (7, 12, 99.5)]
    ):
        path = (
            f"year=2025/month=1/day={day}/tickers_data_2025010{day}_{hour}0000.parquet"
        )
        backdate(
            write_external_file(raw_dir / path, ticker="A3", regularMarketPrice=price),
            30 * file_index,
        )
        (raw_dir / "read me.txt").write_text("not a quote")
        refine.watch_raw_folder(
            str(raw_dir), table, rejects_dir, checkpoint_dir
        ).awaitTermination()
    problems_df = spark.read.parquet(rejects_dir).select("problem")
    assert_rows(problems_df, [("undated",), ("unreadable",), ("incomplete",)])
    prices_df = table.published().select("dat_dia_rffc", PRICE, PRICE_CHANGE)
    assert_rows(prices_df, [("04", 10.5, 0.0), ("07", 12.0, 1.5)])


def test_refine_rejects_table_without_capture_order_columns(
    spark, odd_lake, table, tmp_path
):
    raw_df = stream_table(spark, odd_lake, "raw_quotes")
    with pytest.raises(MissingColumnsError, match="captured_at, file_id"):
        refine.refine_arriving_files(raw_df, table, str(tmp_path))


def test_refine_notified_files_is_idempotent(
    spark, inbox, new_table, tmp_path, monkeypatch
):
    table = new_table(keep=refine.DELIVERY_ORDER)
    rejects_dir = str(tmp_path / "rejects")
    input_paths = [
        table_path(inbox.folder, name) for name in ("landed_files", "raw_quotes")
    ]

    def run_stream():
        notifications_df = stream_table(
            spark, inbox.folder, "notifications", files_per_batch=1
        )
        checkpoint_dir = str(tmp_path / "checkpoint")
        query = refine.refine_notified_files(
            notifications_df, *input_paths, table, rejects_dir, checkpoint_dir
        )
        query.awaitTermination()

    for batch_index in range(NUM_BATCHES):
        inbox.deliver(batch_index, "raw_quotes", "landed_files", "notifications")
    run_with_injected_failure(monkeypatch, table, "register", run_stream)
    run_stream()
    result_df = price_report(table.stored(), "file_id")
    assert_matches_statement(result_df, "stream_refine_on_notification", inbox.folder)
    assert table.registered_days() == table.stored_days()
    rejected_rows = spark.read.parquet(rejects_dir).collect()
    assert {row.problem for row in rejected_rows} == {"unreadable", "unknown_object"}
    assert len({row.delivery_id for row in rejected_rows}) == len(rejected_rows)


def test_late_quote_retracts_alert_on_much_later_date(spark, inbox, tmp_path):
    def ingest_and_get_alerts(*quotes):
        inbox.add("raw_quotes", quotes)
        table = PriceAlerts(spark, str(tmp_path / "live"))
        alerts_df = table.catch_up(stream_table(spark, inbox.folder, "raw_quotes"))
        return alerts_df.select("previous_price", "price")

    initial_alerts_df = ingest_and_get_alerts(
        make_quote("A3", "2025-01-03", 100.0), make_quote("A3", "2025-03-03", 112.0)
    )
    assert_rows(initial_alerts_df, [(100.0, 112.0)])
    assert_rows(ingest_and_get_alerts(make_quote("A3", "2025-02-03", 106.0)), [])
    assert_rows(
        ingest_and_get_alerts(make_quote("A3", "2025-02-04", 101.0)), [(101.0, 112.0)]
    )


def test_sector_totals_drop_sector_with_no_remaining_quotes(spark, inbox, tmp_path):
    for time, sector in [("12:00", "Ores"), ("14:00", "Grids"), ("13:00", "Ores")]:
        inbox.add(
            "raw_quotes",
            [make_quote("A3", f"2025-01-03 {time}", 2.0, sector=sector, volume=5)],
        )
    raw_df = stream_table(spark, inbox.folder, "raw_quotes", files_per_batch=1)
    totals_df = SectorTotals(spark, str(tmp_path / "live")).catch_up(raw_df)
    assert_rows(totals_df, [(date(2025, 1, 3), "Grids", 1, 0.0, 10.0)])


def test_keyed_sink_writes_incrementally_and_recovers_from_failed_compaction(
    spark, tmp_path, monkeypatch
):
    schema = build_schema(key=LONG, value=LONG, day=LONG)
    sink = KeyedSink(spark, str(tmp_path), schema, ["key"], "day", compact_every=2)

    def write_batch(batch_id):
        rows = [(batch_id, 0, batch_id % 2), (99, batch_id, 0)]
        sink.write(spark.createDataFrame(rows, schema), batch_id)

    def fail_after_partial_write(df, original_replace=sink._compacted.replace):
        original_replace(df.filter("key = 2"))
        raise OSError("stopped")

    for batch_id in range(4):
        write_batch(batch_id)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(sink._compacted, "replace", fail_after_partial_write)
        write_batch(4)
    write_batch(4)
    assert_rows(sink.read(day=[0]), [(0, 0, 0), (2, 0, 0), (4, 0, 0), (99, 4, 0)])
    assert sink.read().count() == 6 and pq.read_table(tmp_path / "recent").num_rows == 4


def test_late_file_merges_landing_sessions(spark, inbox, tmp_path):
    for batch_times in (["12:00", "12:20", "12:30:01"], ["12:10"]):
        landings = [
            {"landed_at": parse_timestamp(f"2025-01-03 {time}")} for time in batch_times
        ]
        inbox.add(
            "landed_files",
            [{"uri": "s3://b/k", "size_bytes": 5, **landing} for landing in landings],
        )
    files_df = stream_table(spark, inbox.folder, "landed_files", files_per_batch=1)
    first_ts = parse_timestamp("2025-01-03 12:00")
    last_ts = parse_timestamp("2025-01-03 12:30:01")
    expected = [
        ("b", first_ts, parse_timestamp("2025-01-03 12:20"), 3, 15),
        ("b", last_ts, last_ts, 1, 5),
    ]
    assert_rows(
        LandingSessions(spark, str(tmp_path / "live")).catch_up(files_df), expected
    )


def test_provider_health_counts_each_reply_in_five_sliding_windows(
    spark, inbox, tmp_path
):
    valid_reply = {"received_at": parse_timestamp("2025-01-03 12:10:59"), "body": "{}"}
    throttled_reply = {
        "received_at": parse_timestamp("2025-01-03 12:14"),
        "body": "<html>",
        "error": "429 slow down",
    }
    inbox.add("provider_replies", [valid_reply, throttled_reply])
    replies_df = stream_table(spark, inbox.folder, "provider_replies")
    metrics = [(1, 0, 0, 0.0)] * 4 + [(2, 1, 1, 0.5)] + [(1, 1, 1, 1.0)] * 4
    expected = [
        (parse_timestamp(f"2025-01-03 12:{minute:02d}"), *row)
        for minute, row in enumerate(metrics, 6)
    ]
    assert_rows(
        ProviderHealth(spark, str(tmp_path / "live")).catch_up(replies_df), expected
    )
