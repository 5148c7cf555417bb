"""Tests for fetching quotes from a provider and writing them to the landing zone."""

import json
import math
import threading
import time
from pathlib import Path
from uuid import uuid4

import pytest

from quotelake.jobs.extract import Run, extract
from quotelake.operators.fetch import (
    THROTTLED_POLICY,
    UNTHROTTLED_POLICY,
    FetchPolicy,
    fetch,
    fetch_one,
)
from quotelake.sources.providers import Reply, live_provider
from tests.builders import parse_timestamp, list_data_files, make_df
from tests.comparison import assert_rows

REQUEST = {"run_id": 1, "symbol": "AAAA3.SA"}
NOON_RUN = Run(parse_timestamp("2025-06-07 12:00"), 1)


def make_watch_list_df(spark, *tickers):
    return make_df(
        spark, "symbols", [{"ticker": ticker, "list_id": 1} for ticker in tickers]
    )


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr("quotelake.operators.fetch.sleep", sleep_durations.append)
    return sleep_durations


def test_fetch_retries_with_backoff(waits):
    replies = [
        Reply(error="503"),
        Reply(body="<html>", error="429"),
        Reply(7, '{"open":1}'),
    ]
    outcome = fetch_one(
        REQUEST, lambda request, attempt: replies[attempt - 1], THROTTLED_POLICY
    )
    assert (outcome["status"], outcome["attempts"], outcome["last_error"]) == (
        "ok",
        3,
        "429",
    )
    assert waits == [1, 2]


def test_provider_exception_is_recorded_as_symbol_failure(waits):
    def raise_timeout(request, attempt):
        raise TimeoutError(f"attempt {attempt}")

    outcome = fetch_one(REQUEST, raise_timeout, THROTTLED_POLICY)
    assert (outcome["status"], outcome["last_error"]) == (
        "failed",
        "TimeoutError: attempt 3",
    )
    assert waits == [1, 2]


def test_requests_are_throttled_in_concurrent_batches(spark, tmp_path):
    def lookup(symbol):
        time.sleep(0.05)
        return {"at": time.time(), "thread": threading.get_ident()}

    requests_df = spark.range(12).selectExpr("1L AS run_id", "string(id) AS symbol")
    policy = FetchPolicy(batch_size=4, concurrency=2, batch_pause=0.5, tasks=1)
    outcomes_df = fetch(
        requests_df, live_provider(lookup), str(tmp_path / "log"), policy
    )
    calls = [json.loads(row.body) for row in outcomes_df.collect()]
    times = sorted(call["at"] for call in calls)
    assert len({call["thread"] for call in calls}) == 2
    assert min(times[4] - times[3], times[8] - times[7]) >= 0.5


@pytest.mark.parametrize(
    "policy", [THROTTLED_POLICY, FetchPolicy(batch_size=48, concurrency=24)]
)
def test_concurrency_limit_applies_across_all_tasks(spark, tmp_path, policy):
    def lookup(symbol):
        started_at = time.time()
        time.sleep(0.6)
        return {"from": started_at, "to": time.time()}

    requests_df = spark.range(48).selectExpr("1L AS run_id", "string(id) AS symbol")
    outcomes_df = fetch(
        requests_df, live_provider(lookup), str(tmp_path / "log"), policy
    )
    calls = [json.loads(row.body) for row in outcomes_df.collect()]
    peak_concurrency = max(
        sum(other["from"] <= call["from"] < other["to"] for other in calls)
        for call in calls
    )
    assert policy.concurrency / 2 < peak_concurrency <= policy.concurrency
    num_tasks = policy.task_count(cores=1000)
    assert (
        sum(policy.share(task, num_tasks).concurrency for task in range(num_tasks))
        == policy.concurrency
    )


def test_symbol_is_fetched_once_despite_duplicates_and_repeated_reads(spark, tmp_path):
    call_log_dir = str(tmp_path)

    def lookup(symbol):
        Path(call_log_dir, f"{symbol}-{uuid4().hex}.call").touch()
        return {"regularMarketPrice": 9.5, "open": math.nan, "volume": "12", "beta": 1}

    watch_list_df = make_watch_list_df(spark, "AAAA3", "AAAA3", None)
    result = extract(
        watch_list_df,
        [NOON_RUN],
        live_provider(lookup),
        str(tmp_path),
        "quotes",
        UNTHROTTLED_POLICY,
    )
    landed_df = result.zone.read().select(
        "ticker", "regularMarketPrice", "open", "volume", "month"
    )
    assert_rows(landed_df, [("AAAA3", 9.5, None, 12, "06")])
    assert result.outcomes.count() == len(list(tmp_path.glob("*.call"))) == 1


def test_second_run_on_same_day_preserves_existing_files(spark, tmp_path):
    job_args = (
        live_provider(lambda symbol: {"open": 1}),
        str(tmp_path),
        "quotes",
        UNTHROTTLED_POLICY,
    )
    extract(make_watch_list_df(spark, "AAAA3"), [NOON_RUN], *job_args)
    first_run_files = list_data_files(tmp_path / "quotes")
    result = extract(
        make_watch_list_df(spark, "AAAA3"),
        [Run(parse_timestamp("2025-06-07 17:30"), 2)],
        *job_args,
    )
    assert first_run_files.items() < list_data_files(tmp_path / "quotes").items()
    assert all(
        name.startswith("year=2025/month=06/day=07/") for name in first_run_files
    )
    assert_rows(result.zone.read().select("file_id"), [(1,), (2,)])


def test_empty_run_is_logged_and_writes_no_quote_files(spark, tmp_path, caplog):
    provider = live_provider(lambda symbol: {} if symbol == "EMPT3.SA" else None)
    watch_list_df = make_watch_list_df(spark, "EMPT3", "GONE3")
    result = extract(
        watch_list_df, [NOON_RUN], provider, str(tmp_path), "quotes", UNTHROTTLED_POLICY
    )
    assert (result.landed_runs, result.empty_runs) == ([], [NOON_RUN])
    assert list_data_files(tmp_path / "quotes") == {}
    assert "1 symbols failed" in caplog.text and "run 1 obtained no data" in caplog.text
    assert {path.name for path in tmp_path.rglob("status=*")} == {
        "status=empty",
        "status=failed",
    }
