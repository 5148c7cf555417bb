"""Fetch a payload for every requested symbol, with retries and rate limiting."""

import json
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from time import sleep
from typing import Any, Self

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake.schema import INT, LONG, TEXT, build_schema
from quotelake.sources.providers import Provider, Reply

OUTCOME_SCHEMA = build_schema(
    run_id=LONG,
    symbol=TEXT,
    status=TEXT,
    attempts=INT,
    reply_id=LONG,
    body=TEXT,
    last_error=TEXT,
)


@dataclass(frozen=True)
class FetchPolicy:
    """Retry and rate limit settings for provider calls. Times are in seconds.

    Backoff is linear: the nth retry waits ``n * retry_wait``. The job fetches ``batch_size``
    symbols per batch with up to ``concurrency`` concurrent calls, then sleeps for ``batch_pause``.
    Both limits are job-wide and split across at most ``tasks`` tasks (one per core by default), so
    a larger cluster does not increase the load on the provider. ``None`` disables a limit, in
    which case each task makes one call at a time.
    """

    max_attempts: int = 3
    retry_wait: float = 1.0
    batch_size: int | None = 20
    concurrency: int | None = 10
    batch_pause: float = 0.5
    tasks: int | None = None

    def task_count(self, cores: int) -> int:
        """Return the task count, capped so each task's batch size and concurrency are at least 1."""
        return min(
            filter(None, (self.tasks or cores, self.batch_size, self.concurrency))
        )

    def share(self, task_index: int, num_tasks: int) -> Self:
        """Return the policy for one task, splitting the job-wide limits across ``num_tasks``."""
        limits = {
            "batch_size": self.batch_size or num_tasks,
            "concurrency": self.concurrency or num_tasks,
        }
        return replace(
            self,
            **{
                name: len(range(task_index, limits[name], num_tasks)) for name in limits
            },
        )


THROTTLED_POLICY = FetchPolicy()
UNTHROTTLED_POLICY = FetchPolicy(
    retry_wait=0, batch_size=None, concurrency=None, batch_pause=0
)


def fetch(
    requests: DataFrame,
    provider: Provider,
    log_location: str,
    policy: FetchPolicy = THROTTLED_POLICY,
) -> DataFrame:
    """Call the provider for each ``(run_id, symbol)`` and return one outcome per request.

    ``status`` is "ok" for a non-empty JSON object, "empty" for an empty one and "failed" when
    retries are exhausted. Outcomes are written to the new directory ``log_location``, partitioned
    by status, and read back so that downstream actions never call the provider again.
    """
    spark = requests.sparkSession
    if provider.prepare is not None:
        requests = provider.prepare(requests, policy.max_attempts)
    num_tasks = policy.task_count(spark.sparkContext.defaultParallelism)
    fetch_all = partial(
        _fetch_partition, call=provider.call, policy=replace(policy, tasks=num_tasks)
    )
    outcomes = requests.repartition(num_tasks, "run_id", "symbol").mapInArrow(
        fetch_all, OUTCOME_SCHEMA
    )
    outcomes.write.partitionBy("status").parquet(log_location)
    return (
        spark.read.schema(OUTCOME_SCHEMA)
        .parquet(log_location)
        .select(OUTCOME_SCHEMA.names)
    )


def fetch_one(
    request: Mapping[str, Any], call: Callable[..., Reply], policy: FetchPolicy
) -> dict[str, Any]:
    """Try a request until it gives a JSON object or hits ``max_attempts``; return the outcome."""
    outcome = {
        "run_id": request["run_id"],
        "symbol": request["symbol"],
        "status": "failed",
    }
    for attempt in range(1, policy.max_attempts + 1):
        _sleep_if_positive(policy.retry_wait * (attempt - 1))
        outcome["attempts"] = attempt
        try:
            reply = call(request, attempt)
        except Exception as error:
            reply = Reply(error=f"{type(error).__name__}: {error}")
        payload = _parse_json_object(reply.body)
        if payload is not None:
            status = "ok" if payload else "empty"
            return outcome | {
                "status": status,
                "reply_id": reply.reply_id,
                "body": reply.body,
            }
        outcome["last_error"] = reply.error
    return outcome


def _fetch_partition(
    chunks: Iterator[pa.RecordBatch], call: Callable[..., Reply], policy: FetchPolicy
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(OUTCOME_SCHEMA)
    policy = policy.share(TaskContext.get().partitionId(), policy.tasks)
    fetch_request = partial(fetch_one, call=call, policy=policy)
    with ThreadPoolExecutor(policy.concurrency) as pool:
        map_func = pool.map if policy.concurrency > 1 else map
        for chunk in chunks:
            outcomes = []
            for requests in batched(chunk.to_pylist(), policy.batch_size):
                outcomes.extend(map_func(fetch_request, requests))
                _sleep_if_positive(policy.batch_pause)
            yield pa.RecordBatch.from_pylist(outcomes, schema)


def _sleep_if_positive(seconds: float) -> None:
    if seconds > 0:
        sleep(seconds)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_json_object(body: str | None) -> dict | None:
    if body is None:
        return None
    try:
        payload = json.loads(body, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    return payload if isinstance(payload, dict) else None
