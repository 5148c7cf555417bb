"""Quote providers used to fetch the payload for a symbol."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Reply(NamedTuple):
    """The result of a single provider call."""

    reply_id: int | None = None
    body: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class Provider:
    """A source of quote payloads.

    ``call(request, attempt)`` runs on executors and may raise. The request contains ``run_id`` and
    ``symbol``, and ``attempt`` is 1-based. The optional ``prepare(requests_df, max_attempts)``
    enriches the requests with any columns that ``call`` needs.
    """

    call: Callable[[Mapping[str, Any], int], Reply]
    prepare: Callable[[DataFrame, int], DataFrame] | None = None


def live_provider(
    fetch_quote: Callable[[str], Mapping[str, Any] | str | None],
) -> Provider:
    """Wrap a vendor client function that returns a symbol's attributes as a mapping or JSON."""

    def call(request: Mapping[str, Any], attempt: int) -> Reply:
        payload = fetch_quote(request["symbol"])
        if not isinstance(payload, Mapping):
            return Reply(body=payload)
        # Clients report missing numbers as NaN, which is not valid JSON, so convert them to null.
        sanitized = json.loads(
            json.dumps(dict(payload), default=str), parse_constant=lambda _: None
        )
        return Reply(body=json.dumps(sanitized))

    return Provider(call)


def recorded_provider(replies_df: DataFrame) -> Provider:
    """Build a replay provider: attempt n for a run and symbol returns the nth recorded reply."""

    def prepare(requests_df: DataFrame, max_attempts: int) -> DataFrame:
        # Spark also applies the rank limit before the shuffle, so hot keys do not cause skew.
        attempt_window = Window.partitionBy("run_id", "symbol").orderBy("reply_id")
        grouped_replies_df = (
            replies_df.withColumn("attempt", F.row_number().over(attempt_window))
            .filter(F.col("attempt") <= max_attempts)
            .groupBy("run_id", "symbol")
            .agg(
                F.sort_array(F.collect_list(F.struct(*Reply._fields))).alias("replies")
            )
        )
        return requests_df.join(grouped_replies_df, ["run_id", "symbol"], "left")

    def call(request: Mapping[str, Any], attempt: int) -> Reply:
        replies = request["replies"] or []
        return Reply(**replies[attempt - 1]) if attempt <= len(replies) else Reply()

    return Provider(call, prepare)
