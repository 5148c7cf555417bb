"""The extraction job, run standalone or chained with refinement."""

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import capture_date
from quotelake.functions.symbols import EXCHANGE_SUFFIX
from quotelake.jobs.load import Baseline, load
from quotelake.operators.fetch import THROTTLED_POLICY, FetchPolicy, fetch
from quotelake.operators.reshape import parse_payload_quotes, get_provider_symbols
from quotelake.schema import LONG, TIMESTAMP, build_schema
from quotelake.sources.folders import PartitionedFolder
from quotelake.sources.providers import Provider
from quotelake.sources.raw_zone import raw_zone, with_capture_day
from quotelake.sources.refined_table import RefinedTable, to_day_partition
from quotelake.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)


class Run(NamedTuple):
    """One extraction of all watch list symbols. ``started_at`` is a naive UTC datetime."""

    started_at: datetime
    run_id: int


@dataclass(frozen=True)
class ExtractionResult:
    """The output of an extraction. Each quote's ``file_id`` is the ID of its run."""

    zone: PartitionedFolder
    outcomes: DataFrame
    landed_runs: list[Run]
    empty_runs: list[Run]

    def landed_quotes(self, run: Run) -> DataFrame:
        """Read a run's quotes from its day partition."""
        return self.zone.read([to_day_partition(run.started_at.date())]).filter(
            F.col("file_id") == run.run_id
        )


def get_scheduled_runs(schedule_df: DataFrame) -> list[Run]:
    """Collect scheduled runs, earliest first. These are job parameters, only a few per week."""
    return sorted(Run(*row) for row in schedule_df.select(*Run._fields).collect())


def build_fetch_requests(
    watch_lists: DataFrame, runs: Iterable[Run], suffix: str = EXCHANGE_SUFFIX
) -> DataFrame:
    """Build one ``(run_id, symbol)`` request per run and distinct watch list symbol."""
    run_ids = F.lit([run.run_id for run in runs]).cast("array<bigint>")
    return get_provider_symbols(watch_lists, suffix).withColumn(
        "run_id", F.explode(run_ids)
    )


def extract(
    watch_lists: DataFrame,
    runs: Sequence[Run],
    provider: Provider,
    target_root: str,
    base_folder: str,
    policy: FetchPolicy = THROTTLED_POLICY,
    suffix: str = EXCHANGE_SUFFIX,
) -> ExtractionResult:
    """Fetch every watch list symbol for each run and append the quotes to the raw zone.

    The zone is ``target_root/base_folder``, partitioned by run start date. All fetch outcomes,
    including failures, are stored under ``target_root/_fetch_log``. Failed symbols and empty runs
    are logged without aborting the job.
    """
    spark = watch_lists.sparkSession
    root = target_root.removesuffix("/")
    log_location = f"{root}/_fetch_log/{uuid4().hex}"
    outcomes_df = fetch(
        build_fetch_requests(watch_lists, runs, suffix), provider, log_location, policy
    )

    run_times_df = create_small_dataframe(
        spark, runs, build_schema(captured_at=TIMESTAMP, run_id=LONG)
    )
    quotes_df = parse_payload_quotes(outcomes_df, suffix).join(run_times_df, "run_id")
    zone = raw_zone(spark, f"{root}/{base_folder}")
    zone.append(with_capture_day(quotes_df.withColumnRenamed("run_id", "file_id")))

    status_rows = outcomes_df.groupBy("run_id", "status").count().collect()
    status_counts = Counter(
        {(run_id, status): count for run_id, status, count in status_rows}
    )
    landed_runs, empty_runs = [], []
    for run in sorted(runs):
        if failed_count := status_counts[run.run_id, "failed"]:
            logger.warning(
                "run %d: %d symbols failed, see %s",
                run.run_id,
                failed_count,
                log_location,
            )
        if status_counts[run.run_id, "ok"]:
            landed_runs.append(run)
        else:
            logger.error("run %d obtained no data and landed nothing", run.run_id)
            empty_runs.append(run)
    return ExtractionResult(zone, outcomes_df, landed_runs, empty_runs)


def extract_and_refine(
    watch_lists: DataFrame,
    runs: Sequence[Run],
    provider: Provider,
    target_root: str,
    base_folder: str,
    table: RefinedTable,
    policy: FetchPolicy = THROTTLED_POLICY,
    baseline: Baseline = Baseline.PRECEDING,
) -> ExtractionResult:
    """Run ``extract``, then refine each run's raw files into ``table`` in run order."""
    extraction = extract(watch_lists, runs, provider, target_root, base_folder, policy)
    for run in extraction.landed_runs:
        captures_df = extraction.landed_quotes(run).withColumn(
            "ref_date", capture_date()
        )
        load(table, captures_df, baseline=baseline)
    return extraction
