"""Fetch, refine and report on daily stock quotes."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.paths import OBJECT_SCHEME, mirrored_below
from quotelake.jobs.extract import Run, extract, extract_and_refine
from quotelake.jobs.load import Baseline
from quotelake.jobs.positional import (
    PositionalTable,
    import_positional,
    refine_positional,
)
from quotelake.jobs.refine import backfill, catch_up, dated_captures, refine_files
from quotelake.jobs.volume import fill_volume
from quotelake.operators.fetch import UNTHROTTLED_POLICY, FetchPolicy
from quotelake.plans.registry import PLANS, Plan
from quotelake.quality.snapshots import snapshot_preview
from quotelake.schema import CAPTURE_ORDER, TABLES, TEXT, build_schema
from quotelake.session import build_session
from quotelake.sources.positional import write_positional
from quotelake.sources.providers import live_provider, recorded_provider
from quotelake.sources.refined_table import (
    OPTIONAL_COLUMNS,
    RefinedTable,
    to_day_partition,
)
from quotelake.sources.tables import create_small_dataframe, stream_files
from quotelake.streaming.refine import watch_raw_folder
from quotelake.streaming.requests import RUN_ORDER, carry_out_requests, refine_requests

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

_DATE_MODES = ("auto", "path", "capture")
_OPTION_PARSERS = {str: str, date: date.fromisoformat, int | None: int}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if arguments.command is _plans:
        return _plans()
    spark = build_session(dict(arguments.conf))
    try:
        return arguments.command(spark, arguments) or 0
    except (AnalysisException, ValueError) as error:
        # A wrong path, table or column is the caller's to fix, and needs no stack trace.
        logger.error("%s", str(error).splitlines()[0])
        return 1


def _open_table(
    spark: SparkSession, arguments: Arguments, keep: Sequence[str] = ()
) -> RefinedTable:
    if arguments.location is None:
        return RefinedTable(spark, *arguments.table)
    kept = list(dict.fromkeys([*arguments.keep, *keep]))
    return RefinedTable.create(spark, *arguments.table, arguments.location, kept)


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _extract(spark: SparkSession, arguments: Arguments) -> int:
    """Fetch the listed symbols and land them; with --table, refine the landing too."""
    if arguments.tickers:
        watch_lists = create_small_dataframe(
            spark, zip(arguments.tickers), build_schema(ticker=TEXT)
        )
    else:
        watch_lists = spark.read.parquet(arguments.watch_lists)
    if arguments.provider:
        provider = live_provider(pkgutil.resolve_name(arguments.provider))
        policy = FetchPolicy(
            batch_size=2 * arguments.calls, concurrency=arguments.calls
        )
    else:
        replies = spark.read.schema(TABLES["provider_replies"]).parquet(
            arguments.recorded_replies
        )
        provider = recorded_provider(replies)
        policy = UNTHROTTLED_POLICY
    started_at = arguments.started_at or datetime.now(UTC).replace(tzinfo=None)
    run_id = (
        int(f"{started_at:%Y%m%d%H%M%S}")
        if arguments.run_id is None
        else arguments.run_id
    )
    job = (
        watch_lists,
        [Run(started_at, run_id)],
        provider,
        arguments.root,
        arguments.base_folder,
    )
    if arguments.table:
        extraction = extract_and_refine(*job, _open_table(spark, arguments), policy)
    else:
        extraction = extract(*job, policy)
    for run in extraction.landed_runs:
        if preview := snapshot_preview(extraction.landed_quotes(run)).first():
            print(preview.record)
    return 1 if extraction.empty_runs else 0


def _refine(spark: SparkSession, arguments: Arguments) -> None:
    """Refine raw files into the table."""
    _open_table(spark, arguments)
    options = arguments.date_mode, arguments.baseline
    refine_files(
        spark, arguments.raw, *arguments.table, *options, own_files=arguments.own_files
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Load a missed day and correct the day after it."""
    raw = dated_captures(
        spark, arguments.raw, arguments.date, own_files=arguments.own_files
    )
    backfill(_open_table(spark, arguments), raw, arguments.date)


def _catch_up(spark: SparkSession, arguments: Arguments) -> None:
    """Load every raw day after the table's last finished one."""
    raw = dated_captures(spark, arguments.raw, "capture", own_files=arguments.own_files)
    catch_up(_open_table(spark, arguments), raw)


def _fill_volume(spark: SparkSession, arguments: Arguments) -> None:
    """Fill in the stored rows' volumes from raw files, and keep volumes from now on."""
    _open_table(spark, arguments)
    fill_volume(spark, arguments.raw, *arguments.table, arguments.own_files)


def _watch(spark: SparkSession, arguments: Arguments) -> None:
    """Refine the raw zone's files as they arrive."""
    table = _open_table(spark, arguments, keep=CAPTURE_ORDER)
    rejects = arguments.rejects or f"{arguments.checkpoint}/rejected_files"
    options = rejects, arguments.checkpoint, arguments.date_mode, arguments.interval
    watch_raw_folder(arguments.raw_zone, table, *options).awaitTermination()


def _follow_messages(spark: SparkSession, arguments: Arguments) -> None:
    """Refine the object that each arriving message names, and log every run."""
    _open_table(spark, arguments, keep=RUN_ORDER)
    messages = stream_files(spark, arguments.messages, TABLES["notifications"])
    requests = refine_requests(messages, *arguments.table, arguments.date_mode)
    options = (
        arguments.checkpoint,
        partial(mirrored_below, arguments.buckets),
        arguments.interval,
    )
    carry_out_requests(requests, arguments.run_log, *options).awaitTermination()


def _refine_positional(spark: SparkSession, arguments: Arguments) -> None:
    """Refine raw files in place into a table of YEAR/MONTH/DAY/TICKER folders."""
    if arguments.location is not None:
        PositionalTable.create(spark, *arguments.table, arguments.location)
    options = arguments.rejects, arguments.date_mode, arguments.own_files
    refine_positional(spark, arguments.raw, *arguments.table, *options)


def _import_positional(spark: SparkSession, arguments: Arguments) -> None:
    """Compact a table of YEAR/MONTH/DAY/TICKER folders into the day-partitioned table."""
    import_positional(arguments.root, _open_table(spark, arguments), arguments.rejects)


def _export_positional(spark: SparkSession, arguments: Arguments) -> None:
    """Write one day as YEAR/MONTH/DAY/TICKER folders."""
    rows = _open_table(spark, arguments).stored([to_day_partition(arguments.date)])
    write_positional(rows, arguments.root, arguments.rejects)


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a SQL statement on the table."""
    _open_table(spark, arguments)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made plan on a folder of input tables."""
    plan = PLANS[arguments.plan]
    known, options = _get_plan_options(plan), {}
    for name, text in arguments.option:
        if name not in known:
            raise ValueError(f"{arguments.plan} has no option {name}")
        options[name] = _OPTION_PARSERS[known[name].annotation](text)
    _write_or_show(plan(spark, arguments.data_dir, **options), arguments)


def _plans() -> int:
    """List the ready-made plans."""
    for name, plan in PLANS.items():
        options = _get_plan_options(plan).values()
        print(
            f"{name}: {plan.__doc__}",
            *(f"[{each.name}={each.default}]" for each in options),
        )
    return 0


def _get_plan_options(plan: Plan) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(plan).parameters
    return {
        name: each
        for name, each in parameters.items()
        if each.default is not each.empty
    }


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _table_name(text: str) -> tuple[str, str]:
    database, _, name = text.partition(".")
    if not (database and name):
        raise argparse.ArgumentTypeError("expected DATABASE.TABLE")
    return database, name


def _date_mode(text: str) -> str | date:
    if text.lower() in _DATE_MODES:
        return text
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            "expected auto, path, capture or YYYY-MM-DD"
        ) from None


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", help="a Spark setting", **assignments)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable, table_required: bool | None = True
    ) -> argparse.ArgumentParser:
        """Add a command. It has no table options if ``table_required`` is ``None``."""
        name = function.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(command=function)
        add = subparser.add_argument
        if table_required is not None:
            add(
                "--table",
                type=_table_name,
                required=table_required,
                help="DATABASE.TABLE",
            )
            add("--location", help="create the table here if the catalog lacks it")
            add(
                "--keep",
                action="append",
                default=[],
                choices=OPTIONAL_COLUMNS.names,
                help="an optional column for a new table to store",
            )
        return subparser

    extraction = command(_extract, table_required=False)
    symbols = extraction.add_mutually_exclusive_group(required=True)
    symbols.add_argument(
        "--tickers", nargs="+", help="tickers without the exchange suffix"
    )
    symbols.add_argument("--watch-lists", help="a Parquet table with a ticker column")
    source = extraction.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--provider", help="MODULE:FUNCTION from a symbol to its attributes"
    )
    source.add_argument(
        "--recorded-replies", help="a Parquet table of replies to replay"
    )
    add = extraction.add_argument
    add("--root", required=True, help="the bucket or folder to land in")
    add("--base-folder", default="quotes", help="the raw zone's folder below the root")
    add(
        "--calls",
        type=int,
        default=10,
        help="calls to the provider at once, in the whole job",
    )
    add("--started-at", type=_utc_time, help="the run's clock; now by default")
    add("--run-id", type=int, help="the clock's digits by default")

    def raw_command(function: Callable) -> Callable:
        add = command(function).add_argument
        add("raw", nargs="+", help="raw Parquet files or folders")
        add(
            "--own-files",
            action="store_true",
            help="the lake landed them: scan and prune them",
        )
        return add

    def stream_command(function: Callable) -> Callable:
        add = command(function).add_argument
        add(
            "--checkpoint",
            required=True,
            help="a shared folder where the stream keeps its place",
        )
        add(
            "--interval",
            help='such as "1 minute"; without it, stop once all is worked off',
        )
        return add

    date_mode = {
        "type": _date_mode,
        "default": "auto",
        "help": "auto, path, capture or YYYY-MM-DD",
    }
    add = raw_command(_refine)
    add("--date-mode", **date_mode)
    add("--baseline", type=Baseline, choices=list(Baseline), default=Baseline.PRECEDING)

    raw_command(_backfill)("--date", type=date.fromisoformat, required=True)
    raw_command(_catch_up)
    raw_command(_fill_volume)

    add = stream_command(_watch)
    add("raw_zone")
    add("--date-mode", choices=_DATE_MODES, default="path")
    add(
        "--rejects",
        help="a folder for the files that fail; by default in the checkpoint's",
    )

    add = stream_command(_follow_messages)
    add("messages", help="a folder in which Parquet files of notifications arrive")
    add("--run-log", required=True, help="a folder for the outcome of every run")
    add("--date-mode", choices=_DATE_MODES[:2], default="auto")
    add(
        "--buckets",
        default=OBJECT_SCHEME,
        help="a folder that holds the buckets, in place of S3",
    )

    add = raw_command(_refine_positional)
    add("--date-mode", **date_mode)
    add(
        "--rejects",
        required=True,
        help="a folder for the rows that cannot name a folder",
    )

    add = command(_import_positional).add_argument
    add("root")
    add("--rejects", required=True, help="a folder for the rows that are set aside")

    add = command(_export_positional).add_argument
    add("root")
    add("--date", type=date.fromisoformat, required=True)
    add(
        "--rejects",
        required=True,
        help="a folder for the rows that cannot name a folder",
    )

    add = command(_sql).add_argument
    add("statement")
    add(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )

    add = command(_run, table_required=None).add_argument
    add("plan", choices=PLANS, metavar="plan")
    add("data_dir")
    add(
        "--option",
        help="one of the plan's own options, such as day=2025-01-07",
        **assignments,
    )
    add(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )

    command(_plans, table_required=None)
    return parser
