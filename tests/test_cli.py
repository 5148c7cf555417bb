"""End-to-end CLI tests, from provider extraction to SQL results."""

from quotelake.cli import main
from quotelake.plans.registry import PLANS
from tests.builders import (
    parse_timestamp,
    write_external_file,
    make_message,
    write_file,
)
from tests.comparison import assert_matches_statement, assert_rows


def _make_fake_provider():
    """Return the fake lookup as a closure, because Spark workers cannot import test modules."""
    return lambda symbol: (
        {"regularMarketPrice": len(symbol)} if symbol != "GONE3.SA" else None
    )


lookup = _make_fake_provider()


def run_cli(command, *extra_args):
    return main([*command.split(), *extra_args])


def test_follow_messages_loads_referenced_file(spark, tmp_path):
    write_external_file(tmp_path / "raw/a.parquet", ticker="A3", regularMarketPrice=2)
    delivery = {
        "delivery_id": 1,
        "received_at": parse_timestamp("2025-01-07"),
        "body": make_message("a.parquet"),
    }
    write_file(tmp_path / "inbox/0.parquet", "notifications", [delivery])
    path_args = f"--buckets {tmp_path} --run-log {tmp_path}/runs --checkpoint {tmp_path}/checkpoint"
    table_args = f"--table cli.announced --location {tmp_path}/quotes"
    assert run_cli(f"follow-messages {tmp_path}/inbox {path_args} {table_args}") == 0
    assert_rows(
        spark.table("cli.announced").select("dat_dia_rffc", "preco_mercado"),
        [("07", 2.0)],
    )


def test_extract_fails_when_no_data_is_returned(spark, tmp_path):
    assert (
        run_cli(
            f"extract --provider tests.test_cli:lookup --root {tmp_path} --tickers GONE3"
        )
        == 1
    )


def test_invalid_arguments_log_error_and_exit_nonzero(spark, odd_lake, caplog):
    assert run_cli(f"refine {odd_lake} --table cli.misspelt") == 1
    assert run_cli(f"run top_movers {odd_lake} --option dya=2025-01-07") == 1
    assert "misspelt" in caplog.text and "top_movers has no option dya" in caplog.text


def test_plans_can_be_listed_and_run(spark, odd_lake, tmp_path, capsys):
    assert run_cli("plans") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    assert run_cli(f"run missed_runs {odd_lake} --output {tmp_path}/result") == 0
    assert_matches_statement(
        spark.read.parquet(f"{tmp_path}/result"), "missed_runs", odd_lake
    )


def test_run_passes_options_to_plan(spark, odd_lake, tmp_path):
    command = f"run range_forecast {odd_lake} --option cutoff=2025-01-07 --output {tmp_path}/result"
    assert run_cli(command) == 0
    min_date_df = spark.read.parquet(f"{tmp_path}/result").selectExpr(
        "string(min(ref_date))"
    )
    assert_rows(min_date_df, [("2025-01-07",)])
