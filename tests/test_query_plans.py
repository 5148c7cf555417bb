"""Tests for physical plan properties that determine query scalability."""

import pytest
from quotelake.plans.registry import PLANS
from quotelake.sources.tables import read_table
from tests.builders import make_df, make_refined_row


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    ["payload_unpivot", "notification_objects", "manifest_dates", "attribute_pivot"],
)
def test_parsing_uses_no_python_udfs(spark, odd_lake, explain, name):
    plan = explain(PLANS[name](spark, odd_lake))
    assert "Python" not in plan and "Arrow" not in plan


def test_moving_averages_use_column_pruning_and_partial_aggregation(
    spark, odd_lake, explain
):
    plan = explain(PLANS["moving_averages"](spark, odd_lake))
    assert "partial_max" in plan and "longName" not in plan


@pytest.mark.parametrize("name", ["top_movers", "snapshot_preview"])
def test_rank_limits_apply_before_shuffle(spark, odd_lake, explain, name):
    assert ", Partial" in explain(PLANS[name](spark, odd_lake))


def test_snapshot_filter_is_pushed_down_to_scan(spark, odd_lake, explain):
    assert "EqualTo(dat_ano_rffc,2025)" in explain(
        PLANS["latest_snapshot"](spark, odd_lake)
    )


def test_single_day_read_uses_partition_pruning(spark, table, explain):
    rows = [make_refined_row(f"2025/01/0{day}", "A3", 1.0) for day in (3, 4, 7)]
    table.publish(make_df(spark, "refined_quotes", rows))
    assert len(table.stored([("2025", "01", "04")]).inputFiles()) == 1
    assert "PartitionFilters" in explain(
        table.published().filter("dat_dia_rffc = '04'")
    )
