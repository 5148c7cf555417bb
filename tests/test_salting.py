"""Tests that salted joins match unsalted joins and distribute hot keys across tasks."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from quotelake.operators.components import (
    _large_star,
    _small_star,
    find_connected_components,
)
from quotelake.operators.salting import salted_join
from quotelake.session import setting


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the keys are 0 and a third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 5000 END AS key"
    return spark.range(30_000).selectExpr("id AS doc_id", key_expr)


@pytest.fixture
def twenty_fixed_tasks(spark):
    """Force shuffle joins with 20 partitions, with AQE off so none are split or coalesced."""
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "20"),
    ):
        yield


def assert_balanced_partitions(df, column):
    partition_stats = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(column)).collect()
    )
    row_counts = [stats[1] for stats in partition_stats]
    assert len(row_counts) == 20 and max(row_counts) < 2 * sum(row_counts) / 20


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("count_column", [None, "count"])
def test_salted_join_matches_unsalted_join(rows, how, count_column):
    counts_df = rows.groupBy("key").count().filter("key IS NULL OR key % 7 != 1")
    joined_df = salted_join(
        rows, counts_df, ["key"], how, spread="doc_id", counted=count_column
    )
    assert Counter(joined_df.collect()) == Counter(
        rows.join(counts_df, "key", how).collect()
    )


def test_salted_join_balances_hot_and_null_keys_without_aqe(rows, twenty_fixed_tasks):
    joined_df = salted_join(
        rows, rows.groupBy("key").count(), ["key"], "left", spread="doc_id"
    )
    assert_balanced_partitions(joined_df, "count")


def test_large_star_and_small_star_balance_hub_edges(spark, twenty_fixed_tasks):
    spokes_df = spark.range(1, 30_001)
    assert_balanced_partitions(
        _large_star(spokes_df.selectExpr("id AS node", "id div 40000 AS root")), "root"
    )
    hub_edges_df = spokes_df.selectExpr("40000 + id div 40000 AS node", "id AS root")
    assert_balanced_partitions(_small_star(hub_edges_df), "root")


def test_hub_with_max_id_forms_single_connected_component(spark):
    edges_df = spark.range(3000).selectExpr("nullif(id, 7) AS a", "2999L AS b")
    expected = [(node, 0) for node in range(1, 3000) if node != 7]
    assert (
        sorted(find_connected_components(edges_df.union(edges_df)).collect())
        == expected
    )
    assert find_connected_components(edges_df.limit(0)).isEmpty()


def test_salted_join_handles_empty_inputs_and_rejects_unsupported_joins(rows):
    counts_df = rows.groupBy("key").count()
    join = partial(salted_join, keys=["key"], spread="doc_id")
    assert join(rows.limit(0), counts_df).isEmpty()
    assert join(rows, counts_df.limit(0), how="left", counted="count").count() == 30_000
    with pytest.raises(ValueError, match="same types"):
        join(rows, counts_df.withColumn("key", F.col("key").cast("int")))
    with pytest.raises(ValueError, match="can be salted"):
        join(rows, counts_df, how="full")
