"""Compute row numbers, running sums and lagged values over groups too large for one task.

A window function processes each group in a single task. These functions instead range-partition
the rows into roughly equal slices, one per Spark partition, so a large group spans many slices.
Each slice is processed independently, then combined with per-group aggregates of earlier slices.

Group columns must not be null. The sort order should end in a unique column, since rows with equal
sort keys cannot be split across slices.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quotelake.sources.scratch import materialize

Order = Sequence[Column | str]


def _with_sorted_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Order, summed: str | None = None
) -> DataFrame:
    """Range-partition and sort, adding ``_slice`` and a ``_step`` ID consecutive within it."""
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    if summed:
        sorted_df = _with_slice_sums(sorted_df, group_by, summed)
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_step": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize to give every consumer the same partitioning.
    return materialize(sorted_df.withColumns(id_cols))


def _with_slice_sums(
    sorted_df: DataFrame, group_by: Sequence[str], summed: str
) -> DataFrame:
    """Add a running ``_slice_sum`` per group and slice, avoiding the shuffle a window would need."""

    def add_running_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_group, last_sum = None, 0
        for batch in filter(len, batches):
            group_keys = batch.select(list(group_by))
            is_group_start = np.zeros(len(batch), bool)
            for column in group_keys.columns:
                is_group_start[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
            amounts = np.array(batch[summed].fill_null(0))
            amounts[0] += last_sum if group_keys[:1] == last_group else 0
            sums = (
                pd.Series(amounts).groupby(is_group_start.cumsum()).cumsum().to_numpy()
            )
            last_group, last_sum = group_keys[-1:], sums[-1]
            yield batch.append_column("_slice_sum", pa.array(sums))

    sum_field = StructField("_slice_sum", sorted_df.schema[summed].dataType)
    return sorted_df.mapInArrow(
        add_running_sums, StructType([*sorted_df.schema, sum_field])
    )


def _preceding_rows_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_positions(
    df: DataFrame, group_by: Sequence[str], order_by: Order, summed: str | None = None
) -> DataFrame:
    """Add ``position``, the one-based row number within each group, and ``group_size``.

    If ``summed`` names a long or double column, also add its ``running_sum`` (including the
    current row) and its ``group_sum``.
    """
    keys = [*group_by, "_slice"]
    sliced = _with_sorted_slices(df, group_by, order_by, summed)
    amount = F.col(summed) if summed else F.lit(0)
    preceding_window = _preceding_rows_window(group_by, "_slice")
    group_window = Window.partitionBy(*group_by)
    slice_totals = sliced.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.min("_step").alias("first_step"),
        F.sum(amount).alias("sum"),
    )
    preceding_count = F.coalesce(F.sum("rows").over(preceding_window), F.lit(0))
    offsets = slice_totals.select(
        *keys,
        (preceding_count - F.col("first_step") + 1).alias("_shift"),
        F.coalesce(F.sum("sum").over(preceding_window), F.lit(0)).alias("_sum_before"),
        F.sum("rows").over(group_window).alias("group_size"),
        F.sum("sum").over(group_window).alias("group_sum"),
    )
    new_cols = [(F.col("_step") + F.col("_shift")).alias("position"), "group_size"]
    if summed:
        running_sum = F.col("_sum_before") + F.col("_slice_sum")
        new_cols += [running_sum.alias("running_sum"), "group_sum"]
    return sliced.join(offsets, keys, "left").select(*df.columns, *new_cols)


def with_previous(
    df: DataFrame, group_by: Sequence[str], order_by: Order, value: Column
) -> DataFrame:
    """Add ``previous``, the last non-null ``value`` over the preceding rows in the group."""
    keys = [*group_by, "_slice"]
    sliced = _with_sorted_slices(df, group_by, order_by)
    last_value = F.max_by(value, F.when(value.isNotNull(), F.col("_step")))
    last_before_slice = F.last("last", ignorenulls=True).over(
        _preceding_rows_window(group_by, "_slice")
    )
    boundary_values = (
        sliced.groupBy(*keys)
        .agg(last_value.alias("last"))
        .select(*keys, last_before_slice.alias("_handed_over"))
        .where(F.col("_handed_over").isNotNull())
    )
    previous_in_slice = F.last(value, ignorenulls=True).over(
        _preceding_rows_window(keys, "_step")
    )
    previous = F.coalesce(previous_in_slice, "_handed_over").alias("previous")
    return sliced.join(boundary_values, keys, "left").select(*df.columns, previous)


def with_preceding_max(
    df: DataFrame, group_by: Sequence[str], order_by: Order, value: Column
) -> DataFrame:
    """Add ``greatest_before``, the maximum ``value`` over the preceding rows in the group."""
    keys = [*group_by, "_slice"]
    sliced = _with_sorted_slices(df, group_by, order_by)
    boundary_values = (
        sliced.groupBy(*keys)
        .agg(F.max(value).alias("greatest"))
        .select(
            *keys,
            F.max("greatest")
            .over(_preceding_rows_window(group_by, "_slice"))
            .alias("_handed_over"),
        )
        .where(F.col("_handed_over").isNotNull())
    )
    preceding_max = F.greatest(
        F.max(value).over(_preceding_rows_window(keys, "_step")), "_handed_over"
    )
    joined = sliced.join(boundary_values, keys, "left")
    return joined.select(*df.columns, preceding_max.alias("greatest_before"))


def _value_at(value_col: str, position: Column) -> Column:
    return F.max(F.when(F.col("position") == position, F.col(value_col)))


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Compute the nearest-rank percentile of rows already ranked by ``value_col``."""
    return _value_at(value_col, F.expr(f"(group_size * {percent:d} + 99) div 100"))


def interpolated_percentile(value_col: str, percent: int) -> Column:
    """Compute the exact, linearly interpolated percentile of rows already ranked by ``value_col``."""
    offset = (F.col("group_size") - 1) * (percent / 100)
    low = _value_at(value_col, F.floor(offset) + 1)
    high = _value_at(value_col, F.ceil(offset) + 1)
    return F.when(low == high, low).otherwise(
        low + (high - low) * F.max(offset - F.floor(offset))
    )
