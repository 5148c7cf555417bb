"""Collect daily values into one row per key for linear algebra within tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_series(
    df: DataFrame, key_col: str, value_col: str, min_length: int
) -> DataFrame:
    """Aggregate rows that are unique per key and ``snapshot_no`` into ``(key, snapshots, values)``.

    Array size is bounded by the snapshot count. Keys with fewer than ``min_length`` values are
    dropped.
    """
    points = F.collect_list(
        F.struct(F.col("snapshot_no"), F.col(value_col).alias("value"))
    )
    return (
        df.groupBy(F.col(key_col).alias("key"))
        .agg(points.alias("points"))
        .filter(F.size("points") >= min_length)
        .select(
            "key",
            F.col("points.snapshot_no").alias("snapshots"),
            F.col("points.value").alias("values"),
        )
    )


def to_matrix(
    series: pa.Table | pa.RecordBatch, num_snapshots: int | None = None
) -> np.ndarray:
    """Build a matrix with one row per series, one column per snapshot and NaN for missing values."""
    col_indices = np.asarray(pc.list_flatten(series["snapshots"]))
    lengths = np.asarray(pc.list_value_length(series["snapshots"]))
    row_indices = np.repeat(np.arange(series.num_rows), lengths)
    matrix = np.full(
        (series.num_rows, num_snapshots or col_indices.max(initial=0) + 1), np.nan
    )
    matrix[row_indices, col_indices] = np.asarray(pc.list_flatten(series["values"]))
    return matrix


def centre_rows(matrix: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and fill missing values with 0. Constant rows become exactly 0."""
    shifted = matrix - np.nanmin(matrix, axis=1, keepdims=True)
    return np.nan_to_num(shifted - np.nanmean(shifted, axis=1, keepdims=True))
