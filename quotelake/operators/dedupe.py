"""Deduplicate rows by key.

These functions use aggregations rather than windows. Partial aggregation runs before the shuffle,
so even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_cols)).alias("picked")
    )
    return deduplicated.select(
        [name if name in keys else f"picked.{name}" for name in df.columns]
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order``, breaking ties on the remaining columns."""
    return _deduplicate_by_key(df, keys, order, F.max)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``order``, breaking ties on the remaining columns."""
    return _deduplicate_by_key(df, keys, order, F.min)


def deduplicate_quotes(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw quotes on their natural key (file and ticker), leaving values unchanged."""
    return keep_first(raw_df, ["file_id", "ticker"], order=())
