"""Return co-movement analytics: highly correlated pairs and market factor loadings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.correlation import find_correlated_series
from quotelake.operators.daily import daily_returns
from quotelake.operators.series import centre_rows, to_matrix, to_series
from quotelake.sources.scratch import materialize


def find_correlated_pairs(
    raw_df: DataFrame, min_dates: int = 60, min_correlation: float = 0.95
) -> DataFrame:
    """Find ticker pairs with highly correlated daily returns.

    The search is probabilistic and may miss a few pairs, but reported correlations are exact.
    """
    series = to_series(daily_returns(raw_df), "ticker", "daily_return", min_dates)
    pairs = find_correlated_series(series, min_dates, min_correlation)
    return pairs.withColumnsRenamed({"key_a": "ticker_a", "key_b": "ticker_b"})


def compute_market_factor_loadings(
    raw_df: DataFrame, min_returns: int = 40
) -> DataFrame:
    """Compute each ticker's ``loading`` on the first principal component of daily returns.

    Returns are mean-centred per ticker, and missing values are treated as 0. The factor's sign
    is chosen so that the sum of the loadings is non-negative.
    """
    series = materialize(
        to_series(daily_returns(raw_df), "ticker", "daily_return", min_returns)
    )
    num_dates = (series.agg(F.max(F.array_max("snapshots"))).first()[0] or 0) + 1
    factor = _first_principal_component(series, num_dates)

    def project_onto_factor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = centre_rows(to_matrix(batch, num_dates))
            yield pa.record_batch(
                {
                    "ticker": batch["key"],
                    "return_count": batch["values"].value_lengths().cast(pa.int64()),
                    "loading": centred @ factor,
                    "squares": (centred**2).sum(axis=1),
                }
            )

    schema = "ticker string, return_count bigint, loading double, squares double"
    explained_variance_ratio = F.try_divide(F.col("loading") ** 2, "squares")
    loadings = series.mapInArrow(project_onto_factor, schema)
    return loadings.withColumn("explained_share", explained_variance_ratio).drop(
        "squares"
    )


def _first_principal_component(series: DataFrame, num_dates: int) -> np.ndarray:
    """Return the leading eigenvector of the date-by-date Gram matrix, summed across partitions.

    The matrix size is quadratic in the number of dates and independent of the number of tickers.
    An extra final row holds the column sums, which are used to compute the sum of the loadings.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((num_dates + 1, num_dates))
        for batch in batches:
            centred = centre_rows(to_matrix(batch, num_dates))
            partial_gram += np.vstack([centred.T @ centred, centred.sum(axis=0)])
        yield pa.record_batch(
            {"row_no": np.arange(num_dates + 1), "cells": list(partial_gram)}
        )

    gram_rows = (
        series.mapInArrow(compute_partial_gram, "row_no bigint, cells array<double>")
        .groupBy("row_no")
        .agg(Summarizer.sum(array_to_vector(F.col("cells"))))
    )
    gram = np.zeros((num_dates + 1, num_dates))
    for row_no, cells in gram_rows.collect():
        gram[row_no] = cells.toArray()
    component = np.linalg.eigh(gram[:-1]).eigenvectors[:, -1]
    return component if gram[-1] @ component >= 0 else -component
