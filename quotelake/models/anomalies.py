"""Anomaly scoring of new quotes against each ticker's history."""

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numeric import non_negative_or_null, positive_or_null
from quotelake.operators.daily import daily_quotes, ticker_history_window
from quotelake.sources.scratch import materialize

# Minimum spread for each measure, all on a log scale. Without this floor, a ticker whose price or
# share count never moved would get an infinite z-score for the smallest change.
_MIN_SPREAD = {
    "price_move": 0.005,
    "day_range": 0.2,
    "volume": 0.2,
    "share_count_move": 0.02,
}
_MEASURES = tuple(_MIN_SPREAD)
_QUARTILES = [0.25, 0.5, 0.75]
_NORMAL_IQR = 1.349


def score_quote_anomalies(
    raw: DataFrame, cutoff: date, threshold: float = 6.0, min_history: int = 10
) -> DataFrame:
    """Score every daily quote on or after ``cutoff`` against the days before ``cutoff``.

    Uses four measures: price move, intraday range, volume, and the market cap move not explained
    by price. Each is converted to a robust z-score, ``<measure>_z``, using the ticker's median and
    quartiles, or the market's if it has fewer than ``min_history`` past values. ``score`` is their
    Mahalanobis distance, so a wide range is less anomalous on high volume than on low volume.

    A quote is flagged as ``held`` if it scores above ``threshold`` or has no valid price, and
    ``main_cause`` names the measure with the largest absolute z-score.
    """
    is_training = F.col("ref_date") < cutoff
    ticker_window = Window.partitionBy("ticker")

    def ticker_quartiles(name: str) -> Column:
        training_value = F.when(is_training, F.col(name))
        has_min_history = F.count(training_value).over(ticker_window) >= min_history
        return F.when(
            has_min_history,
            F.percentile(training_value, _QUARTILES).over(ticker_window),
        )

    quartile_cols = {f"{name}_quartiles": ticker_quartiles(name) for name in _MEASURES}
    ticker_z_scores = {
        f"{name}_z": _z_score(name, F.col(f"{name}_quartiles")) for name in _MEASURES
    }
    with_quartiles = _compute_measures(raw).withColumns(quartile_cols)
    quotes = materialize(
        with_quartiles.withColumns(ticker_z_scores).drop(*quartile_cols)
    )
    quartile_aggs = [
        F.percentile_approx(name, _QUARTILES, 1000).alias(name) for name in _MEASURES
    ]
    market_quartiles = quotes.filter(is_training).agg(*quartile_aggs).first()

    def z_score_with_fallback(name: str) -> Column:
        return F.coalesce(
            f"{name}_z",
            _z_score(name, F.lit(market_quartiles[name]).cast("array<double>")),
        )

    z_scores = {f"{name}_z": z_score_with_fallback(name) for name in _MEASURES}
    quotes = quotes.withColumns(z_scores)

    is_price_missing = F.col("price").isNull()
    abs_z_scores = [
        F.struct(F.abs(f"{name}_z"), F.lit(name).alias("name")) for name in _MEASURES
    ]
    main_cause = F.when(is_price_missing, "no_price").otherwise(
        F.greatest(*abs_z_scores)["name"]
    )
    return (
        quotes.filter(~is_training)
        .withColumn("score", _mahalanobis(quotes.filter(is_training), list(z_scores)))
        .withColumns(
            {
                "main_cause": main_cause,
                "held": is_price_missing | (F.col("score") > threshold),
            }
        )
        .select("ticker", "ref_date", "score", "held", "main_cause", *z_scores)
    )


def _compute_measures(raw: DataFrame) -> DataFrame:
    price, low, high, market_cap = (
        positive_or_null(F.col(name))
        for name in ("regularMarketPrice", "dayLow", "dayHigh", "marketCap")
    )
    quotes = daily_quotes(
        raw,
        F.log(price).alias("price"),
        (F.log(market_cap) - F.log(price)).alias("share_count"),
        F.log(F.abs(high - low) / price + 1e-3).alias("day_range"),
        F.log1p(non_negative_or_null(F.col("volume"))).alias("volume"),
    )
    preceding_window = ticker_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    moves = {
        f"{name}_move": F.col(name)
        - F.last(name, ignorenulls=True).over(preceding_window)
        for name in ("price", "share_count")
    }
    return quotes.withColumns(moves).drop("share_count")


def _z_score(name: str, quartiles: Column) -> Column:
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SPREAD[name])
    )
    return (F.col(name) - quartiles[1]) / spread


def _mahalanobis(train_df: DataFrame, columns: list[str]) -> Column:
    """Return the Mahalanobis distance from zero using the correlations in ``train_df``.

    Nulls are treated as zero.
    """
    values = [F.coalesce(name, F.lit(0.0)) for name in columns]
    # Clip so that historical outliers do not distort the correlation estimate.
    clipped = [F.greatest(F.least(value, F.lit(3.0)), F.lit(-3.0)) for value in values]
    means = train_df.agg(
        F.array([F.avg(a * b) for a, b in product(clipped, repeat=2)])
    ).first()[0]
    moments = np.nan_to_num(np.array(means, float)).reshape(len(columns), -1)
    moments += 0.05 * np.eye(len(columns))
    scale = np.sqrt(np.diag(moments))
    precision = np.linalg.inv(moments / np.outer(scale, scale))
    terms = zip(product(values, repeat=2), precision.ravel().tolist(), strict=True)
    return F.sqrt(sum((a * b * weight for (a, b), weight in terms), F.lit(0.0)))
