"""Next-snapshot forecasts, trained on dates before a cutoff and scored on dates on or after it.

Features use only the ticker's earlier days, which prevents look-ahead bias.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.daily import daily_ranges, daily_returns, ticker_history_window
from quotelake.sources.scratch import materialize

# A small ridge penalty keeps the fit solvable when a short history makes features equal or constant.
_RIDGE_PENALTY = 1e-4


def _over_preceding_rows(aggregate: Column, num_rows: int | None = None) -> Column:
    frame_start = Window.unboundedPreceding if num_rows is None else -num_rows
    return aggregate.over(ticker_history_window().rowsBetween(frame_start, -1))


def _fit_linear_score(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> Column:
    """Fit a linear model to ``label`` and return its score expression, or null if there is no data."""
    if train_df.isEmpty():
        return F.lit(None).cast("double")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    weights = zip(features, model.coefficients, strict=True)
    return sum(
        (F.col(name) * float(weight) for name, weight in weights),
        F.lit(model.intercept),
    )


def direction_forecast(raw: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each return on or after ``cutoff`` is positive.

    Only returns that directly follow another return are included. The model is a logistic
    regression on the last two returns and the mean return, each scaled by the ticker's volatility,
    and on the fraction of its past returns that were positive.
    """
    daily_return = F.col("daily_return")
    history_window = ticker_history_window()
    volatility = F.sqrt(_over_preceding_rows(F.avg(daily_return**2))) + 1e-3
    features = {
        "last_return": F.lag(daily_return).over(history_window) / volatility,
        "return_before": F.lag(daily_return, 2, 0.0).over(history_window) / volatility,
        "drift": _over_preceding_rows(F.avg(daily_return)) / volatility,
        "rise_rate": _over_preceding_rows(F.avg((daily_return > 0).cast("double"))),
    }
    examples = materialize(
        daily_returns(raw)
        .withColumns(features)
        .withColumn("last_date", F.lag("ref_date").over(history_window))
        .filter(F.col("last_date") == F.col("baseline_date"))
        .select(
            "ticker",
            "ref_date",
            (daily_return > 0).cast("double").alias("label"),
            *features
        )
    )
    is_training = F.col("ref_date") < cutoff
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY, tol=1e-5)
    log_odds = F.coalesce(
        _fit_linear_score(estimator, examples.filter(is_training), features), F.lit(0.0)
    )
    return examples.filter(~is_training).select(
        "ticker",
        "ref_date",
        (F.col("label") == 1).alias("went_up"),
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def range_forecast(raw: DataFrame, cutoff: date) -> DataFrame:
    """Predict the intraday range, relative to price, for each valid quote on or after ``cutoff``.

    The model is a linear regression of the log range on its means over the last day, week, month
    and all time (after Corsi, 2009). Fitting on a log scale targets the median, which minimises
    the absolute error and is robust to bad ticks.
    """
    epsilon = 1e-3
    label = F.col("label")
    lookbacks = {"last_day": 1, "last_week": 5, "last_month": 20, "all_time": None}
    features = {
        name: F.coalesce(_over_preceding_rows(F.avg(label), num_rows), F.lit(0.0))
        for name, num_rows in lookbacks.items()
    }
    features["is_new"] = (F.row_number().over(ticker_history_window()) == 1).cast(
        "double"
    )
    examples = materialize(
        daily_ranges(raw)
        .withColumn("label", F.log(F.col("relative_range") + epsilon))
        .withColumns(features)
    )
    is_training = F.col("ref_date") < cutoff
    estimator = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
    log_range = _fit_linear_score(estimator, examples.filter(is_training), features)
    predicted = F.greatest(F.exp(log_range) - epsilon, F.lit(0.0))
    return examples.filter(~is_training).select(
        "ticker",
        "ref_date",
        F.col("relative_range").alias("actual_range"),
        predicted.alias("predicted_range"),
    )
