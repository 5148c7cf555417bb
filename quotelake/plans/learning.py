"""Plans for forecasting, segmentation and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import anomalies, forecasts, segments
from quotelake.sources.tables import read_table

# Models are trained on captures before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2025, 5, 1)


def direction_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a price rise per ticker and snapshot, with the actual outcome."""
    return forecasts.direction_forecast(
        read_table(spark, data_dir, "raw_quotes"), cutoff
    )


def range_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual intraday range for each quote."""
    return forecasts.range_forecast(read_table(spark, data_dir, "raw_quotes"), cutoff)


def quote_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Score each new quote against its ticker's history and flag anomalies for review."""
    return anomalies.score_quote_anomalies(
        read_table(spark, data_dir, "raw_quotes"), cutoff
    )


def sector_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's reported sector and the sector inferred from its returns."""
    return segments.impute_sectors(read_table(spark, data_dir, "raw_quotes"))


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into five clusters by return and risk."""
    return segments.cluster_tickers(read_table(spark, data_dir, "raw_quotes"))
