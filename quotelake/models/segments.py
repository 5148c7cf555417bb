"""Ticker clustering and sector imputation based on daily returns."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.daily import daily_returns
from quotelake.operators.dedupe import keep_last
from quotelake.operators.joins import look_up
from quotelake.schema import CAPTURE_ORDER
from quotelake.sources.scratch import materialize

logger = logging.getLogger(__name__)


def cluster_tickers(
    raw: DataFrame,
    num_clusters: int = 5,
    min_returns: int = 40,
    max_attempts: int = 10,
    max_iterations: int = 200,
) -> DataFrame:
    """Cluster tickers with k-means on mean return and volatility, both scaled to unit variance.

    Tries up to ``max_attempts`` seeds. If none converges within ``max_iterations`` with no empty
    clusters, the last model is used and a warning is logged.
    """
    ticker_stats = materialize(
        daily_returns(raw)
        .groupBy("ticker")
        .agg(
            F.avg("daily_return").alias("mean_return"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.count("*").alias("returns"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )
    if ticker_stats.isEmpty():
        return ticker_stats.withColumn("cluster", F.lit(0))
    vectors = VectorAssembler(
        inputCols=ticker_stats.columns[1:], outputCol="point"
    ).transform(ticker_stats)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    # An initialisation occasionally leaves a cluster empty; retrying with another seed fixes it.
    for seed in range(1, max_attempts + 1):
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=max_iterations,
            tol=5e-3,
            seed=seed,
        )
        model = kmeans.fit(scaled)
        sizes = model.summary.clusterSizes
        iterations = model.summary.numIter
        if all(sizes) and iterations < max_iterations:
            break
    else:
        logger.warning(
            "k-means did not settle: sizes %s after %d iterations", sizes, iterations
        )
    return model.transform(scaled).select(
        *ticker_stats.columns, F.col("prediction").alias("cluster")
    )


def impute_sectors(raw: DataFrame, min_returns: int = 40) -> DataFrame:
    """Return each ticker's latest reported sector and the sector with the most similar returns.

    A sector's profile is the sum of its tickers' standardised returns per date. Each ticker is
    excluded from its own sector's profile (leave-one-out), so its label cannot leak into its
    prediction, and a mismatch suggests that the reported sector may be wrong.
    """
    ticker_window = Window.partitionBy("ticker")
    deviation = F.col("daily_return") - F.avg("daily_return").over(ticker_window)
    z_score = F.try_divide(deviation, F.stddev_pop("daily_return").over(ticker_window))
    reported_sectors = raw.filter(F.col("sector") != "").select(
        "ticker", "sector", *CAPTURE_ORDER
    )
    standardised_returns = materialize(
        daily_returns(raw)
        .withColumns({"move": z_score, "returns": F.count("*").over(ticker_window)})
        .filter(F.col("returns") >= min_returns)
        .join(keep_last(reported_sectors, ["ticker"], CAPTURE_ORDER), "ticker", "left")
        .select("ticker", F.col("sector").alias("known_sector"), "ref_date", "move")
        .fillna({"move": 0.0})
    )
    tickers = standardised_returns.select("ticker", "known_sector").distinct()

    # A ticker that shares no date with any labelled ticker falls back to another ticker's sector.
    fallback = F.lit(None).cast("string")
    for ticker, sector in tickers.dropna().orderBy("ticker").take(2):
        fallback = F.when(F.col("ticker") != ticker, sector).otherwise(fallback)

    return tickers.join(
        _find_nearest_sectors(standardised_returns), "ticker", "left"
    ).select(
        "ticker",
        "known_sector",
        F.coalesce("sector", fallback).alias("predicted_sector"),
    )


def _find_nearest_sectors(standardised_returns: DataFrame) -> DataFrame:
    """Return each ticker's nearest sector by cosine similarity to the leave-one-out profiles."""
    profiles = (
        standardised_returns.dropna(subset="known_sector")
        .groupBy(F.col("known_sector").alias("sector"), "ref_date")
        .agg(F.sum("move").alias("total"), F.count("*").alias("members"))
    )
    is_member = F.col("sector").eqNullSafe(F.col("known_sector")).cast("int")
    peer_total = F.col("total") - is_member * F.col("move")
    similarity = F.try_divide(
        F.sum(F.col("move") * peer_total), F.sqrt(F.sum(peer_total * peer_total))
    )
    scores = (
        look_up(standardised_returns, profiles, ["ref_date"])
        .filter(F.col("members") > is_member)
        .groupBy("ticker", "sector")
        .agg(similarity.alias("likeness"))
    )
    return keep_last(scores, ["ticker"], ["likeness"]).drop("likeness")
