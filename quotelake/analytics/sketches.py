"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quotelake.functions.dates import capture_date
from quotelake.functions.numeric import is_positive
from quotelake.functions.text import ALL, fill_null_text
from quotelake.operators.daily import daily_returns
from quotelake.schema import DATE, TEXT, build_schema

# A theta sketch of 2**14 hashes is exact up to that many tickers, with a relative standard error
# of 0.8% above that. Unlike HyperLogLog, it gives an estimate that is independent of row order.
_SKETCH_BITS = 14
_SKETCH_SCHEMA = build_schema(ref_date=DATE, sector=TEXT, sketch=BinaryType())


class TickerSketches:
    """Persisted theta sketches of tickers with a valid price, per capture date and sector."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def add(self, raw_df: DataFrame) -> None:
        """Append sketches for a batch of raw quotes.

        Sketches have set semantics, so adding the same quotes again does not change the estimates.
        """
        (
            raw_df.filter(is_positive(F.col("regularMarketPrice")))
            .groupBy(
                capture_date().alias("ref_date"),
                fill_null_text("sector").alias("sector"),
            )
            .agg(F.theta_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS).alias("sketch"))
            .write.mode("append")
            .parquet(self.location)
        )

    def distinct_tickers(self) -> DataFrame:
        """Estimate distinct tickers per sector and month, per sector, per month and in total."""
        sketches = self.spark.read.schema(_SKETCH_SCHEMA).parquet(self.location)
        estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS))
        has_sector = F.col("sector").isNotNull()
        has_month = F.col("month").isNotNull()
        level = (
            F.when(has_sector & has_month, "sector_month")
            .when(has_sector, "sector")
            .when(has_month, "month")
            .otherwise("total")
        )
        return (
            sketches.withColumn("month", F.date_format("ref_date", "yyyy-MM"))
            .cube("sector", "month")
            .agg(estimate.alias("tickers"))
            .select(level.alias("level"), "sector", "month", "tickers")
            .fillna(ALL)
        )


def estimate_return_quantiles(
    raw_df: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate daily return percentiles per sector.

    The relative rank error is approximately ``1 / accuracy``.
    """
    quantiles = [percent / 100 for percent in percentiles]
    return (
        daily_returns(raw_df, "sector")
        .groupBy(fill_null_text("sector").alias("sector"))
        .agg(
            F.count("*").alias("return_count"),
            F.lit(list(percentiles)).alias("percent"),
            F.percentile_approx("daily_return", quantiles, accuracy).alias("estimate"),
        )
        .select("sector", "return_count", F.inline(F.arrays_zip("percent", "estimate")))
        .select("sector", "percent", "return_count", "estimate")
    )
