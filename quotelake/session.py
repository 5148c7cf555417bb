"""Spark configuration. The library works with any session; the CLI builds its own here."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a SparkSession configured with the default settings and any ``overrides``."""
    conf = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("quotelake").config(map=conf).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def parallel_write_settings(spark: SparkSession) -> AbstractContextManager:
    """Stop AQE coalescing a small write to one task, since directory count dominates its cost."""
    return setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")


def parallel_listing_settings(spark: SparkSession) -> AbstractContextManager:
    """Run partition discovery with one task per core instead of one task per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
