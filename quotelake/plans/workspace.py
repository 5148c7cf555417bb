"""Isolated output locations for the jobs that plans run."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.dates import date_from_parts
from quotelake.schema import (
    DAY_RANGE,
    PRICE,
    PRICE_CHANGE,
    REFINED_DATE_COLUMNS,
    REFINED_QUOTES,
)
from quotelake.sources.refined_table import RefinedTable
from quotelake.sources.scratch import new_scratch_path


class Workspace:
    """A new scratch directory on the cluster's shared storage, with a unique database name."""

    table_name = "daily_quotes"

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_scratch_path(spark, label)
        self.database = f"quotelake_{uuid4().hex}"

    def path(self, name: str) -> str:
        """Return the path of a workspace subdirectory."""
        return f"{self.root}/{name}"

    def table(self, keep: Sequence[str] = ()) -> RefinedTable:
        """Create the workspace's refined table, initially empty."""
        location = self.path(self.table_name)
        return RefinedTable.create(
            self.spark, self.database, self.table_name, location, keep
        )


def read_published_table(table: RefinedTable) -> DataFrame:
    """Read the table by its catalog name and select the fourteen refined columns."""
    return table.published().select(REFINED_QUOTES.names)


def price_report(refined: DataFrame, *columns: str) -> DataFrame:
    """Select date, ticker, ``columns``, price, day range and price change from refined rows."""
    ref_date = date_from_parts(*REFINED_DATE_COLUMNS).alias("ref_date")
    return refined.select(ref_date, "ticker", *columns, PRICE, DAY_RANGE, PRICE_CHANGE)
