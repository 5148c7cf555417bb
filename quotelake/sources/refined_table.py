"""The refined table: one row per day and ticker, partitioned by day on disk and in the catalog."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import batched
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake.schema import (
    LONG,
    REFINED_DATE_COLUMNS,
    REFINED_QUOTES,
    TEXT,
    TIMESTAMP,
    Day,
    build_schema,
)
from quotelake.sources.catalog import (
    PARTITIONS_PER_STATEMENT,
    CatalogTable,
    build_partition_clause,
)
from quotelake.sources.folders import PartitionedFolder, parse_partition

# Columns a table may store in addition to the fourteen refined columns: volume (null in SQL unless
# stored) and lineage columns (not exposed in SQL).
OPTIONAL_COLUMNS = build_schema(
    volume=TEXT,
    source=TEXT,
    captured_at=TIMESTAMP,
    file_id=LONG,
    received_at=TIMESTAMP,
    delivery_id=LONG,
)
_OPTIONAL_COLUMNS_PROPERTY = "quotelake.kept_columns"
_BY_DAY = "_by_day"


def to_day_partition(snapshot_date: date) -> Day:
    """Convert a date to zero-padded (year, month, day) partition values."""
    return tuple(snapshot_date.isoformat().split("-"))


class RefinedTable:
    """An existing refined table, looked up by name in the catalog.

    Writing a partition and registering it are separate steps. Jobs read *stored* rows directly
    from the files; SQL users see only *published* rows, those in registered partitions.

    Spark lists partition columns last, which would put the date after the ticker. ``name`` is
    therefore a view with the published column order, over the external table ``<name>_by_day``.
    """

    def __init__(self, spark: SparkSession, database: str, name: str):
        self.spark = spark
        self.view = CatalogTable(spark, database, name)
        base_table = CatalogTable(spark, database, name + _BY_DAY)
        self.catalog = base_table if base_table.exists() else self.view
        metadata = self.catalog.describe()
        if tuple(metadata.get("partition_columns", ())) != REFINED_DATE_COLUMNS:
            raise ValueError(f"{self.catalog.sql_name} is not partitioned by day alone")
        extra_columns = (
            metadata.get("table_properties", {})
            .get(_OPTIONAL_COLUMNS_PROPERTY, "")
            .split()
        )
        schema = StructType(
            [*REFINED_QUOTES, *(OPTIONAL_COLUMNS[column] for column in extra_columns)]
        )
        self.files = PartitionedFolder(
            spark, metadata["location"], schema, REFINED_DATE_COLUMNS
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        database: str,
        name: str,
        location: str,
        extra_columns: Sequence[str] = (),
    ) -> Self:
        """Open the table, creating it at ``location`` if it does not exist.

        A new table registers any partitions already at that location. ``extra_columns`` selects
        which ``OPTIONAL_COLUMNS`` it stores.
        """
        if not set(extra_columns) <= set(OPTIONAL_COLUMNS.names):
            raise ValueError(
                f"a table can only keep {', '.join(OPTIONAL_COLUMNS.names)}"
            )
        view, base_table = (
            CatalogTable(spark, database, table_name)
            for table_name in (name, name + _BY_DAY)
        )
        if view.exists():
            return cls(spark, database, name)
        base_table.create(
            location,
            REFINED_DATE_COLUMNS,
            {_OPTIONAL_COLUMNS_PROPERTY: " ".join(extra_columns)},
        )
        base_table.publish_as(view)
        table = cls(spark, database, name)
        if days := table.stored_days():
            table.register(days)
        return table

    def keeping(self, column: str) -> Self:
        """Enable an optional column and return the updated table. Older files read it as null."""
        all_columns = *self.files.schema.names, column
        extra_columns = [name for name in OPTIONAL_COLUMNS.names if name in all_columns]
        self.catalog.set_property(_OPTIONAL_COLUMNS_PROPERTY, " ".join(extra_columns))
        return type(self)(self.spark, self.view.database, self.view.name)

    def stored_days(self) -> list[Day]:
        """List the day partitions that contain data, registered or not, in ascending order."""
        return self.files.partitions()

    def registered_days(self) -> list[Day]:
        """List the day partitions registered in the catalog, in ascending order."""
        return sorted(
            parse_partition(row[0]) for row in self.catalog.partitions().collect()
        )

    def stored(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read rows directly from the files, optionally limited to ``days``."""
        return self.files.read(days)

    def published(self) -> DataFrame:
        """Read the rows visible to SQL users through the catalog."""
        return self.view.query().fillna("", REFINED_DATE_COLUMNS)

    def register(self, days: Iterable[Day]) -> list[Day]:
        """Register ``days`` in the catalog, refresh the table and return the newly added days.

        Days are registered in order, so a failure leaves no gap before the latest registered one.
        """
        new_days = sorted(set(days) - set(self.registered_days()))
        for batch in batched(new_days, PARTITIONS_PER_STATEMENT):
            self.catalog.add_partitions(
                [build_partition_clause(REFINED_DATE_COLUMNS, day) for day in batch]
            )
        self.catalog.refresh()
        return new_days

    def publish(self, refined_df: DataFrame) -> list[Day]:
        """Overwrite the day partitions present in ``refined_df`` and register them."""
        self.recover()
        days = self.files.replace(refined_df)
        self.register(days)
        return days

    def recover(self) -> None:
        """Complete any interrupted partition rewrite and register the recovered days."""
        if days := self.files.recover():
            self.register(days)
