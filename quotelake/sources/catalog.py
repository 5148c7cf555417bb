"""SQL catalog metadata for the refined data: table definition, location and partitions."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.filesystem import FileSystem
from quotelake.sources.folders import HIVE_DEFAULT_PARTITION

# Columns exposed to SQL users, in order, as (name, type, comment).
PUBLISHED_COLUMNS = (
    ("nome_completo", "string", "Name of the company or fund"),
    ("setor", "string", "Sector"),
    ("capitalizao_mercado", "double", "Market capitalisation"),
    ("volume", "string", "Shares traded; null unless the table keeps volumes"),
    ("tipo_acao", "string", "Kind of asset"),
    ("preco_mercado", "double", "Last price"),
    ("abertura", "double", "Opening price"),
    ("minimo_dia", "double", "Lowest price of the day"),
    ("maximo_dia", "double", "Highest price of the day"),
    ("delta_variacao_do_dia", "double", "Highest minus lowest price"),
    (
        "delta_variacao_dia_anterior",
        "double",
        "Price minus the price in the baseline snapshot",
    ),
    ("dat_ano_rffc", "string", "Year of the snapshot"),
    ("dat_mes_rffc", "string", "Month of the snapshot"),
    ("dat_dia_rffc", "string", "Day of the snapshot"),
    ("ticker", "string", "Trading code without the exchange suffix"),
)
PUBLISHED_NAMES = tuple(name for name, _, _ in PUBLISHED_COLUMNS)

PARTITIONS_PER_STATEMENT = 100


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def build_partition_clause(
    columns: Sequence[str], values: Sequence[str], location: str | None = None
) -> str:
    """Build a SQL ``PARTITION`` clause, with an optional ``LOCATION`` for a non-default path."""
    pairs = zip(columns, values, strict=True)
    spec = ", ".join(
        f"{column} = {_quote_literal(value or HIVE_DEFAULT_PARTITION)}"
        for column, value in pairs
    )
    return f"PARTITION ({spec})" + (
        "" if location is None else f" LOCATION {_quote_literal(location)}"
    )


@dataclass(frozen=True)
class CatalogTable:
    """An external Parquet table with the published columns."""

    spark: SparkSession
    database: str
    name: str

    @property
    def sql_name(self) -> str:
        """The quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.name)}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name)

    def create(
        self,
        location: str,
        partition_by: Sequence[str],
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create the database and the table if they do not exist."""
        column_defs = (
            f"{name} {sql_type} COMMENT {_quote_literal(comment)}"
            for name, sql_type, comment in PUBLISHED_COLUMNS
        )
        properties = {"classification": "parquet", **(properties or {})}
        assignments = (
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )
        fs = FileSystem(self.spark, location)
        fs.make_folder(location)
        location = fs.qualified(location)
        parent = location.rpartition("/")[0]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} "
            f"LOCATION {_quote_literal(parent + '/')}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({', '.join(column_defs)}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {_quote_literal(location)} "
            f"TBLPROPERTIES ({', '.join(assignments)})"
        )

    def publish_as(self, view: "CatalogTable") -> None:
        """Create a view of this table's published columns, in order, if it does not exist."""
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view.sql_name} AS {self._selection()}"
        )

    def set_property(self, key: str, value: str) -> None:
        """Set a table property."""
        assignment = f"{_quote_literal(key)} = {_quote_literal(value)}"
        self.spark.sql(f"ALTER TABLE {self.sql_name} SET TBLPROPERTIES ({assignment})")

    def describe(self) -> dict:
        """Return the table's catalog metadata, including ``location`` and ``table_properties``."""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.sql_name} AS JSON").first()[0]
        )

    def partitions(self) -> DataFrame:
        """Return one ``name=value/name=value`` row per registered partition."""
        return self.spark.sql(f"SHOW PARTITIONS {self.sql_name}")

    def add_partitions(self, clauses: Sequence[str]) -> None:
        """Register partitions from ``build_partition_clause`` clauses, skipping existing ones."""
        self.spark.sql(
            f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {' '.join(clauses)}"
        )

    def refresh(self) -> None:
        """Invalidate the session's cached file listing after the table's files change."""
        self.spark.catalog.refreshTable(self.sql_name)

    def query(self) -> DataFrame:
        """Read the published columns of the registered partitions, as exposed to SQL users."""
        return self.spark.sql(self._selection())

    def _selection(self) -> str:
        return f"SELECT {', '.join(PUBLISHED_NAMES)} FROM {self.sql_name}"
