"""Schemas of the data lake tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_columns(
    present: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` for ``source`` if any required column is missing."""
    missing = sorted(set(required) - set(present))
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


# The nine quote attributes in a payload, keyed by the provider's case-sensitive field names.
ATTRIBUTES = {
    "longName": TEXT,
    "sector": TEXT,
    "marketCap": DOUBLE,
    "volume": LONG,
    "quoteType": TEXT,
    "regularMarketPrice": DOUBLE,
    "open": DOUBLE,
    "dayLow": DOUBLE,
    "dayHigh": DOUBLE,
}
NUMERIC_ATTRIBUTES = [
    name for name, data_type in ATTRIBUTES.items() if data_type == DOUBLE
]

# Maps provider attributes to the refined table's column names, as exposed to SQL users.
REFINED_NAMES = {
    "longName": "nome_completo",
    "sector": "setor",
    "marketCap": "capitalizao_mercado",
    "quoteType": "tipo_acao",
    "regularMarketPrice": "preco_mercado",
    "open": "abertura",
    "dayLow": "minimo_dia",
    "dayHigh": "maximo_dia",
}
PRICE = "preco_mercado"
PRICE_CHANGE = "delta_variacao_dia_anterior"
DAY_RANGE = "delta_variacao_do_dia"

# Year, month and day partition columns (strings) of the raw zone and the refined table.
RAW_DATE_COLUMNS = ("year", "month", "day")
REFINED_DATE_COLUMNS = ("dat_ano_rffc", "dat_mes_rffc", "dat_dia_rffc")
REFINED_KEY = (*REFINED_DATE_COLUMNS, "ticker")

# Date partition values. They sort lexicographically, and some from legacy loads lack zero padding.
Day = tuple[str, str, str]

# Sort key for a ticker's captures; the greatest value identifies the latest capture.
CAPTURE_ORDER = ("captured_at", "file_id")

QUOTE_COLUMNS = ("ticker", *ATTRIBUTES)

RAW_QUOTES = build_schema(
    ticker=TEXT, **ATTRIBUTES, captured_at=TIMESTAMP, file_id=LONG
)

REFINED_QUOTES = build_schema(
    **{name: ATTRIBUTES[attribute] for attribute, name in REFINED_NAMES.items()},
    **{PRICE_CHANGE: DOUBLE, DAY_RANGE: DOUBLE},
    **dict.fromkeys(REFINED_KEY, TEXT),
)

PARTITION_ENTRIES = build_schema(**dict.fromkeys(REFINED_KEY, TEXT), location=TEXT)

TABLES = {
    "symbols": build_schema(ticker=TEXT, list_id=LONG),
    "extraction_runs": build_schema(run_id=LONG, started_at=TIMESTAMP, dt_ref=TEXT),
    "provider_replies": build_schema(
        reply_id=LONG,
        run_id=LONG,
        symbol=TEXT,
        received_at=TIMESTAMP,
        error=TEXT,
        body=TEXT,
    ),
    "quote_attributes": build_schema(
        batch_id=LONG, pos=INT, symbol=TEXT, attribute=TEXT, value=TEXT
    ),
    "raw_quotes": RAW_QUOTES,
    "text_quotes": build_schema(
        **dict.fromkeys(QUOTE_COLUMNS, TEXT),
        captured_at=TIMESTAMP,
        file_id=LONG,
        row_no=INT,
    ),
    "landed_files": build_schema(
        file_id=LONG, uri=TEXT, landed_at=TIMESTAMP, size_bytes=LONG
    ),
    "notifications": build_schema(delivery_id=LONG, received_at=TIMESTAMP, body=TEXT),
    "refined_quotes": REFINED_QUOTES,
    "catalog_partitions": PARTITION_ENTRIES,
}
