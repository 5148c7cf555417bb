"""Builders for small test inputs. All tickers, companies and addresses are fictional."""

import json
import os
import time
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake.schema import QUOTE_COLUMNS, REFINED_KEY, TABLES


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def make_quote(ticker, captured_at, price, file_id=None, **attributes):
    """Build a raw quote. By default, ``file_id`` is derived from the capture time."""
    timestamp = (
        parse_timestamp(captured_at) if isinstance(captured_at, str) else captured_at
    )
    file_id = int(f"{timestamp:%m%d%H%M%S}") if file_id is None else file_id
    row = {
        "ticker": ticker,
        "captured_at": timestamp,
        "file_id": file_id,
        "regularMarketPrice": price,
    }
    return row | attributes


def make_refined_row(day, ticker, price, change=0.0):
    """Build a refined table row. ``day`` has the format "year/month/day"."""
    text_defaults = dict.fromkeys(["nome_completo", "setor", "tipo_acao"], "None")
    keys = dict(zip(REFINED_KEY, [*day.split("/"), ticker], strict=True))
    return (
        text_defaults
        | keys
        | {"preco_mercado": price, "delta_variacao_dia_anterior": change}
    )


def make_message(*keys, bucket="raw", event_time="2025-01-03T12:00:00.000Z"):
    """Build an S3 ObjectCreated message body with one record per encoded key."""
    records = [
        {
            "eventTime": event_time,
            "eventName": "ObjectCreated:Put",
            "s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": 10}},
        }
        for key in keys
    ]
    return json.dumps({"Records": records})


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_file(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_external_file(path, **values):
    """Write a file as an external producer would: ten columns with inferred types."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([dict.fromkeys(QUOTE_COLUMNS) | values]), path)
    return str(path)


def write_corrupt_files(folder):
    """Write two invalid files: one truncated and one missing a column."""
    path = Path(write_external_file(folder / "corrupt.parquet", ticker="BAD3"))
    pq.write_table(
        pq.ParquetFile(path).read().drop_columns("open"), folder / "short.parquet"
    )
    path.write_bytes(path.read_bytes()[:-9])


def backdate(path, days):
    """Backdate a file's timestamps to simulate an old file that has just been moved in."""
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


def list_data_files(location):
    """Map each Parquet file under a local directory to its modification time."""
    root = Path("/" + str(location).removeprefix("file:").lstrip("/"))
    return {
        str(p.relative_to(root)): p.stat().st_mtime_ns for p in root.rglob("*.parquet")
    }


def evaluate(spark, expression, values, value_type="string"):
    """Evaluate ``expression(column)`` for each of ``values``."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {value_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression(df["value"])).collect()]
