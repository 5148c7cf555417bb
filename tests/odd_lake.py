"""Generate a small test data lake with a high proportion of edge cases.

All data is synthetic, including the deliberately malformed strings.
"""

import json
import math
import random
from datetime import datetime, timedelta
from urllib.parse import quote_plus

from quotelake.schema import ATTRIBUTES, NUMERIC_ATTRIBUTES, REFINED_KEY
from tests.builders import (
    parse_timestamp,
    make_message,
    make_quote,
    make_refined_row,
    write_file,
)

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
TICKERS = [
    "ZESAVO11",
    *(f"T{n}3" for n in range(10)),
    "t03",
    "T03 ",
    "None",
    "A/B",
    "",
    "Ａ",
    "🌱",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
EDGE_CASE_NUMERIC_STRINGS = [
    "",
    "1,5",
    "2d",
    "NaN",
    "-Inf",
    "INFINITY",
    " 7.5 ",
    "+.5e1",
    "1_0",
    "\t3",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "{ }",
    "<html>",
    '{"open":1',
    '{"open":1} x',
    "{'a':1}",
]


def write_edge_case_lake(output_dir, seed=7):
    rng = random.Random(seed)
    raw_quotes = _make_raw_quotes(rng)
    landed_files = _make_landed_files(rng, raw_quotes)
    refined_quotes = _make_refined_quotes(rng)
    tables = {
        "symbols": _make_symbols(rng),
        "extraction_runs": _make_runs(),
        "provider_replies": _make_replies(rng),
        "quote_attributes": _make_attributes(rng),
        "raw_quotes": _add_duplicates(rng, raw_quotes),
        "text_quotes": _add_duplicates(rng, _make_text_quotes(rng, raw_quotes)),
        "landed_files": landed_files,
        "notifications": _make_notifications(rng, landed_files),
        "refined_quotes": refined_quotes,
        "catalog_partitions": _make_partition_entries(rng, refined_quotes),
    }
    for name, rows in tables.items():
        write_file(output_dir / f"{name}.parquet", name, rng.sample(rows, len(rows)))


def _maybe_edge_case(rng, default, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 8)


def _make_raw_quotes(rng):
    offsets = sorted({0, 1, 4, *rng.sample(range(5, 140), 66)})
    prices = {ticker: rng.choice([8.0, 16.0]) for ticker in TICKERS}
    rows, file_ids = [], iter(rng.sample(range(-50, 1000), 1000))
    for offset in offsets:
        day = datetime(2025, 1, 3) + timedelta(days=offset)
        for ticker in TICKERS:
            step = 0 if ticker == "T03" else rng.choice([-0.25, 0, 0.25, 0.5])
            prices[ticker] = max(prices[ticker] + step, 2.0) / (
                2 if offset == offsets[30] else 1
            )
        for time_of_day in ("00:00", "00:00", "23:59:59.999999"):
            captured_at, file_id = parse_timestamp(
                f"{day:%Y-%m-%d} {time_of_day}"
            ), next(file_ids)
            probability = 0.8 if time_of_day == "00:00" else 0.1
            captured_tickers = [
                t for t in TICKERS if t == "ZESAVO11" or rng.random() < probability
            ]
            rows += [
                _make_random_quote(rng, t, captured_at, file_id, prices[t])
                for t in captured_tickers
            ]
    return [
        row for row in rows if row["ticker"] != "T93" or row["captured_at"].month == 2
    ]


def _make_random_quote(rng, ticker, captured_at, file_id, price):
    ticker_index = TICKERS.index(ticker)
    return make_quote(
        ticker,
        captured_at,
        _maybe_edge_case(rng, price, [*EDGE_CASE_NUMBERS, price * 100], 0.04),
        file_id,
        longName=_maybe_edge_case(
            rng,
            f"Firm {ticker_index // 2}",
            [None, "", f"Group {(ticker_index + 1) // 5}"],
        ),
        sector=_maybe_edge_case(
            rng, ["Ores", "ALL", "Açúcar"][ticker_index % 3], [None, "", "None", "ORES"]
        ),
        marketCap=_maybe_edge_case(
            rng, 64.0 * (1 + ticker_index % 4) ** 4, EDGE_CASE_NUMBERS
        ),
        volume=_maybe_edge_case(
            rng, rng.choice([100, 100, 200]), [None, -5, 0, 300, 2**40]
        ),
        quoteType=_maybe_edge_case(rng, "EQUITY", [None, "ETF", "ALL"]),
        open=_maybe_edge_case(rng, price - 0.25, EDGE_CASE_NUMBERS),
        dayLow=_maybe_edge_case(
            rng, price - 0.5, [*EDGE_CASE_NUMBERS, price + 1, price + 0.25]
        ),
        dayHigh=_maybe_edge_case(rng, price + 0.5, EDGE_CASE_NUMBERS),
    )


def _make_text_quotes(rng, raw_quotes):
    rows = []
    for row_no, row in enumerate(raw_quotes[100:400]):
        numeric_strings = {
            name: _maybe_edge_case(rng, str(row[name]), EDGE_CASE_NUMERIC_STRINGS, 0.3)
            for name in NUMERIC_ATTRIBUTES
        }
        overrides = {
            "ticker": _maybe_edge_case(rng, row["ticker"], [None, "T13", "NEW3"]),
            "volume": str(row["volume"]),
            "captured_at": row["captured_at"]
            + timedelta(days=_maybe_edge_case(rng, 0, [1])),
            "dayLow": _maybe_edge_case(rng, numeric_strings["dayLow"], [None]),
            "row_no": row_no,
        }
        rows.append(row | numeric_strings | overrides)
    return rows


def _make_landed_files(rng, raw_quotes):
    rows = []
    for file_id, captured_at in sorted(
        {(row["file_id"], row["captured_at"]) for row in raw_quotes}
    ):
        edge_case_paths = [
            f"year={captured_at.year}/month={captured_at.month}/holiday=0/day={captured_at.day}=bis",
            f"{captured_at:year=%Y/month=%m/day=%d}/year=1999",
            "year=2025/month=02/day=30",
            "year=25/month=01/day=",
            "inbox",
        ]
        partition_path = _maybe_edge_case(
            rng, f"{captured_at:year=%Y/month=%m/day=%d}", edge_case_paths, 0.3
        )
        feed = rng.choice(["raw/a", "raw/mesa três+100%", "other/b"])
        uri = f"s3://{feed}/{partition_path}/tickers_data_{captured_at:%Y%m%d_%H%M%S}.parquet"
        uri = _maybe_edge_case(
            rng, uri, ["s3://raw/year=2025/month=1/day=9/same.parquet", "bare"], 0.3
        )
        landed_at = captured_at + timedelta(
            seconds=rng.choice([-1, 0, 0.25, 600, 600.000001, 90000])
        )
        size = _maybe_edge_case(rng, 10, [None])
        if rng.random() < 0.9:
            rows.append(
                dict(file_id=file_id, uri=uri, landed_at=landed_at, size_bytes=size)
            )
    return rows


def _make_notifications(rng, landed_files):
    rows = []
    for file in landed_files:
        bucket, _, key = file["uri"].removeprefix("s3://").partition("/")
        key = quote_plus(key, safe="/")
        event_time = file["landed_at"].isoformat()
        edge_case_bodies = [
            *EDGE_CASE_BODIES,
            '{"Records":[]}',
            '{"Records":{}}',
            '{"Records":[7,null,"x"]}',
            make_message(key, bucket=bucket).replace("Records", "records"),
            make_message(key, bucket=bucket)[:-1],
            make_message(None, key, key, bucket=bucket, event_time="yesterday"),
            make_message(17, key, bucket=bucket, event_time=None),
            make_message("100%+%zz%2b%E7o%c3%a7", key, bucket=bucket),
        ]
        for _ in range(rng.choice([0, 1, 1, 1, 3])):
            delay = timedelta(
                seconds=rng.choice([-1, 0, 0, 1.5, 900, 900.000001, 90000])
            )
            body = _maybe_edge_case(
                rng,
                make_message(key, bucket=bucket, event_time=event_time),
                edge_case_bodies,
                0.3,
            )
            received_at = file["landed_at"] + delay
            rows.append(
                {"delivery_id": len(rows), "received_at": received_at, "body": body}
            )
    return rows


def _make_refined_quotes(rng):
    edge_case_days = ["2024/12/5", "2024/9/9", "2024/02/30", "2024//a b'=%"]
    days = [*edge_case_days, "2024/12/05", "2025/01/02", "2025/01/04"]
    return [
        make_refined_row(
            day,
            ticker,
            _maybe_edge_case(rng, rng.choice([8.0, 8.5]), EDGE_CASE_NUMBERS, 0.2),
            rng.choice([0.0, 0.5, -0.5, math.nan, math.inf]),
        )
        for day in days
        for ticker in [*TICKERS, "GONE3", ".."]
        if rng.random() < 0.8
    ]


def _make_partition_entries(rng, refined_quotes):
    keys = [
        tuple(row[name] for name in REFINED_KEY)
        for row in refined_quotes
        if rng.random() < 0.7
    ]
    keys += [
        ("2024", "12", "26", "T13"),
        ("2026", None, None, None),
        ("2025", "01", "02", None),
    ]
    return [
        dict(zip(REFINED_KEY, key, strict=True))
        | {
            "location": _maybe_edge_case(
                rng, _catalog_location(key), [None, "elsewhere/"]
            )
        }
        for key in keys
    ]


def _catalog_location(partition_key):
    return f"s3://quotes-refined.example/daily/{'/'.join(map(str, partition_key))}/"


def _make_symbols(rng):
    tickers = [*TICKERS, None, "T13.SA", "T.S.SAA", "UNKNOWN3"]
    return [
        {"ticker": t, "list_id": n}
        for n in range(4)
        for t in rng.choices(tickers, k=20)
    ]


def _make_runs():
    start_times = [
        "06-07 12:00",
        "06-06 12:00",
        "06-07 12:00",
        "06-10 12:00",
        "06-12 00:00:00.5",
    ]
    return [
        {"run_id": n, "started_at": parse_timestamp(f"2025-{start}")}
        for n, start in enumerate(start_times)
    ]


def _make_replies(rng):
    rows = []
    for reply_id in range(600):
        edge_case_values = [None, "12.5", "7", "N/A", {}, [1, {"open": 2}], True]
        payload = {
            name: _maybe_edge_case(rng, rng.randint(1, 40), edge_case_values, 0.3)
            for name in rng.sample([*NUMERIC_ATTRIBUTES, "volume", "Open"], 5)
        }
        payload["sector"] = rng.choice(['A "quoted", {odd}\\ text', "Açúcar 🌱", None])
        run_id = rng.randrange(6)
        body = _maybe_edge_case(
            rng, json.dumps(payload, separators=(",", ":")), EDGE_CASE_BODIES, 0.5
        )
        rows.append(
            {
                "reply_id": reply_id,
                "run_id": run_id,
                "symbol": rng.choice([*TICKERS, "T13.SA", *["ZESAVO11"] * 8]) + ".SA",
                "received_at": parse_timestamp("2025-06-06 23:50")
                + timedelta(seconds=rng.randrange(40) * 30),
                "error": rng.choice([None, None, "429 slow down", "503"]),
                "body": None if run_id == 3 else body,
            }
        )
    return rows


def _make_attributes(rng):
    rows = [
        {
            "batch_id": batch_id,
            "pos": pos,
            "symbol": rng.choice(["A3.SA", "A3.SA.SA", "A3", "XYSA4.SA", "a3.SA"]),
            "attribute": rng.choice([*ATTRIBUTES, "Open", None]),
            "value": rng.choice([None, "", str(pos)]),
        }
        for batch_id in range(5)
        for pos in range(4**batch_id)
    ]
    return _add_duplicates(rng, rows)
