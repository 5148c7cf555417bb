"""Test column expressions against known cases and Python's standard library parsers."""

import json
import math
from datetime import date
from urllib.parse import unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.functions import dates, numeric, paths, symbols
from quotelake.session import setting
from tests.builders import parse_timestamp, evaluate

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

CASES = {
    numeric.parse_number: {
        "1.5": 1.5,
        "1e3": 1000.0,
        " +9.10 ": 9.1,
        ".5": 0.5,
        "-INF": -math.inf,
        "Infinity": math.inf,
        **dict.fromkeys(
            ["1,5", "N/A", "", "NaN", "2d", "2f", "0x1p3", "1_000", "1\n", "٣", None]
        ),
    },
    numeric.parse_decimal: {"-2.5E-1": -0.25, "inf": None},
    numeric.parse_brazilian_number: {
        "1.234.567,50": 1234567.5,
        " R$ -9,1 ": -9.1,
        "R$ 9.10": 9.1,
        **dict.fromkeys(["R$ 1.234", "12.34,5", "1,234.50", "R$", None]),
    },
    numeric.parse_integer: {"-12": -12, "12.0": None, "1e3": None, "9" * 19: None},
    symbols.to_symbol: {"AAAA3": "AAAA3.SA", "A.SA": "A.SA.SA", "": ".SA", None: None},
    symbols.to_ticker: {
        "XYSA4.SA": "XYSA4",
        "A.SA.SA": "A",
        "a.sa": "a.sa",
        ".S.SAA": ".SA",
    },
    paths.bucket_of: {"s3://raw/a/b": "raw", "s3://s3://raw": "raw", "/a": ""},
    paths.key_of: {"s3://raw/a/b": "a/b", "s3://raw/": "", "s3://raw": None},
    paths.path_date: {
        "year=2025/month=9/day=3": date(2025, 9, 3),
        "s3://b/holiday=0/day=07=bis/month=01/year=2025/year=1999/f": date(2025, 1, 7),
        "s3://b/year=2025/month=02/day=30/f": None,
        "s3://b/year=25/month=02/day=03/f": None,
        "s3://b/year=0000/month=02/day=03/f": None,
        "s3://b/year=2025/month=02/f": None,
    },
    paths.stamped_time: {
        "tickers_data_20250103_170509.parquet": parse_timestamp("2025-01-03 17:05:09"),
        "tickers_data_20251303_170509.parquet": None,
        "2025-01-03": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_cases(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases), strict=True)) == cases


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_timestamps = [parse_timestamp("2025-03-09 02:30:59.9")]
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        path = evaluate(spark, paths.landing_path, dst_gap_timestamps, "timestamp_ntz")
        hour = evaluate(spark, dates.start_of_hour, dst_gap_timestamps, "timestamp_ntz")
    assert path == ["year=2025/month=03/day=09/tickers_data_20250309_023059.parquet"]
    assert hour == [parse_timestamp("2025-03-09 02:00")]


url_pieces = st.sampled_from(
    "% + a é 🌱 %2B %3d %25 %C3 %A7 %E2 %82 %ED %A0 %F0 %9F %FF %C0 %-1".split()
)


@few_large_examples
@given(
    st.lists(st.lists(url_pieces, max_size=6).map("".join), min_size=100, max_size=100)
)
def test_url_decoding_matches_urllib(spark, texts):
    assert evaluate(spark, paths.url_decoded, texts) == [
        unquote_plus(text) for text in texts
    ]


tricky_text = st.text('ab",:{}[]\\ \né🌱', max_size=5)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | tricky_text,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(tricky_text, children, max_size=3),
    max_leaves=5,
)
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}
