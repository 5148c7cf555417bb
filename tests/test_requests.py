"""Tests for loading the objects referenced by notification messages."""

from datetime import date
from functools import partial

from quotelake.functions.paths import mirrored_below
from tests.builders import parse_timestamp, evaluate


def test_uri_mapping_prevents_path_traversal(spark):
    mapped_paths = evaluate(
        spark, partial(mirrored_below, "/lake/"), ["s3://raw/a..b", "s3://../../x/.."]
    )
    assert mapped_paths == ["/lake/raw/a..b", "/lake/%2E%2E/%2E%2E/x/%2E%2E"]
    assert evaluate(spark, partial(mirrored_below, "s3://"), ["s3://raw/a"]) == [
        "s3://raw/a"
    ]
