"""Expressions for building and parsing raw object URIs and refined partition paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.dates import date_from_parts
from quotelake.schema import RAW_DATE_COLUMNS, REFINED_KEY

OBJECT_SCHEME = "s3://"

# Path of a capture relative to its feed directory. Format arguments run from year to second.
_LANDING_PATH_FORMAT = (
    "year=%1$04d/month=%2$02d/day=%3$02d/"
    "tickers_data_%1$04d%2$02d%3$02d_%4$02d%5$02d%6$02d.parquet"
)
_FILE_TIMESTAMP_PATTERN = r"^tickers_data_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d).*"


def _split_bucket_and_key(uri: Column) -> Column:
    return F.split(F.replace(uri, F.lit(OBJECT_SCHEME), F.lit("")), "/", 2)


def bucket_of(uri: Column) -> Column:
    """Return the bucket of an object URI."""
    return F.get(_split_bucket_and_key(uri), 0)


def key_of(uri: Column) -> Column:
    """Return the key of an object URI, or null if the URI contains only a bucket."""
    return F.get(_split_bucket_and_key(uri), 1)


def mirrored_below(root: str, uri: Column) -> Column:
    """Map an object URI to ``root/bucket/key``, escaping ".." to prevent path traversal."""
    path = F.substring(uri, len(OBJECT_SCHEME), F.length(uri))
    sanitized_path = F.regexp_replace(path, r"/\.\.(?=/|\z)", "/%2E%2E")
    return F.concat(F.lit(root.removesuffix("/")), sanitized_path)


def extract_partition_value(path: Column, name: str) -> Column:
    """Return the first ``name=value`` segment's value, up to any second "=", or null if absent."""
    absolute_path = F.concat(F.lit("/"), path)
    marker = f"/{name}="
    return F.when(
        absolute_path.contains(marker),
        F.regexp_extract(absolute_path, f"{marker}([^/=]*)", 1),
    )


def path_date(path: Column) -> Column:
    """Return the date from a path's year, month and day partitions; null if missing or invalid."""
    return date_from_parts(
        *(extract_partition_value(path, name) for name in RAW_DATE_COLUMNS)
    )


def landing_path(captured_at: Column) -> Column:
    """Build the date partition path and timestamped file name for a capture."""
    extractors = (F.year, F.month, F.day, F.hour, F.minute, F.second)
    return F.format_string(
        _LANDING_PATH_FORMAT, *(extract(captured_at) for extract in extractors)
    )


def stamped_time(file_name: Column) -> Column:
    """Parse the capture timestamp from a ``landing_path`` file name; null for other names."""
    text = F.regexp_replace(file_name, _FILE_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(
        file_name.rlike(_FILE_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def positional_partition_path() -> Column:
    """Build a refined row's partition path in the positional layout: ``YEAR/MONTH/DAY/TICKER/``."""
    return F.concat_ws("/", *REFINED_KEY, F.lit(""))


def partition_location(root: str) -> Column:
    """Build a refined row's positional partition path under ``root`` (trailing slash optional)."""
    return F.concat(F.lit(root.removesuffix("/") + "/"), positional_partition_path())


def url_decoded(text: Column) -> Column:
    """Decode a form-encoded string without failing on malformed input.

    A "%" that does not start a valid escape is preserved, and invalid UTF-8 bytes become U+FFFD.
    """
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Unicode recommends one U+FFFD per byte of an encoded surrogate; Java emits one for all three.
    return F.url_decode(
        F.regexp_replace(escaped, "%[Ee][Dd](?=%[ABab][0-9A-Fa-f])", "%FF")
    )
