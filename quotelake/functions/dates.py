"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def capture_date() -> Column:
    """Return the date on which a raw quote was fetched."""
    return F.col("captured_at").cast("date")


def day_parts(moment: Column, column_names: Sequence[str]) -> dict[str, Column]:
    """Map ``column_names`` to a date or timestamp's zero-padded year, month and day strings."""
    year, month, day = column_names
    return {
        year: F.lpad(F.year(moment).cast("string"), 4, "0"),
        month: F.lpad(F.month(moment).cast("string"), 2, "0"),
        day: F.lpad(F.day(moment).cast("string"), 2, "0"),
    }


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string, returning null if invalid. Month and day padding is optional."""
    well_formed = F.regexp_extract(
        text, r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", 0
    )
    return well_formed.try_cast("date")


def date_from_parts(
    year: Column | str, month: Column | str, day: Column | str
) -> Column:
    """Build a date from year, month and day strings using ``parse_date``."""
    return parse_date(F.concat(year, F.lit("-"), month, F.lit("-"), day))


def start_of_hour(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(moment))


def period_number(moment: Column, duration: timedelta) -> Column:
    """Count the whole periods of ``duration`` from the Unix epoch to a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    seconds = F.floor((moment - epoch).cast("decimal(18, 6)"))
    return F.floor(seconds / duration.total_seconds())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")
