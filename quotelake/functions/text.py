"""String placeholders used in the refined table and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder shown to SQL users for missing values in string columns.
UNKNOWN = "None"

# Label for a rolled-up column in a subtotal row.
ALL = "ALL"


def fill_null_text(column: Column | str, placeholder: str | None = UNKNOWN) -> Column:
    """Replace nulls with ``placeholder``. Pass ``None`` to preserve nulls."""
    return F.coalesce(column, F.lit(placeholder))
