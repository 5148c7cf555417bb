"""Join rows to a per-key summary, using salting to handle skewed join keys.

Keys are hashed into a fixed number of buckets (cells), and the rows in each bucket are counted.
Rows in a hot bucket are distributed across several salts, and its summary rows are replicated for
each salt. Only bucket counts are collected to the driver, and the summary grows by about 25% at most.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELLS = 2**14
# Rows per salt: this multiple of the mean bucket size, plus a margin to avoid salting small inputs.
_MEAN_CELLS_PER_SALT = 4
_SPARE_ROWS = 64


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: str,
    counted: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``summary``, salting hot keys with a hash of the ``spread`` column.

    Measuring skew takes an extra scan of ``rows``. If ``counted`` names a summary column of row
    counts per key, the summary is scanned instead. As in a regular join, null keys never match.
    """
    if rows.select(*keys).dtypes != summary.select(*keys).dtypes:
        raise ValueError("the keys must have the same types on both sides")
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError("only inner, left, semi and anti joins can be salted")
    num_salts = (
        _required_salt_count(summary, keys, counted)
        if counted
        else _required_salt_count(rows, keys)
    )
    salted = rows.withColumn("salt", F.pmod(F.hash(spread), num_salts))
    replicated_summary = summary.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_summary, [*keys, "salt"], how).drop("salt")


def _required_salt_count(
    rows: DataFrame, keys: Sequence[str], counted: str | None = None
) -> Column:
    """Return the salt count for each row's ``keys``, weighting rows by ``counted`` if given."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_CELLS)).cast("int")
    row_count = F.sum(counted or F.lit(1)).alias("load")
    counts = rows.groupBy(bucket.alias("cell")).agg(row_count).toArrow()
    bucket_sizes = np.bincount(
        counts["cell"].to_numpy(), counts["load"].to_numpy(), _CELLS
    )
    salt_counts = 1 + bucket_sizes // (
        _MEAN_CELLS_PER_SALT * bucket_sizes.mean() + _SPARE_ROWS
    )
    # One literal, constant-folded into an array, is far cheaper to build than a literal per bucket.
    salt_counts_csv = F.lit(",".join(map(str, salt_counts.astype(int))))
    return F.split(salt_counts_csv, ",").cast("array<int>")[bucket]
