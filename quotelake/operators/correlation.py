"""Find highly correlated series, comparing each pair over its overlapping snapshots.

Series are bucketed with random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002). Only
keys and quantized sketches (one byte per snapshot) are shuffled for each hash table. The sketches
give a tight bound on a pair's correlation, so the full series are joined only to candidate pairs
that meet or nearly meet the threshold. The exact correlation is then computed for those pairs.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import look_up
from quotelake.operators.series import centre_rows, to_matrix
from quotelake.sources.scratch import materialize

_SKETCH_SCHEMA = "key string, levels binary, buckets array<bigint>"
_PAIR_SCHEMA = "key_a string, key_b string, common_dates bigint, correlation double"
# Sketches quantize values to levels from 1 to this maximum; 0 marks a missing value.
_MAX_QUANTIZATION_LEVEL = 255


def find_correlated_series(
    series: DataFrame,
    min_common: int,
    min_correlation: float,
    recall: float = 0.95,
    bucket_size: int = 256,
    block_size: int = 1000,
    seed: int = 1,
) -> DataFrame:
    """Find pairs with a correlation of at least ``min_correlation``, without a cross join.

    The number of hyperplanes per hash table grows with the number of series to keep buckets below
    roughly ``bucket_size``. The number of hash tables also grows, to maintain ``recall`` even for
    pairs with the minimum overlap. Each task processes two blocks of ``block_size`` sketches at a
    time, so buckets of any size are checked in full.
    """
    # Constant series have no defined correlation and would all hash to the same bucket.
    series = materialize(series.filter(F.array_min("values") < F.array_max("values")))
    size_aggs = (
        F.count("*"),
        F.max(F.size("values")),
        F.max(F.array_max("snapshots")) + 1,
    )
    num_series, max_length, num_snapshots = (
        series.agg(*size_aggs).fillna(min_common).first()
    )

    num_bits = (num_series // bucket_size + 1).bit_length()
    # Non-overlapping dates increase the angle between two series.
    min_cosine = min_correlation * math.sqrt(min(min_common / max_length, 1))
    collision_probability = (1 - math.acos(min_cosine) / math.pi) ** num_bits
    num_tables = math.ceil(-math.log(1 - recall) / collision_probability)

    def build_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(seed).standard_normal(
            (num_tables, num_snapshots, num_bits)
        )
        for batch in batches:
            matrix = to_matrix(batch, num_snapshots)
            vectors = centre_rows(matrix)
            hashes = np.stack(
                [(vectors @ p > 0) @ (1 << np.arange(num_bits)) for p in planes], 1
            )
            buckets = (hashes + (np.arange(num_tables) << num_bits)).ravel()
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_tables
            levels = list(map(bytes, _quantize_rows(matrix)))
            bucket_lists = pa.ListArray.from_arrays(offsets, buckets)
            yield pa.record_batch(
                {"key": batch["key"], "levels": levels, "buckets": bucket_lists}
            )

    def find_candidates(block_pair: pa.Table) -> pa.Table:
        return _screen(block_pair, min_common, min_correlation)

    sketches = materialize(series.mapInArrow(build_sketches, _SKETCH_SCHEMA))
    bucketed = sketches.select("key", "levels", F.explode("buckets").alias("bucket"))
    block_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block = F.col("block")
    other_block = F.col("other_block")
    candidates = (
        look_up(bucketed, block_counts, ["bucket"])
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "left": F.least(block, other_block),
                "right": F.greatest(block, other_block),
            }
        )
        .groupBy("bucket", "left", "right")
        .applyInArrow(find_candidates, "one string, other string")
        .select(
            F.least("one", "other").alias("key_a"),
            F.greatest("one", "other").alias("key_b"),
        )
        .distinct()
    )
    for side in "ab":
        series_cols = F.col("key").alias(f"key_{side}"), F.struct(
            "snapshots", "values"
        ).alias(side)
        candidates = candidates.join(series.select(*series_cols), f"key_{side}")
    pairs = candidates.mapInArrow(
        lambda batches: (_correlate(b, num_snapshots) for b in batches), _PAIR_SCHEMA
    )
    return pairs.filter(F.col("correlation") >= min_correlation)


def _quantize_rows(matrix: np.ndarray) -> np.ndarray:
    """Quantize each row to evenly spaced levels between its minimum and maximum."""
    shifted = matrix - np.nanmin(matrix, axis=1, keepdims=True)
    scaled = shifted / np.nanmax(shifted, axis=1, keepdims=True)
    return np.nan_to_num(np.rint(1 + (_MAX_QUANTIZATION_LEVEL - 1) * scaled)).astype(
        np.uint8
    )


def _candidate_pair_mask(
    left: np.ndarray, right: np.ndarray, min_common: int, min_correlation: float
) -> np.ndarray:
    """Return a mask of the sketch pairs whose original series could meet both thresholds.

    Over n overlapping snapshots, the distance between two centred unit-norm series is
    sqrt(2 - 2 * correlation). The quantization error is at most sqrt(n) / 2 levels, so the error
    in the unit vector is at most sqrt(n) divided by the norm of the quantized series.
    """
    mask_x, mask_y = ((side > 0).astype(np.float32) for side in (left, right))
    x = left - _MAX_QUANTIZATION_LEVEL // 2 * mask_x
    y = right - _MAX_QUANTIZATION_LEVEL // 2 * mask_y
    overlap = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_x = sum_x / overlap
        scale_x = 1 / np.sqrt(x**2 @ mask_y.T - mean_x * sum_x)
        scale_y = 1 / np.sqrt(mask_x @ y.T**2 - sum_y**2 / overlap)
        correlation = (x @ y.T - mean_x * sum_y) * scale_x * scale_y
        max_distance = math.sqrt(2 - 2 * min_correlation) + np.sqrt(overlap) * (
            scale_x + scale_y
        )
        # A series that quantizes to a constant gives NaN, so this check does not prune the pair.
        exceeds_bound = 2 - 2 * correlation > max_distance**2
    return (overlap >= min_common) & ~exceeds_bound


def _screen(block_pair: pa.Table, min_common: int, min_correlation: float) -> pa.Table:
    """Return the candidate key pairs between two blocks after pruning by their sketches."""
    levels = np.frombuffer(
        b"".join(block_pair["levels"].to_pylist()), np.uint8
    ).reshape(len(block_pair), -1)
    block_ids = block_pair["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == block_pair[side][0].as_py())
        for side in ("left", "right")
    )
    is_candidate = _candidate_pair_mask(
        levels[left], levels[right], min_common, min_correlation
    )
    left_idx, right_idx = np.nonzero(is_candidate)
    a, b = left[left_idx], right[right_idx]
    is_unique = (a < b) | (block_ids[a] != block_ids[b])
    return pa.table(
        {
            "one": block_pair["key"].take(a[is_unique]),
            "other": block_pair["key"].take(b[is_unique]),
        }
    )


def _correlate(pairs: pa.RecordBatch, num_snapshots: int) -> pa.RecordBatch:
    """Compute each pair's overlap count and exact correlation (null if either side is constant)."""
    a, b = (
        to_matrix(pa.RecordBatch.from_struct_array(pairs[side]), num_snapshots)
        for side in "ab"
    )
    overlap_mask = np.isfinite(a + b)
    x, y = (centre_rows(np.where(overlap_mask, side, np.nan)) for side in (a, b))
    norm_product = np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
    correlation = (
        (x * y).sum(axis=1) / np.where(norm_product > 0, norm_product, 1)
    ).clip(-1, 1)
    nullable_correlation = pa.array(correlation, mask=norm_product == 0)
    stats = {
        "common_dates": overlap_mask.sum(axis=1),
        "correlation": nullable_correlation,
    }
    return pa.record_batch({"key_a": pairs["key_a"], "key_b": pairs["key_b"], **stats})
