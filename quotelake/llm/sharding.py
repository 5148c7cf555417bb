"""Sharding indivisible groups of documents by best-fit-decreasing bin packing.

Spark computes the group sizes and sorts the groups. Packing runs on the size histogram and assigns
ranges of the sort order to shards, so each group's shard is looked up by position. Sizes are
rounded up to twelve significant bits, which is exact below 4,096 and bounds the histogram at about
100,000 entries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.best_fit import pack_best_fit, pack_evenly
from quotelake.llm.frames import (
    Columns,
    body,
    doc_id,
    map_batches,
    checkpoint_and_cleanup,
)
from quotelake.operators.ordering import with_positions
from quotelake.operators.salting import salted_join

_SIGNIFICANT_BITS = 12


def stored_size() -> Column:
    """Return the UTF-8 byte length of a document's text, plus one for a separator."""
    return F.octet_length(body()).cast("long") + 1


def text_group_key() -> Column:
    """Return a SHA-256 grouping key shared by documents with identical text."""
    return F.unhex(F.sha2(body(), 256))


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    With ``capacity``, rows go into as few shards of at most that size as the packing allows. With
    ``shards``, the minimum capacity that fits that shard count is used, so sizes are nearly equal.
    Rows with the same ``group`` (by default ``text_group_key``) share a shard, and a group that
    exceeds the capacity gets its own. ``size`` defaults to ``stored_size`` and is clamped to at
    least 1.

    Null and empty texts form one group, as do null group keys. Duplicate rows and rows with null
    ids each get their own slot. Existing columns named ``shard`` or ``slot`` are replaced.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    size = F.greatest(stored_size() if size is None else size, F.lit(1)).cast("long")
    group = F.struct((text_group_key() if group is None else group).alias("name"))
    key = F.struct(group.alias("group"), doc_id(), size.alias("size")).alias("key")
    key_counts = checkpoint_and_cleanup(
        docs.groupBy(key).agg(F.count("*").alias("rows"))
    )

    total_size = F.sum(F.col("key.size") * F.col("rows"))
    group_sizes = key_counts.groupBy("key.group").agg(
        _round_up(total_size).alias("size")
    )
    ordered = with_positions(group_sizes, [], [F.desc("size"), "group"])
    histogram = sorted(ordered.groupBy("size").count().collect(), reverse=True)
    packing = (
        pack_evenly(histogram, shards)
        if capacity is None
        else pack_best_fit(histogram, capacity)
    )
    starts = np.array(packing.starts)
    bins = np.array(packing.bins)

    def look_up_shards(batch: pa.RecordBatch) -> Columns:
        return {
            "shard": bins[np.searchsorted(starts, batch["position"].to_numpy()) - 1]
        }

    schema = ordered.select("group", F.lit(0).alias("shard")).schema
    group_members = key_counts.select("*", "key.group")
    assignments = salted_join(
        group_members,
        map_batches(ordered, look_up_shards, schema),
        ["group"],
        spread="key",
    )
    running_counts = with_positions(
        assignments.drop("group"), ["shard"], ["key"], summed="rows"
    )
    slot_offsets = running_counts.select(
        "key", "shard", (F.col("running_sum") - F.col("rows")).alias("first")
    )

    joined = docs.select(key, F.struct("*").alias("row")).join(slot_offsets, "key")
    slot = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("key").orderBy("first"))
        - 1
    )
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return (
        joined.withColumn("slot", slot).select(output_row.alias("row")).select("row.*")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Sorting its files by name gives slot order.
    """
    ordered = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _round_up(size: Column) -> Column:
    excess_bits = F.greatest(F.length(F.bin(size)) - _SIGNIFICANT_BITS, F.lit(0))
    return size + F.pmod(-size, F.pow(2, excess_bits).cast("long"))
