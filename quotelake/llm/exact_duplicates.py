"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The leading bits of a text's hash select a directory slot, which points to a bucket. An overflowing
bucket is split on its next bit, and the directory doubles when that bit exceeds its depth. Each
reduce task processes a range of whole buckets. It chains texts with the same hash and compares
their bytes, so a hash collision never merges different texts.

Duplicates are pre-aggregated within each input batch before the shuffle, so even a text that makes
up a third of the corpus is shuffled only once per batch. A reduce task holds one collision chain
in memory at a time.

The directory is stored alongside the buckets, so a later crawl can be looked up in an existing
index or added to it.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.arrays import split_batches
from quotelake.llm.frames import (
    Columns,
    arrow_schema,
    body,
    broadcast_if_small,
    doc_id,
    map_batches,
    checkpoint_and_cleanup,
    text_hash,
    exclude_documents,
    write_table,
)
from quotelake.operators.salting import salted_join
from quotelake.sources.scratch import new_scratch_path

# The directory has at most 2**MAX_DEPTH slots. Buckets at that depth grow instead of splitting.
MAX_DEPTH = 20
BUCKET_BYTES = 2**20
_TARGET_PARTITION_BYTES = 2**27
_GROUP_SCHEMA = "bucket int, hash long, text binary, keep_id long, group_size long"
_ENTRY_SCHEMA = f"{_GROUP_SCHEMA}, link int"

HashFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class Directory:
    """A mapping from ``depth``-bit hash prefixes to buckets. A bucket's ID is its first slot."""

    buckets: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))

    @property
    def depth(self) -> int:
        """The global depth: the number of hash bits used to select a slot."""
        return len(self.buckets).bit_length() - 1

    def grown(self, prefix_bytes: np.ndarray, capacity: int) -> "Directory":
        """Return a directory with buckets split until they fit within ``capacity``.

        ``prefix_bytes`` gives the byte count per hash prefix. Splitting stops at its granularity.
        """
        buckets = self.buckets
        while True:
            slot_counts = np.bincount(buckets)
            overflowing = (
                np.bincount(buckets, prefix_bytes.reshape(len(buckets), -1).sum(axis=1))
                > capacity
            )
            split_offsets = np.where(overflowing, slot_counts // 2, 0).astype(np.int32)[
                buckets
            ]
            if split_offsets.any():
                buckets = buckets + split_offsets * (
                    np.arange(len(buckets)) >= buckets + split_offsets
                )
            elif overflowing.any() and len(buckets) < len(prefix_bytes):
                buckets = np.repeat(2 * buckets, 2)
            else:
                return Directory(buckets)

    def locate(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket ID for each hash."""
        return self.buckets[(hashes.view(np.uint64) >> 1) >> (63 - self.depth)]


@dataclass(frozen=True)
class HashIndex:
    """An index of distinct texts, stored by bucket, hash and ``link`` (collision chain index)."""

    entries: DataFrame
    directory: Directory
    hash_function: HashFunction = F.xxhash64

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        hash_function: HashFunction = F.xxhash64,
    ) -> "HashIndex":
        """Build an index of ``docs`` at a new path, with buckets of up to ``bucket_bytes``."""
        groups = _to_singleton_groups(docs, hash_function)
        return cls(
            *_write_index(groups, Directory(), path, bucket_bytes), hash_function
        )

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, hash_function: HashFunction = F.xxhash64
    ) -> "HashIndex":
        """Open an existing index. ``hash_function`` must match the one used to write it."""
        entries = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/entries")
        slots = spark.read.parquet(f"{path}/directory").toArrow()
        return cls(
            entries, Directory(np.sort(slots["bucket"].to_numpy())), hash_function
        )

    def extend(
        self, docs: DataFrame, path: str | None = None, bucket_bytes: int = BUCKET_BYTES
    ) -> "HashIndex":
        """Merge ``docs`` into a copy of the index at a new path, leaving the original unchanged."""
        new_groups = _to_singleton_groups(docs, self.hash_function)
        groups = self.entries.select(new_groups.columns).union(new_groups)
        index_parts = _write_index(groups, self.directory, path, bucket_bytes)
        return HashIndex(*index_parts, self.hash_function)

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return the unmodified rows of ``docs`` whose text has no exact match in the index.

        Only the buckets they hash to are shuffled; the directory size bounds the broadcast list of
        bucket IDs. The join is salted to spread lookups of hot keys across tasks.
        """
        directory = self.directory
        key_columns = _dedup_key_columns(self.hash_function)

        def get_bucket_ids(batch: pa.RecordBatch) -> Columns:
            return {"bucket": np.unique(directory.locate(batch["hash"].to_numpy()))}

        keyed_docs = docs.select(doc_id(), *key_columns, F.struct("*").alias("row"))
        bucket_ids = map_batches(
            keyed_docs.select("hash"), get_bucket_ids, "bucket int"
        ).distinct()
        candidates = self.entries.join(F.broadcast(bucket_ids), "bucket", "semi")
        new_docs = salted_join(
            keyed_docs, candidates, ["hash", "text"], "anti", spread="doc_id"
        )
        return new_docs.select("row.*")


def find_exact_duplicate_groups(
    docs: DataFrame, index: HashIndex | None = None
) -> DataFrame:
    """Group rows with identical text. If provided, ``index`` must have been built from ``docs``.

    Returns, for each row, ``doc_id``, ``text_hash``, ``keep_id`` (the group's maximum ID),
    ``group_size``, ``kept`` (whether ``doc_id`` equals ``keep_id``) and ``text_sha256``. Null text
    is treated as empty. Repeated rows are all counted and get the same result. Null IDs rank below
    all other IDs.
    """
    index = index or HashIndex.build(docs)
    # The index build already compared texts byte for byte, so the text is only needed here to
    # resolve hash collisions.
    collisions = checkpoint_and_cleanup(
        index.entries.filter("link > 0").select("hash", "text", "link")
    )
    collision_bytes = collisions.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    digest = F.sha2(body(), 256).alias("text_sha256")
    keyed_docs = docs.select(
        doc_id(), text_hash(), *_dedup_key_columns(index.hash_function), digest
    )
    joined = keyed_docs.join(
        broadcast_if_small(collisions, collision_bytes), ["hash", "text"], "left"
    )
    members = joined.drop("text").fillna(0, "link")
    join_keys = ["hash", "link"]
    groups = salted_join(
        members, index.entries, join_keys, spread="doc_id", counted="group_size"
    )
    is_kept = F.col("keep_id").eqNullSafe(F.col("doc_id")).alias("kept")
    return groups.select(
        "doc_id", "text_hash", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the rows with each group's maximum ID unchanged."""
    return exclude_documents(docs, find_exact_duplicate_groups(docs).filter("NOT kept"))


def _dedup_key_columns(hash_function: HashFunction) -> list[Column]:
    return [
        hash_function(body()).cast("long").alias("hash"),
        body().cast("binary").alias("text"),
    ]


def _to_singleton_groups(docs: DataFrame, hash_function: HashFunction) -> DataFrame:
    group_size = F.lit(1).cast("long").alias("group_size")
    return docs.select(
        *_dedup_key_columns(hash_function), doc_id().alias("keep_id"), group_size
    )


def _write_index(
    groups: DataFrame, directory: Directory, path: str | None, bucket_bytes: int
) -> tuple[DataFrame, Directory]:
    """Grow the directory, merge duplicate groups, and write the entries and the directory."""
    spark = groups.sparkSession
    path = path or new_scratch_path(spark, "hash-index")
    prefix_bytes = _bytes_by_hash_prefix(groups, bucket_bytes, directory.depth)
    directory = directory.grown(prefix_bytes, bucket_bytes)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        num_partitions, math.ceil(prefix_bytes.sum() / _TARGET_PARTITION_BYTES)
    )
    partition_id = F.shiftright(
        F.col("bucket").cast("long") * num_partitions, directory.depth
    ).cast("int")
    partial_groups = map_batches(
        groups, partial(_merge_duplicates, directory), _GROUP_SCHEMA
    )
    partitioned = partial_groups.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("bucket", "hash")
    entries = partitioned.mapInArrow(
        _make_entry_builder(arrow_schema(_ENTRY_SCHEMA)), _ENTRY_SCHEMA
    )
    entries = write_table(entries, f"{path}/entries")
    # Write the directory last so that a partially written index cannot be opened.
    slots = spark.createDataFrame(pa.table({"bucket": directory.buckets}))
    write_table(slots.coalesce(1), f"{path}/directory")
    return entries, directory


def _merge_duplicates(directory: Directory, batch: pa.RecordBatch) -> Columns:
    by_text = pa.table(batch).group_by(["hash", "text"], use_threads=False)
    merged = by_text.aggregate([("keep_id", "max"), ("group_size", "sum")])
    merged = merged.rename_columns(
        {"keep_id_max": "keep_id", "group_size_sum": "group_size"}
    )
    columns = {name: merged[name].combine_chunks() for name in merged.column_names}
    return {**columns, "bucket": directory.locate(columns["hash"].to_numpy())}


def _bytes_by_hash_prefix(
    df: DataFrame, bucket_bytes: int, min_depth: int
) -> np.ndarray:
    """Sum distinct text bytes per hash prefix, using three more bits than an average bucket."""
    text_sizes = checkpoint_and_cleanup(
        df.select("hash", F.octet_length("text").alias("bytes")).distinct()
    )
    total_bytes = text_sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = min(
        max((total_bytes // bucket_bytes).bit_length() + 3, min_depth), MAX_DEPTH
    )
    prefix = F.shiftrightunsigned("hash", 64 - depth).alias("prefix")
    totals = text_sizes.groupBy(prefix).agg(F.sum("bytes").alias("bytes")).toArrow()
    return np.bincount(
        totals["prefix"].to_numpy(), totals["bytes"].to_numpy(), 2**depth
    )


def _make_entry_builder(schema: pa.Schema) -> Callable:
    """Return a ``mapInArrow`` function reducing hash-sorted rows to one entry per distinct text."""

    def iter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for chunk in split_batches(batches) for row in chunk.to_pylist())
        for _, hash_group in groupby(rows, itemgetter("hash")):
            chain = []
            for row in hash_group:
                entry = next(
                    (entry for entry in chain if entry["text"] == row["text"]), None
                )
                if entry is None:
                    chain.append(row)
                else:
                    entry["group_size"] += row["group_size"]
                    ids = {entry["keep_id"], row["keep_id"]} - {None}
                    entry["keep_id"] = max(ids, default=None)
            for chain_index, entry in enumerate(sorted(chain, key=itemgetter("text"))):
                yield {**entry, "link": chain_index}

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(iter_entries(batches), 256):
            yield pa.RecordBatch.from_pylist(entries, schema)

    return reduce_partition
