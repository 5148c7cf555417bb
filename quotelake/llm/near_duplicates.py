"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH bucket are
candidates, but a bucket is never expanded into all of its pairs. Instead, two passes run over
tiles, which are bounded-size subsets of a bucket:

1. Each node is verified against its most similar earlier candidate. This connects nearly all of a
   near-duplicate group with one comparison per node.
2. In buckets that still contain several groups, nodes outside the largest group are compared with
   all others by sketch, and the pairs that pass this prefilter are verified. Oversized buckets are
   first pruned of nodes with too many unique shingles to match any other node, which removes
   documents that only share boilerplate in linear time.

Both filters use proven bounds and verification uses the full shingle sets, so the result is the
same as verifying every candidate pair.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    to_binary_array,
    split_batches,
    flatten_bytes,
    to_list_array,
    splitmix64,
    parent_indices,
    wrapping_range_sums,
)
from quotelake.llm.frames import (
    Columns,
    arrow_schema,
    body,
    broadcast_if_small,
    doc_id,
    map_groups,
    map_text_batches,
    checkpoint_and_cleanup,
    text_hash,
    exclude_documents,
)
from quotelake.llm.superminhash import (
    hash_bands,
    choose_rows_per_band,
    compute_parity_sketches,
    build_shingle_sets,
    compute_signatures,
)
from quotelake.operators.components import find_connected_components
from quotelake.operators.salting import salted_join

# Approximate maximum nodes and shingles per block. A tile consists of one or two blocks.
_BLOCK_NODES = 256
_BLOCK_SHINGLES = 2**21

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_hash binary, parity binary,"
    " buckets array<long>"
)
_PAIR_SCHEMA = (
    "tile long, node long, label long, partner long, partner_label long, distance long"
)
_SHINGLE_SCHEMA = "node long, n_shingles long, shingle long"
_EDGE_SCHEMA = "label long, root long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and similarity threshold for near-duplicate matching.

    Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least
    ``percent`` percent. LSH bands are sized so that a pair exactly at the threshold has a false
    negative probability of at most ``miss_chance``.
    """

    words: int = 5
    percent: int = 80
    miss_chance: float = 1e-5

    def allows(self, total_size, differing):
        """Return whether two sets match, given their total size and symmetric difference size."""
        return 100 * (total_size - differing) >= self.percent * (total_size + differing)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the group's minimum id)
    and ``kept`` (whether the row has that id) for each row. Words are split on ASCII whitespace
    and A to Z is lowercased. A text shorter than the shingle size forms one shingle, and a text
    with no words matches nothing. Duplicate rows get the same result. A row with a null id joins
    the group of an identical shingle set that has an id; otherwise it is kept, with a null
    ``component_id``.
    """
    sketch_fn = partial(_sketch_batch, similarity)
    sketches = checkpoint_and_cleanup(
        map_text_batches(
            docs.select(doc_id(), text_hash(), body()), sketch_fn, _SKETCH_SCHEMA
        )
    )
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "parity", "buckets")
    ]
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = checkpoint_and_cleanup(
        eligible.groupBy("set_hash").agg(F.min("doc_id").alias("node"), *sketch_aggs)
    )
    members = _bucket_members(nodes)
    texts = docs.select(doc_id().alias("node"), body())

    first_pass = find_connected_components(
        _verify_pairs(_find_nearest_pairs(members, similarity), texts, similarity)
    )
    candidates = _prune_unmatchable_nodes(members, texts, similarity)
    labelled = _relabel(candidates.withColumn("label", F.col("node")), first_pass)
    second_pass = find_connected_components(
        _verify_pairs(_find_remaining_pairs(labelled, similarity), texts, similarity)
    )

    labels = checkpoint_and_cleanup(
        _relabel(nodes.select("set_hash", F.col("node").alias("label")), first_pass)
    )
    labels = salted_join(
        labels, second_pass.toDF("label", "root"), ["label"], "left", spread="set_hash"
    )
    component_id = F.coalesce("root", "label", "doc_id")
    return salted_join(sketches, labels, ["set_hash"], "left", spread="doc_id").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows with each group's minimum id unchanged."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, similarity).filter("NOT kept")
    )


def _sketch_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = build_shingle_sets(batch["text"], similarity.words)
    hash_sums = [
        wrapping_range_sums(hashes, offsets[:-1], offsets[1:])
        for hashes in (shingles, splitmix64(shingles))
    ]
    rows_per_band = choose_rows_per_band(
        similarity.percent / 100, similarity.miss_chance
    )
    buckets = hash_bands(compute_signatures(shingles, offsets), rows_per_band)
    row_offsets = np.arange(len(offsets))
    return {
        "n_shingles": np.diff(offsets),
        "set_hash": to_binary_array(np.column_stack(hash_sums), row_offsets),
        "parity": to_binary_array(
            compute_parity_sketches(shingles, offsets), row_offsets
        ),
        "buckets": to_list_array(buckets.ravel(), row_offsets * buckets.shape[1]),
    }


def _relabel(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", F.coalesce("root", "label")).drop("root")


def _shingle_load() -> Column:
    return F.sum(
        F.greatest("n_shingles", F.lit(_BLOCK_SHINGLES // _BLOCK_NODES))
    ).alias("load")


def _block_count(load: Column) -> Column:
    return F.ceil(load / _BLOCK_SHINGLES)


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), block_count_col)


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node and bucket, excluding single-node buckets."""
    exploded = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    min_size = F.min("n_shingles").alias("least_size")
    n_blocks = _block_count(F.col("load"))
    bucket_stats = exploded.groupBy("bucket").agg(
        F.count("*").alias("nodes"), min_size, _shingle_load()
    )
    shared_buckets = (
        bucket_stats.filter("nodes > 1").withColumn("blocks", n_blocks).drop("load")
    )
    members = _join_buckets(exploded.drop("n_shingles"), shared_buckets)
    return checkpoint_and_cleanup(
        members.join(nodes.select("node", "n_shingles", "parity"), "node")
    )


def _join_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join members to per-``bucket`` statistics, salting by each bucket's ``nodes`` count."""
    joined = salted_join(
        members,
        checkpoint_and_cleanup(buckets),
        ["bucket"],
        spread="node",
        counted="nodes",
    )
    return joined.drop("nodes")


def _get_node_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts of the nodes in ``df``, which should already be checkpointed."""
    return texts.join(
        broadcast_if_small(df.select("node"), 16 * df.count()), "node", "semi"
    )


def _prune_unmatchable_nodes(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop nodes from multi-block buckets if their similarity upper bound is below the threshold.

    The bound assumes a best-case match that contains every shingle the node shares with any other
    node in a multi-block bucket, plus only enough others to reach the bucket's minimum set size.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(batch["text"], similarity.words)
        doc_indices = parent_indices(offsets)
        node_data = {
            "node": batch["node"].take(doc_indices),
            "n_shingles": np.diff(offsets)[doc_indices],
        }
        return {**node_data, "shingle": shingles.view(np.int64)}

    is_oversized = F.col("blocks") > 1
    node_cols = ["node", "n_shingles"]
    exploded = map_text_batches(
        _get_node_texts(members.filter(is_oversized), texts),
        explode_shingles,
        _SHINGLE_SCHEMA,
    )
    node_aggs = [F.min(name).alias(name) for name in node_cols]
    shingle_counts = exploded.groupBy("shingle").agg(
        *node_aggs, F.count("*").alias("holders")
    )
    unique_counts = checkpoint_and_cleanup(
        shingle_counts.filter("holders = 1")
        .groupBy(node_cols)
        .agg(F.count("*").alias("private"))
    )

    max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    total_size = F.col("n_shingles") + F.greatest("least_size", max_overlap)
    joined = members.join(
        broadcast_if_small(unique_counts, 32 * unique_counts.count()), node_cols, "left"
    )
    return joined.filter(
        ~is_oversized | similarity.allows(total_size, total_size - 2 * max_overlap)
    )


def _find_nearest_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each node with its nearest earlier candidate across all of its blocks, if any."""
    tile = F.xxhash64("bucket", _block_id("blocks"))
    node = F.col("node")
    tiles = members.withColumns({"tile": tile, "label": node, "side": node})
    nearest = F.min(F.struct("distance", "partner", "partner_label", "tile")).alias(
        "closest"
    )
    pairs = _screen(tiles, similarity, nearest_only=True)
    return (
        pairs.groupBy("node", "label").agg(nearest).select("node", "label", "closest.*")
    )


def _find_remaining_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs with different labels that pass the prefilter, each assigned to one tile."""
    total_load = F.sum("load")
    max_load = F.max("load")
    groups = members.groupBy("bucket", "label").agg(
        _shingle_load(), F.count("*").alias("nodes")
    )
    buckets = groups.groupBy("bucket").agg(
        F.sum("nodes").alias("nodes"),
        F.max_by("label", "load").alias("main_label"),
        _block_count(max_load).alias("main_blocks"),
        _block_count(total_load - max_load).alias("other_blocks"),
    )
    in_main_group = F.col("label") == F.col("main_label")
    n_other_blocks = F.col("other_blocks")
    # The largest group's blocks are numbered last and need no comparison with each other.
    main_block = n_other_blocks + _block_id("main_blocks")
    block = F.when(in_main_group, main_block).otherwise(_block_id("other_blocks"))
    n_paired_blocks = F.when(in_main_group, n_other_blocks).otherwise(
        n_other_blocks + F.col("main_blocks")
    )
    multi_group_members = _join_buckets(members, buckets).filter(n_other_blocks > 0)
    block_pairs = multi_group_members.select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("met"),
    )
    tile = F.xxhash64("bucket", F.least("block", "met"), F.greatest("block", "met"))
    side = F.when(F.col("block") == F.col("met"), F.col("node")).otherwise(
        F.col("block")
    )
    pairs = _screen(block_pairs.withColumns({"tile": tile, "side": side}), similarity)
    grouped_pairs = pairs.groupBy("node", "label", "partner", "partner_label")
    return grouped_pairs.agg(F.min("tile").alias("tile"))


def _screen(
    tiles: DataFrame, similarity: SimilarityConfig, nearest_only: bool = False
) -> DataFrame:
    """Pair rows in each tile that differ in ``label`` and ``side``, prefiltering by sketch."""

    def prefilter_batch(batch: pa.RecordBatch) -> Columns:
        tile, node, label, side, size = (
            batch[name].to_numpy() for name in columns[:-1]
        )
        parity = (
            flatten_bytes(batch["parity"])[0].view(np.uint64).reshape(len(batch), -1)
        )
        rows = np.arange(len(batch))
        pair_chunks = [np.empty((3, 0), np.int64)]
        index_in_tile = rows - np.searchsorted(tile, tile)
        min_distance = np.full(len(batch), np.inf)
        for lag in range(1, index_in_tile.max() + 1):
            rows = rows[index_in_tile[rows] >= lag]
            a = rows[
                (label[rows] != label[rows - lag]) & (side[rows] != side[rows - lag])
            ]
            b = a - lag
            hamming_distance = np.bitwise_count(parity[a] ^ parity[b]).sum(
                axis=1, dtype=np.int64
            )
            distance = np.maximum(hamming_distance, np.abs(size[a] - size[b]))
            is_candidate = similarity.allows(size[a] + size[b], distance) & (
                distance <= min_distance[a]
            )
            pair_chunks.append(np.stack([a, b, distance])[:, is_candidate])
            if nearest_only:
                min_distance[a[is_candidate]] = distance[is_candidate]
        pairs = np.concatenate(pair_chunks[::-1], axis=1)
        if nearest_only:
            pairs = pairs[:, np.unique(pairs[0], return_index=True)[1]]
        a, b, distance = pairs
        partner_data = {
            "partner": node[b],
            "partner_label": label[b],
            "distance": distance,
        }
        return {"tile": tile[a], "node": node[a], "label": label[a], **partner_data}

    columns = ["tile", "node", "label", "side", "n_shingles", "parity"]
    return map_groups(
        tiles.select(columns), "tile", ["node"], prefilter_batch, _PAIR_SCHEMA
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify pairs on their full shingle sets and return enough edges to connect matching labels.

    Each text is shuffled once per tile that needs it, regardless of its number of pairs there.
    """
    left_nodes = pairs.select("tile", "node", "label", "partner")
    right_nodes = pairs.select("tile", "partner", "partner_label", F.lit(None))
    tile_nodes = left_nodes.union(right_nodes).groupBy("tile", "node", "label")
    tile_nodes = checkpoint_and_cleanup(
        tile_nodes.agg(F.collect_list("partner").alias("partners"))
    )
    schema = arrow_schema(_EDGE_SCHEMA)

    def iter_shingled_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in split_batches(batches):
            shingles, offsets = build_shingle_sets(chunk["text"], similarity.words)
            columns = (
                chunk[name].to_pylist()
                for name in ("tile", "node", "label", "partners")
            )
            yield from zip(*columns, np.split(shingles, offsets[1:-1]), strict=True)

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(iter_shingled_rows(batches), itemgetter(0))
        edges = (
            edge
            for _, tile_rows in tiles
            for edge in _union_find_tile(list(tile_rows), similarity)
        )
        for edge_batch in batched(edges, 10_000):
            yield pa.RecordBatch.from_arrays(
                list(zip(*edge_batch, strict=True)), schema=schema
            )

    partitioned = tile_nodes.join(
        _get_node_texts(tile_nodes, texts), "node"
    ).repartition("tile")
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        build_edges, _EDGE_SCHEMA
    )


def _union_find_tile(
    tile_rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Run union-find over a tile's labels, skipping pairs that are already connected."""
    labels = {}
    shingle_sets = defaultdict(list)
    parents = {}
    for _, node, label, _, shingles in tile_rows:
        labels[node] = parents[label] = label
        shingle_sets[node].append(shingles)

    def find(label: int) -> int:
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return similarity.allows(len(a) + len(b), len(a) + len(b) - 2 * overlap)

    for _, node, label, partners, _ in tile_rows:
        for partner in partners:
            min_root, max_root = sorted((find(label), find(labels[partner])))
            if min_root != max_root and any(
                is_similar(*pair)
                for pair in product(shingle_sets[node], shingle_sets[partner])
            ):
                parents[max_root] = min_root
    return [(label, find(label)) for label in parents if find(label) != label]
