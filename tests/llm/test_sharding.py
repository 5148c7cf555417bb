"""Tests for sharding against a sequential best-fit bin packing reference."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.llm.best_fit import pack_best_fit, pack_evenly
from quotelake.llm.plans import shard_layout
from quotelake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import count_by, make_documents_df, make_edge_case_rows

SIZES = st.lists(st.integers(1, 30), max_size=80).map(
    lambda sizes: sorted(sizes, reverse=True)
)


def pack_sequentially(sizes, capacity):
    free_space, assignments = [], []
    for size in sizes:
        candidates = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        assignments.append(min(candidates)[1] if candidates else len(free_space))
        free_space += [] if candidates else [capacity]
        free_space[assignments[-1]] -= size
    return assignments


def get_bin_assignments(packing, n_items):
    return np.repeat(packing.bins, np.diff([*packing.starts, n_items])).tolist()


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None)
@given(SIZES, st.integers(1, 70))
def test_histogram_packing_matches_sequential_packing(sizes, capacity):
    packing = pack_best_fit(list(Counter(sizes).items()), capacity)
    assert get_bin_assignments(packing, len(sizes)) == pack_sequentially(
        sizes, capacity
    )


@settings(deadline=None)
@given(SIZES.filter(len), st.integers(1, 9))
def test_even_packing_max_load_is_within_one_item_of_mean(sizes, n_bins):
    packing = pack_evenly(list(Counter(sizes).items()), n_bins)
    loads = np.bincount(get_bin_assignments(packing, len(sizes)), sizes)
    assert len(loads) <= n_bins and loads.max() <= sum(sizes) / n_bins + sizes[0]


def test_oversized_group_does_not_skew_other_shards():
    packing = pack_evenly([(1000, 1), (3, 100), (1, 60)], 4)
    loads = np.bincount(
        get_bin_assignments(packing, 161), [1000] + [3] * 100 + [1] * 60
    )
    assert loads.tolist() == [1000, 120, 120, 120]


def test_packs_groups_into_fixed_capacity_shards(spark, tmp_path):
    sizes = {"a": [3000, 3001], "b": [5003], None: [2000, 2000]}
    sizes |= {"d": [3990], "e": [900], "f": [10001]}
    rows = [
        (None, "x" * (size - 1), None, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    sharded = assign_shards(
        make_documents_df(spark, rows), capacity=10_000, group=F.col("source")
    )
    expected = {("f", 0), ("a", 1), ("d", 1), ("b", 2), (None, 2), ("e", 2)}
    assert set(count_by(sharded, "source", "shard")) == expected
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=2").glob("*.parquet"))
    assert sum((pq.read_table(file)["slot"].to_pylist() for file in files), []) == [
        0,
        1,
        2,
        3,
    ]


def test_assigns_slot_to_every_edge_case_row(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    sharded = assign_shards(docs, shards=3)
    rows = sharded.collect()
    assert sharded.columns == docs.columns and Counter(r[:4] for r in rows) == Counter(
        make_edge_case_rows()
    )
    assert len({row.shard for row in rows if not row.text}) == 1
    assert_contiguous_slots(rows)
    with pytest.raises(ValueError, match="either"):
        assign_shards(docs, capacity=5, shards=3)


def test_plan_produces_balanced_shards_on_sample_corpus(spark, sample_lake):
    docs = pq.read_table(f"{sample_lake}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    rows = shard_layout(spark, sample_lake).collect()
    expected = sorted(
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts.items()
    )
    assert sorted(row[:4] for row in rows) == expected
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(loads) == 16 and loads.max() < 1.005 * loads.min()
    assert_contiguous_slots(rows)
