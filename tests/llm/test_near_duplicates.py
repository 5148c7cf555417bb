"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotelake.llm import near_duplicates
from quotelake.llm.arrays import lengths_to_offsets, splitmix64
from quotelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from quotelake.llm.plans import near_copies
from quotelake.llm.superminhash import choose_rows_per_band, compute_signatures
from tests.llm.corpora import (
    count_by,
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def cluster_brute_force(texts, similarity):
    """Return row counts keyed by (id, shingle count, lowest id in component, is lowest id)."""
    shingles, size = {}, similarity.words
    for doc_id, text in texts.items():
        words = words_of(text)
        starts = range(max(len(words) - size + 1, 1) if words else 0)
        shingles[doc_id] = {hash(tuple(words[i : i + size])) for i in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])): 1 for n in shingles
    }


def reference_signature(elements, size):
    """Compute a SuperMinHash signature without early stopping."""
    signature = [2**64 - 1] * size
    salts = splitmix64(np.arange(1, size + 1, dtype=np.uint64))
    for element in elements:
        slots = list(range(size))
        for rank, hash_value in enumerate(splitmix64(element + salts).tolist()):
            swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], (rank << 32) + hash_value % 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    offsets = lengths_to_offsets([1, 0, 2, 9, 40, 400])
    elements = (
        np.random.default_rng(0).integers(2**63, size=offsets[-1]).astype(np.uint64)
    )
    expected = [
        reference_signature(row, 32) for row in np.split(elements, offsets[1:-1])
    ]
    assert compute_signatures(elements, offsets, 32).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pools = np.random.default_rng(1).integers(2**63, size=(1500, 40)).astype(np.uint64)
    offsets = lengths_to_offsets([30] * len(pools))
    a, b = (
        compute_signatures(subset.ravel(), offsets, 64)
        for subset in (pools[:, :30], pools[:, 10:])
    )
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / 64
    assert (choose_rows_per_band(0.8, 1e-5), choose_rows_per_band(0.85, 1e-5)) == (6, 7)


@pytest.mark.parametrize(
    ("similarity", "block"), [(SimilarityConfig(3, 85), 4), (SimilarityConfig(), 256)]
)
def test_groups_match_brute_force_with_outliers_chains_and_shared_passage(
    spark, monkeypatch, similarity, block
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", block)
    texts = [replace_words(generate_text("short", 150), n, n % 9) for n in range(90)]
    texts += [replace_words(generate_text("long", 5000), n, 25 * n) for n in range(8)]
    texts += [
        f"{generate_text('common', 120)} {generate_text(n, 5 + n)}" for n in range(30)
    ]
    for step in range(25):
        texts.append(
            replace_words(texts[-1], step, 2) if step else generate_text("chain", 150)
        )
    texts += ["one two", "ONE\ttwo", "one", "two one"]
    texts_by_id = dict(
        zip(np.random.default_rng(2).permutation(500).tolist(), texts, strict=False)
    )
    groups = find_near_duplicate_groups(
        make_documents_df(spark, texts_by_id.items()), similarity
    )
    columns = "doc_id", "n_shingles", "component_id", "kept"
    assert count_by(groups, *columns) == cluster_brute_force(texts_by_id, similarity)


def test_skips_pairwise_screening_when_documents_share_only_a_passage(
    spark, monkeypatch
):
    tile_counts = []
    original_screen = near_duplicates._screen

    def spy_on_screen(tiles, *args, **kwargs):
        tile_counts.append(tiles.filter("blocks > 1").count())
        return original_screen(tiles, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", 8)
    monkeypatch.setattr(near_duplicates, "_screen", spy_on_screen)
    texts = [
        f"{generate_text('common', 100)} {generate_text(n, 30)}" for n in range(200)
    ]
    assert (
        find_near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
        .filter("kept")
        .count()
        == 200
    )
    assert tile_counts[0] > 500 and tile_counts[1] == 0


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(121)]
    texts = [words[:20], words[:17], words[20:121], words[20:105]]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    groups = find_near_duplicate_groups(docs, SimilarityConfig(1, 85))
    assert set(count_by(groups, "doc_id", "component_id")) == {
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    }


def test_deduplication_handles_edge_case_rows(spark):
    long_text = make_edge_case_rows()[3][1]
    duplicate_text = make_edge_case_rows()[4][1]
    rows = [
        *make_edge_case_rows(),
        (1, replace_words(long_text, 0, 50)),
        (None, duplicate_text),
        (9004, f"{duplicate_text} x"),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = {
        (1,): 1,
        (9000,): 1,
        (9001,): 1,
        (9002,): 1,
        (9004,): 3,
        (None,): 2,
        (-5,): 1,
    }
    assert count_by(deduplicated, "doc_id") == expected


def test_plan_matches_brute_force_on_sample_corpus(spark, sample_lake):
    docs = pq.read_table(f"{sample_lake}/documents.parquet").to_pydict()
    expected = cluster_brute_force(
        dict(zip(docs["doc_id"], docs["text"], strict=True)), SimilarityConfig(3, 85)
    )
    assert count_by(near_copies(spark, sample_lake), "*") == expected
