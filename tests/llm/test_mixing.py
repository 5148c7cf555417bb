"""Tests for mixing sources to target weights."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm.mixing import (
    _pivotal_sample_batch,
    apply_mix,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tests.llm.corpora import (
    count_by,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def test_targets_are_capped_and_met_within_half_a_document(spark):
    # In code point order the sources are B, a, é and null, so their weights are 1, 2, 3 and 1.
    # Of the 4,100 words, é is capped at 300; the remaining 3,800 are split 1 : 2 : 1.
    sizes = {"B": [10] * 200, "a": [4, 16] * 50, "é": [50] * 2, None: [25] * 40}
    texts = [
        (generate_text(0, size), "en", source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    plan = plan_mix(
        make_documents_df(spark, rows), round_robin_weights([1, 2, 3]), fan_in=8
    )
    sampled_words = defaultdict(int)
    for row in plan.collect():
        assert row.taken == row.copies * row.size and row.source_size == sum(
            sizes[row.source]
        )
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
        sampled_words[row.source, row.target] += row.taken
    assert set(sampled_words) == {("B", 950), ("a", 1900), ("é", 300), (None, 950)}
    for (source, target), n_words in sampled_words.items():
        assert abs(n_words - target) <= max(sizes[source]) / 2

    reordered_plan = plan_mix(
        make_documents_df(spark, rows[::-1], 5),
        round_robin_weights([1, 2, 3]),
        fan_in=8,
    )
    assert count_by(reordered_plan, "doc_id", "copies") == count_by(
        plan, "doc_id", "copies"
    )


def test_pivotal_sampling_preserves_inclusion_probabilities_and_node_word_totals():
    n_nodes = 20_000
    word_counts = np.array([1, 50, 7, 7, 300])
    probabilities = np.array([0.1, 0.5, 1, 0.9, 0.3])
    batch = {
        "node": np.repeat(np.arange(n_nodes), 5),
        "words": np.tile(word_counts, n_nodes),
        "chance": np.tile(probabilities, n_nodes),
        "draw": np.random.default_rng(0).random(5 * n_nodes),
    }
    sampled = np.array(_pivotal_sample_batch(pa.record_batch(batch))["chance"]).reshape(
        n_nodes, 5
    )
    assert sampled.mean(axis=0) == pytest.approx(probabilities, abs=0.015)
    assert sampled @ word_counts == pytest.approx(probabilities @ word_counts)
    assert ((sampled > 0) & (sampled < 1)).sum(axis=1).max() == 1


def test_edge_case_rows_are_planned_and_copied_unchanged(spark):
    rows = [*make_edge_case_rows(), (1, "not in the mix", "en", "unnamed")]
    docs = make_documents_df(spark, rows)
    plan = plan_mix(docs, named_weights({"odd": 1, None: 1, "": 1}))
    expected = Counter((row[0], len(words_of(row[1]))) for row in rows)
    assert {(row.doc_id, row.size): row.rows for row in plan.collect()} == expected
    mixed = apply_mix(docs, plan)
    assert mixed.schema.simpleString() == docs.schema.simpleString()
    expected_copies = {
        (9003, "extra"): 1,
        (9004, "extra"): 6,
        (None, "extra"): 3,
        (-5, "extra"): 3,
    }
    assert count_by(mixed, "doc_id", "copies") == expected_copies


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        named_weights({"web": -1})
