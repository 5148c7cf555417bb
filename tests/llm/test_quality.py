"""Tests for the factorisation machine quality classifier."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake.llm.plans import quality_scores
from quotelake.llm.quality import (
    FactorisationMachine,
    SparseFeatures,
    TrainingConfig,
    _compute_gradient,
    compute_logits,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows

PARAMETERS = np.random.default_rng(0).normal(size=(6, 4))
SLOTS, VALUES = [0, 2, 5], [0.5, 2.0, -1.0]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def reference_logit(parameters):
    features = list(zip(parameters[SLOTS], VALUES, strict=True))
    interaction_term = sum(
        a[1:] @ b[1:] * x * y for (a, x), (b, y) in combinations(features, 2)
    )
    return interaction_term + sum(row[0] * value for row, value in features)


def test_sum_of_squares_logits_match_pairwise_reference():
    features = SparseFeatures(
        np.array([*SLOTS, 1]), np.array([*VALUES, 3.0]), np.array([0, 3, 4])
    )
    expected = [reference_logit(PARAMETERS), 3 * PARAMETERS[1, 0]]
    assert compute_logits(PARAMETERS, features)[0] == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    example = pa.table({"slots": [SLOTS], "values": [VALUES], "label": [1.0]})
    active_slots, gradient = _compute_gradient(PARAMETERS, example)
    for (row, column), derivative in np.ndenumerate(gradient):
        step = np.zeros_like(PARAMETERS)
        step[active_slots[row], column] = 1e-5
        loss_plus, loss_minus = (
            np.logaddexp(0, -reference_logit(PARAMETERS + delta))
            for delta in (step, -step)
        )
        assert derivative == pytest.approx((loss_plus - loss_minus) / 2e-5, abs=1e-5)


def test_learns_nonlinear_feature_interaction(spark):
    # The label is an XOR of word and source, which no linear model can learn.
    cases = [("ay", "a", 1), ("ay", None, 0), ("by", "a", 0), ("by", None, 1)] * 100
    docs = make_documents_df(
        spark, [(n, word, None, source) for n, (word, source, _) in enumerate(cases)]
    )
    labels = make_labels_df(
        spark, [(n, case[2]) for n, case in enumerate(cases) if n >= 8]
    )
    config = TrainingConfig(max_examples=300, batch_size=8, min_steps=20)
    model = FactorisationMachine.fit(docs, labels, ["source"], config)
    scores = sorted(model.score(docs).filter("doc_id < 8").collect())
    assert [row.score for row in scores] == pytest.approx([1, 0, 0, 1] * 2, abs=0.1)
    retrained_model = FactorisationMachine.fit(
        docs.repartition(5), labels, ["source"], config
    )
    assert np.array_equal(retrained_model.parameters, model.parameters)


@pytest.mark.parametrize(
    "labels", [[], [(9000, 0), (9003, 1), (9004, 1), (None, 1), (-5, None)]]
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    docs = make_documents_df(spark, make_edge_case_rows())
    model = FactorisationMachine.fit(
        docs, make_labels_df(spark, labels), training=TrainingConfig(epochs=1)
    )
    scores = model.score(docs).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    scores_by_id = dict(scores)
    assert (
        scores_by_id[9000]
        == scores_by_id[9001]
        == pytest.approx(0 if labels else 0.5, abs=0.3)
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, sample_lake):
    labels = pq.read_table(f"{sample_lake}/labels.parquet").to_pylist()
    predictions = {
        row.doc_id: row for row in quality_scores(spark, sample_lake).collect()
    }
    held_out = [
        (predictions[r["doc_id"]], r["quality"])
        for r in labels
        if predictions[r["doc_id"]].held_out
    ]
    for quality in (0, 1):
        is_correct = [
            row.predicted == label for row, label in held_out if label == quality
        ]
        assert np.mean(is_correct) > 0.9
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
