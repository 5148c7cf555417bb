"""Tests for secret scanning. All keys and passwords in this file are fake."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
import pytest

from quotelake.llm.plans import secret_spans
from quotelake.llm.secret_scan import (
    KEY_ALPHABETS,
    SecretModel,
    generate_labelled_tokens,
    scan_secrets,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 400, lang)) for n, lang in enumerate(["en", "de"] * 30)
    ]
    return SecretModel.fit(
        generate_labelled_tokens(make_documents_df(spark, [*rows, (None, None)]))
    )


def test_distinguishes_held_out_keys_from_identifiers(model):
    rng = random.Random(0)
    keys = ["".join(rng.choices(rng.choice(KEY_ALPHABETS), k=28)) for _ in range(500)]
    styles = ["_".join, "".join, lambda words: "".join(map(str.title, words))]
    identifiers = [
        rng.choice(styles)(re.findall(r"\w+", generate_text(-n, 5)))
        for n in range(1000, 1500)
    ]
    assert (model.bits(keys) >= 20).mean() > 0.98
    assert (model.bits(identifiers) >= 20).mean() < 0.01


def test_detects_expected_spans_among_edge_case_rows(spark, model):
    key = "".join(random.Random(1).choices(string.ascii_letters + string.digits, k=30))
    expected = {
        "é😀 PassWd : 'hunter-2.x' end": [("assign", 3, 23)],
        "token=short secret=password=12345678": [("assign", 12, 36)],
        "to\N{KELVIN SIGN}en=12345678 AKIA0123456789A": [],
        "xAKIA0123456789AB.": [("random", 0, 17), ("access", 1, 17)],
        f'api_key="{"0a" * 16}"': [("assign", 0, 41), ("hex", 9, 41)],
        f"ü {key} thering_anlysh_whedth": [("random", 2, 32)],
    }
    rows = [*enumerate(expected), *make_edge_case_rows()]
    actual = scan_secrets(make_documents_df(spark, rows), model).collect()
    assert len(actual) == len(rows)
    spans_by_id = {
        row.doc_id: list(map(tuple, row.spans)) for row in actual if row.spans
    }
    assert spans_by_id == {
        doc_id: spans for doc_id, spans in enumerate(expected.values()) if spans
    }


def test_model_trained_on_empty_table_has_zero_log_ratios(spark):
    docs = make_documents_df(spark, [])
    model = SecretModel.fit(generate_labelled_tokens(docs))
    assert not model.log_ratios.any() and scan_secrets(docs, model).isEmpty()


def test_plan_matches_reference_regexes_on_sample_corpus(spark, sample_lake):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16)]
    rules.append(("hex", "[0-9a-f]+", 0, 32))
    actual = {row.doc_id: row for row in secret_spans(spark, sample_lake).collect()}
    docs = pq.read_table(f"{sample_lake}/documents.parquet").to_pylist()
    for doc in docs:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[group]) >= min_length
        )
        row, expected_spans = actual[doc["doc_id"]], [span[2] for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert len(actual) == len(docs) and any(row.n_hex for row in actual.values())
    assert sum("random" in row.spans for row in actual.values()) < 0.01 * len(docs)
