"""Tests for benchmark decontamination against a brute-force edit distance reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import decontamination
from quotelake.llm.decontamination import (
    ContaminationRule,
    build_contamination_report,
    decontaminate,
    find_contamination,
    normalise_text,
)
from tests.llm.corpora import (
    count_by,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def min_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(passage, 1):
        row_costs = np.append(
            row, np.minimum(costs[:-1] + (code_points != ord(char)), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(row_costs - offsets) + offsets
    return costs.min()


def extract_passages(item, rule):
    """Return the sliding-window passages of a normalised benchmark item."""
    item = normalise_text(item or "")
    starts = range(max(len(item) - rule.passage_chars, 0) + 1)
    return {
        item[i : i + rule.passage_chars] for i in starts if len(item) >= rule.min_chars
    }


def find_leaks_brute_force(texts, items, rule):
    leaks = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in items:
            distances = [
                (min_edit_distance(p, normalise_text(text)), len(p))
                for p in extract_passages(item, rule)
            ]
            if within_budget := [
                edits for edits, length in distances if edits <= rule.budget(length)
            ]:
                leaks.add((doc_id, item_id, min(within_budget)))
    return leaks


def add_typos(text, rng, num_edits):
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(40, 20, 5), ContaminationRule(60, 0, 20)],
)
def test_indexed_search_matches_brute_force(monkeypatch, rule):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(1)
    items = [
        (n, generate_text(n, num_words))
        for n, num_words in enumerate([4, 6, 12, 18, 30])
    ] + [(5, "ab" * 30)]
    texts = []
    for doc_id in range(60):
        item = rng.choice(items)[1]
        leak = add_typos(item, rng, rng.randrange(len(item) // 5))
        texts.append(
            generate_text(100 + doc_id, 9) * (doc_id % 2)
            + leak
            + generate_text(doc_id, 3) * (doc_id % 3)
        )
    texts += [items[3][1][:50], items[3][1][50:]]
    doc_ids = range(len(texts))
    batch = pa.record_batch({"doc_id": doc_ids, "text_hash": doc_ids, "text": texts})
    matches = decontamination._search_batch(
        decontamination._build_indexes(items, rule), rule, batch
    )
    matches = set(
        zip(
            matches["doc_id"].to_pylist(),
            matches["item_id"],
            matches["edits"],
            strict=True,
        )
    )
    assert matches == find_leaks_brute_force(texts, items, rule) and matches


@pytest.mark.parametrize("length, edits", [(100, 0), (90, 10), (89, None)])
def test_detects_excerpts_of_at_least_90_chars_at_every_offset(spark, length, edits):
    item = generate_text("item", 70).replace(" ", "-")
    excerpts = [item[i : i + length] for i in range(len(item) - length + 1)]
    docs_df = make_documents_df(
        spark, enumerate(f"12345{excerpt}67890" for excerpt in excerpts)
    )
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    report_df = build_contamination_report(
        docs_df, find_contamination(docs_df, benchmark_df)
    )
    assert count_by(report_df, "edits") == {(edits,): len(excerpts)}


def test_decontaminates_edge_case_rows_with_sliced_benchmark(spark):
    item = generate_text("item", 40, "de") + " Straße"
    long_text = make_edge_case_rows()[3][1]
    items = [
        (1, item),
        (1, item),
        (2, long_text[-150:]),
        (3, None),
        (4, "th"),
        (None, item[:30]),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    uppercase_item = item.upper().replace(" ", " \n ")
    rows = [
        *make_edge_case_rows(),
        (1, uppercase_item),
        (2, f"{generate_text(2, 20)} {item[-120:]}"),
        (None, item[-100:]),
    ]
    docs_df = make_documents_df(spark, rows)

    report = build_contamination_report(
        docs_df, find_contamination(docs_df, benchmark_df, slice_chars=300)
    ).collect()
    assert len(report) == len(rows)
    contaminated = {
        row.doc_id: (row.item_ids, row.edits) for row in report if row.contaminated
    }
    assert contaminated == {1: ([1], 0), 2: ([1], 0), None: ([1], 0), 9003: ([2], 0)}

    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    expected_counts = {
        (9000,): 1,
        (9001,): 1,
        (9002,): 1,
        (9004,): 2,
        (None,): 2,
        (-5,): 1,
    }
    assert count_by(clean_df, "doc_id") == expected_counts
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == len(rows)
