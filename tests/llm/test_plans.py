"""Tests for the built-in corpus plans and their CLI."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake.llm.__main__ import PLANS, main
from quotelake.llm.plans import language_model_scores
from tests.llm.corpora import SCHEMA

TABLES = {
    "documents": SCHEMA.append(pa.field("n_chars", pa.int64())),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


@pytest.mark.parametrize("name", PLANS)
def test_empty_tables_produce_empty_result(spark, tmp_path, name):
    for table, schema in TABLES.items():
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    main([name, str(tmp_path), str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_language_model_scores_use_two_words_of_context(spark, tmp_path):
    # Every bigram in the last text is common; only its trigram is rare.
    texts = ["a x b", "c x d"] * 50 + ["a x d"]
    docs = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(docs, tmp_path / "documents.parquet")
    *common_rows, rare_row = sorted(
        language_model_scores(spark, str(tmp_path)).collect()
    )
    assert rare_row.score < min(row.score for row in common_rows) - 1
