"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text("benchmark", 30)


def write_benchmark(data_dir):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_documents(spark, tmp_path):
    languages = [*SYLLABLES] * 20
    rows = [
        (n, generate_text(n, 150, lang), lang, f"site{n % 4}")
        for n, lang in enumerate(languages)
    ]
    rows += [
        (100, "1234 5678 ####", "en", "site0"),
        (101, replace_words(rows[0][1], 0, 1), "en", "site1"),
        (102, rows[1][1], "fr", "site2"),
        (103, f"{generate_text(103, 80)} {BENCHMARK_ITEM}", "en", "site3"),
        *make_edge_case_rows(),
    ]
    docs, data_dir = make_documents_df(spark, rows), write_benchmark(tmp_path)
    input_dtypes = docs.dtypes
    id_counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    assert set(id_counts[0] - id_counts[1]) == {100, 9000, 9001, 9002, None, -5}
    assert set(id_counts[1] - id_counts[2]) == {101, 102}
    assert set(id_counts[2] - id_counts[3]) == {103}
    # The very long text dominates the word count, so every other source is upsampled to the cap.
    assert id_counts[4] == {
        doc_id: 1 if doc_id == 9003 else 3 * n for doc_id, n in id_counts[3].items()
    }
    assert id_counts[5] == id_counts[4]
    assert docs.select("shard", "slot").distinct().count() == id_counts[5].total()


def test_empty_corpus_produces_empty_result(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_benchmark(tmp_path)).isEmpty()
