"""Tests for exact deduplication."""

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm.exact_duplicates import (
    Directory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from quotelake.llm.plans import EXACT_DUPLICATES_SQL, exact_copies
from quotelake.session import setting
from tests.comparison import assert_rows
from tests.llm.corpora import (
    count_by,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def colliding_hash(text):
    return F.xxhash64(F.length(text) % 3)


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = Directory().grown(np.array([1, 1, 1, 1, 2, 2, 9, 4]), capacity=5)
    assert (directory.depth, directory.buckets.tolist()) == (
        3,
        [0, 0, 0, 0, 4, 4, 6, 7],
    )
    assert directory.locate(np.array([5, -(2**63), -1])).tolist() == [0, 4, 7]
    unsplit_directory = Directory().grown(np.ones(8), capacity=8)
    assert (
        unsplit_directory.depth,
        unsplit_directory.locate(np.array([-1, 1])).tolist(),
    ) == (0, [0, 0])


def test_multi_slot_bucket_splits_without_doubling_directory():
    directory = Directory(np.array([0, 0, 2, 3])).grown(np.full(8, 2), capacity=5)
    assert directory.buckets.tolist() == [0, 1, 2, 3]


@pytest.mark.parametrize("hash_function", [F.xxhash64, colliding_hash])
def test_extends_persisted_index_with_new_crawl(spark, tmp_path, hash_function):
    rows = [(n, generate_text(n % 50, 8)) for n in range(100)]
    initial_df = make_documents_df(spark, rows[:10])
    new_df = make_documents_df(spark, rows[10:])
    initial_index = HashIndex.build(initial_df, f"{tmp_path}/first", 200, hash_function)
    loaded_index = HashIndex.open(spark, f"{tmp_path}/first", hash_function)
    assert (
        loaded_index.directory.buckets.tolist()
        == initial_index.directory.buckets.tolist()
    )

    extended_index = loaded_index.extend(new_df, bucket_bytes=200)
    assert extended_index.directory.depth > loaded_index.directory.depth
    hashes, buckets = np.array(
        extended_index.entries.select("hash", "bucket").collect()
    ).T
    assert extended_index.directory.locate(hashes).tolist() == buckets.tolist()
    groups_df = find_exact_duplicate_groups(
        make_documents_df(spark, rows), extended_index
    )
    expected = {(n, n % 50 + 50, 2): 1 for n in range(100)}
    assert count_by(groups_df, "doc_id", "keep_id", "group_size") == expected
    assert (
        loaded_index.unseen(new_df).count(),
        extended_index.unseen(new_df).count(),
    ) == (80, 0)


@pytest.mark.parametrize("hash_function", [F.xxhash64, colliding_hash])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, tmp_path, hash_function
):
    rows = [(n, "hot" if n % 3 == 0 else generate_text(n % 40, 8)) for n in range(300)]
    rows += [
        (400, "Hot"),
        (401, "hot "),
        (None, "hot"),
        *(row[:2] for row in make_edge_case_rows()),
    ]
    docs_df = make_documents_df(spark, rows)
    index_path = str(tmp_path / "index")
    index = HashIndex.build(
        docs_df, index_path, bucket_bytes=200, hash_function=hash_function
    )
    expected = Counter()
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(set(group_ids) - {None}, default=None)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected[doc_id, keep_id, len(group_ids), doc_id == keep_id, digest] += 1
    assert (
        count_by(find_exact_duplicate_groups(docs_df, index).drop("text_hash"), "*")
        == expected
    )
    assert index.entries.select("bucket").distinct().count() > 1

    new_df = make_documents_df(spark, [(1, "hot"), (2, "hut"), (3, None)])
    loaded_index = HashIndex.open(spark, index_path, hash_function)
    assert count_by(loaded_index.unseen(new_df), "text") == {("hut",): 1}


def test_lookup_spreads_unseen_hot_key_across_partitions(spark):
    crawl_df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', hex(id)) AS text"
    )
    index = HashIndex.build(crawl_df.filter("doc_id % 3 = 1"))
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "20"),
    ):
        partitions = (
            index.unseen(crawl_df).groupBy(F.spark_partition_id()).count().collect()
        )
    row_counts = [partition["count"] for partition in partitions]
    assert sum(row_counts) == 6000 and max(row_counts) < 1000


def test_deduplication_leaves_retained_rows_unchanged(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert sorted(deduplicated_df.collect()) == sorted(
        docs_df.filter("doc_id IN (2, 4, 5)").collect()
    )
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_plan_matches_reference_sql(spark, sample_lake):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_lake}/documents.parquet").create_view("documents")
    expected = connection.sql(EXACT_DUPLICATES_SQL)
    result_df = exact_copies(spark, sample_lake)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())
