"""Tests for the Katz backoff model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotelake.llm.katz import KatzModel, good_turing_discounts, tokenize
from quotelake.llm.plans import language_model_scores
from quotelake.session import setting
from quotelake.sources.filesystem import FileSystem
from quotelake.sources.scratch import get_shared_folder
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)

BEGIN, END, UNKNOWN = " begin", " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.next = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for length in range(order):
                    self.next[context[length:]][word] += 1
        self.next, self.discounts, self.weight = (
            dict(self.next),
            [],
            cache(self._weight),
        )
        for length in range(order):
            counts = (
                c
                for h, freqs in self.next.items()
                if len(h) == length
                for c in freqs.values()
            )
            self.discounts.append(good_turing_discounts(Counter(counts), 5))

    def events(self, text):
        tokens = [BEGIN] * (self.order - 1) + words_of(text) + [END]
        ngrams = zip(*(tokens[offset:] for offset in range(self.order)), strict=False)
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def kept(self, context, word):
        count = self.next[context][word]
        return count * self.discounts[len(context)][min(count, 6)]

    def _weight(self, context):
        """Return the denominator and backoff weight for a context."""
        counts = self.next[context]
        discounted_total = math.fsum(self.kept(context, word) for word in counts)
        total = counts.total() + (discounted_total == counts.total())
        lower_order_mass = (
            math.fsum(self.chance(context[1:], word) for word in counts)
            if context
            else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def chance(self, context, word):
        if context not in self.next:
            return self.chance(context[1:], word)
        total, weight = self.weight(context)
        if word in self.next[context]:
            return self.kept(context, word) / total
        return weight * (self.chance(context[1:], word) if context else 1)

    def score(self, text):
        return math.fsum(math.log10(self.chance(*event)) for event in self.events(text))


def test_good_turing_discounts_match_known_values():
    # With 3 n3 / n1 = 0.3: d1 = (0.6 - 0.3) / 0.7 and d2 = (0.5 - 0.3) / 0.7.
    assert good_turing_discounts({1: 100, 2: 30, 3: 10}, 2) == pytest.approx(
        [1, 3 / 7, 2 / 7, 1]
    )
    assert (
        good_turing_discounts({1: 4}, 2) == good_turing_discounts({}, 2) == [1, 1, 1, 1]
    )


def test_saved_trigram_model_scores_new_corpus(spark, tmp_path):
    texts = [generate_text(n, 3 * n) for n in range(80)]
    corpus = tokenize(make_documents_df(spark, enumerate(texts)), block_bytes=4000)
    KatzModel.fit(corpus, 3, str(tmp_path / "model"), part_tokens=2000)
    reference = ReferenceKatzModel(texts, 3)
    assert all(discounts[1] < 1 for discounts in reference.discounts)
    for context in [
        (BEGIN, BEGIN),
        ("th", "er"),
        ("never", "an"),
        reference.events(texts[9])[5][0],
    ]:
        probabilities = [
            reference.chance(context, word) for word in [*reference.next[()], UNKNOWN]
        ]
        assert math.fsum(probabilities) == pytest.approx(1, abs=1e-12)

    eval_texts = [
        texts[7].upper(),
        generate_text(500, 200),
        "",
        "never seen th er",
        texts[8] + " " + texts[9],
    ]
    model = KatzModel.load(spark, str(tmp_path / "model"))
    scores = sorted(
        model.score(tokenize(make_documents_df(spark, enumerate(eval_texts)))).collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        list(map(reference.score, eval_texts)), rel=1e-9
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_cross_block_duplicates_and_held_out_texts(spark, order):
    texts = (
        [generate_text(n % 50, 2 * (n % 50)) for n in range(70)]
        + ["a b c d"] * 9
        + ["a b d", None]
    )
    docs = make_documents_df(spark, enumerate(texts))
    corpus = tokenize(docs, learn=F.col("doc_id") % 4 != 3, block_bytes=6000)
    model = KatzModel.fit(corpus, order, part_tokens=100)
    reference = ReferenceKatzModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 4 != 3], order
    )
    for eval_corpus in corpus, tokenize(docs):
        scores = [row.score for row in sorted(model.score(eval_corpus).collect())]
        assert scores == pytest.approx(list(map(reference.score, texts)), rel=1e-9)


def test_handles_empty_and_unqueried_partitions(spark):
    model = KatzModel.fit(
        tokenize(make_documents_df(spark, [(1, "a b " * 20)])), 3, part_tokens=1
    )
    (row,) = model.score(
        tokenize(make_documents_df(spark, [(2, "a b x y a a")]))
    ).collect()
    assert row.score == pytest.approx(
        ReferenceKatzModel(["a b " * 20], 3).score("a b x y a a"), rel=1e-9
    )


def test_trigram_model_writes_under_ten_bytes_per_token(spark):
    docs = make_documents_df(spark, [(n, generate_text(n, 2000)) for n in range(150)])
    shared_dir = get_shared_folder(spark)
    fs = FileSystem(spark, shared_dir)
    existing_names = set(fs.names(shared_dir))
    corpus = tokenize(docs, learn=F.col("doc_id") % 7 != 0)
    n_tokens = sum(
        row.n_tokens for row in KatzModel.fit(corpus, 3).score(corpus).collect()
    )
    bytes_written = sum(
        fs.size(f"{shared_dir}/{name}")
        for name in set(fs.names(shared_dir)) - existing_names
    )
    assert 0 < bytes_written / n_tokens < 10


def test_scoring_shuffles_lookup_results_but_not_corpus(spark, capsys):
    corpus = tokenize(
        make_documents_df(spark, [(n, generate_text(n, 20)) for n in range(9)])
    )
    model = KatzModel.fit(corpus, 2)
    for adaptive in "true", "false":
        with setting(spark, "spark.sql.adaptive.enabled", adaptive):
            model.score(corpus).explain()
        assert capsys.readouterr().out.count("Exchange") == 1


def test_scores_edge_case_rows(spark):
    rows = make_edge_case_rows()
    corpus = tokenize(make_documents_df(spark, rows), learn=F.col("doc_id") != 9003)
    reference = ReferenceKatzModel(
        [text for doc_id, text, *_ in rows if doc_id not in (None, 9003)], 2
    )
    scores = KatzModel.fit(corpus, 2).score(corpus).collect()
    expected = sorted(reference.score(row[1]) for row in rows)
    assert sorted(row.score for row in scores) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, "only held out")]])
def test_handles_empty_training_set(spark, rows):
    corpus = tokenize(make_documents_df(spark, rows), learn=F.lit(False))
    scores = KatzModel.fit(corpus, 2).score(corpus).collect()
    assert list(map(tuple, scores)) == [(1, False, 4, 0, 0.0, 0.0)] * len(rows)


def test_plan_matches_reference_on_sample_corpus(spark, sample_lake):
    docs = pq.read_table(f"{sample_lake}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"], strict=True))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    counts = reference.next[()]
    rows = language_model_scores(spark, sample_lake).collect()
    total = counts.total()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        token_counts = [counts[token] for token in [*words_of(texts[row.doc_id]), END]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row[5:7] == pytest.approx(
            (base_score, reference.score(texts[row.doc_id])), rel=1e-9
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
