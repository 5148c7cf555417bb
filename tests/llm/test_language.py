"""Tests for language identification."""

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import language
from quotelake.llm.language import (
    UNDETERMINED,
    LanguageModel,
    identify_languages,
    filter_by_language,
    extract_language_signals,
)
from quotelake.llm.plans import page_languages
from tests.llm.corpora import (
    SYLLABLES,
    count_by,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

# A word that all three languages use equally often.
NEUTRAL_WORD = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    languages = [*SYLLABLES] * 10
    rows = [
        (n, f"{generate_text(n, 100, lang)} {NEUTRAL_WORD}", lang)
        for n, lang in enumerate(languages)
    ]
    return LanguageModel.fit(
        make_documents_df(spark, [*rows, (None, None, "en"), (99, "no label", None)])
    )


def test_declared_language_host_and_suffix_resolve_ambiguous_text(spark, model):
    hosts = {"fr": "a.one.example", "de": "b.two.test", "en": "c.one.example"}
    rows = [
        (n, generate_text(n + 50, 30, lang), lang, hosts[lang])
        for n, lang in enumerate([*hosts] * 30)
    ]
    cases = {
        (NEUTRAL_WORD, "de", None): "de",
        (NEUTRAL_WORD, "FR", None): "fr",
        (NEUTRAL_WORD, None, "a.one.example"): "fr",
        (NEUTRAL_WORD, None, "c.one.example"): "en",
        (NEUTRAL_WORD, None, "unseen.three.test"): "de",
        (generate_text(7, 30, "fr"), "de", "b.two.test"): "fr",
    }
    rows += [(100 + n, *case) for n, case in enumerate(cases)]
    predictions = identify_languages(
        make_documents_df(spark, rows), model, declared="lang", host="source"
    )
    predictions = {row.doc_id: row for row in predictions.collect()}
    assert [predictions[row[0]].language for row in rows] == [*hosts] * 30 + list(
        cases.values()
    )
    assert len({predictions[100 + n].text_language for n in range(5)}) == 1


@pytest.mark.parametrize("broadcast_bytes", [language.BROADCAST_BYTES, 0])
def test_confidence_matches_posterior_formula(
    spark, model, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(language, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (0, NEUTRAL_WORD, "fr", "a.b.c"),
        (1, "oi", "fr", "a.b.c"),
        (2, "ge", None, "x.b.c"),
    ]
    rows += [(3, "th", "en", "y.z.c"), (4, "an", "fr", None)]
    scored = model.weigh(pa.record_batch({"text": [row[1] for row in rows]}))
    likelihoods = np.exp(scored["likelihoods"].to_pylist())
    text_probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    prior = global_prior = (text_probs.sum(axis=0) + 1) / (len(rows) + 3)
    for peer_ids in ([1, 2, 3], [1, 2], [1]):
        prior = (text_probs[peer_ids].sum(axis=0) + 5 * prior) / (len(peer_ids) + 5)
    joint = (
        likelihoods[0]
        * prior
        * (text_probs[[1, 4]].sum(axis=0) + 5 * global_prior)
        / global_prior
    )
    predictions = identify_languages(
        make_documents_df(spark, rows), model, declared="lang", host="source"
    )
    assert predictions.filter("doc_id = 0").first().confidence == pytest.approx(
        joint.max() / joint.sum()
    )


def test_filters_out_edge_cases_and_other_languages(spark, model):
    docs = make_documents_df(
        spark,
        [*make_edge_case_rows(), (1, "это совсем другой язык"), (2, "12 345 !!!")],
    )
    predictions = identify_languages(docs, model, host="source")
    assert count_by(predictions, "language") == {
        (UNDETERMINED,): 7,
        ("en",): 3,
        ("fr",): 1,
    }
    filtered = filter_by_language(docs, predictions, ["en"])
    assert filtered.columns == docs.columns and count_by(filtered, "doc_id") == {
        (9003,): 1,
        (9004,): 2,
    }


def test_model_without_languages_returns_undetermined(spark):
    docs = make_documents_df(spark, [(1, "some words")])
    predictions = identify_languages(docs, LanguageModel.fit(docs))
    assert count_by(predictions, "language", "confidence") == {(UNDETERMINED, 0.0): 1}


def test_extracts_signals_from_malformed_pages(spark):
    pages = [
        (
            1,
            "HTTP://me@WWW.Site.example.:80/?y=//z",
            "<HTML dir=ltr LANG='pt-BR'><p>a&amp;b<!-- c",
        ),
        (2, "no address", '<html data-lang="xx"><script>a="</p>";</script>d<style>e'),
        (3, None, None),
    ]
    signals = extract_language_signals(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    signals = [
        (r.text and r.text.split(), r.declared, r.host)
        for r in sorted(signals.collect())
    ]
    assert signals == [
        (["a", "b"], "pt", "www.site.example"),
        (["d"], None, None),
        (None,) * 3,
    ]


def test_model_trained_on_documents_generalises_to_pages(spark, sample_lake):
    pages = page_languages(spark, sample_lake).collect()
    text_accuracy = np.mean([row.text_language == row.declared for row in pages])
    assert (
        np.mean([row.language == row.declared for row in pages]) >= text_accuracy > 0.95
    )
