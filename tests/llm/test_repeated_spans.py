"""Tests for repeated span removal against a brute-force reference implementation."""

import random
import re

import pyarrow as pa
import pytest

from quotelake.llm.arrays import split_words
from quotelake.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.corpora import (
    count_by,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)


def find_chunk_starts(sentence, rule):
    """Return the regex match for the first word of each chunk in a sentence."""
    start_indices = {0}
    if len(sentence) > rule.longest_sentence:
        hashes = split_words(pa.array([word[1] for word in sentence])).hashes().tolist()
        for i in range(len(sentence) - rule.piece_words + 1):
            start_indices.add(
                1 + min(range(i, i + rule.piece_words), key=hashes.__getitem__)
            )
    return [word for i, word in enumerate(sentence) if i in start_indices]


def find_sentence_spans(text, rule):
    """Return the (start, end) offsets of each sentence or chunk, including trailing whitespace."""
    sentences, at_boundary = [], True
    for word in re.finditer(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text):
        sentences += [[]] * at_boundary
        sentences[-1].append(word)
        at_boundary = (
            bool(re.search(r"""[.!?]["')\]]?\Z""", word[1])) or "\n" in word[2]
        )
    starts = [
        word.start()
        for sentence in sentences
        for word in find_chunk_starts(sentence, rule)
    ]
    return list(zip(starts, [*starts[1:], len(text)], strict=False))


def remove_spans_brute_force(texts, rule):
    seen_spans = set()
    seen_windows = set()
    cleaned = []
    for text in texts:
        ranges = find_sentence_spans(text, rule)
        words = [words_of(text[start:end]) for start, end in ranges]

        def is_span(bounds, words=words):
            n_words = sum(map(len, words[slice(*bounds)]))
            meets_minimums = (
                bounds[1] - bounds[0] >= rule.sentences and n_words >= rule.min_words
            )
            return meets_minimums or n_words >= rule.enough_words

        candidates, removed_sentences = set(), set()
        for i in range(len(words)):
            candidates.add(
                next(filter(is_span, ((i, n + 1) for n in range(i, len(words)))), None)
            )
            candidates.add(
                next(filter(is_span, ((n, i + 1) for n in range(i, -1, -1))), None)
            )
        for bounds in sorted(candidates - {None}):
            span = tuple(sum(words[slice(*bounds)], []))
            removed_sentences |= set(range(*bounds)) if span in seen_spans else set()
            seen_spans.add(span)
        sentence_ids, all_words = [
            n for n, sentence in enumerate(words) for _ in sentence
        ], words_of(text)
        removed_words = {
            i
            for i, sentence_id in enumerate(sentence_ids)
            if sentence_id in removed_sentences
        }
        for i in range(len(all_words) - rule.passage_words + 1):
            window = tuple(all_words[i : i + rule.passage_words])
            removed_words |= (
                set(range(i, i + len(window))) if window in seen_windows else set()
            )
            seen_windows.add(window)
        offsets = [word.start() for word in re.finditer(r"[^\x20\x09-\x0D]+", text)] + [
            len(text)
        ]
        for i in sorted(removed_words, reverse=True):
            text = text[: offsets[i]] + text[offsets[i + 1] :]
        cleaned.append(
            (text, len(ranges), len({sentence_ids[i] for i in removed_words}))
        )
    return cleaned


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(2, 1, 1000), SpanRule(3, 9, 12, 6, 3)]
)
def test_span_removal_matches_brute_force(spark, rule):
    rng = random.Random(3)
    passages = [generate_text(n, 60, "fr") for n in range(4)] + [
        'Said "so!" (Yes.) ',
        "\n",
        "  ",
    ]
    doc_parts = [
        [generate_text(10 + n, n), *rng.choices(passages, k=n % 4)] for n in range(60)
    ]
    texts = [" ".join(rng.sample(parts, len(parts))) for parts in doc_parts]
    texts += [texts[40], texts[44].replace("th", "TH").replace(" ", "  ")]
    actual = sorted(
        remove_repeated_spans(
            make_documents_df(spark, enumerate(texts)), rule
        ).collect()
    )
    assert [
        (r.text, r.n_sentences, r.n_removed) for r in actual
    ] == remove_spans_brute_force(texts, rule)
    assert actual[-1].text == actual[-2].text == ""
    for text, row in zip(texts, actual, strict=True):
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text


def test_removes_mid_sentence_passage_but_keeps_short_common_line(spark):
    passage = generate_text("passage", 60)
    line = "All rights kept. Write to us. Thanks.\n"
    texts = [
        f"{line}{generate_text(n, 30)[:-1]} {passage[:-1]} {generate_text(n + 50, 30)}"
        for n in range(20)
    ]
    actual = sorted(
        remove_repeated_spans(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert actual[0].text == texts[0]
    assert all(
        row.text.startswith(line) and len(row.removed) == 1 for row in actual[1:]
    )


def test_detects_passages_over_fifty_words_in_unpunctuated_text(spark):
    def make_transcript(doc_id):
        parts = (
            generate_text(doc_id, doc_id % 17),
            generate_text(doc_id // 2, 51, "de"),
            generate_text(-doc_id, 9, "fr"),
        )
        return " ".join(parts).replace(".", "")

    texts = [make_transcript(doc_id) for doc_id in range(200)]
    actual = sorted(
        remove_repeated_spans(make_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in actual[::2]] == texts[::2]
    for previous_text, text, row in zip(
        texts[::2], texts[1::2], actual[1::2], strict=True
    ):
        [(start, end)] = row.removed
        assert text[start:end] in previous_text and len(words_of(text[start:end])) >= 20


def test_fully_removes_passage_over_fifty_words_at_any_offset_in_long_sentences(spark):
    texts, expected = [], []
    for length in range(20, 51):
        for offset in range(length):
            case_id = f"{length}at{offset}"
            source = [
                f"w{case_id}n{n}" + "." * (n % length == length - 1) for n in range(150)
            ]
            prefix, suffix = (
                [f"{side}{case_id}n{n}" for n in range(3)] for side in "ab"
            )
            texts += [source, prefix + source[offset : offset + 51] + suffix]
            expected += [source, prefix + suffix]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    actual = sorted(remove_repeated_spans(docs).collect())
    assert [row.text.split() for row in actual] == expected
    assert all(bool(row.n_removed) == row.doc_id % 2 for row in actual)


def test_removes_rewrapped_passages_across_and_within_documents(spark):
    def make_passage(prefix, width):
        return "".join(f"{prefix}{n}" + " \n"[n % width == 0] for n in range(51))

    texts = [f"a{width} {make_passage('w', width)}b{width}" for width in range(3, 40)]
    texts.append(f"{make_passage('v', 30)}and {make_passage('v', 17)}again")
    actual = sorted(
        remove_repeated_spans(make_documents_df(spark, enumerate(texts))).collect()
    )
    cleaned_texts = [f"a{width} b{width}" for width in range(4, 40)]
    assert [row.text for row in actual] == [
        texts[0],
        *cleaned_texts,
        f"{make_passage('v', 30)}and again",
    ]


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [
        *make_edge_case_rows(),
        (None, make_edge_case_rows()[4][1]),
        (9005, make_edge_case_rows()[3][1]),
    ]
    expected = [
        (doc_id, "" if doc_id == 9005 else text or "") for doc_id, text, *_ in rows
    ]
    actual = count_by(
        remove_repeated_spans(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert actual == {row: expected.count(row) for row in expected}
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()
