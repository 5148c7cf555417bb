"""Passage-level deduplication using sliding sentence spans and word windows.

Every span of consecutive sentences is hashed, and the hashes are joined across the corpus. The
first occurrence of a span in the document with the lowest id is kept, and all other occurrences
are removed. The join uses only hashes and ids, and a span that occurs in many documents is
pre-aggregated to its minimum id before the shuffle.

A passage that starts or ends mid-sentence may contain no span, so a word window also slides over
every offset. Joining each window would cost one row per word. Instead, adjacent windows with the
same anchor (the minimum hash of their word n-grams) are merged into one anchor range, stored in
``stretches``. Identical windows have identical anchors, so individual windows are compared only
when an anchor's ranges differ.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    WordSpans,
    to_binary_array,
    lengths_to_offsets,
    expand_lengths,
    hash_ranges,
    to_list_array,
    splitmix64,
    parent_indices,
    split_words,
)
from quotelake.llm.frames import (
    Columns,
    doc_id,
    map_text_batches,
    valid_utf8_text,
    write_table,
)
from quotelake.operators.salting import salted_join
from quotelake.sources.scratch import new_scratch_path

_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")
# Only affects how many windows are compared individually, never the result.
_ANCHOR_WORDS = 16
_HASHED_SCHEMA = (
    "doc_id long, spans array<long>, stretches array<long>, anchors array<long>"
)
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_sentences long, n_removed long,"
    " removed array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class SpanRule:
    """Size thresholds for sentence spans and word windows.

    A span is ``sentences`` consecutive sentences; one starts and one ends at every sentence.
    Spans with fewer than ``min_words`` words can repeat by chance, so they are extended. A span is
    truncated once it reaches ``enough_words``, so passages of a few long sentences are also found.

    Transcripts and keyword lists often lack punctuation. Sentences over ``longest_sentence`` words
    are split into chunks of at most ``piece_words`` words, each treated as a sentence. Chunk
    boundaries are content-defined, so a passage splits the same way regardless of its context.

    Duplicates of at least ``passage_words`` words are removed in full, regardless of sentence and
    line boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    longest_sentence: int = 50
    piece_words: int = 8
    passage_words: int = 51

    def __post_init__(self):
        if not (self.sentences >= 1 and 1 <= self.min_words <= self.enough_words):
            raise ValueError("need sentences >= 1 and 1 <= min_words <= enough_words")
        if not 1 <= self.piece_words <= self.longest_sentence:
            raise ValueError("need 1 <= piece_words <= longest_sentence")
        if self.passage_words < 1:
            raise ValueError("need passage_words >= 1")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every word covered by a span or window that occurs earlier in the corpus.

    Returns, for each row, ``doc_id``, the remaining ``text``, ``n_sentences``, ``n_removed``
    (sentences fully or partly removed), and the ``removed`` ranges as code point offsets into the
    original. A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``. Spans
    and windows are compared by their words, ignoring ASCII case. Null text becomes empty, and text
    too short for a span or window is unchanged. Rows sharing an id are not deduplicated against
    each other, and a row with a null id is deduplicated only against itself.
    """
    texts = docs.select(doc_id(), valid_utf8_text())
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    hashed = _materialize_parquet(
        map_text_batches(texts_with_id, partial(_hash_texts, rule), _HASHED_SCHEMA)
    )
    hash_lists = hashed.select("doc_id", F.concat("spans", "stretches").alias("spans"))
    hash_lists = hash_lists.union(_find_candidate_windows(texts_with_id, hashed, rule))
    spans = hash_lists.select("doc_id", F.explode("spans").alias("span"))
    span_stats = spans.groupBy("span").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("texts")
    )
    repeated = _materialize_parquet(span_stats.filter("texts > 1"))
    occurrences = salted_join(
        spans, repeated, ["span"], spread="doc_id", counted="texts"
    )
    duplicates = occurrences.filter("doc_id > first")
    seen_before = _materialize_parquet(
        duplicates.groupBy("doc_id").agg(F.collect_set("span").alias("seen_before"))
    )
    return map_text_batches(
        texts.join(seen_before, "doc_id", "left"),
        partial(_remove_spans_batch, rule),
        _CLEANED_SCHEMA,
    )


def _materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result as Parquet, which uses far less disk than a checkpoint."""
    return write_table(df, new_scratch_path(df.sparkSession, "spans"))


def _find_candidate_windows(
    texts: DataFrame, hashed: DataFrame, rule: SpanRule
) -> DataFrame:
    """Return each text's window hashes whose anchor has multiple distinct ranges in the corpus."""
    anchor_ranges = hashed.select(
        "doc_id", F.inline(F.arrays_zip("stretches", "anchors"))
    )
    anchor_ranges = anchor_ranges.toDF("doc_id", "stretch", "anchor")
    ranges_differ = (F.min("stretch") != F.max("stretch")).alias("differ")
    anchor_stats = anchor_ranges.groupBy("anchor").agg(
        ranges_differ, F.count("*").alias("texts")
    )
    ambiguous_anchors = _materialize_parquet(
        anchor_stats.filter("differ").drop("differ")
    )
    matches = salted_join(
        anchor_ranges, ambiguous_anchors, ["anchor"], spread="doc_id", counted="texts"
    )
    candidates = _materialize_parquet(
        matches.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    )
    hash_windows = partial(_hash_windows, rule)
    schema = "doc_id long, spans array<long>"
    return _materialize_parquet(
        map_text_batches(texts.join(candidates, "doc_id"), hash_windows, schema)
    )


class _Runs(NamedTuple):
    """Hashed word ranges in a batch, ordered by start offset."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def first_in_text(self) -> np.ndarray:
        """Return a mask marking the first occurrence of each hash within each text."""
        is_first = np.zeros(len(self.hashes), bool)
        is_first[
            np.unique(_text_scoped_hashes(self.texts, self.hashes), return_index=True)[
                1
            ]
        ] = True
        return is_first

    def only(self, mask: np.ndarray) -> "_Runs":
        """Return the runs selected by ``mask``."""
        return _Runs(*(column[mask] for column in self))

    def by_text(self, num_texts: int) -> pa.Array:
        """Group the hashes into one list for each of ``num_texts`` texts."""
        return to_list_array(
            self.hashes, np.searchsorted(self.texts, np.arange(num_texts + 1))
        )


def _build_hashed_runs(
    hashes: np.ndarray, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> _Runs:
    return _Runs(
        text_idx, starts, ends, hash_ranges(hashes, starts, ends).view(np.int64)
    )


def _is_in_hash_list(
    text_idx: np.ndarray, hashes: np.ndarray, hash_lists: pa.Array
) -> np.ndarray:
    """Return whether each hash is in the hash list for its text."""
    lengths = hash_lists.value_lengths().fill_null(0).to_numpy()
    lookup_keys = _text_scoped_hashes(
        parent_indices(lengths_to_offsets(lengths)), hash_lists.flatten().to_numpy()
    )
    return pc.is_in(
        _text_scoped_hashes(text_idx, hashes), pa.array(lookup_keys)
    ).to_numpy(zero_copy_only=False)


def _text_scoped_hashes(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return splitmix64(text_idx.astype(np.uint64)) + hashes.view(np.uint64)


def _sentence_bounds(words: WordSpans) -> np.ndarray:
    last_byte_idx = words.ends - 1
    last_byte_idx -= np.isin(words.data[last_byte_idx], _CLOSERS) & (
        last_byte_idx > words.starts
    )
    is_bound = np.append(True, np.isin(words.data[last_byte_idx], _STOPS))
    is_bound[np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))] = (
        True
    )
    is_bound[words.bounds] = True
    return np.flatnonzero(is_bound)


def _split_long_sentences(
    bounds: np.ndarray, word_hashes: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Split overlong sentences after the word with the minimum hash in each sliding window."""
    lengths, width = np.diff(bounds), rule.piece_words
    sentence_idx, offsets = expand_lengths(
        np.where(lengths > rule.longest_sentence, lengths - width + 1, 0)
    )
    starts = bounds[sentence_idx] + offsets
    windows = sliding_window_view(np.pad(word_hashes, (0, width)), width)[starts]
    is_bound = np.zeros(len(word_hashes) + 1, bool)
    is_bound[bounds] = is_bound[starts + windows.argmin(axis=1) + 1] = True
    return np.flatnonzero(is_bound)


def _find_spans(
    words: WordSpans, word_hashes: np.ndarray, rule: SpanRule
) -> tuple[_Runs, np.ndarray]:
    """Return the hashed sentence spans and the sentence boundaries."""
    bounds = _split_long_sentences(_sentence_bounds(words), word_hashes, rule)
    text_bounds = np.searchsorted(bounds, words.bounds)
    text_idx = parent_indices(text_bounds)
    sentence_idx = np.arange(len(bounds) - 1)
    word_limits = rule.min_words, rule.enough_words
    lower, upper = (np.searchsorted(bounds, bounds[:-1] + n) for n in word_limits)
    ends = np.clip(sentence_idx + rule.sentences, lower, upper)
    upper, lower = (
        np.searchsorted(bounds, bounds[1:] - n, "right") - 1 for n in word_limits
    )
    starts = np.clip(sentence_idx + 1 - rule.sentences, lower, upper)

    forward_keys = (sentence_idx * len(bounds) + ends)[
        ends <= text_bounds[text_idx + 1]
    ]
    backward_keys = (starts * len(bounds) + sentence_idx + 1)[
        starts >= text_bounds[text_idx]
    ]
    span_keys = np.sort(np.concatenate([forward_keys, backward_keys]))
    starts, ends = np.divmod(span_keys[np.diff(span_keys, prepend=-1) > 0], len(bounds))
    return (
        _build_hashed_runs(word_hashes, text_idx[starts], bounds[starts], bounds[ends]),
        bounds,
    )


def _find_windows(
    words: WordSpans, hashes: np.ndarray, rule: SpanRule
) -> tuple[_Runs, np.ndarray]:
    """Return the word window at every offset of each text, and each window's anchor."""
    width = rule.passage_words
    text_idx, offsets = expand_lengths(np.maximum(np.diff(words.bounds) - width + 1, 0))
    starts = words.bounds[text_idx] + offsets
    covered_words = min(_ANCHOR_WORDS, width)
    ngram_starts = np.arange(len(hashes) - covered_words + 1)
    min_hashes = hash_ranges(hashes, ngram_starts, ngram_starts + covered_words).view(
        np.int64
    )
    covered_ngrams = 1
    while step := min(covered_ngrams, width - covered_words):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_ngrams = covered_ngrams + step
        covered_words = covered_words + step
    return (
        _build_hashed_runs(hashes, text_idx, starts, starts + width),
        min_hashes[starts],
    )


def _find_anchor_ranges(
    windows: _Runs, anchors: np.ndarray, word_hashes: np.ndarray
) -> tuple[_Runs, np.ndarray]:
    """Merge adjacent windows that share an anchor, and return the ranges and their anchors."""
    is_range_start = np.ones(len(anchors), bool)
    is_range_start[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(windows.texts) != 0)
    starts = windows.starts[is_range_start]
    ends = windows.ends[np.roll(is_range_start, -1)]
    return (
        _build_hashed_runs(word_hashes, windows.texts[is_range_start], starts, ends),
        anchors[is_range_start],
    )


def _hash_texts(rule: SpanRule, batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    hashes = words.hashes()
    spans, _ = _find_spans(words, hashes, rule)
    anchor_ranges, anchors = _find_anchor_ranges(
        *_find_windows(words, hashes, rule), hashes
    )
    is_first = anchor_ranges.first_in_text()
    range_hashes = anchor_ranges.only(is_first).by_text(len(batch))
    return {
        "spans": spans.only(spans.first_in_text()).by_text(len(batch)),
        "stretches": range_hashes,
        "anchors": to_list_array(anchors[is_first], range_hashes.offsets.to_numpy()),
    }


def _hash_windows(rule: SpanRule, batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    windows, anchors = _find_windows(words, words.hashes(), rule)
    candidates = windows.only(
        _is_in_hash_list(windows.texts, anchors, batch["anchors"])
    )
    return {"spans": candidates.only(candidates.first_in_text()).by_text(len(batch))}


def _remove_spans_batch(rule: SpanRule, batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    hashes = words.hashes()
    spans, sentence_bounds = _find_spans(words, hashes, rule)
    windows, anchors = _find_windows(words, hashes, rule)
    anchor_ranges, _ = _find_anchor_ranges(windows, anchors, hashes)
    coverage_deltas = np.zeros(len(hashes) + 1, np.int64)
    for runs in (spans, anchor_ranges, windows):
        is_duplicate = ~runs.first_in_text() | _is_in_hash_list(
            runs.texts, runs.hashes, batch["seen_before"]
        )
        coverage_deltas += np.bincount(
            runs.starts[is_duplicate], minlength=len(coverage_deltas)
        )
        coverage_deltas -= np.bincount(
            runs.ends[is_duplicate], minlength=len(coverage_deltas)
        )
    is_removed = np.cumsum(coverage_deltas)[:-1] > 0
    sentence_has_removal = np.diff(lengths_to_offsets(is_removed)[sentence_bounds]) > 0
    text_bounds = np.searchsorted(sentence_bounds, words.bounds)

    # Remove each duplicate word together with its trailing whitespace.
    text_idx, word_offsets = parent_indices(words.bounds), np.append(
        words.starts, len(words.data)
    )
    text_idx, starts, ends = (
        text_idx[is_removed],
        word_offsets[:-1][is_removed],
        word_offsets[1:][is_removed],
    )
    ends = np.minimum(ends, words.text_bounds[text_idx + 1])
    is_range_start = (starts != np.roll(ends, 1)) | (text_idx != np.roll(text_idx, 1))
    text_idx, starts, ends = (
        text_idx[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    )

    split_points = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
    )
    range_bounds = np.searchsorted(text_idx, np.arange(len(batch) + 1))
    output_bounds = words.text_bounds - lengths_to_offsets(ends - starts)[range_bounds]
    continuation_idx = np.flatnonzero(words.data >> 6 == 2)
    text_starts, *ranges = (
        offsets - np.searchsorted(continuation_idx, offsets)
        for offsets in (words.text_bounds[text_idx], starts, ends)
    )
    removed = pa.StructArray.from_arrays(
        [offsets - text_starts for offsets in ranges], ["start", "end"]
    )
    return {
        "text": to_binary_array(words.data[keep_mask], output_bounds),
        "n_sentences": np.diff(text_bounds),
        "n_removed": np.diff(lengths_to_offsets(sentence_has_removal)[text_bounds]),
        "removed": to_list_array(removed, range_bounds),
    }
