"""Tests for the flat array representation of text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.arrays import split_batches, hash_ranges, split_words
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.text("aAbÉé\0 \t\n\x0b\x1c 😀", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [words_of(text) for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_range_hash_depends_on_content_and_order_but_not_offset():
    hashes = split_words(pa.array(["a b c x a b c b a"])).hashes()
    first_hash, repeated_hash, reversed_hash = hash_ranges(
        hashes, np.array([0, 4, 6]), np.array([3, 7, 9])
    )
    assert first_hash == repeated_hash != reversed_hash


def test_split_batches_preserves_rows():
    batch = pa.record_batch(
        {"text": ["a" * size for size in (10, 5000, 10, 900, 900, 0)]}
    )
    chunks = list(split_batches([batch.slice(0, 0), batch], limit=1000))
    assert len(chunks) > 2 and pa.concat_batches(chunks) == batch
