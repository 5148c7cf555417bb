"""Secret detection using regex patterns and two character-level Markov models.

The patterns match secrets with a known format. All other long tokens are scored under two models,
one for random strings and one for ordinary words and identifiers; a token is flagged as a secret
if the log-likelihood ratio is high. The models are two small tables of transition counts, so
scanning needs no shuffle.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import lengths_to_offsets, parent_indices
from quotelake.llm.frames import (
    Columns,
    deterministic_sample,
    doc_id,
    map_batches,
    map_text_batches,
    valid_utf8_text,
    checkpoint_and_cleanup,
)

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
        r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*PATTERNS, RANDOM_KIND]

# Common key alphabets: hex (both cases), base32, base36 (both cases), base62 and base64.
KEY_ALPHABETS = [
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
]

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_STATES = " " + string.ascii_letters + string.digits + "+/_-"
_BYTE_TO_STATE = np.array([max(_STATES.find(chr(byte)), 0) for byte in range(256)])
_SPAN_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretModel:
    """Log2 likelihood ratios (secret vs. ordinary) of each character given the previous two."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 8.0) -> "SecretModel":
        """Train both Markov models from ``samples`` with a ``token`` and a boolean ``is_secret``.

        Rows with a null are skipped. Each context is smoothed towards the next lower order with a
        weight of ``smoothing`` observations, so a class without samples gets a uniform distribution.
        """
        labelled = samples.select("token", F.col("is_secret").cast("int")).dropna()
        partial_counts = map_batches(
            labelled, _count_transitions, "cell long, count long"
        )
        total_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((2, *[len(_STATES)] * 3))
        counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
        probs = 1 / len(_STATES)
        for marginalized_axes in [(1, 2), (1,), ()]:
            ngram_counts = counts.sum(axis=marginalized_axes, keepdims=True)
            probs = (ngram_counts + smoothing * probs) / (
                ngram_counts.sum(axis=3, keepdims=True) + smoothing
            )
        return cls(np.log2(probs[1] / probs[0]).ravel().astype(np.float32))

    def bits(self, tokens: Sequence[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio; positive means a secret is more likely."""
        token_idx, trigram_idx = _transitions(tokens)
        return np.bincount(token_idx, self.log_ratios[trigram_idx], len(tokens))


def generate_labelled_tokens(docs: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate training samples from at most ``max_documents`` unlabelled documents.

    Positive samples are pattern matches and random strings drawn from ``KEY_ALPHABETS``. Negative
    samples are all other tokens, plus synthetic identifiers built from them in common naming styles.
    """
    texts = checkpoint_and_cleanup(
        deterministic_sample(
            docs.select(doc_id(), valid_utf8_text()), max_documents, "doc_id"
        )
    )
    matched = F.concat(*(_matched_values(*rule) for rule in PATTERNS.values()))
    tokens = F.regexp_extract_all("text", F.lit(f"{_TOKEN_CHARACTER}+"), 0)
    tokenized = texts.repartition("doc_id").select(
        "doc_id",
        matched.alias("secrets"),
        F.array_except(tokens, matched).alias("words"),
    )
    shifted_words = [
        F.slice("words", start, F.size("words")).alias(f"word{start}")
        for start in (1, 2, 3)
    ]
    trigrams = tokenized.select("doc_id", F.inline(F.arrays_zip(*shifted_words)))
    seed = F.xxhash64("doc_id", "word1")
    sampled = trigrams.filter(F.pmod(seed, F.lit(4)) == 0)
    return (
        tokenized.select(
            F.explode("secrets").alias("token"), F.lit(True).alias("is_secret")
        )
        .union(sampled.select(_random_string(F.xxhash64(seed)), F.lit(True)))
        .union(
            sampled.select(
                _random_identifier(F.xxhash64(seed), "word1", "word2", "word3"),
                F.lit(False),
            )
        )
        .union(trigrams.select("word1", F.lit(False)))
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, min_chars: int = 16, min_bits: float = 20.0
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of its secrets.

    Spans are half-open code point ranges, sorted by start and then by ``SECRET_KINDS`` order.
    A pattern's span is its whole match, and spans of different patterns may overlap. The model
    also flags tokens of at least ``min_chars`` characters that score at least ``min_bits`` and are
    not fully covered by pattern matches. Null or empty text has no spans; null and duplicate ids
    are preserved.
    """
    scan = partial(_scan_batch, model, min_chars, min_bits)
    return map_text_batches(
        docs.select(doc_id(), valid_utf8_text()), scan, _SPAN_SCHEMA
    )


def _matched_values(pattern: str, group: int, min_chars: int) -> Column:
    values = F.regexp_extract_all("text", F.lit(pattern), group)
    return F.filter(values, lambda value: F.length(value) >= min_chars)


def _random_choice(seed: Column, choices: Sequence[Column]) -> Column:
    return F.array(*choices)[F.pmod(seed, F.lit(len(choices))).cast("int")]


def _random_string(seed: Column, length: int = 32) -> Column:
    alphabet = _random_choice(seed, [F.lit(chars) for chars in KEY_ALPHABETS])

    def random_char(position: Column) -> Column:
        return alphabet.substr(
            F.pmod(F.hash(seed, position), F.length(alphabet)) + 1, F.lit(1)
        )

    return F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(length)), random_char), ""
    )


def _random_identifier(seed: Column, *word_cols: str) -> Column:
    capitalised = [F.initcap(name) for name in word_cols]
    number = F.abs(F.hash(seed) % 10**8)
    styles = [
        *(F.concat_ws(separator, *word_cols) for separator in ("_", "-", "/", "")),
        F.concat_ws("", word_cols[0], *capitalised[1:]),
        F.concat_ws("", *capitalised),
        F.upper(F.concat_ws("_", *word_cols)),
        F.concat_ws("_", *word_cols[:2], number),
        F.concat_ws("-", word_cols[0], number % 10**4, number % 97),
    ]
    return _random_choice(seed, styles)


def _transitions(tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's token index and the flat index of the trigram ending at it."""
    joined = "".join(f"  {token}" for token in tokens).encode("ascii", "replace")
    states = _BYTE_TO_STATE[np.frombuffer(joined, np.uint8)]
    char_idx = np.flatnonzero(states)
    trigram_idx = (states[char_idx - 2] * len(_STATES) + states[char_idx - 1]) * len(
        _STATES
    ) + states[char_idx]
    return (
        parent_indices(lengths_to_offsets([len(token) + 2 for token in tokens]))[
            char_idx
        ],
        trigram_idx,
    )


def _count_transitions(batch: pa.RecordBatch) -> Columns:
    token_idx, trigram_idx = _transitions(batch["token"].to_pylist())
    trigram_idx += batch["is_secret"].to_numpy()[token_idx] * len(_STATES) ** 3
    return dict(
        zip(("cell", "count"), np.unique(trigram_idx, return_counts=True), strict=True)
    )


def _scan_batch(
    model: SecretModel, min_chars: int, min_bits: float, batch: pa.RecordBatch
) -> Columns:
    token_pattern = re.compile(f"{_TOKEN_CHARACTER}{{{min_chars},}}")

    def find_secret_spans(text: str) -> list[tuple[str, int, int]]:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        matched_mask = bytearray(len(text))
        for _, start, end in spans:
            matched_mask[start:end] = b"\1" * (end - start)
        candidates = [
            match
            for match in token_pattern.finditer(text)
            if 0 in matched_mask[slice(*match.span())]
        ]
        if candidates:
            scored = zip(
                candidates, model.bits([match[0] for match in candidates]), strict=True
            )
            spans += [
                (RANDOM_KIND, *match.span())
                for match, bits in scored
                if bits >= min_bits
            ]
        return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))

    return {"spans": [find_secret_spans(text) for text in batch["text"].to_pylist()]}
