"""Language identification by Bayesian evidence fusion.

The posterior of a language is the product of three factors:

- the likelihood of the text, under naive Bayes over hashed byte trigrams;
- the likelihood of the language declared in the markup;
- the prior of the host, smoothed towards its domain, its top-level domain and the whole corpus.

The last two are leave-one-out grouped sums of the text-only predictions (soft votes). The
reliability of a declared "en" or a ".de" is therefore estimated from the corpus itself, and that
evidence determines the language when a text is too short to classify on its own.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    split_batches,
    sliding_uint64,
    flatten_bytes,
    to_list_array,
    parent_indices,
    hash_to_slots,
)
from quotelake.llm.frames import (
    BROADCAST_BYTES,
    Columns,
    doc_id,
    map_batches,
    map_text_batches,
    valid_utf8_text,
    checkpoint_and_cleanup,
    text_hash,
    exclude_documents,
)
from quotelake.operators.salting import salted_join

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
# Each byte appears in three overlapping trigrams, so they are not independent observations.
_OVERLAP = 3
_BASE_SCHEMA = "doc_id long, text_hash long, declared string, host string"
_LIKELIHOOD_SCHEMA = f"{_BASE_SCHEMA}, likelihoods array<double>, vote array<double>"
_PREDICTION_SCHEMA = (
    f"{_BASE_SCHEMA}, text_language string, language string, confidence double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against random bytes, per language and trigram bucket."""

    languages: list[str]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, labelled_docs: DataFrame, smoothing: float = 0.05) -> "LanguageModel":
        """Train a model from the trigram counts in the ``text`` of every row with a ``lang``."""
        texts = labelled_docs.select(
            F.lower("lang").alias("lang"), valid_utf8_text()
        ).dropna()
        language_rows = (
            texts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
        languages = sorted(row.lang for row in language_rows)
        shape = len(languages), 2**_BUCKET_BITS

        def count_trigrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape[0] * shape[1], np.int64)
            for chunk in split_batches(batches):
                buckets, offsets = _hash_trigrams(chunk["text"])
                language_indices = pc.index_in(
                    chunk["lang"], pa.array(languages)
                ).to_numpy()
                np.add.at(
                    totals,
                    language_indices[parent_indices(offsets)] * shape[1] + buckets,
                    1,
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
            )

        partial_counts = texts.mapInArrow(count_trigrams, "cell long, count long")
        total_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.full(shape, smoothing)
        counts.flat[total_counts["cell"].to_numpy()] += total_counts["count"].to_numpy()
        return cls(
            languages,
            np.log(counts / counts.mean(axis=1, keepdims=True), dtype=np.float32),
        )

    def weigh(self, batch: pa.RecordBatch) -> Columns:
        """Compute per-language log ``likelihoods`` of each ``text``, relative to random bytes.

        ``vote`` is their softmax, or all zeros if none of them is positive.
        """
        buckets, offsets = _hash_trigrams(batch["text"])
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        scores = np.zeros((len(batch), len(self.languages)))
        for language_index, ratios in enumerate(self.log_ratios):
            scores[nonempty_rows, language_index] = np.add.reduceat(
                ratios[buckets], offsets[nonempty_rows], dtype=float
            )
        scores /= _OVERLAP
        columns = {
            "likelihoods": scores,
            "vote": _softmax(scores) * (scores > 0).any(axis=1)[:, None],
        }
        row_offsets = np.arange(len(batch) + 1) * len(self.languages)
        return {
            name: to_list_array(values.ravel(), row_offsets)
            for name, values in columns.items()
        }


def extract_language_signals(pages: DataFrame) -> DataFrame:
    """Turn ``page_id``, ``url`` and ``html`` into ``doc_id``, ``text``, ``declared`` and ``host``.

    Fields that cannot be extracted from a null, malformed or truncated page are null.
    """
    html = F.make_valid_utf8("html")
    markup_pattern = (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
    )
    lang_pattern = (
        r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    )
    host_pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])"
    )
    return pages.select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace(html, markup_pattern, " ").alias("text"),
        F.nullif(F.lower(F.regexp_extract(html, lang_pattern, 1)), F.lit("")).alias(
            "declared"
        ),
        F.nullif(F.lower(F.regexp_extract("url", host_pattern, 1)), F.lit("")).alias(
            "host"
        ),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    declared: str | None = None,
    host: str | None = None,
    strength: float = 5.0,
) -> DataFrame:
    """Predict each row's language from its text and the columns named by ``declared`` and ``host``.

    Returns, for each row, ``doc_id``, ``text_hash``, ``declared``, ``host``, ``text_language`` (the
    text-only prediction), ``language`` and its posterior ``confidence``. Each level of the prior is
    smoothed towards its parent with a pseudocount of ``strength`` rows. Null evidence is ignored.
    A text that has no letters or matches none of the model's languages is ``UNDETERMINED`` with
    confidence 0 and does not contribute to any prior. Null and duplicate ids are preserved.
    """
    signal_names = {"declared": declared, "host": host}
    signal_columns = (
        F.lower(F.col(c) if c else F.lit(None)).alias(name)
        for name, c in signal_names.items()
    )
    texts = docs.select(doc_id(), text_hash(), valid_utf8_text(), *signal_columns)
    scored = checkpoint_and_cleanup(
        map_text_batches(texts, model.weigh, _LIKELIHOOD_SCHEMA)
    )

    levels = {
        "declared": F.col("declared"),
        "suffix": F.substring_index("host", ".", -1),
        "domain": _registered_domain(F.col("host")),
        "host": F.col("host"),
    }
    vote_totals = checkpoint_and_cleanup(
        _aggregate_votes(scored, levels | {"corpus": F.lit("")}, len(model.languages))
    )
    row_bytes = F.octet_length("name") + 8 * len(model.languages) + 48
    bytes_by_level = dict(vote_totals.groupBy("level").agg(F.sum(row_bytes)).collect())
    for level, join_key in levels.items():
        level_totals = vote_totals.filter(F.col("level") == level).drop("level")
        scored = _join_votes(
            scored.withColumn("name", join_key),
            level_totals,
            bytes_by_level.get(level) or 0,
        )
        scored = scored.withColumnRenamed("votes", f"{level}_votes")

    corpus_totals = vote_totals.filter("level = 'corpus'").first()
    overall = np.ones(len(model.languages)) + (
        corpus_totals.votes if corpus_totals else 0
    )
    predict = partial(
        _predict_batch, model.languages, overall / overall.sum(), strength
    )
    return map_batches(scored, predict, _PREDICTION_SCHEMA)


def filter_by_language(
    docs: DataFrame,
    predictions: DataFrame,
    languages: Sequence[str],
    min_confidence: float = 0.8,
) -> DataFrame:
    """Return the unchanged rows of ``docs`` confidently predicted to be in one of ``languages``."""
    is_accepted = F.col("language").isin(*languages) & (
        F.col("confidence") >= min_confidence
    )
    return exclude_documents(docs, predictions.filter(~is_accepted))


def _registered_domain(host: Column) -> Column:
    """Return a host's last two labels, or three under a public suffix such as "co.uk"."""
    has_two_label_suffix = host.rlike(r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    last_labels = {n: F.substring_index(host, ".", -n) for n in (2, 3)}
    return F.when(has_two_label_suffix, last_labels[3]).otherwise(last_labels[2])


def _aggregate_votes(
    df: DataFrame, levels: dict[str, Column], languages: int
) -> DataFrame:
    """Return the summed ``votes`` and row count (``voters``) per ``level`` and ``name``."""
    group_keys = (
        F.struct(F.lit(level).alias("level"), levels[level].alias("name"))
        for level in levels
    )
    exploded = df.select("vote", F.inline(F.array(*group_keys)))
    votes = F.array(*(F.sum(F.col("vote")[n]) for n in range(languages))).cast(
        "array<double>"
    )
    return exploded.groupBy("level", "name").agg(
        votes.alias("votes"), F.count("*").alias("voters")
    )


def _join_votes(df: DataFrame, vote_totals: DataFrame, totals_bytes: int) -> DataFrame:
    """Left-join the aggregated ``votes`` on ``name``. Rows with a null name get null votes."""
    if totals_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(vote_totals), "name", "left").drop("voters")
    joined = salted_join(
        df, vote_totals, ["name"], "left", spread="doc_id", counted="voters"
    )
    return joined.drop("voters")


def _predict_batch(
    languages: list[str], overall: np.ndarray, strength: float, batch: pa.RecordBatch
) -> Columns:
    def to_matrix(column: str) -> np.ndarray:
        values = np.zeros((len(batch), len(languages)))
        is_valid = batch[column].is_valid()
        shape = is_valid.true_count, len(languages)
        values[np.asarray(is_valid)] = batch[column].flatten().to_numpy().reshape(shape)
        return values

    def smooth_prior(level: str, parent_prior: np.ndarray) -> np.ndarray:
        other_votes = np.maximum(to_matrix(f"{level}_votes") - row_votes, 0)
        return (other_votes + strength * parent_prior) / (
            other_votes.sum(axis=1, keepdims=True) + strength
        )

    def get_top_language(probs: np.ndarray) -> pa.Array:
        top_indices = np.pad(probs, [(0, 0), (1, 0)]).argmax(axis=1)
        return pa.array([UNDETERMINED, *languages]).take(top_indices)

    row_votes = to_matrix("vote")
    prior = smooth_prior(
        "host", smooth_prior("domain", smooth_prior("suffix", overall))
    )
    # By Bayes' rule, P(declared | language) is proportional to this ratio.
    declared_likelihood = smooth_prior("declared", overall) / overall
    posterior = (
        _softmax(to_matrix("likelihoods") + np.log(prior * declared_likelihood))
        * row_votes.any(axis=1)[:, None]
    )
    return {
        "text_language": get_top_language(row_votes),
        "language": get_top_language(posterior),
        "confidence": posterior.max(axis=1, initial=0),
    }


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Return the row-wise softmax of ``logits``."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return weights / weights.sum(axis=1, keepdims=True)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and per-text offsets."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    is_letter = (data >= 128) | ((data - ord("a")) < 26)
    letter_positions = np.flatnonzero(is_letter)
    trigrams = sliding_uint64(data * is_letter)[letter_positions - 1] & 0xFFFFFF
    return hash_to_slots(trigrams, _BUCKET_BITS), np.searchsorted(
        letter_positions, offsets
    )
