"""Document quality classifier based on a factorisation machine (Rendle, 2010).

Features are a document's hashed words, structural statistics and metadata. Each feature has a
linear weight and a latent vector, and each feature pair contributes the dot product of its vectors
scaled by its values. This interaction term equals half of (the square of the sum minus the sum of
the squares), so scoring is linear in the text length and needs no shuffle.

Training uses a bounded sample of the labelled rows. In each epoch, every task runs AdaGrad on its
own shard of the sample, and the resulting parameters are averaged.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    WordSpans,
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    split_words,
)
from quotelake.llm.frames import (
    Columns,
    body,
    deterministic_sample,
    broadcast_if_small,
    doc_id,
    map_text_batches,
    checkpoint_and_cleanup,
)

_WORD_SLOTS = 2**15
_METADATA_SLOTS = 2**10
_STRUCTURE_SLOTS = 32
_NUM_FEATURES = _WORD_SLOTS + _METADATA_SLOTS + _STRUCTURE_SLOTS
# L2 norm of a text's word feature vector. Larger values overfit small training sets.
_WORDS_NORM = 0.2

# Byte classes whose proportions are structural features. All other bytes count as symbols.
_BYTE_CLASSES = [
    range(ord("a"), ord("z") + 1),
    range(ord("A"), ord("Z") + 1),
    range(ord("0"), ord("9") + 1),
    range(128, 256),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
]
_BYTE_TO_CLASS = np.array(
    [
        next(
            (n for n, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class),
            0,
        )
        for byte in range(256)
    ]
)
_EXAMPLE_SCHEMA = "lot long, label double, slots array<int>, values array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are used."""

    max_examples: int = 20_000
    factors: int = 8
    epochs: int = 4
    tasks: int = 8
    batch_size: int = 32
    min_steps: int = 60
    learning_rate: float = 0.15
    regularisation: float = 3e-4
    seed: int = 0


class SparseFeatures(NamedTuple):
    """Non-zero features for a batch of documents in CSR layout. Each document has at least one."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. Each row of ``parameters`` holds one feature's weight and latent vector."""

    parameters: np.ndarray
    metadata: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata_cols: Sequence[str] = (),
        training: TrainingConfig = TrainingConfig(),
    ) -> "FactorisationMachine":
        """Train on the ``label`` column (0 or 1) of ``labels``, joined to ``docs`` on ``doc_id``.

        ``metadata_cols`` names columns of ``docs`` to use as categorical features, with null as a
        category. Label rows with a null or no matching document are skipped. If none remain, every
        score is close to 0.5.
        """
        valid_labels = labels.select(doc_id(), F.col("label").cast("double")).dropna()
        sample_keys = "doc_id", F.lit(training.seed)
        sample = checkpoint_and_cleanup(
            deterministic_sample(valid_labels, training.max_examples, *sample_keys)
        )
        labelled = _select_model_inputs(docs, metadata_cols).join(
            broadcast_if_small(sample, 24 * sample.count()), "doc_id"
        )
        labelled = labelled.withColumn("lot", F.xxhash64("doc_id", "text", "label"))
        examples = checkpoint_and_cleanup(
            map_text_batches(labelled, _featurize_batch, _EXAMPLE_SCHEMA)
        )
        n_steps = math.ceil(examples.count() / training.batch_size)
        n_tasks = min(math.ceil(n_steps / training.min_steps), training.tasks)

        shape = _NUM_FEATURES, 1 + training.factors
        parameters = (
            np.random.default_rng(training.seed)
            .normal(0, 0.01, shape)
            .astype(np.float32)
        )
        parameters[:, 0] = 0
        for epoch in range(training.epochs if n_tasks else 0):
            shards = examples.groupBy(F.pmod("lot", F.lit(n_tasks)))
            trained = shards.applyInArrow(
                _make_epoch_trainer(parameters, training, epoch), "parameters binary"
            )
            shard_parameters = sorted(trained.toArrow()["parameters"].to_pylist())
            parameters = (
                np.frombuffer(b"".join(shard_parameters), np.float32)
                .reshape(-1, *shape)
                .mean(0)
            )
        return cls(parameters, tuple(metadata_cols))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1.

        Null text is scored as an empty string. Null and duplicate ids are preserved.
        """
        score_fn = partial(_score_batch, self.parameters)
        return map_text_batches(
            _select_model_inputs(docs, self.metadata),
            score_fn,
            "doc_id long, score double",
        )


def compute_logits(
    parameters: np.ndarray, features: SparseFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's logit and the sum of its latent vectors scaled by feature value."""
    scaled = parameters[features.slots] * features.values[:, None]
    starts = features.bounds[:-1]
    sums = np.add.reduceat(scaled, starts)
    sum_of_squares = np.add.reduceat(
        np.einsum("ij,ij->i", scaled[:, 1:], scaled[:, 1:]), starts
    )
    return (
        sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2,
        sums[:, 1:],
    )


def extract_features(batch: pa.RecordBatch) -> SparseFeatures:
    """Extract sparse features from each row's ``text`` and list of hashed ``metadata``."""
    words = split_words(batch["text"])
    row_indices = np.arange(len(batch))
    word_indices = parent_indices(words.bounds) * _NUM_FEATURES + (
        words.hashes() % _WORD_SLOTS
    ).view(np.int64)
    flat_indices, counts = np.unique(word_indices, return_counts=True)
    doc_indices = flat_indices // _NUM_FEATURES
    structure = _structural_features(
        words, word_indices, np.bincount(doc_indices, minlength=len(batch))
    )
    metadata_hashes = batch["metadata"].flatten().to_numpy().reshape(len(batch), -1)

    base_indices = row_indices[:, None] * _NUM_FEATURES + _WORD_SLOTS
    metadata_indices = base_indices + metadata_hashes % _METADATA_SLOTS
    structure_indices = base_indices + _METADATA_SLOTS + np.arange(structure.shape[1])
    flat_indices = np.concatenate(
        [flat_indices, metadata_indices.ravel(), structure_indices.ravel()]
    )
    word_values = _WORDS_NORM * np.sqrt(counts / np.diff(words.bounds)[doc_indices])
    values = np.concatenate(
        [word_values, np.ones(metadata_hashes.size), structure.ravel()]
    )
    order = np.argsort(flat_indices, kind="stable")
    doc_indices, slots = np.divmod(flat_indices[order], _NUM_FEATURES)
    return SparseFeatures(
        slots,
        values[order].astype(np.float32),
        lengths_to_offsets(np.bincount(doc_indices)),
    )


def _structural_features(
    words: WordSpans, word_indices: np.ndarray, distinct_counts: np.ndarray
) -> np.ndarray:
    """Compute per-text statistics at roughly unit scale. The first is a constant 1 for the bias."""
    byte_counts = np.diff(words.text_bounds)
    word_counts = np.diff(words.bounds)
    n_classes = len(_BYTE_CLASSES) + 1
    flat_indices = (
        np.repeat(np.arange(len(byte_counts)) * n_classes, byte_counts)
        + _BYTE_TO_CLASS[words.data]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(byte_counts) * n_classes
    ).reshape(-1, n_classes)
    word_lengths = words.ends - words.starts
    inv_word_counts = 1 / np.maximum(word_counts, 1)

    def compute_word_fraction(word_mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_mask)[words.bounds]) * inv_word_counts

    return np.column_stack(
        [
            np.ones(len(byte_counts)),
            3 * np.sqrt(class_counts / np.maximum(byte_counts, 1)[:, None]),
            np.log1p(word_counts) / 8,
            np.log1p(byte_counts * inv_word_counts) / 2,
            2 * (word_counts - distinct_counts) * inv_word_counts,
            3 * np.sqrt(compute_word_fraction(np.diff(word_indices, prepend=-1) == 0)),
            compute_word_fraction(word_lengths <= 3),
            compute_word_fraction(word_lengths > 12),
        ]
    )


def _select_model_inputs(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    metadata_hashes = [
        F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata_cols
    ]
    return docs.select(
        doc_id(),
        body(),
        F.array(*metadata_hashes).cast("array<long>").alias("metadata"),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _score_batch(parameters: np.ndarray, batch: pa.RecordBatch) -> Columns:
    return {
        "score": _sigmoid(
            compute_logits(parameters, extract_features(batch))[0].astype(float)
        )
    }


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    slots, values, offsets = extract_features(batch)
    return {
        "slots": to_list_array(slots, offsets),
        "values": to_list_array(values, offsets),
    }


def _make_epoch_trainer(
    initial_parameters: np.ndarray, training: TrainingConfig, epoch: int
) -> Callable:
    """Build a function for one AdaGrad epoch on logistic loss. Small shards get multiple passes."""

    def train(shard: pa.Table) -> pa.Table:
        parameters = initial_parameters.copy()
        squared_gradients = np.full_like(initial_parameters, 1e-3)
        shard = shard.sort_by("lot")
        rng = np.random.default_rng([training.seed, epoch])
        n_steps = math.ceil(len(shard) / training.batch_size)
        for _ in range(math.ceil(training.min_steps / n_steps)):
            for batch_indices in np.array_split(rng.permutation(len(shard)), n_steps):
                active_slots, gradient = _compute_gradient(
                    parameters, shard.take(batch_indices)
                )
                gradient += training.regularisation * parameters[active_slots]
                squared_gradients[active_slots] += gradient**2
                step = gradient / np.sqrt(squared_gradients[active_slots])
                parameters[active_slots] -= training.learning_rate * step
        return pa.table({"parameters": [parameters.tobytes()]})

    return train


def _compute_gradient(
    parameters: np.ndarray, examples: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mini-batch's active feature slots and the gradient of its mean loss for each."""
    slots, values = (examples[name].combine_chunks() for name in ("slots", "values"))
    offsets = lengths_to_offsets(slots.value_lengths().to_numpy())
    features = SparseFeatures(
        slots.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    logits, factor_sums = compute_logits(parameters, features)
    errors = (_sigmoid(logits) - examples["label"].to_numpy()).astype(np.float32) / len(
        examples
    )
    order = np.argsort(features.slots, kind="stable")
    slots = features.slots[order]
    values = features.values[order]
    example_indices = parent_indices(offsets)[order]
    other_factor_sums = (
        factor_sums[example_indices] - parameters[slots, 1:] * values[:, None]
    )
    gradient_terms = (
        np.column_stack([np.ones_like(values), other_factor_sums])
        * (errors[example_indices] * values)[:, None]
    )
    starts = np.flatnonzero(np.diff(slots, prepend=-1))
    return slots[starts], np.add.reduceat(gradient_terms, starts)
