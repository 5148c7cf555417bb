"""Text scoring with a Katz backoff language model (Katz, 1987).

An n-gram seen ``c`` times has the probability ``d(c) * c / count(context)``, where ``d`` is the
Good-Turing discount. An unseen n-gram gets its context's backoff weight times its probability at
the next lower order. The weight redistributes exactly the mass reserved by discounting, so each
context's probabilities sum to one. The mass reserved from unigrams goes to the unknown word.

Every n-gram of the training texts is counted in hash-partitioned tables. A context is itself a
lower-order n-gram, so it takes its count from that table and is keyed by its rank there. Context
tables store the sums used to derive backoff weights, because the sums repeat often and the weights
do not. Nothing that grows with the vocabulary is broadcast or collected.
"""

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    lengths_to_offsets,
    split_batches,
    splitmix64,
    split_words,
)
from quotelake.llm.frames import (
    Columns,
    arrow_schema,
    body,
    doc_id,
    map_batches,
    map_text_batches,
    checkpoint_by_key,
    write_table,
)
from quotelake.llm.packed_tables import (
    PACKET_SCHEMA,
    LookupResult,
    RaggedArray,
    Responder,
    distinct,
    delta_encode,
    look_up,
    unpack_values,
    pack_columns,
    read_table,
    partition_offsets,
    delta_decode,
    single_rows,
    aggregate_and_look_up,
    sums_by_place,
    to_packets,
    unpack_columns,
)
from quotelake.sources.scratch import new_scratch_path

# Sentinel word hashes that mark the beginning and end of a text.
_BEGIN = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0xA4093822299F31D0)
_BLOCK_SCHEMA = (
    "doc_ids array<long>, learned array<boolean>, lengths array<long>, tokens binary"
)
_SCORE_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, add_one_score double, score double"

# A table is identified by its kind and n-gram order.
_COUNTS, _CONTEXTS = "counts", "contexts"
_SUMS_PER_KEY = {_COUNTS: 1, _CONTEXTS: 3}
_TableKey = tuple[str, int]


@dataclass(frozen=True)
class TokenizedCorpus:
    """Tokenised documents, stored as one block of documents per row.

    ``answers`` caches each table's lookup results for these blocks, so scoring the corpus that a
    model was fitted on reuses the lookups from the fit.
    """

    blocks: DataFrame
    answers: dict[str, DataFrame] = field(default_factory=dict)


def tokenize(
    docs: DataFrame, learn: Column | None = None, block_bytes: int = 2**24
) -> TokenizedCorpus:
    """Tokenise documents into blocks for ``KatzModel`` training and scoring.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended; a null
    or empty text yields only the end token. ``learn`` selects the training rows and defaults to
    all of them. Each row is a separate document, even if its id is null or duplicated.
    """
    is_training = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    texts = docs.select(doc_id(), is_training.alias("learned"), body())
    blocks = map_text_batches(texts, _encode_block, _BLOCK_SCHEMA, block_bytes)
    return TokenizedCorpus(
        checkpoint_by_key(
            blocks.withColumn("block", F.monotonically_increasing_id()), "block"
        )
    )


def good_turing_discounts(
    count_of_counts: Mapping[int, int], discount_cutoff: int
) -> list[float]:
    """Return the Good-Turing discount for each count from 0 to ``discount_cutoff + 1``.

    The last entry also applies to all higher counts. ``count_of_counts[c]`` is the number of
    n-grams seen ``c`` times. A count whose estimated discount is not between 0 and 1, as happens
    in tiny corpora, is not discounted.
    """
    mass = [
        count * count_of_counts.get(count, 0) for count in range(discount_cutoff + 2)
    ]
    discounts = [1.0] * (discount_cutoff + 2)
    if mass[1] > mass[-1]:
        cutoff_ratio = mass[-1] / mass[1]
        for count in filter(mass.__getitem__, range(1, discount_cutoff + 1)):
            discount = (mass[count + 1] / mass[count] - cutoff_ratio) / (
                1 - cutoff_ratio
            )
            discounts[count] = discount if 0 < discount < 1 else 1.0
    return discounts


@dataclass(frozen=True)
class ModelStatistics:
    """Model metadata whose size is independent of the corpus size."""

    parts: int
    texts: int
    tokens: int
    vocabulary: int
    unknown_count: float
    discounts: list[list[float]]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the n-gram counts after discounting."""
        discounts = np.array(self.discounts[order - 1])
        return counts * discounts.take(counts, mode="clip")

    def freed(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the mass that discounting reserves from each n-gram count."""
        low_counts = np.arange(len(self.discounts[order - 1]))
        return (low_counts - self.discounted(order, low_counts)).take(
            counts, mode="clip"
        )


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model whose tables are stored in ``folder``."""

    folder: str
    statistics: ModelStatistics

    @classmethod
    def fit(
        cls,
        corpus: TokenizedCorpus,
        order: int,
        folder: str | None = None,
        discount_cutoff: int = 5,
        part_tokens: int = 2**20,
    ) -> "KatzModel":
        """Train a model on n-grams of up to ``order`` tokens and write it to a new folder.

        Counts above ``discount_cutoff`` are not discounted. The tables get one partition per
        ``part_tokens`` tokens. A context with no reserved mass has its count incremented, so no
        text has zero probability. Without training texts, every token has probability one.
        The folder also stores this corpus's lookup results, which are only read when scoring it.
        """
        blocks = corpus.blocks
        spark = corpus.blocks.sparkSession
        folder = folder or new_scratch_path(spark, "katz")
        doc_lengths = blocks.select(F.inline(F.arrays_zip("lengths", "learned")))
        num_tokens, num_texts = doc_lengths.agg(
            F.sum("lengths"), F.count_if("learned")
        ).first()
        num_partitions = math.ceil((num_tokens or 1) / part_tokens)

        def build_table(table_key: _TableKey, packets: DataFrame) -> DataFrame:
            path = _path(folder, table_key)
            corpus.answers[path] = aggregate_and_look_up(
                packets, _make_responder(table_key, order), path
            )
            return read_table(spark, path)

        tables = [
            build_table((_COUNTS, n), _build_ngram_packets(blocks, n, num_partitions))
            for n in range(1, order + 1)
        ]
        histograms = [_count_of_counts(table, discount_cutoff) for table in tables]
        discounts = [
            good_turing_discounts(histogram, discount_cutoff)
            for histogram, _ in histograms
        ]
        unigram_histogram, num_training_tokens = histograms[0]
        reserved_mass = sum(
            c * unigram_histogram.get(c, 0) * (1 - d)
            for c, d in enumerate(discounts[0])
        )
        vocab_size = sum(unigram_histogram.values())
        statistics = ModelStatistics(
            num_partitions,
            num_texts,
            num_training_tokens,
            vocab_size,
            reserved_mass or 1.0,
            discounts,
        )
        model = cls(folder, statistics)

        for n in range(2, order + 1):
            build_table((_CONTEXTS, n), model._context_packets(corpus, n))
        statistics_json = F.lit(json.dumps(asdict(model.statistics)))
        spark.range(1, numPartitions=1).select(statistics_json).write.text(
            f"{folder}/statistics"
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a model written by ``fit``."""
        statistics_json = spark.read.text(f"{folder}/statistics").first()[0]
        return cls(folder, ModelStatistics(**json.loads(statistics_json)))

    def score(self, corpus: TokenizedCorpus) -> DataFrame:
        """Score each document of a corpus.

        Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``score`` (the log10 probability of the text) and, as a baseline, ``add_one_score``
        (the same under a unigram model with add-one smoothing).
        """
        statistics = self.statistics
        order = len(self.statistics.discounts)

        def score_block(block: _Block) -> Columns:
            sum_by_doc = partial(np.add.reduceat, indices=block.bounds[:-1])
            counts = block.counts(1)
            word_indices = block.places(1)
            add_one_probs = (counts + 1) / (
                statistics.tokens + statistics.vocabulary + 1
            )
            return {
                "doc_id": block.doc_ids,
                "learned": block.learned,
                "n_tokens": np.diff(block.bounds),
                "n_known": sum_by_doc((counts > 0).astype(np.int64)[word_indices]),
                "add_one_score": sum_by_doc(np.log10(add_one_probs)[word_indices]),
                "score": sum_by_doc(
                    np.log10(_token_probabilities(statistics, block, order))
                ),
            }

        return self._with_answers(
            corpus, _table_keys(order), score_block, _SCORE_SCHEMA
        )

    def _look_up(self, corpus: TokenizedCorpus, table_key: _TableKey) -> DataFrame:
        spark = corpus.blocks.sparkSession
        path = _path(self.folder, table_key)
        if path not in corpus.answers:
            kind, n = table_key
            if kind == _COUNTS:
                packets = _build_ngram_packets(corpus.blocks, n, self.statistics.parts)
            else:
                packets = self._context_packets(corpus, n)
            responder = _make_responder(table_key, len(self.statistics.discounts))
            results = look_up(packets, responder, path, _SUMS_PER_KEY[kind])
            corpus.answers[path] = write_table(
                results, new_scratch_path(spark, "katz-answers")
            )
        return corpus.answers[path]

    def _with_answers(
        self,
        corpus: TokenizedCorpus,
        table_keys: list[_TableKey],
        func: Callable[["_Block"], Columns],
        schema: str,
    ) -> DataFrame:
        """Attach the given tables' lookup results to each block, then apply ``func`` to it."""
        output_schema = arrow_schema(schema)

        def process_block(row: pa.Table, packets: pa.Table) -> pa.Table:
            block = _Block(row)
            for table_index, table_key in enumerate(table_keys):
                table_packets = packets.filter(pc.equal(packets["table"], table_index))
                block.found[table_key] = unpack_values(table_packets.sort_by("part"))
            return pa.table(func(block), output_schema)

        results = [self._look_up(corpus, table_key) for table_key in table_keys]
        tagged = (
            packets.withColumn("table", F.lit(n)) for n, packets in enumerate(results)
        )
        by_block = reduce(DataFrame.union, tagged).groupBy("block")
        return (
            corpus.blocks.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(process_block, schema)
        )

    def _context_packets(self, corpus: TokenizedCorpus, n: int) -> DataFrame:
        """Build packets of each block's contexts, flagging those whose backoff weight is needed."""
        statistics = self.statistics

        def build_packets(block: _Block) -> Columns:
            partition_ids, ranks = block.context_keys(n, statistics.parts)
            is_unseen = (block.counts(n) == 0)[block.places(n)]
            needs_backoff = np.zeros(len(ranks), bool)
            needs_backoff[block.contexts(n)[is_unseen]] = True
            needs_backoff &= block.context_counts(n, statistics.texts) > 0
            return to_packets(
                block.id,
                partition_ids,
                ranks,
                needs_backoff,
                _context_sums(statistics, block, n),
            )

        return self._with_answers(
            corpus, [(_COUNTS, n - 1), (_COUNTS, n)], build_packets, PACKET_SCHEMA
        )


def _context_sums(
    statistics: ModelStatistics, block: "_Block", n: int
) -> list[np.ndarray]:
    """Compute a block's partial sums for each context.

    Each n-gram contributes its reserved mass, the count of its suffix (all but its first token)
    and the suffix's reserved mass. Only the first block to train on an n-gram contributes it.
    """
    counts, is_first = block.found[_COUNTS, n][:2]
    contexts, suffixes = np.empty((2, len(counts)), np.int32)
    contexts[block.places(n)], suffixes[block.places(n)] = block.contexts(
        n
    ), block.places(n - 1)
    sum_by_context = partial(
        sums_by_place, contexts[is_first], len(block.counts(n - 1)) + 1
    )
    reserved_mass = sum_by_context(statistics.freed(n, counts[is_first]))
    suffix_counts = block.counts(n - 1)[suffixes[is_first]]
    return [
        reserved_mass,
        sum_by_context(suffix_counts),
        sum_by_context(statistics.freed(n - 1, suffix_counts)),
    ]


def _token_probabilities(
    statistics: ModelStatistics, block: "_Block", order: int
) -> np.ndarray:
    """Return each token's probability given the preceding ``order - 1`` tokens."""
    discounted = statistics.discounted(1, block.counts(1))
    no_reserved_mass = all(discount == 1 for discount in statistics.discounts[0])
    totals = np.array([statistics.tokens + no_reserved_mass])
    contexts = np.zeros_like(block.places(1))
    probs = (np.where(discounted > 0, discounted, statistics.unknown_count) / totals)[
        block.places(1)
    ]
    for n in range(2, order + 1):
        ngram_indices = block.places(n)
        next_contexts = block.contexts(n)
        pseudocounts, reserved_mass, suffix_counts, suffix_reserved_mass = block.found[
            _CONTEXTS, n
        ]
        has_known_context = (block.context_counts(n, statistics.texts) > 0)[
            next_contexts
        ]
        is_unseen = (block.counts(n) == 0)[ngram_indices]
        backoff_positions = np.flatnonzero(has_known_context & is_unseen)
        backoff_contexts, inverse = distinct(next_contexts[backoff_positions])
        lower_order_mass = (suffix_counts - suffix_reserved_mass)[inverse] / totals[
            contexts[backoff_positions]
        ]
        totals = block.context_counts(n, statistics.texts) + pseudocounts
        contexts = next_contexts
        backoff_mass = (reserved_mass + pseudocounts[backoff_contexts]) / totals[
            backoff_contexts
        ]
        probs[backoff_positions] *= backoff_mass[inverse] / np.maximum(
            1 - lower_order_mass, np.finfo(float).eps
        )
        discounted = statistics.discounted(n, block.counts(n))
        np.divide(
            discounted[ngram_indices],
            totals[contexts],
            out=probs,
            where=has_known_context & ~is_unseen,
        )
    return probs


def _table_keys(order: int) -> list[_TableKey]:
    return [
        (_COUNTS, 1),
        *((k, n) for n in range(2, order + 1) for k in (_COUNTS, _CONTEXTS)),
    ]


def _path(folder: str, table_key: _TableKey) -> str:
    return f"{folder}/{table_key[0]}/order={table_key[1]}"


def _partition_ids(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return each hash's partition id, using the high bits so sorted hashes stay contiguous."""
    return (((hashes >> 32) * num_partitions) >> 32).astype(np.int32)


def _make_responder(table_key: _TableKey, order: int) -> Responder:
    """Return the function that builds a table's lookup responses for a model of this order."""
    kind, n = table_key

    def build_ngram_response(result: LookupResult) -> list[RaggedArray]:
        columns = [(result.sums[0], result.bounds), (result.first, result.bounds)]
        return (
            columns
            if n == order
            else [*columns, delta_encode(result.ranks, result.bounds)]
        )

    def build_context_response(result: LookupResult) -> list[RaggedArray]:
        no_reserved_mass = result.sums[0] == 0
        offsets = lengths_to_offsets(result.marked)[result.bounds]
        sums = [(column[result.marked], offsets) for column in result.sums]
        return [(no_reserved_mass, result.bounds), *sums]

    return build_ngram_response if kind == _COUNTS else build_context_response


def _build_ngram_packets(blocks: DataFrame, n: int, num_partitions: int) -> DataFrame:
    """Build packets of each block's distinct n-grams and their counts in its training texts.

    Unigram keys use the full hash. Higher-order keys are truncated, leaving 48 bits to distinguish
    the roughly one million keys in a partition.
    """
    dropped_bits = 0 if n == 1 else max(16 - (num_partitions - 1).bit_length(), 0)

    def build_packets(row: pa.RecordBatch) -> Columns:
        block = _Block(row)
        hashes, ngram_indices = block.grams(n)
        counts = np.bincount(
            ngram_indices[block.learned_tokens()], minlength=len(hashes)
        )
        keys = hashes >> dropped_bits
        marked = np.zeros(len(hashes), bool)
        return to_packets(
            block.id, _partition_ids(hashes, num_partitions), keys, marked, [counts]
        )

    return map_batches(blocks, build_packets, PACKET_SCHEMA, single_rows)


def _count_of_counts(
    table: DataFrame, discount_cutoff: int
) -> tuple[dict[int, int], int]:
    """Return the number of n-grams with each low count, and the sum of all counts in the table."""

    def compute_histogram(partition: pa.RecordBatch) -> Columns:
        (counts,) = unpack_values(partition)
        bins = np.minimum(counts, discount_cutoff + 2)
        num_ngrams = np.bincount(bins)
        num_tokens = np.bincount(bins, counts).astype(np.int64)
        return {
            "seen": np.arange(len(num_ngrams)),
            "grams": num_ngrams,
            "tokens": num_tokens,
        }

    counts = table.select("values")
    histograms = map_batches(
        counts, compute_histogram, "seen long, grams long, tokens long", single_rows
    )
    rows = histograms.groupBy("seen").sum("grams", "tokens").collect()
    return {count: num_ngrams for count, num_ngrams, _ in rows}, sum(
        num_tokens for _, _, num_tokens in rows
    )


def _encode_block(batch: pa.RecordBatch) -> Columns:
    """Dictionary-encode a batch as one row of distinct word hashes, counts and token codes."""
    tokens, lengths = [], []
    for chunk in split_batches([batch]):
        words = split_words(chunk["text"])
        tokens.append(np.insert(words.hashes(), words.bounds[1:], _END))
        lengths.append(np.diff(words.bounds) + 1)
    hashes, word_indices = distinct(np.concatenate(tokens))
    counts = np.bincount(word_indices)
    codes = np.argsort(_argsort_by_frequency(counts)).astype(np.int32)[word_indices]
    word_offsets = lengths_to_offsets([len(hashes)])
    token_offsets = lengths_to_offsets([len(codes)])
    return {
        "doc_ids": [batch["doc_id"].to_pylist()],
        "learned": [batch["learned"].to_pylist()],
        "lengths": [np.concatenate(lengths)],
        "tokens": pack_columns(
            delta_encode(hashes, word_offsets),
            (counts, word_offsets),
            (codes, token_offsets),
        ),
    }


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Map codes to word indices. Frequent words get low codes, whose high bytes compress well."""
    return np.argsort(-counts, kind="stable")


class _Block:
    """A decoded row of ``tokenize`` output, with its table lookup results in ``found``."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.id = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.learned = row["learned"][0].values
        self.bounds = lengths_to_offsets(row["lengths"][0].values.to_numpy())
        hash_deltas, counts, codes = (
            values for values, _ in unpack_columns(row["tokens"])
        )
        self._words = np.cumsum(hash_deltas)
        self._places = {1: _argsort_by_frequency(counts).astype(np.int32)[codes]}
        self.found = {}

    def learned_tokens(self) -> np.ndarray:
        """Return a mask of the tokens that belong to training texts."""
        return np.repeat(
            self.learned.to_numpy(zero_copy_only=False), np.diff(self.bounds)
        )

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's sorted distinct n-gram hashes and each token's index into them."""
        hashes = self._words
        if n > 1:
            hashes = hashes[self._places[1]]
            for _ in range(n - 1):
                hashes = splitmix64(self._preceding(hashes, _BEGIN))
                hashes += self._words[self._places[1]]
                hashes = splitmix64(hashes)
            hashes, self._places[n] = distinct(hashes)
        return hashes, self._places[n]

    def places(self, n: int) -> np.ndarray:
        """Return the index of the n-gram ending at each token."""
        return self._places[n] if n in self._places else self.grams(n)[1]

    def counts(self, n: int) -> np.ndarray:
        """Return the training count of each distinct n-gram."""
        return self.found[_COUNTS, n][0]

    def contexts(self, n: int) -> np.ndarray:
        """Return each token's context index: 0 at text start, else the (n-1)-gram index plus 1."""
        return self._preceding(self.places(n - 1) + 1, 0)

    def context_counts(self, n: int, num_texts: int) -> np.ndarray:
        """Return each context's training count, using ``num_texts`` for the start of a text."""
        return np.insert(self.counts(n - 1), 0, num_texts)

    def context_keys(
        self, n: int, num_partitions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's partition id and rank. The start of a text takes unused rank 0."""
        partition_ids = np.insert(
            _partition_ids(self.grams(n - 1)[0], num_partitions), 0, 0
        )
        rank_deltas = np.insert(self.found[_COUNTS, n - 1][2], 0, 0)
        return partition_ids, delta_decode(
            rank_deltas, partition_offsets(partition_ids)
        )

    def _preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first."""
        values = np.roll(values, 1)
        values[self.bounds[:-1]] = fill_value
        return values
