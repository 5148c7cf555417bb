"""Mixing sources to target weights by pivotal dependent rounding.

A source sampled at a rate of 1.4 contributes each document once, and a second time with
probability 0.4. Independent Bernoulli sampling would miss the target by the square root of the
source's size. Instead, pairs of undecided documents exchange inclusion probability, preserving
their expected word count, until one reaches 0 or 1 (Deville and Tillé, 1998). The undecided
documents from small groups are merged in a reduction tree, so no task holds more than one group,
and one document per source is left to be rounded.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.llm.frames import (
    WORD_PATTERN,
    Columns,
    body,
    doc_id,
    map_groups,
    checkpoint_and_cleanup,
    text_hash,
    hash_uniform,
)
from quotelake.operators.ordering import with_positions
from quotelake.operators.salting import salted_join
from quotelake.sources.tables import create_small_dataframe

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        schema = StructType.fromDDL("name string, weight double")
        weights_df = create_small_dataframe(
            sources.sparkSession, weights.items(), schema
        )
        weighted = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return weighted.fillna(0.0, "weight")

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_positions(sources, [], [F.col("source").asc_nulls_last()])
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_func: WeightFunction,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``fraction`` times the corpus word count.

    Returns ``doc_id``, ``text_hash``, ``source``, ``rows``, ``size`` in words, ``source_size``,
    the source's ``target``, ``copies`` and ``taken`` (sampled words). A target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed to the other sources by
    weight. Each source ends within half a document of its target. The result depends on ``seed``,
    not on partitioning.

    Null is treated as a separate source, and a document without words gets zero copies. Rows with
    the same id (null or not), text and source are sampled as one unit, with their count in ``rows``.
    """
    size = F.regexp_count(body(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = docs.select(*_document_key_columns(), size)
    units = checkpoint_and_cleanup(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    word_count = F.col("size") * F.col("rows")
    source_sizes = units.groupBy("source").agg(
        F.sum(word_count).alias("source_size"),
        F.ceil(F.count("*") / fan_in).alias("leaves"),
    )
    sources = checkpoint_and_cleanup(
        weight_func(source_sizes).select(*source_sizes.columns, "weight")
    )
    # Wrap the join key in a struct to make it null-safe: null struct fields compare equal.
    join_key = F.struct("source").alias("name")
    targets = (
        _with_targets(sources, fraction, max_copies)
        .select("*", join_key)
        .drop("source")
    )

    rate = F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))
    rate = F.when(F.col("size") > 0, rate).otherwise(0.0)
    passthrough_columns = [*units.columns, "source_size", "target"]
    fractional = salted_join(
        units.select("*", join_key), targets, ["name"], spread="doc_id"
    ).select(
        *passthrough_columns,
        F.floor(rate).alias("sure_copies"),
        (rate - F.floor(rate)).alias("chance"),
        word_count.alias("words"),
        F.xxhash64("doc_id", "text_hash", F.lit(seed)).alias("lot"),
        "leaves",
    )
    rounded = _hierarchical_round(
        fractional, sources.agg(F.max("leaves")).first()[0] or 1, fan_in
    )
    copies = (F.col("sure_copies") + F.round("chance")).cast("int")
    return rounded.select(
        *passthrough_columns,
        copies.alias("copies"),
        (copies * word_count).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``copies`` in ``plan``."""
    selected = plan.filter("copies > 0")
    copies = selected.select(
        F.struct("doc_id", "text_hash", "source").alias("key"), "copies"
    )
    keyed_docs = docs.select(
        F.struct(*_document_key_columns()).alias("key"), F.struct("*").alias("row")
    )
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return keyed_docs.join(copies, "key").select("row", copy_index).select("row.*")


def _document_key_columns() -> list[Column]:
    return [doc_id(), text_hash(), F.col("source").cast("string").alias("source")]


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add ``target`` word counts by water-filling, redistributing the excess of capped sources."""
    budget = fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    max_words = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_words)
            )
        words_per_weight = (budget - capped_words) / uncapped_weight


def _hierarchical_round(
    undecided: DataFrame, max_leaves: int, fan_in: int
) -> DataFrame:
    """Round ``chance`` to 0 or 1 in all but one row per source, one tree level at a time."""
    columns = undecided.columns
    decided = []
    leaves_per_node = 1
    while leaves_per_node < max_leaves * fan_in:
        node = F.xxhash64(
            "source", F.expr(f"pmod(lot, leaves) div {leaves_per_node:d}")
        )
        draw = hash_uniform("lot", F.lit(leaves_per_node))
        level_df = undecided.withColumns({"node": node, "draw": draw})
        sampled = checkpoint_and_cleanup(
            map_groups(
                level_df, "node", ["lot"], _pivotal_sample_batch, level_df.schema
            ).select(columns)
        )
        decided.append(sampled.filter("chance IN (0, 1)"))
        undecided = sampled.filter("chance NOT IN (0, 1)")
        leaves_per_node *= fan_in
    return reduce(DataFrame.union, decided, undecided)


def _pivotal_sample_batch(batch: pa.RecordBatch) -> Columns:
    """Run pivotal sampling within each node, pairing the current undecided row with the next."""
    nodes, word_counts, probs, draws = (
        batch[name].to_numpy().tolist() for name in ("node", "words", "chance", "draw")
    )
    pivot = None
    for row, node in enumerate(nodes):
        if not 0 < probs[row] < 1:
            continue
        if pivot is None or nodes[pivot] != node:
            pivot = row
            continue
        headroom = {i: word_counts[i] * (1 - probs[i]) for i in (pivot, row)}
        mass = {i: word_counts[i] * probs[i] for i in (pivot, row)}
        gain = min(headroom[pivot], mass[row])
        loss = min(headroom[row], mass[pivot])
        # These odds preserve the expected inclusion probability of both rows.
        recipient, donor = (
            (pivot, row) if draws[row] * (gain + loss) < loss else (row, pivot)
        )
        transferred = min(headroom[recipient], mass[donor])
        probs[recipient] = (
            1 - (headroom[recipient] - transferred) / word_counts[recipient]
        )
        probs[donor] = (mass[donor] - transferred) / word_counts[donor]
        pivot = next((i for i in (pivot, row) if 0 < probs[i] < 1), None)
    return {"chance": probs}
