"""Pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage preserves the columns of ``docs``; the last also adds ``shard`` and ``slot``. All
stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.decontamination import decontaminate
from quotelake.llm.frames import write_table
from quotelake.llm.language import LanguageModel, identify_languages, filter_by_language
from quotelake.llm.mixing import apply_mix, plan_mix, round_robin_weights
from quotelake.llm.near_duplicates import drop_near_duplicates
from quotelake.llm.plans import SHARDS, SOURCE_WEIGHTS, read_corpus_table
from quotelake.llm.sharding import assign_shards
from quotelake.sources.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    The ``source`` column is used as the host. Null, empty and unreadable texts are dropped; a
    null ``lang`` or ``source`` alone does not exclude a document.
    """
    model = LanguageModel.fit(docs)
    return filter_by_language(
        docs, identify_languages(docs, model, host="source"), model.languages
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster.

    Documents are linked at 80% five-word shingle similarity. Documents with no words are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, excluding those with no words.

    Each document appears at most three times and keeps its original ID.
    """
    return apply_mix(docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)))


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a slot in one of 16 shards balanced by byte size."""
    return assign_shards(docs, shards=SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir)
    output_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
