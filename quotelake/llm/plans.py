"""Predefined corpus plans, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontamination import build_contamination_report, find_contamination
from quotelake.llm.exact_duplicates import find_exact_duplicate_groups
from quotelake.llm.frames import body
from quotelake.llm.katz import KatzModel, tokenize
from quotelake.llm.language import (
    LanguageModel,
    identify_languages,
    extract_language_signals,
)
from quotelake.llm.mixing import plan_mix, round_robin_weights
from quotelake.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from quotelake.llm.quality import FactorisationMachine
from quotelake.llm.repeated_spans import remove_repeated_spans
from quotelake.llm.secret_scan import (
    PATTERNS,
    SecretModel,
    generate_labelled_tokens,
    scan_secrets,
)
from quotelake.llm.sharding import assign_shards, stored_size, text_group_key
from quotelake.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 16

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the full ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mix with round-robin source weights 1, 2, 3."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    docs = read_corpus_table(spark, data_dir)
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return build_contamination_report(docs, matches)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""
    docs = read_corpus_table(spark, data_dir)
    findings = scan_secrets(docs, SecretModel.fit(generate_labelled_tokens(docs)))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using a text model trained on the documents."""
    model = LanguageModel.fit(read_corpus_table(spark, data_dir))
    pages = extract_language_signals(read_corpus_table(spark, data_dir, "pages"))
    predictions = identify_languages(pages, model, declared="declared", host="host")
    return predictions.drop("text_hash").withColumnRenamed("doc_id", "page_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    cleaned = remove_repeated_spans(read_corpus_table(spark, data_dir))
    has_repeats = (F.col("n_removed") > 0).alias("has_repeats")
    return cleaned.select(
        "doc_id", has_repeats, "n_removed", "n_sentences", "removed", "text"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using an 85% Jaccard threshold on three-word shingles."""
    similarity = SimilarityConfig(words=3, percent=85)
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), similarity
    ).drop("text_hash")


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    doc_stats = read_corpus_table(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(body().cast("binary")).alias("text_crc32"),
        text_group_key().alias("text_group"),
    )
    sharded = assign_shards(
        doc_stats, shards=SHARDS, group=F.col("text_group"), size=F.col("size")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Compute each document's log10 probability under a Katz model trained on 6/7 of the corpus."""
    blocks = tokenize(read_corpus_table(spark, data_dir), learn=_fold_id(7) != 2)
    model = KatzModel.fit(blocks, order)
    return model.score(blocks).select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.statistics.tokens).cast("long").alias("train_tokens"),
        F.col("add_one_score").alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the highest id in each group as kept."""
    return find_exact_duplicate_groups(read_corpus_table(spark, data_dir)).drop(
        "text_hash"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    held_out = _fold_id(5) == 0
    size_class = F.floor(F.log2("n_chars")).alias("size_class")
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", size_class)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    scores = FactorisationMachine.fit(docs, labels, ["size_class"]).score(docs)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
