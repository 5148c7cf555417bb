"""Builders for small test corpora. All words, addresses and keys are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": ["th", "er", "ing", "ly", "sh", "wh", "an", "ed"],
    "fr": ["eau", "oi", "que", "é", "aux", "ç", "ier", "ou"],
    "de": ["sch", "ung", "keit", "ü", "pf", "ge", "tz", "ie"],
}
# Column names that the operators use internally, included to detect name collisions.
CONFLICTING_COLUMNS = (
    "key row size rows hash text_hash node label bucket block position group shard slot span first"
    " score copies weight name host language kept count metadata"
).split()


def words_of(text):
    """Tokenize on ASCII whitespace, lowercasing only A to Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )


def generate_text(seed, num_words, lang="en"):
    """Generate synthetic text with about eight words per sentence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return (
        " ".join(word + "." * (rng.random() < 0.12) for word in words).rstrip(".") + "."
    )


def replace_words(text, seed, num_replacements):
    """Replace randomly chosen words in the text with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from rows of ID, text and optionally language and source.

    Also adds the ``CONFLICTING_COLUMNS``, which must not affect any result.
    """
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    table = pa.Table.from_pylist(records, SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def make_edge_case_rows():
    """Return rows with nulls in every column, empty, blank and long texts, ties and duplicates."""
    duplicate_row = (9004, generate_text("repeated", 60), "en", "odd")
    return [
        (9000, None, None, None),
        (9001, "", "en", "odd"),
        (9002, " \t\r\n ", "en", ""),
        (9003, generate_text("long", 200_000), "en", None),
        duplicate_row,
        duplicate_row,
        (None, generate_text("nameless", 40, "fr"), "fr", "odd"),
        (None, None, None, None),
        (-5, "Ünï côde 😀\u0000 ΟΔΟΣ", None, "odd"),
    ]


def count_by(df, *columns):
    """Count the rows for each combination of values in ``columns``."""
    return Counter(map(tuple, df.select(*columns).collect()))
