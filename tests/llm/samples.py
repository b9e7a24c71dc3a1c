"""Test document builders. All words, names, numbers and data defects are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

_SYLLABLES = {
    "aa": "ka ri to me su na lo pi".split(),
    "bb": "ver schu ein ung acht öl berg zu".split(),
    "cc": "ша ло ви ре ту мы ко да".split(),
}
# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "count fingerprint root group key kept reason spans tokens position window score language passages level message "
    "row text_hash ids length name part"
).split()


def prose(words, seed, language="aa"):
    """Generate synthetic sentences with Zipf-distributed word frequencies."""
    vocab_rng = random.Random(language)
    vocabulary = [
        "".join(vocab_rng.choices(_SYLLABLES[language], k=1 + min(rank // 8, 3)))
        for rank in range(400)
    ]
    sampled_words = random.Random(seed).choices(
        vocabulary, [1 / rank for rank in range(2, 402)], k=words
    )
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(sampled_words))


def table(spark, rows, **types):
    """Create a DataFrame from tuples, adding a dummy column for each name in ``CONFLICTING_COLUMNS``."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def documents(spark, rows, lang="aa"):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples. An optional third element overrides ``lang``."""
    return table(
        spark,
        [(*row, lang)[:3] for row in rows],
        doc_id="int64",
        text="string",
        lang="string",
    )


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long texts; duplicate texts, rows and IDs; and null IDs."""
    typical_text = prose(60, 1)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        typical_text,
        typical_text,
        prose(30_000, 2),
        "x" * 50_000,
        "7" * 20_000,
        "É 🌲 ж",
    ]
    return [
        *enumerate(texts),
        (4, typical_text),
        (5, prose(50, 3)),
        (None, prose(40, 4)),
        (None, None),
    ]
