"""Quality filters: count-based heuristics reject short or repetitive texts, and perplexity bands filter the rest."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.llm.batches import rebatch_by_text_size, utf8_texts
from formguide.llm.kneser_ney import (
    SHARD_BYTES,
    SYMBOLS,
    count_bigrams,
    log_perplexities,
    hash_words,
)
from formguide.llm.selection import text_hash, exclude_documents
from formguide.llm.tables import select_id_and_text
from formguide.operators.joins import lookup_join, split_by_bitmap
from formguide.session import register_pickle_by_value
from formguide.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITE_SPACE = b" \t\n\v\f\r"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_WINDOW_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class PerplexityBands:
    """The accepted perplexity range: from ``lower`` to ``upper`` times a per-language baseline.

    The baseline is a high ``quantile``, because shared passages sharply lower many texts' perplexity.
    The mean over n words is noisy, so each bound is widened by ``word_noise`` / sqrt(n) nats.
    """

    lower: float = 0.1
    upper: float = 6.0
    quantile: float = 0.7
    word_noise: float = 6.0


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute the ``COUNT_COLUMNS`` values for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITE_SPACE + _UTF8_CONTINUATIONS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_windows(hash_words(words)),
    )


def _count_words_in_repeated_windows(word_hashes: np.ndarray) -> int:
    n_windows = len(word_hashes) - REPEAT_WINDOW + 1
    if n_windows < 2:
        return 0
    window_hashes = word_hashes[:n_windows]
    for offset in range(1, REPEAT_WINDOW):
        window_hashes = (
            window_hashes * _WINDOW_HASH_MULTIPLIER
            + word_hashes[offset : offset + n_windows]
        )
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not duplicate_hashes.size:
        return 0
    return np.count_nonzero(
        np.convolve(np.isin(window_hashes, duplicate_hashes), np.ones(REPEAT_WINDOW))
    )


def assess_quality(
    documents: DataFrame,
    bands: PerplexityBands = PerplexityBands(),
    word_bits: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score each (``doc_id``, ``text``, ``lang``) row with a language model fitted on the whole input.

    Returns one row per input row: ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept``, the
    rejection ``reason``, ``perplexity``, ``word_perplexity``, ``lang`` and ``text_hash``.

    Duplicates lower a text's perplexity regardless of its quality, but do not affect the lower-order
    model, which counts distinct contexts. Both perplexities are therefore normalised by their language
    baselines, and the higher of the two must fall within ``bands`` (bounds inclusive).

    Null text has zero counts and null perplexities, and fails the base rules. Texts are never
    truncated. A null language gets its own bands. Duplicate rows are all counted and returned, and
    rows with a null or duplicate id are scored on their own text. Empty input returns no rows.
    Extra columns are ignored regardless of their names.
    """

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            counts = np.array(
                [text_counts(text) for text in utf8_texts(batch["text"])], np.int64
            )
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, *counts.T],
                [*passthrough.column_names, *COUNT_COLUMNS],
            )

    texts = select_id_and_text(documents, F.col("lang").cast("string"), text_hash())
    schema = "doc_id BIGINT, lang STRING, text_hash BIGINT, " + ", ".join(
        f"{name} BIGINT" for name in COUNT_COLUMNS
    )
    n_words = F.col("n_words")
    too_short = n_words < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    doc_stats = materialize(
        texts.mapInArrow(add_counts, schema).withColumn(
            "base_failed", too_short | repetitive
        )
    )

    with_key = _make_key_assigner(doc_stats)
    keyed = with_key(texts).select(F.col("key").alias("doc_id"), "text")
    scores = log_perplexities(
        keyed, count_bigrams(texts, word_bits, shard_bytes)
    ).withColumnRenamed("doc_id", "key")
    scored = _with_excess_perplexity(
        materialize(lookup_join(with_key(doc_stats), scores, ["key"])), bands.quantile
    )

    tolerance = bands.word_noise / F.sqrt(F.greatest(n_words, F.lit(1)))
    reason = (
        F.when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(F.col("excess") > math.log(bands.upper) + tolerance, "high_perplexity")
        .when(F.col("excess") < math.log(bands.lower) - tolerance, "low_perplexity")
    )
    return scored.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        F.exp("log_perplexity").alias("perplexity"),
        F.exp("word_log_perplexity").alias("word_perplexity"),
        "lang",
        "text_hash",
    )


def _make_key_assigner(documents: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds a join ``key`` that no two distinct texts in ``documents`` share.

    Ids compress far better than hashes, so ``text_hash`` is used only where the id may be null or ambiguous.
    """
    ids = documents.groupBy("doc_id").agg(
        (F.min("text_hash") < F.max("text_hash")).alias("ambiguous")
    )
    invalid_ids = materialize(ids.filter(F.col("ambiguous") | F.isnull("doc_id")))
    if invalid_ids.isEmpty():
        return lambda df: df.withColumn("key", F.col("doc_id"))

    def with_key(df: DataFrame) -> DataFrame:
        maybe_invalid, valid = split_by_bitmap(df, invalid_ids, "doc_id")
        return maybe_invalid.withColumn("key", F.col("text_hash")).union(
            valid.withColumn("key", F.col("doc_id"))
        )

    return with_key


def _with_excess_perplexity(df: DataFrame, quantile: float) -> DataFrame:
    """Add ``excess``: the larger of a row's two log perplexities relative to their language baselines, in nats."""
    metric_columns = ("log_perplexity", "word_log_perplexity")
    # Rounding leaves a few thousand distinct values, which keeps the exact quantile's state small.
    quantiles = (
        F.percentile(F.round(name, 2), quantile).alias(f"typical_{name}")
        for name in metric_columns
    )
    baselines = df.filter(~F.col("base_failed")).groupBy("lang").agg(*quantiles)
    excess = F.greatest(
        *(F.col(name) - F.col(f"typical_{name}") for name in metric_columns)
    )
    return lookup_join(
        df, materialize(baselines), ["lang"], match_nulls=True
    ).withColumn("excess", excess)


def drop_low_quality(
    documents: DataFrame, bands: PerplexityBands = PerplexityBands()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns."""
    rejected = assess_quality(documents, bands).filter(~F.col("kept"))
    return exclude_documents(
        documents, materialize(rejected.select("doc_id", "text_hash"))
    )


register_pickle_by_value(__name__)
