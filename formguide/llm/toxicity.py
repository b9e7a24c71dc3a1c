"""Toxicity scoring with a recurrent network, trained on a labelled sample and applied to every window of every text.

Labels are document-level, and toxic examples are rare. To compensate, the network also receives evidence
features: the log-likelihood ratios of each word and its character n-grams in toxic versus non-toxic texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formguide.llm.batches import rebatch_by_text_size
from formguide.llm.recurrent import (
    Weights,
    compute_gradients,
    init_weights,
    sigmoid,
    compute_text_logits,
)
from formguide.llm.tables import top_n_per_label, select_id_and_text, sample_per_label
from formguide.llm.word_inputs import (
    HASH_BITS,
    PADDING,
    WordInputs,
    encode_words,
    concat_batches,
)
from formguide.session import register_pickle_by_value
from formguide.sources.scratch import materialize

_BLOCK_BYTES = 2**20
# Additive smoothing: an n-gram's evidence is shrunk as if it had also occurred in this many label-neutral texts.
_NEUTRAL_TEXTS = 10
# The embeddings could overfit a small sample, so they use a lower learning rate than the other weights.
_LEARNING_RATES = {"words": 0.05, "grams": 0.05}


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the labelled sample, and hyperparameters for the Adam optimizer.

    Each label contributes up to ``texts_per_label`` whole texts and ``chars_per_label`` characters. Texts over
    ``longest_text`` characters are not sampled, so a few cannot exhaust that budget; they are still scored.
    """

    texts_per_label: int = 1500
    chars_per_label: int = 4_000_000
    longest_text: int = 400_000
    steps: int = 200
    batch_per_label: int = 6
    rate: float = 0.03
    seed: int = 0


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return ``text`` and ``toxic`` for up to twice ``texts_per_label`` rows per label, sampled by ``doc_id`` hash.

    Labels other than 0 and 1 are ignored, and an id with both counts as toxic.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = top_n_per_label(
        valid_labels, "toxic", [F.xxhash64("doc_id")], 2 * config.texts_per_label
    )
    return materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )


def fit_toxicity(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Weights:
    """Train on a bounded sample of distinct texts from ``examples``, which has ``text`` and ``toxic`` (0 or 1).

    If either label has no examples, returns an empty model that scores every text 0.5.
    """
    eligible = examples.filter(
        F.col("toxic").isin(0, 1) & (F.length("text") <= config.longest_text)
    )
    sample = sample_per_label(eligible, "toxic", config.texts_per_label)
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    sample = sample.withColumn("chars", cumulative_chars).filter(
        F.col("chars") <= config.chars_per_label
    )
    rows = sorted(sample.select("draw", "toxic", "text").collect())
    inputs_by_label = [
        [encode_words(pa.array([row.text])) for row in rows if row.toxic == label]
        for label in (0, 1)
    ]
    return _train(inputs_by_label, config) if all(inputs_by_label) else {}


def score_toxicity(documents: DataFrame, model: Weights) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row of ``doc_id`` and ``text``.

    With a trained model, a text that is null or has no words scores 0. Texts are processed in overlapping
    windows and never truncated. Duplicate rows and null ids are preserved, identical texts get the same
    score up to rounding, and empty input returns no rows. Extra columns are ignored, regardless of
    their names. No shuffle is required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, size=_BLOCK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": _score_texts(batch["text"], broadcast_model.value),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        score_batches, "doc_id BIGINT, score DOUBLE"
    )


def _score_texts(texts: pa.Array, model: Weights) -> np.ndarray:
    if not model:
        return np.full(len(texts), 0.5)
    inputs = encode_words(texts).with_evidence(model["evidence"])
    has_words = inputs.windows[0, inputs.first_windows] != PADDING
    return sigmoid(compute_text_logits(model, inputs)) * has_words


def _log_likelihood_ratios(
    doc_freqs: np.ndarray, label_fractions: np.ndarray
) -> np.ndarray:
    """Compute each hash's toxic-to-clean log-likelihood ratio from per-label document frequencies, floored at 0."""
    clean, toxic = np.maximum(doc_freqs, 0) / label_fractions + _NEUTRAL_TEXTS
    return np.maximum(np.log(toxic / clean), 0).astype(np.float32)


def _train(inputs_by_label: list[list[WordInputs]], config: TrainingConfig) -> Weights:
    doc_freqs = np.zeros((2, 2**HASH_BITS), np.float32)
    for label, texts in enumerate(inputs_by_label):
        for text in texts:
            doc_freqs[label, np.append(text.words, text.grams)] += 1
    label_fractions = doc_freqs.sum(axis=1, keepdims=True) / doc_freqs.sum()
    # Use leave-one-out counts to avoid target leakage, which would make the network over-rely on the evidence.
    leave_one_out = (
        _log_likelihood_ratios(doc_freqs - one_hot[:, None], label_fractions)
        for one_hot in np.eye(2, dtype=np.float32)
    )
    inputs_by_label = [
        [text.with_evidence(table) for text in texts]
        for texts, table in zip(inputs_by_label, leave_one_out)
    ]

    rng = np.random.default_rng(config.seed)
    weights = init_weights(rng)
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    labels = np.repeat([0, 1], config.batch_per_label)
    for step in range(1, config.steps + 1):
        batch = [
            texts[i]
            for texts in inputs_by_label
            for i in rng.integers(len(texts), size=config.batch_per_label)
        ]
        decay = min(1.0, 2 * (1 - step / (config.steps + 1)))
        learning_rate = config.rate * decay * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in compute_gradients(
            weights, concat_batches(batch), labels
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            weights[name] -= (
                learning_rate
                * _LEARNING_RATES.get(name, 1.0)
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights | {"evidence": _log_likelihood_ratios(doc_freqs, label_fractions)}


register_pickle_by_value(__name__)
