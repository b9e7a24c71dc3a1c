"""Tests for the recurrent network's gradients, windowing and held-out accuracy. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formguide.llm import queries, recurrent
from formguide.llm.tables import read_text_table
from formguide.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    sample_labelled_texts,
    score_toxicity,
)
from formguide.llm.word_inputs import (
    HASH_BITS,
    PADDING,
    STRIDE,
    WINDOW_WORDS,
    encode_words,
    concat_batches,
)
from tests.compare import collect_tuples
from tests.llm.samples import documents, make_edge_case_rows, prose, table


def insulting(words, seed):
    rng = random.Random(seed)
    tokens = prose(words, seed).split()
    for _ in range(4):
        tokens.insert(
            rng.randrange(words),
            f"grunk{rng.choice('aeiou')}{rng.choice('bdfghlmnpst')}",
        )
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    documents_df = documents(
        spark,
        [
            (seed, (prose if seed % 4 else insulting)(40 + seed, seed))
            for seed in range(160)
        ],
    )
    label_rows = [
        *((seed, int(seed % 4 == 0)) for seed in range(160)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = table(spark, label_rows, doc_id="int64", toxic="int32")
    return fit_toxicity(
        sample_labelled_texts(documents_df, labels_df), TrainingConfig(steps=100)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in recurrent.init_weights(rng).items()
    }
    evidence = rng.random(2**HASH_BITS)
    labels = np.array([1, 0, 0])
    inputs = concat_batches(
        [
            encode_words(pa.array([prose(n, n)])).with_evidence(evidence)
            for n in (150, 9, 70)
        ]
    )

    def compute_loss(name, delta):
        logits = recurrent.compute_text_logits(
            weights | {name: weights[name] + delta}, inputs
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, grad in recurrent.compute_gradients(weights, inputs, labels).items():
        step = rng.normal(0, 1e-6, grad.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((grad * step).sum(), rel=1e-4), name


@pytest.mark.parametrize(
    "size", [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, WINDOW_WORDS + STRIDE, 500]
)
def test_overlapping_windows_cover_every_word(size):
    windows = encode_words(pa.array([" ".join(f"w{n}" for n in range(size))])).windows
    assert set(windows.ravel()) - {PADDING} == set(range(1, size + 1))
    assert (windows[STRIDE:, :-1] == windows[: WINDOW_WORDS - STRIDE, 1:]).all()


def reference_logit(weights, text, evidence):
    """Compute the expected logit without batching, one window and one word at a time."""

    def embed_word(word):
        encoded = encode_words(pa.array([word])).with_evidence(evidence)
        ngram_ids = (
            encoded.grams[:, -encoded.lengths[-1] :].ravel() % recurrent.EMBEDDING_ROWS
        )
        word_embedding = weights["words"][encoded.words[-1] % recurrent.EMBEDDING_ROWS]
        return np.concatenate(
            [
                word_embedding,
                weights["grams"][ngram_ids].mean(axis=0),
                encoded.evidence[-1],
            ]
        )

    def run_gru(vectors, direction):
        state = np.zeros(recurrent.STATE_SIZE)
        for vector in vectors:
            input_proj = (
                vector @ weights["input"][direction]
                + weights["input_bias"][direction, :, 0]
            )
            hidden_proj = state @ weights["recurrent"][direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    words, odds = text.replace(".", "").split(), []
    for start in range(0, max(len(words) - WINDOW_WORDS + STRIDE, 1), STRIDE):
        vectors = [
            embed_word(word)
            for word in (words[start:] + [""] * WINDOW_WORDS)[:WINDOW_WORDS]
        ]
        states = np.hstack(
            [list(run_gru(vectors, 0)), list(run_gru(vectors[::-1], 1))[::-1]]
        )[: len(words) - start]
        pooled = np.average(
            states, axis=0, weights=np.exp(states @ weights["attention"])
        )
        odds.append(np.exp(pooled @ weights["output"] + weights["output_bias"]))
    return np.log(np.mean(odds))


def test_batch_logits_match_reference_and_are_length_invariant():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in recurrent.init_weights(rng).items()
    }
    repeating = [
        " ".join((prose(STRIDE, 0).split() * 99)[: WINDOW_WORDS + strides * STRIDE])
        for strides in (0, 20)
    ]
    evidence = rng.random(2**HASH_BITS)
    texts = [*repeating, *(prose(size, size) for size in (1, 65, 200))]
    logits = recurrent.compute_text_logits(
        weights, encode_words(pa.array(texts)).with_evidence(evidence)
    )
    assert logits == pytest.approx(
        [reference_logit(weights, text, evidence) for text in texts]
    )
    assert logits[0] == pytest.approx(logits[1])


def test_toxicity_threshold_is_inclusive(spark, small_tables, monkeypatch):
    scores_df = spark.createDataFrame(
        [(1, 0.7), (2, float(np.nextafter(0.7, 0)))], ["doc_id", "score"]
    )
    monkeypatch.setattr(queries, "fit_toxicity", lambda _: {})
    monkeypatch.setattr(queries, "score_toxicity", lambda *_: scores_df)
    assert collect_tuples(
        queries.document_toxicity(spark, small_tables), "doc_id", "predicted"
    ) == [(1, 1), (2, 0)]


def test_detects_unseen_insults_even_at_end_of_long_text(spark, model):
    toxic_texts = [
        insulting(90, 500),
        insulting(50, 501).upper(),
        f"{prose(30_000, 502)} {insulting(60, 503)}",
    ]
    rows = [
        *((1, text) for text in toxic_texts),
        *((0, prose(size, size)) for size in (5, 200, 30_000)),
    ]
    assert all(
        (score >= 0.7) == label
        for label, score in collect_tuples(
            score_toxicity(documents(spark, rows), model)
        )
    )


def test_scores_edge_case_rows(spread_out, model):
    input_df = documents(spread_out, make_edge_case_rows())
    scores = collect_tuples(score_toxicity(input_df, model))
    assert [doc_id for doc_id, _ in scores] == [
        doc_id for (doc_id,) in collect_tuples(input_df, "doc_id")
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert [score for doc_id, score in scores if doc_id in (0, 1, 2)] == [0, 0, 0]
    assert score_toxicity(input_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "examples", [[], [("calm words", 0), (None, 1)]], ids=["none", "one_label"]
)
def test_empty_or_single_class_training_data_gives_neutral_score(spark, examples):
    model = fit_toxicity(table(spark, examples, text="string", toxic="int32"))
    assert collect_tuples(
        score_toxicity(documents(spark, [(1, "any text")]), model)
    ) == [(1, 0.5)]


def test_query_stays_accurate_when_held_out_labels_are_flipped(
    spark, medium_tables, tmp_path
):
    labels_df = read_text_table(spark, medium_tables, "labels")
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_text_table(spark, medium_tables, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out_df = (
        queries.document_toxicity(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        collect_tuples(held_out_df.groupBy("toxic").agg(F.avg("predicted")))
    )
    assert positive_rate_by_label[1] > 0.7 and positive_rate_by_label[0] < 0.05
