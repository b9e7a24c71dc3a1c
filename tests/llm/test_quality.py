"""Tests for the language model against a leave-one-out reference, and for quality rules on synthetic low-quality text."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from formguide.llm import kneser_ney, queries, queries_sql, sparse
from formguide.llm.quality import (
    COUNT_COLUMNS,
    assess_quality,
    drop_low_quality,
    text_counts,
)
from formguide.llm.tables import read_text_table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import documents, make_edge_case_rows, prose


def smoothed(count, counts, discounts, lower_order_prob):
    applied_discounts = [discounts[min(n, 3)] for n in counts]
    return (
        (count - discounts[min(count, 3)] + sum(applied_discounts) * lower_order_prob)
        / sum(counts)
        if counts
        else lower_order_prob
    )


def reference_log_perplexities(texts):
    """Compute modified Kneser-Ney log perplexities, recomputing all counts for each held-out word."""
    tokenized = [
        ["unknown!" if re.search("[#|]", word) else word for word in text.split()]
        for text in texts
    ]
    bigrams = [list(zip([None, *words], words)) for words in tokenized]
    bigram_counts = Counter(bigram for doc_bigrams in bigrams for bigram in doc_bigrams)
    counts_of_counts = (
        Counter(bigram_counts.values()),
        Counter(Counter(second for _, second in bigram_counts).values()),
    )
    bigram_discounts, unigram_discounts = (
        kneser_ney.estimate_discounts(np.array([freqs[n] for n in (1, 2, 3, 4)]))
        for freqs in counts_of_counts
    )
    uniform_prob = 1 / kneser_ney.POSSIBLE_WORDS

    def compute_surprisals(first, second):
        remaining = bigram_counts - Counter([(first, second)])
        continuation_counts = Counter(word for _, word in remaining)
        unigram_prob = smoothed(
            continuation_counts[second],
            list(continuation_counts.values()),
            unigram_discounts,
            uniform_prob,
        )
        bigram_prob = smoothed(
            remaining[first, second],
            [n for (word, _), n in remaining.items() if word == first],
            bigram_discounts,
            unigram_prob,
        )
        return [
            -math.log(prob * (uniform_prob if second == "unknown!" else 1))
            for prob in (bigram_prob, unigram_prob)
        ]

    return [
        np.mean([compute_surprisals(*bigram) for bigram in doc_bigrams], axis=0)
        for doc_bigrams in bigrams
    ]


def test_sharded_model_matches_reference_with_skewed_bigrams(spread_out):
    texts = [
        *(prose(70, seed) for seed in range(12)),
        prose(70, 0),
        "hot " * 500,
        "a | b# é",
        "alone",
    ]
    input_df = documents(spread_out, list(enumerate(texts))).repartition(4, "doc_id")
    unsharded, sharded = (
        kneser_ney.count_bigrams(input_df, shard_bytes=size) for size in (10**9, 900)
    )
    assert unsharded.keys.shards == 1 and not unsharded.lanes and sharded.lanes
    scores = collect_tuples(kneser_ney.log_perplexities(input_df, sharded))
    assert scores == collect_tuples(kneser_ney.log_perplexities(input_df, unsharded))
    multistage = kneser_ney.count_bigrams(
        input_df, word_bits=31, shard_bytes=900, fan_out=3
    )
    assert multistage.keys.shards > 3 and scores == collect_tuples(
        kneser_ney.log_perplexities(input_df, multistage, waves=1)
    )
    assert np.array(scores)[:, 1:] == pytest.approx(
        np.array(reference_log_perplexities(texts)), abs=1e-3
    )


@pytest.mark.parametrize("parts", [1, 256, 257, 40_000, 4_000_000])
def test_scatter_respects_fan_out_limit(parts):
    keys = np.linspace(0, parts - 1, 100_000).astype(np.int64)
    for stage in sparse.plan_shuffle_stages(parts, sparse.FAN_OUT):
        blocks = sparse.scatter(keys, keys, keys[None], stage)
        assert len(blocks) <= sparse.FAN_OUT
        keys, _ = sparse.gather(blocks[:1])
    assert keys.tolist() == [0]


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(np.array([100, 50, 20, 10])) == pytest.approx(
        [0, 0.5, 1.4, 2.0]
    )
    assert (
        tuple(kneser_ney.estimate_discounts(np.array([9, 0, 0, 0])))
        == kneser_ney.FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(
    "numbers", [[], [-(2**63), -1, 0, 0, 2**63 - 1], list(range(0, 10**6, 3))]
)
def test_pack_sorted_round_trips(numbers):
    assert (
        sparse.unpack_sorted(sparse.pack_sorted(np.array(numbers, np.int64))).tolist()
        == numbers
    )


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        ("", (0, 0, 0, 0, 0)),
        ("é\u00a0🌲 <b>", (2, 6, 2, 0, 0)),
        ("a\n \na\n \na \na", (4, 4, 0, 2, 0)),
        ("a b c d e X a b c d e", (11, 11, 0, 0, 10)),
        ("x x x x x x y", (7, 7, 0, 0, 6)),
    ],
)
def test_text_counts_match_hand_computed_values(text, counts):
    assert text_counts(text.encode()) == counts


def test_thresholds_reject_low_quality_and_keep_duplicates_and_other_languages(spark):
    rng = random.Random(0)
    common_words = [word for word, _ in Counter(prose(5000, 0).split()).most_common(8)]
    large_vocab_texts = [
        " ".join(
            f"{word}{rng.randrange(40)}" for word in prose(150, seed, "bb").split()
        )
        for seed in range(40)
    ]
    clean_rows = [(1, prose(150, seed)) for seed in [*range(90), *[0] * 60]] + [
        (1, text, "bb") for text in large_vocab_texts
    ]
    gibberish = " ".join(str(rng.random()) for _ in range(150))
    rejected_by_reason = {
        "too_short": ["few words"],
        "repetitive": [prose(20, 1) * 5],
        "high_perplexity": [prose(150, 91).replace(" ", " | "), *[gibberish] * 9],
    }
    rows = [
        *(row[1:] for row in clean_rows),
        *((text,) for texts in rejected_by_reason.values() for text in texts),
    ]
    rows.append((" ".join(rng.choices(common_words, k=150)), "bb"))
    quality_df = assess_quality(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    expected = [
        *[None] * len(clean_rows),
        *(reason for reason, texts in rejected_by_reason.items() for _ in texts),
        "low_perplexity",
    ]
    assert collect_tuples(quality_df, "doc_id", "reason", "kept") == [
        (n, reason, not reason) for n, reason in enumerate(expected)
    ]


def test_handles_edge_case_rows(spread_out):
    rows = [*make_edge_case_rows(), (30, prose(50, 9), None)]
    expected = [row for row in rows if len((row[1] or "").split()) >= 10]
    assert_same_rows(
        drop_low_quality(documents(spread_out, rows)), documents(spread_out, expected)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no_rows", "no_words"])
def test_handles_corpus_without_words(spark, rows):
    quality_df = assess_quality(documents(spark, rows))
    expected = [(0, 0, 0, 0, 0, True, False, None)] * len(rows)
    assert (
        collect_tuples(quality_df, *COUNT_COLUMNS, "base_failed", "kept", "perplexity")
        == expected
    )


def test_query_matches_sql_reference_and_labels(spark, medium_tables):
    quality_df = queries.document_quality(spark, medium_tables)
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.BASE_QUALITY_COUNTS)
        assert_same_rows(quality_df.select(*expected.columns), expected.fetchall())
    labels_df = read_text_table(spark, medium_tables, "labels")
    confusion_matrix = Counter(
        collect_tuples(quality_df.join(labels_df, "doc_id"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_null_or_duplicate_ids_do_not_affect_quality_results(spark):
    # These low-quality texts are synthetic.
    low_quality = [" ".join(f"x{seed}#{n}" for n in range(400)) for seed in range(2)]
    texts = [
        prose(100, 50),
        low_quality[0],
        prose(100, 51),
        low_quality[1],
        *(prose(100, seed) for seed in range(30)),
    ]

    def assess_with_ids(doc_ids):
        return assess_quality(documents(spark, list(zip(doc_ids, texts)))).drop(
            "doc_id"
        )

    quality_df = assess_with_ids([None, None, 2, 2, *range(4, len(texts))])
    assert_same_rows(quality_df, assess_with_ids(range(len(texts))))
    assert collect_tuples(quality_df.filter("not kept"), "n_words") == [(400,)] * 2
