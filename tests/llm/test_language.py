"""Tests for language identification on synthetic languages and held-out sample documents."""

import re
import zlib
from itertools import product

import pytest
from pyspark.sql import functions as F

from formguide.llm import queries
from formguide.llm.language import (
    _build_compressor,
    fit_dictionaries,
    identify_languages,
)
from formguide.llm.tables import sample_per_label, read_text_table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import documents, prose

LANGUAGES = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (seed, prose(200, seed, language), language)
        for language in LANGUAGES
        for seed in range(10)
    ]
    return fit_dictionaries(
        documents(
            spark, [*rows, (1, None, "xx"), (2, "1 2 3", "yy"), (3, "words", None)]
        )
    )


def test_classifies_unseen_and_edge_case_texts(spread_out, dictionaries):
    cases = [
        *((1, prose(25, 99, language), language) for language in LANGUAGES),
        (2, prose(25, 98, "cc").upper().replace(" ", "!! "), "cc"),
        (3, f"{prose(2000, 97, 'aa')} {prose(30_000, 96, 'bb')}", "bb"),
        *[(None, prose(25, 95), "aa")] * 2,
        *((4, text, "und") for text in (None, "", " 12 – 🌲")),
    ]
    result_df = identify_languages(
        documents(spread_out, [case[:2] for case in cases]), dictionaries
    )
    assert sorted(dictionaries) == list(LANGUAGES)
    assert_same_rows(
        result_df.drop("margin"),
        [(doc_id, language, language) for doc_id, _, language in cases],
    )
    assert all(0 <= margin <= 1 for (margin,) in collect_tuples(result_df, "margin"))


def test_predictions_match_brute_force_compression(spark, dictionaries):
    def get_compressed_size(text, language):
        normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} ".encode()
        frames = (
            normalized[start : start + 4096] + bytes(32)
            for start in range(0, len(normalized), 4096)
        )
        return sum(
            len(_build_compressor(dictionaries[language]).compress(frame))
            for frame in frames
        )

    combinations = product(LANGUAGES, LANGUAGES, (3, 12, 60, 2000))
    texts = [
        f"{prose(n_words, n_words, primary)} 42, {prose(12, 99, secondary).upper()}"
        for primary, secondary, n_words in combinations
    ]
    rankings = (
        sorted(
            (get_compressed_size(text, language), language) for language in LANGUAGES
        )
        for text in texts
    )
    expected = [
        (doc_id, best[1], 1 - best[0] / second[0])
        for doc_id, (best, second, _) in enumerate(rankings)
    ]
    result_df = identify_languages(
        documents(spark, list(enumerate(texts))), dictionaries
    )
    assert_same_rows(result_df.drop("language"), expected)


def test_rejects_low_margin_and_selects_first_language_on_tie(spark, dictionaries):
    unknown_language_df = documents(spark, [(1, "これはどの辞書にもない言葉です")])
    assert collect_tuples(identify_languages(unknown_language_df, dictionaries)) == [
        (1, "und", "aa", 0.0)
    ]


def test_handles_single_language_and_empty_inputs(spark, dictionaries):
    docs_df = documents(spark, [(1, "word")])
    assert collect_tuples(identify_languages(docs_df, {"bb": dictionaries["bb"]})) == [
        (1, "bb", "bb", 1.0)
    ]
    assert collect_tuples(
        identify_languages(docs_df, fit_dictionaries(docs_df.limit(0)))
    ) == [(1, "und", "und", 0.0)]
    assert identify_languages(docs_df.limit(0), dictionaries).isEmpty()


def test_sample_per_label_caps_size_and_deduplicates(spark):
    rows = [
        *((n, f"text {n % 40}", "aa") for n in range(200)),
        *((n, "same", "bb") for n in range(50)),
    ]
    assert collect_tuples(
        sample_per_label(documents(spark, rows), "lang", 7).groupBy("lang").count()
    ) == [("aa", 7), ("bb", 1)]


def test_query_is_accurate_with_held_out_labels_masked(spark, medium_tables, tmp_path):
    docs_df = read_text_table(spark, medium_tables, "documents")
    masked_df = docs_df.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'hidden', lang)")
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct)
