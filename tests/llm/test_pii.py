"""Tests for PII detection against a regex reference. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from formguide.llm import queries
from formguide.llm.arrays import running_totals
from formguide.llm.label_model import estimate_reliabilities, fit_logistic
from formguide.llm.pii import find_personal_data, fit_span_model, redact_personal_data
from tests.compare import assert_same_rows, get_final_plan, collect_tuples
from tests.llm.samples import documents, make_edge_case_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@@..--  +(_a1é🌲\n",
    "a@b.c",
    "10.0.0.1",
    "256",
    "007",
    "4111 1111 1111 1111",
    "+1 (202) 555-0100",
]
REDACTIONS = {
    "🌲 write to ann@mail.example today": "🌲 write to [EMAIL] today",
    "10.0.0.1\ufeff and 10.0.0.2": "[IP]\ufeff and [IP]",
    "both: +1.202.55.101@host.example!": "both: [EMAIL]!",
    "Ask Mrs. Alice Johnson about it.": "Ask Mrs. [NAME] about it.",
    "Please call (202) 555-0143 now.": "Please call [PHONE] now.",
    "4111111111111111 12/30": "[CARD] 12/30",
    "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
    "Pay to DE89 3704 0044 0532 0130 00 soon.": "Pay to [IBAN] soon.",
    "She lives at 12 Maple Street, upstairs.": "She lives at [ADDRESS], upstairs.",
    "password=00aa11bb22cc33dd44 works": "password=[SECRET] works",
}
NON_PII_TEXTS = [
    "Licensed under the General Public License, version 3.",
    "Your order 1234567890123456 has left.",
    "Invoice 900-123-4567 is due.",
    "It came with commit 00aa11bb22cc33dd44ee55ff.",
    "We drove to Central Station in 2021, past Lake Geneva.",
    "Buy Buy Buy Buy",
]


def digest(doc_id, text):
    spans = [
        (match.start(), detector_idx, pii_type, match.end())
        for detector_idx, (pii_type, (pattern, is_valid)) in enumerate(
            BASE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialized = ",".join(
        f"{pii_type}:{start}:{end}" for start, _, pii_type, end in sorted(spans)
    )
    return (
        doc_id,
        *(serialized.count(pii_type) for pii_type in BASE_DETECTORS),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "é a@b.c " * 700,
        *("".join(rng.choices(FRAGMENTS, k=14)) for _ in range(800)),
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans_df = queries.personal_data_spans(spark, str(tmp_path))
    assert_same_rows(spans_df.drop("spans"), [digest(*row) for row in enumerate(texts)])
    assert spans_df.filter("doc_id = 2").first().spans == "email:0:5,email:5:11"
    assert not re.search("Exchange|Python|Arrow", get_final_plan(spans_df))


def test_redacts_pii_without_false_positives(spark):
    input_df = documents(spark, list(enumerate([*REDACTIONS, *NON_PII_TEXTS])))
    redacted_df = redact_personal_data(input_df)
    assert redacted_df.columns == input_df.columns
    assert collect_tuples(redacted_df, "doc_id", "text") == list(
        enumerate([*REDACTIONS.values(), *NON_PII_TEXTS])
    )


def test_edge_case_rows_have_no_spans_and_are_unchanged(spread_out):
    rows = [*make_edge_case_rows(), (20, "1 " * 50_000), (21, "a" * 200_000 + "@")]
    input_df = documents(spread_out, rows)
    model = fit_span_model(input_df)
    assert_same_rows(
        find_personal_data(input_df, model), [(doc_id, []) for doc_id, _ in rows]
    )
    assert_same_rows(redact_personal_data(input_df, model), input_df)
    assert find_personal_data(input_df.limit(0)).isEmpty()


def test_recovers_reliabilities_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((40_000, 4)) < reliabilities, 1, -1)
        * (rng.random((40_000, 4)) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    zeros = np.zeros(len(counts), int)
    estimates, probabilities = estimate_reliabilities(
        patterns, zeros, zeros > 0, counts
    )
    assert estimates == pytest.approx(reliabilities, abs=0.02)
    features = patterns + 1 + 3 * np.arange(4)
    log_odds = fit_logistic(features, 12, probabilities, counts, 0.01)[features].sum(
        axis=1
    )
    assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(probabilities, abs=0.01)


def test_running_totals_across_chunk_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 128, 129, 700)]
    totals_df = spark.createDataFrame(zip(arrays), "numbers array<int>").select(
        running_totals(F.col("numbers"))
    )
    assert collect_tuples(totals_df) == [
        (np.cumsum(numbers).tolist(),) for numbers in arrays
    ]
