"""Detect and redact personal data (PII) with weak supervision, using only built-in Spark expressions.

Regex recognisers generate candidate spans, and pattern, gazetteer and context labelers vote on them.
Vote combinations are counted over the corpus; expectation-maximisation turns those counts into labeler
reliabilities and soft labels, which train the final span classifier. Each text is processed within
its own row, so no text is shuffled.
"""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.llm.arrays import bind, prevent_inlining, indices, running_totals
from formguide.llm.label_model import estimate_reliabilities, fit_logistic
from formguide.llm.pii_labelers import (
    LABELERS,
    RECOGNISERS,
    PatternRecogniser,
    evaluate_triggers,
    votes,
)
from formguide.llm.tables import sanitize_text

THRESHOLD = 0.5
BASE_KINDS = tuple(recogniser.kind for recogniser in RECOGNISERS if recogniser.base)

_L2_PENALTY = 0.05
_CONTEXT_CHARS = 40
_LENGTH_CLASSES, _WORD_CLASSES = 4, 16
# Cardinality of each feature: the recogniser, each vote, the span length bucket and the preceding word's hash bucket.
# One format labeler votes on a span and the others vote one way only, so at most 135,168 combinations can occur.
_FEATURE_SIZES = (
    len(RECOGNISERS),
    *(3 for _ in LABELERS),
    _LENGTH_CLASSES,
    _WORD_CLASSES,
)
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_SIZES[:-1]])


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated accuracy, and the span classifier's weight for each feature value."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Fit the model on the labeler votes for all candidate spans in ``text``. No ground-truth labels are needed."""
    candidates = documents.select(
        F.inline(bind(sanitize_text(), _find_candidate_spans))
    )
    feature_rows = sorted(candidates.groupBy("features", "base").count().collect())
    features = np.array([row["features"] for row in feature_rows], int).reshape(
        -1, len(_FEATURE_SIZES)
    )
    counts = np.array([row["count"] for row in feature_rows], float)
    known_positive = np.array([row["base"] for row in feature_rows], bool)
    reliabilities, soft_labels = estimate_reliabilities(
        features[:, 1:-2] - 1, features[:, 0], known_positive, counts
    )
    weights = fit_logistic(
        features + _FEATURE_OFFSETS,
        sum(_FEATURE_SIZES),
        soft_labels,
        counts,
        _L2_PENALTY,
    )
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist())), tuple(weights.tolist())
    )


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each row's ``text``. By default the model is fitted on the input.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a predicted probability
    (``chance``), and a ``base`` flag for well-formed e-mail addresses, IP addresses, card numbers and
    international phone numbers, which are always included. Other spans are included if their probability
    exceeds ``threshold``. Spans may overlap. They are sorted by start, then by ``RECOGNISERS`` order.

    Null or empty text has no spans, and long text is never truncated. Duplicate rows and null ids
    are preserved, and empty input yields no rows. Extra columns are ignored regardless of their
    names.
    """
    model = model or fit_span_model(documents)
    spans = bind(sanitize_text(), lambda text: _detect_spans(text, model, threshold))
    return documents.select("doc_id", prevent_inlining(spans).alias("spans"))


def redact_personal_data(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder such as [EMAIL].

    Overlapping spans are merged and take the first span's kind. All other data, including null text, is unchanged.
    """
    model = model or fit_span_model(documents)

    def redact(text: Column) -> Column:
        return bind(
            _detect_spans(text, model, threshold),
            lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)),
        )

    return documents.withColumn(
        "text", prevent_inlining(F.coalesce(bind(sanitize_text(), redact), "text"))
    )


def _find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a text, each with ``start``, ``proposer``, ``end``, ``base`` and ``features``."""
    return bind(
        evaluate_triggers(text),
        lambda triggered: F.flatten(
            F.array_compact(
                F.array(
                    *(
                        F.when(triggered[rec.trigger], _run_recogniser(rec, text))
                        for rec in RECOGNISERS
                    )
                )
            )
        ),
    )


def _run_recogniser(recogniser: PatternRecogniser, text: Column) -> Column:
    recogniser_id = F.lit(RECOGNISERS.index(recogniser))

    def build_candidate(match: Column) -> Column:
        value, context = match["value"], match["before"]
        length_bucket = F.least(
            F.floor(F.length(value) / 8), F.lit(_LENGTH_CLASSES - 1)
        )
        word_bucket = F.pmod(
            F.hash(F.lower(F.regexp_extract(context, r"(\p{L}+)\P{L}*$", 1))),
            F.lit(_WORD_CLASSES),
        )
        vote_features = F.transform(
            votes(recogniser, value, context), lambda vote: vote + 1
        )
        return F.struct(
            (match["end"] - F.length(value)).alias("start"),
            recogniser_id.alias("proposer"),
            match["end"].alias("end"),
            (recogniser.well_formed(value) if recogniser.base else F.lit(False)).alias(
                "base"
            ),
            F.concat(
                F.array(recogniser_id),
                vote_features,
                F.array(length_bucket.cast("int"), word_bucket),
            ).alias("features"),
        )

    matches = _find_matches_with_offsets(text, recogniser.pattern)
    return F.transform(
        F.filter(matches, lambda match: recogniser.plausible(match["value"])),
        build_candidate,
    )


def _find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``end`` offset and preceding context (``before``), or null if nothing matches.

    No Spark function returns the offsets of all matches, so they are computed from cumulative match and gap lengths.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        ends = running_totals(
            F.transform(
                values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
            )
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                F.get(values, i).alias("value"),
                end.alias("end"),
                F.right(F.get(gaps, i), F.lit(_CONTEXT_CHARS)).alias("before"),
            ),
        )

    return bind(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            bind(F.split(text, pattern), lambda gaps: add_offsets(values, gaps)),
        ),
    )


def _detect_spans(text: Column, model: SpanModel, threshold: float) -> Column:
    weights = F.lit(list(model.weights))
    feature_offsets = F.lit(_FEATURE_OFFSETS.tolist())
    kinds = F.lit([recogniser.kind for recogniser in RECOGNISERS])

    def classify(span: Column) -> Column:
        terms = F.zip_with(
            span["features"],
            feature_offsets,
            lambda value, offset: F.get(weights, offset + value),
        )
        log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return F.struct(
            F.get(kinds, span["proposer"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (1 / (1 + F.exp(-log_odds))).alias("chance"),
            span["base"].alias("base"),
        )

    classified = F.transform(F.sort_array(_find_candidate_spans(text)), classify)
    return F.filter(
        classified, lambda span: span["base"] | (span["chance"] > threshold)
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping ``spans`` in ``text`` with a placeholder. Spans must be sorted by start.

    With end offsets sorted independently, a new group begins wherever a start is at or after the previous end.
    The text is sliced as UTF-32, whose fixed width allows indexing by code point without a scan.
    """

    def build_redacted_text(utf32: Column, ends: Column) -> Column:
        def build_segment(i: Column) -> Column:
            span = F.get(spans, i)
            gap_start = F.coalesce(F.get(ends, i - 1), F.lit(0))
            gap_num_bytes = (
                F.coalesce(span["start"] * 4, F.length(utf32)) - gap_start * 4
            )
            gap = F.concat(
                F.lit(BOM_UTF32_BE),
                F.substring(utf32, gap_start * 4 + 1, gap_num_bytes),
            )
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                gap_num_bytes >= 0,
                F.concat_ws("", F.decode(gap, "UTF-32"), placeholder),
            )

        return F.array_join(F.transform(indices(F.size(spans) + 1), build_segment), "")

    sorted_ends = F.sort_array(spans["end"])
    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: bind(sorted_ends, lambda ends: build_redacted_text(utf32, ends)),
    )
