"""Detect and redact PII using certain (rule-based) matches and candidates scored by boosted trees."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, exists, inline, lit, xxhash64

from daybook.llm.batches import add_columns
from daybook.llm.boosting import Forest, fit_forest
from daybook.llm.frames import pack, clean_text_column, unpack
from daybook.llm.pii_examples import generate_synthetic_examples
from daybook.llm.pii_spans import (
    CANDIDATE_KINDS,
    CERTAIN_KINDS,
    Span,
    is_plain,
    span_features,
    scan_spans,
)
from daybook.llm.training import (
    Calibration,
    fit_calibration,
    sample_by_hash,
    sample_texts,
)
from daybook.sources.workspace import freeze

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_KINDS = CERTAIN_KINDS + CANDIDATE_KINDS
_CALIBRATION_FOLDS = 4


class SpanModel(NamedTuple):
    """Boosted trees, their calibration, and a probability threshold for each kind of span.

    The default model rejects every candidate, so only certain matches are reported.
    """

    forest: Forest | None = None
    calibration: Calibration = Calibration()
    thresholds: Mapping[str, float] = {}


def learn_span_model(
    docs: DataFrame, text_col: str = "text", n_examples: int = 4000
) -> SpanModel:
    """Train a span model without labels, on at most ``n_examples`` full texts from the corpus.

    The texts supply context words for about ``n_examples`` examples from
    ``generate_synthetic_examples``, and their own candidates are mined for negatives.
    """
    sample = sample_texts(docs, text_col, n_examples)
    return fit_span_model(
        generate_synthetic_examples(sample, n_examples), unmarked=sample
    )


def fit_span_model(
    labeled: DataFrame,
    unmarked: DataFrame | None = None,
    min_precision: float = 0.97,
    max_candidates: int = 20_000,
) -> SpanModel:
    """Train a span model on rows of ``text`` and ``spans``, which must label all PII in the text.

    At most ``max_candidates`` candidates are sampled by a hash of their text. A candidate is
    positive if it lies within a labeled span of the same kind. Three quarters of the texts train
    the trees. The rest are held out to calibrate them and to set each kind's threshold: the lowest
    value of at least 0.5 that reaches ``min_precision``.

    Up to as many candidates are then mined from the unlabeled texts in ``unmarked``, and the model
    is retrained. Some of those are real PII, so only two groups are used as negatives: plain words,
    regardless of any preceding cue, and candidates that the first model rejects.
    """
    candidates = _sample_candidates(labeled, max_candidates)
    model = _fit_from_candidates(candidates, min_precision)
    if unmarked is None or not candidates:
        return model
    mined = _sample_candidates(
        unmarked.withColumn("spans", lit(None).cast(_SPANS_SCHEMA)), max_candidates
    )
    probabilities = _predict_probabilities(
        model, [candidate.features for candidate in mined]
    )
    negatives = [
        row
        for row, probability in zip(mined, probabilities)
        if row.is_plain or probability < 0.5
    ]
    return (
        _fit_from_candidates(candidates + negatives, min_precision)
        if negatives
        else model
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of the PII in each text.

    Email addresses, IPv4 addresses, card numbers and international phone numbers are always
    reported, and may overlap each other. The model adds spans of the other kinds. Overlapping
    accepted candidates are merged into one span of the most probable kind, and candidates inside a
    certain span are skipped. Offsets are in code points with an exclusive end. Spans are sorted by
    start and then kind. No shuffle is required.

    Null and empty texts have no spans, and very long texts are scanned in full in linear time.
    Duplicate rows are scanned independently, and an empty input gives an empty result.
    """

    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            spans_by_row = _find_spans(texts, model)
            yield [[spans_by_row.get(row, []) for row in range(len(texts))]]

    return add_columns(
        docs, clean_text_column(text_col), f"spans {_SPANS_SCHEMA}", detect_spans
    )


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share one placeholder, which uses the first span's kind. Texts without spans,
    including nulls, and all other columns are left unchanged.
    """

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            redacted = [None] * len(texts)
            for row, spans in _find_spans(texts, model).items():
                redacted[row] = _redact_spans(texts[row].as_py(), spans)
            yield [redacted]

    packed = add_columns(
        pack(docs, text=clean_text_column(text_col)),
        col("text"),
        "changed string",
        redact_batches,
    )
    return unpack(packed, **{text_col: coalesce("changed", col("row")[text_col])})


def _sample_candidates(labeled: DataFrame, limit: int) -> list[Row]:
    """Collect a sample of up to ``limit`` candidates with their features and labels."""

    def featurize(text: str, spans: list[Span]) -> list[tuple]:
        spans = _uncovered_candidates(text, spans)
        return [
            (*s, span_features(text, s), is_plain(text[s.start : s.end])) for s in spans
        ]

    def extract_candidates(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            candidates_by_row = {
                row: featurize(text, spans) for row, text, spans in scan_spans(texts)
            }
            yield [[candidates_by_row.get(row, []) for row in range(len(texts))]]

    def matches_candidate(span: Column) -> Column:
        contains_candidate = (span["start"] <= col("start")) & (
            col("end") <= span["end"]
        )
        return contains_candidate & (span["kind"] == col("kind"))

    fields = (
        "kind: string, start: int, end: int, features: array<double>, is_plain: boolean"
    )
    docs = labeled.select("text", "spans")
    candidates = freeze(
        add_columns(
            docs,
            clean_text_column("text"),
            f"candidates array<struct<{fields}>>",
            extract_candidates,
        )
        .select(xxhash64("text").alias("draw"), "spans", inline("candidates"))
        .withColumn("label", exists("spans", matches_candidate).eqNullSafe(True))
        .select("draw", "features", "kind", "label", "is_plain")
    )
    return sample_by_hash(candidates, limit, candidates.count()).collect()


def _fit_from_candidates(candidates: Sequence[Row], min_precision: float) -> SpanModel:
    if not candidates:
        return SpanModel()
    text_hashes, features, kinds, labels, _ = map(np.array, zip(*candidates))
    is_holdout = text_hashes % _CALIBRATION_FOLDS == 0
    forest = fit_forest(features[~is_holdout], labels[~is_holdout])

    log_odds, kinds, labels = (
        forest.log_odds(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibration = fit_calibration(
        [(score, label, 1) for score, label in zip(log_odds, labels)]
    )
    probabilities = calibration.of_array(log_odds)
    thresholds = {
        kind: _threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in CANDIDATE_KINDS
        if labels[kinds == kind].any()
    }
    return SpanModel(forest, calibration, thresholds)


def _predict_probabilities(
    model: SpanModel, features: Sequence[Sequence[float]]
) -> Sequence[float]:
    return (
        model.calibration.of_array(model.forest.log_odds(np.array(features)))
        if features
        else []
    )


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in [0.5, *np.sort(probabilities[probabilities > 0.5])]:
        accepted = labels[probabilities >= threshold]
        if accepted.sum() >= min_precision * len(accepted):
            return float(threshold)
    return np.inf


def _uncovered_candidates(text: str, spans: list[Span]) -> list[Span]:
    """Return the candidates that are not fully covered by the certain spans."""
    is_certain = np.zeros(len(text), bool)
    for span in spans:
        is_certain[span.start : span.end] |= span.kind in CERTAIN_KINDS
    return [span for span in spans if not is_certain[span.start : span.end].all()]


def _find_spans(texts: pa.Array, model: SpanModel) -> dict[int, list[Span]]:
    """Return a batch's sorted PII spans by row index, omitting rows that have none."""
    spans_by_row, candidates, features = {}, [], []
    for row, text, spans in scan_spans(texts):
        spans_by_row[row] = [span for span in spans if span.kind in CERTAIN_KINDS]
        for span in _uncovered_candidates(text, spans):
            if span.kind in model.thresholds:
                candidates.append((row, span))
                features.append(np.array(span_features(text, span)))

    accepted = defaultdict(dict)
    for (row, span), probability in zip(
        candidates, _predict_probabilities(model, features)
    ):
        if probability >= model.thresholds[span.kind]:
            accepted[row][span] = probability
    for row, probabilities in accepted.items():
        spans_by_row[row] += _merge_overlapping_spans(probabilities)
    return {
        row: sorted(spans, key=lambda span: (span.start, _KINDS.index(span.kind)))
        for row, spans in spans_by_row.items()
        if spans
    }


def _merge_overlapping_spans(probabilities: Mapping[Span, float]) -> list[Span]:
    """Merge overlapping spans, keeping the kind of the most probable one."""
    merged, max_probability = [], 0.0
    for span in sorted(probabilities, key=lambda span: span.start):
        if merged and span.start < (last := merged[-1]).end:
            kind = span.kind if probabilities[span] > max_probability else last.kind
            merged[-1] = Span(kind, last.start, max(last.end, span.end))
            max_probability = max(max_probability, probabilities[span])
        else:
            merged.append(span)
            max_probability = probabilities[span]
    return merged


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
