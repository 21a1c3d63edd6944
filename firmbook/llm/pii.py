"""Detect and redact PII by classifying candidate spans with boosted trees.

Generators produce candidate spans, which may overlap. Candidates that pass strict validation for
their kind are always accepted. The rest are scored on format and context features and accepted if
they meet the threshold for their kind.

The model is fitted on a bounded sample and compiled to SQL. Detection and redaction are each a
single expression of built-in functions, so they need no shuffle and no Python on the executors.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from firmbook.functions.cases import literal
from firmbook.llm.boosting import Forest, fit_forest, sigmoid
from firmbook.llm.expressions import (
    fixed_width_substring,
    to_fixed_width,
    let,
    prefix_scan,
)
from firmbook.llm.pii_candidates import (
    FEATURES,
    PII_KINDS,
    candidate_spans_sql,
    features,
)

MAX_TRAINING_CANDIDATES = 50_000

_KIND_NAMES = f"array({', '.join(map(literal, PII_KINDS))})"


class PiiModel(NamedTuple):
    """Boosted trees, their Platt scaling coefficients, and a decision threshold per PII kind."""

    forest: Forest
    slope: float
    intercept: float
    thresholds: list[float]


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Label smoothing keeps it finite on separable margins."""
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        predicted = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the theoretical optimum."""
    thresholds = np.arange(1, 20) / 20
    predictions = probabilities >= thresholds[:, None]
    costs = false_negative_cost * (labels & ~predictions).sum(axis=1) + (
        ~labels & predictions
    ).sum(axis=1)
    return float(
        thresholds[
            np.lexsort((np.abs(thresholds - 1 / (1 + false_negative_cost)), costs))[0]
        ]
    )


def fit_pii_model(
    labeled_df: DataFrame,
    false_negative_cost: float = 1.0,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> PiiModel:
    """Fit a model on rows of `text` and ground-truth `spans`, each with `kind`, `start` and `stop`.

    Up to `max_candidates` candidates are sampled by hash. Candidates from two thirds of the texts
    train the trees. The rest are held out to calibrate the scores and select the thresholds.
    `false_negative_cost` is the cost of a missed span relative to an unnecessary redaction.
    """
    label_sql = (
        f"exists(spans, truth -> truth.kind = {_KIND_NAMES}[span.kind]"
        " AND truth.start = span.start AND truth.stop = span.stop) IS TRUE"
    )
    sample = (
        labeled_df.selectExpr(
            "text", "spans", f"explode({candidate_spans_sql('text')}) AS span"
        )
        .orderBy(xxhash64("text", "span"))
        .limit(max_candidates)
        .selectExpr(
            f"{features(to_fixed_width('text'))} AS features",
            f"{label_sql} AS label",
            "span.kind",
            "crc32(text) % 3 = 1 AS calibrates",
        )
        .collect()
    )
    feature_matrix = np.array([row.features for row in sample]).reshape(
        -1, len(FEATURES)
    )
    kinds = np.array([row.kind for row in sample])
    labels = np.array([row.label for row in sample], bool)
    is_holdout = np.array([row.calibrates for row in sample], bool)

    forest = fit_forest(
        feature_matrix[~is_holdout], labels[~is_holdout], trees=30, depth=4, rate=0.5
    )
    margins, kinds, labels = (
        forest.margins(feature_matrix[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = _calibrate(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = [
        _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in range(len(PII_KINDS))
    ]
    return PiiModel(forest, slope, intercept, thresholds)


def _running_max_stop(spans: str) -> str:
    """Build SQL for the maximum `stop` before each sorted span, followed by the overall maximum."""
    return f"array_prepend({prefix_scan(f'transform({spans}, s -> s.stop)', 'greatest({}, {})')}, 0)"


def _select_spans(model: PiiModel, text_col: str) -> str:
    margin = model.forest.margin_sql([f"x[{index}]" for index in range(len(FEATURES))])
    probability = (
        f"1 / (1 + exp(-({model.slope!r}D * ({margin}) + {model.intercept!r}D)))"
    )
    scored_spans = (
        "transform(proposed, span -> struct(span.start AS start, -span.stop AS longest_first,"
        " NOT span.certain AS judged, span.kind AS kind, span.stop AS stop,"
        f" if(span.certain, 1D, {let('x', features('wide'), probability)}) AS probability))"
    )
    thresholds = ", ".join(f"{threshold!r}D" for threshold in model.thresholds)
    accepted_spans = f"sort_array(filter({scored_spans}, s -> s.probability >= array({thresholds})[s.kind]))"
    containment_filter = "filter(passing, (s, i) -> NOT s.judged OR s.stop > reach[i])"
    filtered_spans = let("reach", _running_max_stop("passing"), containment_filter)
    sorted_spans = f"sort_array(transform({filtered_spans}, s -> (s.start AS start, s.kind AS kind, s AS s)))"
    output_spans = (
        f"transform({sorted_spans}, o -> struct({_KIND_NAMES}[o.kind] AS kind, o.start AS start,"
        " o.s.stop AS stop, NOT o.s.judged AS certain, o.s.probability AS probability))"
    )
    selected_spans = let(
        "passing", let("wide", to_fixed_width(text_col), accepted_spans), output_spans
    )
    return let(
        "proposed",
        candidate_spans_sql(text_col),
        f"if(size(proposed) > 0, {selected_spans}, array())",
    )


def detect_pii_spans(model: PiiModel, text_col: str = "text") -> Column:
    """Return the PII spans in a text column as `kind`, `start`, `stop`, `certain`, `probability`.

    Offsets are zero-based code point positions and `stop` is exclusive. Spans are sorted by start,
    then in `PII_KINDS` order. They may overlap, but a model-scored span is never fully contained in
    another. Null or empty text has no spans. Rows are processed independently, so duplicate rows
    get the same spans.
    """
    return expr(_select_spans(model, text_col))


def redact_pii(model: PiiModel, text_col: str = "text") -> Column:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`. Nulls are preserved.

    Overlapping spans are merged into one placeholder that uses the first span's kind.
    """
    segment = f"concat({fixed_width_substring('wide', 'reach[i]', 's.start')}, '[', upper(s.kind), ']')"
    segments = f"array_join(transform(found, (s, i) -> if(s.start < reach[i], '', {segment})), '')"
    suffix = fixed_width_substring(
        "wide", "element_at(reach, -1)", "length(wide) DIV 4"
    )
    concatenated = let(
        "reach", _running_max_stop("found"), f"concat({segments}, {suffix})"
    )
    redacted = let("wide", to_fixed_width(text_col), concatenated)
    return expr(
        let(
            "found",
            _select_spans(model, text_col),
            f"if(size(found) > 0, {redacted}, {text_col})",
        )
    )
