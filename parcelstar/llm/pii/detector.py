"""Classify candidate PII spans with boosted trees and calibrated thresholds."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np

from parcelstar.llm.arrays import sigmoid
from parcelstar.llm.boosting import BoostedTrees, BoostingConfig
from parcelstar.llm.pii.candidates import features, generate_candidates
from parcelstar.llm.pii.examples import Example, generate_synthetic_examples
from parcelstar.llm.pii.patterns import KINDS, Span

TARGET_PRECISION = 0.97
SYNTHETIC_EXAMPLES = 8000

_CALIBRATE_EVERY = 4
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Detector:
    """PII span classifier. ``scaling`` is the Platt slope and intercept applied to tree margins."""

    trees: BoostedTrees
    scaling: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(np.polyval(self.scaling, self.trees.margins(rows)))

    def further_spans(self, text: str, base_spans: Sequence[Span]) -> list[Span]:
        """Return non-overlapping candidates that meet their kind's threshold, most probable first.

        Candidates fully covered by ``base_spans`` are redundant and are dropped.
        """
        base_mask, selected_mask = np.zeros((2, len(text)), bool)
        for span in base_spans:
            base_mask[span.start : span.end] = True
        above_threshold = []
        for spans in batched(generate_candidates(text), _SCORING_BATCH_SIZE):
            probs = self.probabilities(
                np.array([features(text, span) for span in spans])
            )
            for prob, span in zip(probs, spans, strict=True):
                if prob >= self.thresholds[span.kind]:
                    above_threshold.append((-prob, span))

        selected = []
        for _, span in sorted(above_threshold):
            if not selected_mask[span.start : span.end].any():
                selected_mask[span.start : span.end] = True
                selected.append(span)
        return [span for span in selected if not base_mask[span.start : span.end].all()]


def fit_detector(
    examples: Sequence[Example],
    precision: float = TARGET_PRECISION,
    boosting: BoostingConfig = BoostingConfig(),
) -> Detector:
    """Train a detector to predict whether a candidate exactly matches an annotated span.

    A quarter of the examples is held out to calibrate probabilities and tune thresholds. Each kind
    gets the lowest threshold, starting at 0.5, at which its candidates reach ``precision``.
    """
    train_examples = (
        example for i, example in enumerate(examples) if i % _CALIBRATE_EVERY
    )
    rows, labels, _ = _build_training_data(train_examples)
    trees = BoostedTrees.fit(rows, labels, boosting)

    rows, labels, kinds = _build_training_data(examples[::_CALIBRATE_EVERY])
    scaling = _fit_platt_scaling(trees.margins(rows), labels)
    probs = Detector(trees, scaling, {}).probabilities(rows)
    thresholds = {
        k: _find_threshold(probs[kinds == k], labels[kinds == k], precision)
        for k in KINDS
    }
    return Detector(trees, scaling, thresholds)


@cache
def default_detector() -> Detector:
    """Return a cached detector trained on ``SYNTHETIC_EXAMPLES`` synthetic sentences."""
    return fit_detector(list(generate_synthetic_examples(SYNTHETIC_EXAMPLES)))


def _build_training_data(examples: Iterable[Example]) -> tuple[np.ndarray, ...]:
    """Return the feature, label and kind arrays for all candidates in ``examples``."""
    candidates = [
        (np.array(features(text, span)), span in spans, span.kind)
        for text, spans in examples
        for span in generate_candidates(text)
    ]
    if not candidates:
        raise ValueError(
            "Too few of the examples have anything that could be personal data"
        )
    return tuple(map(np.array, zip(*candidates, strict=True)))


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on the margins with smoothed targets, using Newton's method."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones_like(margins)])
    scaling = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ scaling)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        scaling -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return scaling


def _find_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    thresholds = np.linspace(0.5, 0.95, 10)
    eligible = (
        t
        for t in thresholds
        if labels[probs >= t].sum() >= precision * (probs >= t).sum()
    )
    return float(next(eligible, thresholds[-1]))
