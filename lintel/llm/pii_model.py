"""Classify candidate PII spans using boosted trees with calibrated thresholds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.errors import MissingInputError
from lintel.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from lintel.llm.corpus import sanitized_text
from lintel.llm.pii_candidates import PII_KINDS, Span, features, generate_candidates
from lintel.llm.pii_examples import generate_synthetic_texts

TARGET_PRECISION = 0.97
MAX_EXAMPLES = 200_000
DEFAULT_NUM_TEXTS = 6000
# One in every N texts is held out of training and used for calibration.
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: BoostedTrees
    scale: float
    shift: float
    thresholds: dict[str, float]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate exactly matches a PII span."""
        return sigmoid(self.scale * self.trees.margins(feature_matrix) + self.shift)


def fit_span_model(
    labelled_docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    precision: float = TARGET_PRECISION,
) -> SpanModel:
    """Fit a model on rows of ``text`` and ``spans``, an array of every ``(kind, start, end)`` label.

    Candidates are generated from all rows, and at most ``max_examples`` are sampled by hash and
    collected to the driver for training. A null ``spans`` value means the text contains no PII.
    """

    def extract_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, spans in zip(*batch.columns):
                true_spans = [
                    (s["kind"], s["start"], s["end"]) for s in spans.as_py() or [] if s
                ]
                examples = pa.array(
                    _build_training_examples(text.as_py(), true_spans),
                    pa.list_(pa.int64()),
                )
                yield pa.record_batch([examples], ["example"])

    examples_df = labelled_docs.select(sanitized_text(), "spans").mapInArrow(
        extract_examples, "example array<bigint>"
    )
    sample = examples_df.orderBy(F.xxhash64("example")).take(max_examples)
    return _fit_from_examples([row.example for row in sample], precision)


@cache
def default_model() -> SpanModel:
    """Return the model for unlabelled corpora, trained on synthetic text in a few seconds."""
    texts = generate_synthetic_texts(DEFAULT_NUM_TEXTS)
    return _fit_from_examples(
        [row for text, spans in texts for row in _build_training_examples(text, spans)],
        TARGET_PRECISION,
    )


def _build_training_examples(text: str, spans: Iterable[Span]) -> list[list[int]]:
    """Return ``[text_hash, label, *features]`` per candidate, labelled 1 if it is in ``spans``."""
    text_hash = crc32(text.encode())
    true_spans = set(spans)
    return [
        [text_hash, *map(int, [span in true_spans, *features(text, span)])]
        for span in generate_candidates(text)
    ]


def _fit_from_examples(examples: list[list[int]], precision: float) -> SpanModel:
    if (
        len(
            {
                (text_hash % _HOLDOUT_MODULUS == 0, label)
                for text_hash, label, *_ in examples
            }
        )
        < 4
    ):
        raise MissingInputError(
            "too few true and false candidates to fit and calibrate a model"
        )
    dataset = np.array(examples)
    holdout_mask, labels, feature_matrix = (
        dataset[:, 0] % _HOLDOUT_MODULUS == 0,
        dataset[:, 1],
        dataset[:, 2:],
    )
    trees = fit_trees(feature_matrix[~holdout_mask], labels[~holdout_mask])

    labels, feature_matrix = labels[holdout_mask], feature_matrix[holdout_mask]
    margins = trees.margins(feature_matrix)
    scale, shift = fit_calibration(margins, labels)
    probabilities = sigmoid(scale * margins + shift)
    # The leading features are a one-hot encoding of the candidate's kind.
    thresholds = {
        kind: _select_threshold(probabilities[kind_mask], labels[kind_mask], precision)
        for kind, kind_mask in zip(PII_KINDS, feature_matrix.T == 1)
    }
    return SpanModel(trees, scale, shift, thresholds)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, from 0.5 up, that achieves ``precision`` on the holdout set."""
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0
