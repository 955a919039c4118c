"""Shared text classifier utilities: bounded stratified sampling and probability calibration."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from harvane.llm.corpus import doc_id, encode_utf8
from harvane.operators.regression import sigmoid, fit_logistic_weights
from harvane.sources.scratch import materialize

CLASSES = (0, 1)

# Cross-validation folds for calibration. Each is scored by a model trained on the other folds.
NUM_FOLDS = 4

_RIDGE_PENALTY = 1e-3


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Return a deterministic stratified sample as `(doc_id, text, label, draw, fold, weight)`.

    Each class is limited to `max_examples` untruncated texts and `max_bytes` in total, so the
    majority class cannot displace a rare one. `weight` is the number of labelled documents that an
    example represents. Texts are deduplicated within each class. Null ids and labels other than
    0 and 1 are ignored.
    """
    valid_labels = materialize(
        labels.filter(col(label_col).cast("double").isin(*CLASSES))
        .select(doc_id(), col(label_col).cast("int").alias("label"))
        .join(docs.select(doc_id()), "doc_id", "semi")
        .distinct()
    )
    class_sizes = dict(valid_labels.groupBy("label").count().collect())
    negatives, positives = (
        valid_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in CLASSES
    )
    examples = materialize(
        docs.select(doc_id(), encode_utf8("text").alias("text"))
        .join(broadcast(negatives.union(positives)), "doc_id")
        .filter(length("text") <= max_bytes)
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("draw", xxhash64("text"))
    )

    text_sizes = examples.select("draw", "label", length("text")).orderBy(
        "draw", "label"
    )
    cumulative_bytes = Counter()
    sample_counts = Counter()
    hash_cutoffs = {}
    for text_hash, label, size in text_sizes.take(len(CLASSES) * max_examples):
        cumulative_bytes[label] += size
        if cumulative_bytes[label] <= max_bytes and sample_counts[label] < max_examples:
            sample_counts[label] += 1
            hash_cutoffs[label] = text_hash

    weight = lit(None).cast("double")
    for label, count in sample_counts.items():
        is_sampled = (col("label") == label) & (col("draw") <= hash_cutoffs[label])
        weight = when(is_sampled, class_sizes[label] / count).otherwise(weight)
    fold = pmod("draw", lit(NUM_FOLDS)).cast("int")
    return examples.withColumns({"fold": fold, "weight": weight}).filter(
        isnotnull("weight")
    )


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps raw classifier scores to the probability of label 1."""

    intercept: float
    slopes: np.ndarray

    def __call__(self, measures: Sequence[Sequence[float]]) -> list[float]:
        features = np.reshape(measures, (-1, len(self.slopes)))
        return sigmoid(self.intercept + (features * self.slopes).sum(axis=1)).tolist()

    @staticmethod
    def always(label: int, n_measures: int) -> "Calibration":
        """Return a constant calibration that predicts `label` for every input."""
        return Calibration(np.inf if label else -np.inf, np.zeros(n_measures))

    @staticmethod
    def fit(measures: Sequence[Sequence[float]], examples: Sequence) -> "Calibration":
        """Fit Platt scaling to `measures`, which must be out-of-fold scores for `examples`.

        Targets are smoothed away from 0 and 1 to avoid overconfidence on small samples.
        """
        labels = np.array([example.label for example in examples])
        weights = np.array([example.weight for example in examples])
        weights /= weights.mean()
        smoothing = 1 / (np.bincount(labels)[labels] + 2)
        targets = np.where(labels, 1 - smoothing, smoothing)

        features = np.array(measures, dtype=float)
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 1e-3)
        design_matrix = np.column_stack(
            [np.ones(len(features)), (features - mean) / std]
        )
        coefficients = fit_logistic_weights(
            design_matrix, targets * weights, weights, _RIDGE_PENALTY
        )
        slopes = coefficients[1:] / std
        return Calibration(coefficients[0] - slopes @ mean, slopes)
