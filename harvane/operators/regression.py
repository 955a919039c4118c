"""Regression models fitted from a single exact aggregation over the data.

Rows are reduced to integer sufficient statistics whose number depends only on the model. The fit
is therefore independent of row order and partitioning, and iterations never rescan the data.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, lit


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> tuple[dict[str, Fraction] | None, int]:
    """Return the exact least-squares weights for integer columns, and the row count.

    The weights are None if the solution is not unique. Rational arithmetic detects this exactly,
    without a numerical tolerance.
    """
    pairs = list(combinations_with_replacement([*feature_cols, target_col], 2))
    product_sums = (F.sum(col(a).cast("decimal(18,0)") * col(b)) for a, b in pairs)
    row_count, *totals = df.agg(count("*"), *product_sums).first()
    sums = {frozenset(pair): Fraction(total or 0) for pair, total in zip(pairs, totals)}
    equations = [
        [sums[frozenset((a, b))] for b in (*feature_cols, target_col)]
        for a in feature_cols
    ]

    # The matrix is positive semi-definite, so a zero pivot means that it is singular.
    for index in range(len(feature_cols)):
        if equations[index][index] == 0:
            return None, row_count
        pivot_row = [value / equations[index][index] for value in equations[index]]
        equations = [
            [a - row[index] * b for a, b in zip(row, pivot_row)] for row in equations
        ]
        equations[index] = pivot_row
    return {
        feature: row[-1] for feature, row in zip(feature_cols, equations)
    }, row_count


def fit_binned_logistic_regression(
    df: DataFrame,
    bin_edges: Mapping[str, Sequence[float]],
    label_col: str,
    l2_penalty: float = 1.0,
) -> Column:
    """Fit a logistic regression on a boolean label and return the predicted probability column.

    Each feature is binned at its `bin_edges`, with a separate bin for nulls, and one-hot encoded.
    The L2 penalty keeps the weights finite when a bin, or the whole input, has only one class.
    """
    bin_cols = [_bin_index(feature, edges) for feature, edges in bin_edges.items()]
    bins_per_feature = [len(edges) + 2 for edges in bin_edges.values()]
    cells = sorted(
        df.groupBy(*bin_cols).agg(count_if(label_col), count(label_col)).collect()
    )
    *cell_bins, positives, totals = (
        np.array(cells, dtype=np.int64).reshape(-1, len(bin_cols) + 2).T
    )
    design_matrix = np.hstack(
        [
            np.ones((len(cells), 1)),
            *(
                np.eye(size)[indices]
                for size, indices in zip(bins_per_feature, cell_bins)
            ),
        ]
    )

    intercept, *bin_weights = np.split(
        fit_logistic_weights(design_matrix, positives, totals, l2_penalty),
        np.cumsum([1, *bins_per_feature[:-1]]),
    )
    log_odds = intercept.item() + sum(
        lit(weights.tolist())[index] for weights, index in zip(bin_weights, bin_cols)
    )
    return 1 / (1 + exp(-log_odds))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic_weights(
    design_matrix: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit L2-regularised maximum-likelihood weights using Newton's method.

    A backtracking line search halves each step until it reduces the loss. The fit stops only when
    no step does.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        penalty = l2_penalty / 2 * weights @ weights
        return totals @ np.logaddexp(0, log_odds) - positives @ log_odds + penalty

    weights = np.zeros(design_matrix.shape[1])
    while True:
        probability = sigmoid(design_matrix @ weights)
        gradient = (
            design_matrix.T @ (positives - totals * probability) - l2_penalty * weights
        )
        hessian = (
            design_matrix.T * (totals * probability * (1 - probability))
        ) @ design_matrix
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if not np.isfinite(step).all():
            raise ArithmeticError("A logistic fit needs finite features")
        while loss(weights + step) >= loss(weights):
            if np.abs(step).max() < 1e-9:
                return weights
            step /= 2
        weights += step


def _bin_index(feature: str, edges: Sequence[float]) -> Column:
    index = sum((col(feature) >= edge).cast("int") for edge in edges)
    return coalesce(index, lit(len(edges) + 1))
