"""Logistic regression on bounded-size samples, using sparse hashed features or a few dense columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from filmloom.llm.arrays import segment_ids, concat_ranges, sigmoid, slice_by_budget

FEATURE_BITS = 22
# About one feature in 10,000 exceeds this G statistic by chance.
MIN_SIGNIFICANCE = 15.0
MAX_FEATURES = 2_000
PENALTY = 0.05
TYPICAL_RATIO = 4.0
BIAS_STEP = 0.3
MEMORY = 0.9
# Iterations per training stage. Zero-weight features are pruned after each stage.
STAGES = (15, 35, 100)
FEATURE_BATCH_SIZE = 1 << 20
# A full Newton step overshoots on large inputs, so a line search picks the best of these step sizes.
NEWTON_STEPS, STEP_SHARES = 20, (1, 0.25, 0.05, 0)


@dataclass(frozen=True)
class FeatureSets:
    """Sets of feature IDs in CSR layout. Set ``i`` is ``features[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    features: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def pairs(
        self, rows: np.ndarray, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired indices into ``rows`` and ``feature_ids`` wherever the row contains the feature."""
        feature_to_idx = np.full(1 << FEATURE_BITS, -1, np.int16)
        feature_to_idx[feature_ids] = np.arange(len(feature_ids))
        sizes = self.sizes[rows]
        matches = [np.zeros((2, 0), np.int64)]
        for batch in slice_by_budget(sizes, FEATURE_BATCH_SIZE):
            feature_idx = feature_to_idx[
                self.features[concat_ranges(self.bounds[rows[batch]], sizes[batch])]
            ]
            matches.append(
                np.array(
                    [
                        segment_ids(sizes[batch])[feature_idx >= 0] + batch.start,
                        feature_idx[feature_idx >= 0],
                    ]
                )
            )
        return tuple(np.hstack(matches))

    def frequencies(self, rows: np.ndarray) -> np.ndarray:
        """Count how many of the given rows contain each feature."""
        sizes = self.sizes[rows]
        counts = np.zeros(1 << FEATURE_BITS, np.int32)
        for batch in slice_by_budget(sizes, FEATURE_BATCH_SIZE):
            np.add.at(
                counts,
                self.features[concat_ranges(self.bounds[rows[batch]], sizes[batch])],
                np.int32(1),
            )
        return counts


@dataclass(frozen=True)
class SparseModel:
    """A sparse linear model whose log-odds are ``bias`` plus the ``weights`` of the ``features`` present."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def mean(cls, models: Sequence["SparseModel"]) -> "SparseModel":
        features, feature_idx = np.unique(
            np.concatenate([model.features for model in models]), return_inverse=True
        )
        weights = np.bincount(
            feature_idx,
            np.concatenate([model.weights for model in models]),
            len(features),
        )
        return cls(
            features,
            weights / len(models),
            float(np.mean([model.bias for model in models])),
        )

    def logits(
        self, feature_sets: FeatureSets, rows: np.ndarray | None = None
    ) -> np.ndarray:
        rows = np.arange(len(feature_sets)) if rows is None else rows
        row_idx, feature_idx = feature_sets.pairs(rows, self.features)
        return np.bincount(row_idx, self.weights[feature_idx], len(rows)) + self.bias


def _select_significant_features(
    feature_sets: FeatureSets, rows: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features whose frequency differs significantly by class (G-test) and their log odds ratios."""
    counts = [
        feature_sets.frequencies(rows[labels == value]) for value in (False, True)
    ]
    features = np.flatnonzero(counts[0] + counts[1] > 1)
    class_totals = np.array([[np.count_nonzero(~labels)], [np.count_nonzero(labels)]])
    present = np.array([count[features] for count in counts], float)
    observed = np.array([present, class_totals - present])
    expected = observed.sum(axis=1, keepdims=True) * class_totals / max(len(rows), 1)
    g_statistic = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 1)
    )
    top_idx = np.argsort(-g_statistic, kind="stable")[:MAX_FEATURES]
    top_idx = top_idx[g_statistic[top_idx] > MIN_SIGNIFICANCE]
    odds = (observed[0][:, top_idx] + 0.5) / (observed[1][:, top_idx] + 0.5)
    return features[top_idx], np.log(odds[1] / odds[0])


def fit_sparse(
    feature_sets: FeatureSets, rows: np.ndarray, labels: np.ndarray
) -> SparseModel:
    """Fit a model to the boolean ``labels`` of the given ``rows`` using RMSProp with an L2 penalty.

    To keep a few predictive words from being outweighed by hundreds of others, only significant features are
    used. Each weight is constrained to the sign of its log odds ratio, and stronger ratios are penalised less.
    """
    features, log_odds_ratios = _select_significant_features(feature_sets, rows, labels)
    weights = np.zeros(len(features))
    squared_grads = np.zeros(len(features))
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    bias_squared_grad = 0.0
    row_idx, feature_idx = feature_sets.pairs(rows, features)
    sign = np.sign(log_odds_ratios)
    scale = np.abs(log_odds_ratios) / TYPICAL_RATIO
    for iterations in STAGES:
        for _ in range(iterations):
            errors = labels - sigmoid(
                np.bincount(row_idx, weights[feature_idx], len(rows)) + bias
            )
            gradient = np.bincount(feature_idx, errors[row_idx], len(features))
            squared_grads = MEMORY * squared_grads + gradient**2
            bias_squared_grad = MEMORY * bias_squared_grad + errors.sum() ** 2
            step_sizes = scale / np.sqrt(squared_grads + 1)
            weights = (
                sign
                * np.maximum(sign * (weights + step_sizes * gradient), 0)
                / (1 + step_sizes * PENALTY / scale**4)
            )
            bias += BIAS_STEP * errors.sum() / np.sqrt(bias_squared_grad + 1)
        is_active = weights[feature_idx] != 0
        row_idx = row_idx[is_active]
        feature_idx = feature_idx[is_active]
    return SparseModel(features[weights != 0], weights[weights != 0], float(bias))


def fit_dense(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return one weight per feature followed by a bias, fit by Newton's method and regularised toward ``prior``.

    Labels are smoothed as in Platt (1999), so weights stay finite when the classes are separable.
    """
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([features, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum() + (
            (weights - prior) ** 2
        ).sum() / 2

    weights = np.zeros(len(prior))
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(design @ weights)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (targets - probabilities) - (weights - prior)
        )
        weights = min(
            (weights + step_size * step for step_size in STEP_SHARES), key=loss
        )
    return weights
