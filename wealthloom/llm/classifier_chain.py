"""Classifier chains (Read et al., 2009) of logistic regressions over sparse binary features.

Each link predicts one category from the features and the probabilities of the preceding
categories. It is trained on *out-of-fold* probabilities, from models not trained on that row,
so the weights given to earlier links reflect their performance on unseen text.
"""

from dataclasses import dataclass

import numpy as np

from wealthloom.llm.arrays import Incidence

_STEPS = 300
_LEARNING_RATE = 0.25
_REGULARIZATION = 0.1


@dataclass(frozen=True)
class Link:
    """A logistic regression for one category in the chain.

    ``weights`` holds one coefficient per feature. ``carried`` holds the bias, followed by one
    coefficient for each preceding link's probability.
    """

    weights: np.ndarray
    carried: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Incidence,
        prev_probs: np.ndarray,
        label: np.ndarray,
        sample_weight: np.ndarray,
        min_g_statistic: float,
    ) -> "Link":
        """Minimise L2-penalised log loss with Adam, over rows with a positive ``sample_weight``."""
        feature_mask = _select_features(
            features, label, sample_weight > 0, min_g_statistic
        )
        features = features.columns(feature_mask)
        dense_features = _with_bias(prev_probs)
        num_features = features.shape[1]
        params, first_moment, second_moment = np.zeros(
            (3, num_features + dense_features.shape[1])
        )
        params[num_features] = np.log(
            (sample_weight @ label + 1e-3) / (sample_weight @ (1 - label) + 1)
        )
        initial_params = params.copy()
        for step in range(1, _STEPS + 1):
            logit = (
                features.row_sums(params[:num_features])
                + dense_features @ params[num_features:]
            )
            error = sample_weight * (_sigmoid(logit) - label)
            gradient = np.concatenate(
                [features.column_sums(error), error @ dense_features]
            )
            gradient += _REGULARIZATION * (params - initial_params)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9
            params -= (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * first_moment
                / (1 - 0.9**step)
                / scale
            )

        weights = np.zeros(len(feature_mask))
        weights[feature_mask] = params[:num_features]
        return cls(weights, params[num_features:])

    def predict(self, features: Incidence, prev_probs: np.ndarray) -> np.ndarray:
        """Predict the category's probability for each row."""
        return _sigmoid(
            features.row_sums(self.weights) + _with_bias(prev_probs) @ self.carried
        )


def fit_chain(
    features: Incidence,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    fold_ids: np.ndarray,
    min_g_statistic: float,
) -> list[Link]:
    """Fit one link per column of ``labels``, whose values are 0, 1, or NaN for a missing label."""
    links, prev_probs = [], np.empty((len(labels), 0))
    for column in labels.T:
        label = np.nan_to_num(column)
        masked_weight = sample_weight * ~np.isnan(column)
        links.append(
            Link.fit(features, prev_probs, label, masked_weight, min_g_statistic)
        )
        if len(links) < labels.shape[1]:
            out_of_fold = np.empty(len(labels))
            for held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
                link = Link.fit(
                    features,
                    prev_probs,
                    label,
                    masked_weight * ~held_out,
                    min_g_statistic,
                )
                out_of_fold[held_out] = link.predict(features, prev_probs)[held_out]
            prev_probs = np.column_stack([prev_probs, out_of_fold])
    return links


def predict_chain(links: list[Link], features: Incidence) -> np.ndarray:
    """Return a matrix of predicted probabilities with one column per link."""
    probabilities = np.empty((features.shape[0], 0))
    for link in links:
        probabilities = np.column_stack(
            [probabilities, link.predict(features, probabilities)]
        )
    return probabilities


def _select_features(
    features: Incidence,
    label: np.ndarray,
    sample_mask: np.ndarray,
    min_g_statistic: float,
) -> np.ndarray:
    """Return a mask of the features significantly associated with the positive class.

    A feature must pass a G-test and be at least twice as frequent in positives as in negatives.
    Otherwise a long text would accumulate noise from the weights of thousands of benign words.
    """
    class_masks = np.array([sample_mask * label, sample_mask * (1 - label)])
    class_sizes = class_masks.sum(axis=1, keepdims=True)
    counts = np.array([features.column_sums(mask) for mask in class_masks])
    observed = np.array([counts, class_sizes - counts]) + 1e-9
    expected = (
        observed.sum(axis=1, keepdims=True)
        * observed.sum(axis=0)
        / observed.sum(axis=(0, 1))
    )
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    return (g_statistic >= min_g_statistic) & (
        counts[0] * class_sizes[1] >= 2 * counts[1] * class_sizes[0]
    )


def _with_bias(prev_probs: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(prev_probs)), prev_probs])


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2
