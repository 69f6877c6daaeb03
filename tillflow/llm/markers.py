"""A sparse noisy-OR classifier, fitted on a boolean occurrence matrix of features (rows) by texts (columns)."""

import numpy as np

# Among n features, some reach a log-likelihood gain of log(n) by chance. A marker must exceed that by a margin.
_MARGIN = 1.5
_STANDALONE_MARGIN = 5.0

_MAX_OVERLAP = 0.8
_EM_ITERATIONS = 50


def compute_min_gains(num_features: int) -> tuple[float, float]:
    """Return the minimum gains for covering and discriminative markers, given the number of features."""
    chance_gain = float(np.log(num_features + 1))
    return chance_gain + _MARGIN, chance_gain + _STANDALONE_MARGIN


def select_covering_markers(
    occurrences: np.ndarray,
    is_positive: np.ndarray,
    uncovered: np.ndarray,
    min_gain: float,
    max_excluded_gain: float,
) -> list[int]:
    """Greedily select the rows that best separate the uncovered texts, each with a gain of at least `min_gain`.

    `max_excluded_gain` is the best gain among features that are not in the matrix. Selection stops once one of
    those might be better. Ties go to the earlier row.
    """
    standalone_gains = gain(
        occurrences[:, is_positive].sum(axis=1), occurrences.sum(axis=1), is_positive
    )
    hits = occurrences[:, uncovered & is_positive].sum(axis=1)
    totals = occurrences[:, uncovered].sum(axis=1)
    selected = []
    while True:
        gains = gain(hits, totals, is_positive[uncovered])
        best_idx = np.lexsort((-standalone_gains, -gains))[0]
        if gains[best_idx] < (
            max(min_gain, max_excluded_gain) if selected else min_gain
        ):
            return selected
        selected.append(best_idx)
        covered = occurrences[best_idx] & uncovered
        hits = hits - occurrences[:, covered & is_positive].sum(axis=1)
        totals = totals - occurrences[:, covered].sum(axis=1)
        uncovered = uncovered & ~covered


def select_discriminative_markers(
    occurrences: np.ndarray, is_positive: np.ndarray, known_markers: np.ndarray
) -> list[int]:
    """Select rows in order, skipping any that mostly co-occur with a single known or already selected marker.

    This excludes the rare words of a frequently quoted passage, and other stems of a word that has a marker.
    """
    selected = []
    markers = known_markers[:, is_positive]
    for feature_idx, text_mask in enumerate(occurrences[:, is_positive]):
        if markers[:, text_mask].mean(axis=1).max(initial=0) <= _MAX_OVERLAP:
            selected.append(feature_idx)
            markers = np.vstack([markers, text_mask])
    return selected


def fit_noisy_or(
    occurrences: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate each feature's activation probability and the leak probability by expectation-maximization."""
    feature_idx, text_idx = np.nonzero(occurrences[:, is_positive])
    totals = occurrences.sum(axis=1)
    activation_probs = np.full(len(occurrences), 0.5)
    leak_prob = is_positive.mean()
    for _ in range(_EM_ITERATIONS):
        no_activation_probs = np.exp(
            np.bincount(
                text_idx, np.log1p(-activation_probs[feature_idx]), is_positive.sum()
            )
        )
        likelihood = 1 - (1 - leak_prob) * no_activation_probs
        expected_counts = np.bincount(
            feature_idx,
            activation_probs[feature_idx] / likelihood[text_idx],
            len(occurrences),
        )
        activation_probs = (expected_counts + 0.5) / (totals + 1)
        leak_prob = ((leak_prob / likelihood).sum() + 0.5) / (len(is_positive) + 1)
    return activation_probs, float(leak_prob)


def gain(hits: np.ndarray, totals: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from fitting a separate, higher positive rate to the texts with a feature."""
    num_positive = is_positive.sum()
    num_texts = len(is_positive)
    gain = (
        _log_likelihood(hits, totals)
        + _log_likelihood(num_positive - hits, num_texts - totals)
        - _log_likelihood(num_positive, num_texts)
    )
    return np.where(hits * num_texts > num_positive * totals, gain, 0)


def _log_likelihood(hits: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return sum(
        counts * np.log(np.maximum(counts, 1) / np.maximum(totals, 1))
        for counts in (hits, totals - hits)
    )
