"""Weak supervision: estimate labeler reliability by expectation-maximisation, then fit a classifier on soft labels.

Both steps operate on distinct vote and feature patterns with their counts, so their cost is
independent of corpus size.
"""

import numpy as np

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
# Labelers are assumed better than random, which rules out the label-flipped solution, but never perfect.
RELIABILITY_RANGE = (0.55, 0.97)
# In the final labels, a group's prior must not yield a positive without a vote or outweigh two reliable votes.
CLASS_PRIOR_RANGE = (0.02, 0.4)
_TOLERANCE = 1e-9
_MAX_STEPS = 500


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def estimate_reliabilities(
    votes: np.ndarray,
    groups: np.ndarray,
    known_positive: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it votes, and the posterior probability that each pattern is positive.

    ``votes`` has one row per pattern, with 1, -1 or 0 (abstain) from each labeler. Each of the
    ``groups`` has its own class prior, and ``known_positive`` patterns are fixed at probability 1.
    """

    def compute_posteriors(
        class_priors: np.ndarray, reliabilities: np.ndarray
    ) -> np.ndarray:
        return np.where(
            known_positive,
            1.0,
            _sigmoid(
                _log_odds(class_priors)[groups] + votes @ _log_odds(reliabilities)
            ),
        )

    class_priors = np.full(groups.max(initial=0) + 1, 0.5)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        previous_params, posteriors = np.append(
            class_priors, reliabilities
        ), compute_posteriors(class_priors, reliabilities)
        positives, totals = (
            np.bincount(groups, weights, len(class_priors))
            for weights in (counts * posteriors, counts)
        )
        class_priors = (positives + 1) / (totals + 2)
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        accuracies = (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliabilities = np.clip(accuracies, *RELIABILITY_RANGE)
        if (
            np.abs(np.append(class_priors, reliabilities) - previous_params).max()
            < _TOLERANCE
        ):
            break
    return reliabilities, compute_posteriors(
        np.clip(class_priors, *CLASS_PRIOR_RANGE), reliabilities
    )


def fit_logistic(
    features: np.ndarray,
    num_weights: int,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights to soft labels using coordinate-wise Newton steps.

    Each column of ``features`` holds indices into the weight vector. No two columns may share an index.
    """
    weights = np.zeros(num_weights)
    for _ in range(_MAX_STEPS):
        previous_weights = weights.copy()
        for column in features.T:
            probs = _sigmoid(weights[features].sum(axis=1))
            is_active = np.bincount(column, minlength=num_weights) > 0
            gradient = (
                np.bincount(column, counts * (probs - soft_labels), num_weights)
                + l2_penalty * weights * is_active
            )
            hessian_diag = (
                np.bincount(column, counts * probs * (1 - probs), num_weights)
                + l2_penalty
            )
            weights -= np.clip(gradient / hessian_diag, -1, 1)
        if np.abs(weights - previous_weights).max() < 1e-4:
            break
    return weights
