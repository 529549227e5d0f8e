"""Weak supervision label model that aggregates noisy labeller votes without ground truth.

Each labeller has separate accuracies on good and bad documents. Expectation-maximisation estimates
them from labeller agreement (Dawid and Skene, "Maximum likelihood estimation of observer
error-rates using the EM algorithm", 1979). Abstentions are ignored because they are correlated on
short texts, which the model would otherwise learn as a separate class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, GOOD, ABSTAIN = 0, 1, 2

# Pseudocounts indexed by [true class, vote]. They prevent zero probabilities and encode the prior
# that labellers are better than chance.
_PRIOR_VOTE_COUNTS = np.array([[1.0, 1.0], [0.1, 1.9]])
_VOTE_ONE_HOT = np.eye(3, 2)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with `priors[class]` and vote likelihoods `chances[labeller, class, vote]`."""

    priors: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, vote_patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model on distinct `vote_patterns`, weighted by their document `counts`."""
        one_hot_votes = _VOTE_ONE_HOT[vote_patterns]
        # Each defect triggers only a few labellers, so two BAD votes initialise a document as bad.
        p_good = 1 - np.minimum((vote_patterns == BAD).sum(axis=1) / 2, 1)
        for _ in range(_MAX_ITERATIONS):
            expected_counts = np.stack([1 - p_good, p_good], axis=1) * counts[:, None]
            vote_counts = (
                np.einsum("pc,plv->lcv", expected_counts, one_hot_votes)
                + _PRIOR_VOTE_COUNTS
            )
            priors = (expected_counts.sum(axis=0) + 1) / (expected_counts.sum() + 2)
            model = cls(priors, vote_counts / vote_counts.sum(axis=2, keepdims=True))
            p_good, prev_p_good = model.chance_good(vote_patterns), p_good
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def chance_good(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good for each vote pattern."""
        log_likelihood_ratios = np.log(self.chances[:, GOOD] / self.chances[:, BAD])
        log_odds = np.einsum(
            "plv,lv->p", _VOTE_ONE_HOT[vote_patterns], log_likelihood_ratios
        )
        return logistic(log_odds + np.log(self.priors[GOOD] / self.priors[BAD]))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.chances * self.priors[None, :, None]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))


def logistic(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds, which may be infinite, to a probability."""
    return (1 + np.tanh(log_odds / 2)) / 2
