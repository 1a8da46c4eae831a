"""Label model that estimates each labeller's accuracy from agreement alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Heuristics are designed to pass good texts. Enforcing high accuracy on them keeps the two classes
# identifiable, even in a corpus that contains only one class.
GOOD_ACCURACY_RANGE = (0.9, 0.999)
LOW_QUALITY_ACCURACY_RANGE = (0.1, 0.999)
CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeller's accuracy on good and junk texts."""

    good_share: float
    good_accuracy: np.ndarray
    junk_accuracy: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run expectation-maximisation on the distinct rows of ``votes``, weighted by their ``counts``."""
        model = cls(0.8, np.full(votes.shape[1], 0.99), np.full(votes.shape[1], 0.5))
        p_good = model.posterior(votes)
        while True:
            model = cls(
                (counts @ p_good + 1) / (counts.sum() + 2),
                np.clip(
                    _estimate_accuracy(votes, GOOD, counts * p_good),
                    *GOOD_ACCURACY_RANGE
                ),
                np.clip(
                    _estimate_accuracy(votes, JUNK, counts * (1 - p_good)),
                    *LOW_QUALITY_ACCURACY_RANGE
                ),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < CONVERGENCE_TOLERANCE:
                return model

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def evidence(self, vote: int) -> np.ndarray:
        """Return each labeller's log-likelihood ratio (good vs. junk) for a GOOD or JUNK vote. Abstentions are not scored."""
        if vote == GOOD:
            return np.log(self.good_accuracy / (1 - self.junk_accuracy))
        return np.log((1 - self.good_accuracy) / self.junk_accuracy)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a good text for each row of votes."""
        log_odds = self.prior_log_odds + sum(
            (votes == vote) @ self.evidence(vote) for vote in (GOOD, JUNK)
        )
        return 1 / (1 + np.exp(-log_odds))


def _estimate_accuracy(
    votes: np.ndarray, true_label: int, weights: np.ndarray
) -> np.ndarray:
    return (weights @ (votes == true_label) + 1) / (weights @ (votes != ABSTAIN) + 2)
