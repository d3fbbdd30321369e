"""Estimate labeler reliabilities from votes alone, without ground-truth labels.

As in data programming (Ratner et al., 2016), each labeler is assumed to have its own accuracy and to make errors
independently of the others, so agreement on shared candidates implies reliability. The class balance of those
candidates is estimated jointly: if nearly all are PII, a single negative vote is likely to be an error.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

from tabsift.llm.pii.labelers import LABELERS

# All possible vote combinations. Per-pattern counts are sufficient statistics for fitting the model.
VOTE_PATTERNS = np.array(list(product((-1, 0, 1), repeat=len(LABELERS))))
# Format-based labelers get a lower prior reliability than the gazetteer and context labelers.
PRIOR_RELIABILITIES = {
    "regex": 0.75,
    "checksum": 0.75,
    "gazetteer": 0.9,
    "context": 0.9,
}
# Prior odds that a candidate is PII. Not re-estimated for candidates with fewer than two votes.
PRIOR_ODDS = 0.25
# Prior strength as a pseudo-count of votes, so observed votes dominate on a large corpus.
PRIOR_VOTES = 50
MAX_ITERATIONS = 500
TOLERANCE = 1e-9

# A single vote carries no information about labeler reliability or class balance.
_HAS_SEVERAL_VOTES = np.abs(VOTE_PATTERNS).sum(axis=1) > 1


@dataclass(frozen=True)
class LabelModel:
    """Generative label model for one PII kind.

    Attributes:
        reliabilities: The estimated accuracy of each labeler when it does not abstain.
        class_odds: The prior odds that a candidate with at least two votes is PII, regardless of the vote values.
    """

    reliabilities: np.ndarray
    class_odds: float

    @classmethod
    def fit(cls, counts: np.ndarray) -> "LabelModel":
        """Fit the model by expectation-maximisation, given the candidate count for each of the ``VOTE_PATTERNS``."""
        counts = counts * _HAS_SEVERAL_VOTES
        total_votes = counts @ np.abs(VOTE_PATTERNS)
        prior = np.array([PRIOR_RELIABILITIES[labeler] for labeler in LABELERS])
        prior_pii_rate = PRIOR_ODDS / (1 + PRIOR_ODDS)
        # Initialise with even odds so that the votes determine the majority class.
        model = cls(prior, 1.0)
        for _ in range(MAX_ITERATIONS):
            pii_counts = counts * model.posteriors()
            correct_votes = pii_counts @ (VOTE_PATTERNS == 1) + (
                counts - pii_counts
            ) @ (VOTE_PATTERNS == -1)
            # Clamp reliabilities to at least chance level to prevent label switching.
            reliabilities = np.maximum(
                0.5, (correct_votes + PRIOR_VOTES * prior) / (total_votes + PRIOR_VOTES)
            )
            pii_rate = (pii_counts.sum() + PRIOR_VOTES * prior_pii_rate) / (
                counts.sum() + PRIOR_VOTES
            )
            previous = model
            model = cls(reliabilities, pii_rate / (1 - pii_rate))
            if np.abs(model.posteriors() - previous.posteriors()).max() < TOLERANCE:
                break
        return model

    def posteriors(self) -> np.ndarray:
        """Return the posterior probability that a candidate is PII for each of the ``VOTE_PATTERNS``."""
        prior_odds = np.where(_HAS_SEVERAL_VOTES, self.class_odds, PRIOR_ODDS)
        odds = prior_odds * (
            (self.reliabilities / (1 - self.reliabilities)) ** VOTE_PATTERNS
        ).prod(axis=1)
        return odds / (1 + odds)
