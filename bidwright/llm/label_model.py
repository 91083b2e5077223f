"""Combine labeling rules that vote or abstain into one probability, without ground-truth labels.

This is the Dawid and Skene (1979) model, as used in data programming (Ratner et al., 2016): votes
are conditionally independent given a row's latent class, and each rule has its own unknown
accuracy when it votes. Expectation-maximization needs only the frequency of each vote pattern, so
Spark counts the patterns in one pass and the iterations run on those counts.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Limits the pattern counts collected to the driver to 3 ** 13 rows, regardless of corpus size.
MAX_RULES = 13


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a row is good, and each rule's accuracy when it votes."""

    good_share: float
    accuracies: dict[str, float]

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Return the probability that a row is good, which is ``good_share`` if all rules abstain."""
        evidence = (
            votes[rule] * _logit(accuracy) for rule, accuracy in self.accuracies.items()
        )
        return 1 / (1 + exp(-sum(evidence, lit(_logit(self.good_share)))))


def fit_label_model(
    df: DataFrame,
    votes: Mapping[str, Column],
    prior_accuracy: float = 0.8,
    prior_votes: float = 10.0,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Estimate rule accuracies from the rules' agreement over all rows of ``df``.

    Each rule starts with a pseudo-count of ``prior_votes`` votes at ``prior_accuracy``. This prior
    breaks the symmetry between the two classes, and is the estimate for a rule that never votes.
    Accuracies are clipped to at least 0.5, so a vote's weight can reach zero but never go negative.
    """
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, not {len(votes)}"
        )
    columns = [
        vote.cast("byte").alias(f"vote_{i}") for i, vote in enumerate(votes.values())
    ]
    table = df.groupBy(*columns).count().toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    *vote_arrays, counts = (column.to_numpy() for column in table.columns)
    patterns = np.column_stack(vote_arrays)
    n_votes = counts @ (patterns != ABSTAIN)

    class_prior = 0.5
    accuracies = np.full(len(votes), prior_accuracy)
    delta = math.inf
    while delta > tolerance:
        p_good = 1 / (1 + np.exp(-_logit(class_prior) - patterns @ _logit(accuracies)))
        n_correct = (counts * p_good) @ (patterns == GOOD) + (counts * (1 - p_good)) @ (
            patterns == BAD
        )
        new_accuracies = (
            (n_correct + prior_votes * prior_accuracy) / (n_votes + prior_votes)
        ).clip(0.5)
        new_class_prior = (counts @ p_good + 1) / (counts.sum() + 2)
        delta = max(
            np.abs(new_accuracies - accuracies).max(),
            abs(new_class_prior - class_prior),
        )
        class_prior = new_class_prior
        accuracies = new_accuracies
    return LabelModel(
        float(class_prior), dict(zip(votes, accuracies.tolist(), strict=True))
    )


def _logit(probability):
    return np.log(probability / (1 - probability))
