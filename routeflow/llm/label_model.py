"""A generative label model over noisy labelling functions (LFs), fitted to vote pattern counts.

Given the latent class, whether an LF fires or abstains depends on at most one other LF. The
dependencies form the maximum spanning forest over conditional mutual information, so correlated
LFs are not double-counted. Firing rates and the forest are estimated jointly by expectation
maximisation. See Ratner et al., "Data programming" (2016), and Meilă and Jordan, "Learning with
mixtures of trees" (2000).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from routeflow.llm.models import sigmoid

# Per-class pseudo-count at the LF's overall firing rate, so an LF that never fires is neutral.
_SMOOTHING = 1.0


@dataclass(frozen=True)
class LabelModel:
    """``rates[class, lf, parent fired]`` is the probability that an LF fires. An LF without a
    parent has -1 in ``parents``. ``accuracies`` holds each LF's accuracy when it fires, and
    ``correlations`` holds the pairwise within-class correlations.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        fired: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
        max_iter: int = 200,
    ) -> LabelModel:
        """Fit the model by EM, initialised with a soft majority vote.

        ``fired[pattern, lf]`` occurs ``counts[pattern]`` times with the class ``labels[pattern]``,
        which is NaN if unlabelled. An LF's polarity is 1 if it votes for class 1, and -1 otherwise.
        """
        fired = fired.astype(float)
        has_label = ~np.isnan(labels)
        probs = np.where(has_label, labels, sigmoid(3 * (fired @ polarities) - 3))
        for _ in range(max_iter):
            model = cls._most_likely(
                fired, counts * np.array([1 - probs, probs]), polarities
            )
            prev_probs = probs
            probs = np.where(has_label, labels, model.posteriors(fired))
            if np.allclose(prev_probs, probs, atol=1e-5):
                break
        return model

    def posteriors(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        parent_fired = (fired[:, self.parents] * (self.parents >= 0)).astype(int)
        rates = self.rates[:, np.arange(len(self.parents)), parent_fired]
        log_lik_0, log_lik_1 = np.log(np.where(fired, rates, 1 - rates)).sum(axis=2)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_lik_1 - log_lik_0)

    @classmethod
    def _most_likely(
        cls, fired: np.ndarray, weights: np.ndarray, polarities: np.ndarray
    ) -> LabelModel:
        """Run the M-step, given the expected document count per class and vote pattern."""
        states = np.array([1 - fired, fired])
        lf_indices = np.arange(len(polarities))
        # joint[class, state of LF j, state of LF k, j, k]
        joint = np.array(
            [[[(a.T * w) @ b for b in states] for a in states] for w in weights]
        )
        class_counts = weights.sum(axis=1)
        n_fired = weights @ fired
        marginals = np.stack([class_counts[:, None] - n_fired, n_fired], axis=1).clip(0)
        expected = np.einsum(
            "caj,cbk,c->cabjk", marginals, marginals, 1 / class_counts.clip(1e-9)
        )

        # Each dependency adds one parameter per class, so apply the BIC penalty for both.
        gains = (joint * np.log((joint + 1e-9) / (expected + 1e-9))).sum(axis=(0, 1, 2))
        parents = _maximum_spanning_forest(gains - np.log(2 + class_counts.sum()))
        counts = joint[:, :, :, lf_indices, parents]
        counts = np.where(parents >= 0, counts, counts.sum(axis=2, keepdims=True))
        pooled_rates = (counts[:, 1].sum(axis=0) + 0.01) / (
            counts.sum(axis=(0, 1)) + 0.02
        )
        rates = (counts[:, 1] + _SMOOTHING * pooled_rates) / (
            counts.sum(axis=1) + _SMOOTHING
        )

        n_correct = np.where(polarities > 0, n_fired[1], n_fired[0])
        covariances = (joint - expected)[:, 1, 1].sum(axis=0)
        stddevs = np.sqrt(np.diag(covariances).clip(1e-9))
        return cls(
            prior=(class_counts[1] + 0.5) / (class_counts.sum() + 1),
            parents=parents,
            rates=rates.transpose(0, 2, 1).clip(1e-15, 1 - 1e-15),
            accuracies=(n_correct + 0.5) / (n_fired.sum(axis=0) + 1),
            correlations=covariances / np.outer(stddevs, stddevs),
        )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Run Prim's algorithm, starting a new tree whenever no edge has a positive gain."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
