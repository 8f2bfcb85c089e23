"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a label sequence: features @ weights per 1, plus transitions[a, b] per a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence in ragged `features`. Ties go to 1."""
        emissions = (features @ self.weights).tolist()
        (t_00, t_01), (t_10, t_11) = self.transitions.tolist()
        labels = [False] * len(emissions)
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                to_0 = (best_0 + t_00, best_1 + t_10)
                to_1 = (best_0 + t_01, best_1 + t_11)
                backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
                best_0, best_1 = max(to_0), max(to_1) + emission
            labels[end - 1] = best_1 >= best_0
            for pos in range(end - 1, start, -1):
                labels[pos - 1] = backpointers.pop()[labels[pos]]
        return np.array(labels, bool)

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return P(label = 1) and expected transition counts for features[sequence, position]."""
        scores = features @ self.weights
        emissions = np.stack((np.zeros_like(scores), scores), axis=-1)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for pos in range(1, scores.shape[1]):
            incoming = forward[:, pos - 1, :, None] + self.transitions
            forward[:, pos] += np.logaddexp(incoming[:, 0], incoming[:, 1])
            outgoing = (
                self.transitions + (emissions[:, -pos] + backward[:, -pos])[:, None]
            )
            backward[:, -pos - 1] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        forward -= np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None, None]
        pairs = (
            forward[:, :-1, :, None]
            + self.transitions
            + (emissions + backward)[:, 1:, None]
        )
        return np.exp((forward + backward)[..., 1]), np.exp(pairs).sum(axis=(0, 1))

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, n_iter: int = 80
    ) -> LinearChainCRF:
        """Return the maximum a posteriori (MAP) model for equal-length sequences, using Rprop.

        The Gaussian prior is centered on this model, so parameters with no training signal keep
        their current values.
        """
        observed = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        prior = np.concatenate((self.weights, self.transitions.ravel()))
        params = prior
        step_size = np.full(len(prior), 0.1)
        direction = np.zeros(len(prior))
        model = self
        for _ in range(n_iter):
            probs, expected = model.marginals(features)
            grad = np.append(
                np.tensordot(labels - probs, features), observed - expected.ravel()
            )
            prev_direction = direction
            direction = np.sign(grad - (params - prior) / 4)
            step_size = np.minimum(
                step_size * np.where(prev_direction * direction < 0, 0.5, 1.2), 1
            )
            params = params + step_size * direction
            model = LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
        return model
