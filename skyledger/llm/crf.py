"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from skyledger.llm.words import RaggedArray


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a label sequence as ``features @ weights`` per true label plus ``transitions[a, b]`` per transition."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode the best labels for each sequence delimited by ``offsets``. Ties resolve to true."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        labels = []
        for emissions in RaggedArray(features @ self.weights, offsets):
            if not len(emissions):
                continue
            best_false = 0.0
            best_true = float(emissions[0])
            backpointers = []
            for score in emissions[1:].tolist():
                to_false = best_false + false_to_false, best_true + true_to_false
                to_true = best_false + false_to_true, best_true + true_to_true
                backpointers.append(
                    (to_false[1] >= to_false[0], to_true[1] >= to_true[0])
                )
                best_false = max(to_false)
                best_true = max(to_true) + score
            path = [best_true >= best_false]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels.extend(reversed(path))
        return np.array(labels, bool)

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on equal-length sequences. Returns P(true) per label and expected transition counts."""
        scores = features @ self.weights
        emissions = np.exp(
            np.stack([np.zeros_like(scores), scores], axis=-1)
            - np.maximum(scores, 0)[..., None]
        )
        exp_transitions = np.exp(self.transitions)
        forward = _normalize_pairs(emissions)
        backward = np.ones_like(emissions)
        for t in range(1, scores.shape[1]):
            forward[:, t] = _normalize_pairs(
                forward[:, t - 1] @ exp_transitions * emissions[:, t]
            )
            backward[:, -t - 1] = _normalize_pairs(
                (emissions[:, -t] * backward[:, -t]) @ exp_transitions.T
            )
        prefix_scores = forward[:, :-1].reshape(-1, 2)
        suffix_scores = (emissions * backward)[:, 1:].reshape(-1, 2)
        normalizers = (prefix_scores @ exp_transitions * suffix_scores).sum(
            axis=1, keepdims=True
        )
        return _normalize_pairs(forward * backward)[..., 1], exp_transitions * (
            prefix_scores.T @ (suffix_scores / normalizers)
        )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    num_iterations: int = 600,
    l2_penalty: float = 1e-4,
) -> LinearChainCRF:
    """Maximize the L2-regularized conditional log-likelihood per label, using gradient ascent with momentum.

    ``labels`` has one row per sequence, and ``features`` has an additional feature axis.
    """
    labels = labels.astype(np.int64)
    observed_transitions = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    parameters = np.zeros(features.shape[-1] + 4)
    velocity = np.zeros_like(parameters)
    model = LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))
    for _ in range(num_iterations):
        label_probs, expected_transitions = model.marginals(features)
        gradient = np.concatenate(
            [
                np.tensordot(labels - label_probs, features),
                observed_transitions - expected_transitions.ravel(),
            ]
        )
        velocity = 0.9 * velocity + gradient / labels.size - l2_penalty * parameters
        parameters += 0.5 * velocity
    return model


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
