"""A linear-chain conditional random field (CRF) with binary tags (Lafferty et al., 2001).

Sequences are concatenated and processed as one chain. The transition at the start of a sequence
does not depend on the previous tag, so sequences remain independent. Forward and backward messages
are computed by a prefix scan over 2 x 2 matrices, so the number of array operations is logarithmic
in the chain length.
"""

from dataclasses import dataclass

import numpy as np

# Row indices of the transition matrix: after tag 0, after tag 1, and at the start of a sequence.
_AFTER_0, _AFTER_1, _AT_START = range(3)
_MAX_LOG_ODDS = 30.0
# The untrained model assumes that tag 1 is rare.
_PRIOR_LOG_ODDS = -8.0


@dataclass(frozen=True)
class ChainCrf:
    """Parameters of a linear-chain CRF.

    Attributes:
        weights: Each feature's contribution to a token's score for tag 1.
        transitions: The score of each tag given the previous tag or the start of a sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token.

        ``features`` has one column of feature IDs per token, and ``is_start`` marks the first token
        of each sequence.
        """
        if not len(is_start):
            return np.zeros(0)
        _, forward, backward = self._messages(features, is_start)
        return _normalise(forward * backward)[1]

    def gradient(
        self, features: np.ndarray, is_start: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the negative log-likelihood: expected minus observed counts."""
        potentials, forward, backward = self._messages(features, is_start)
        pair_scores = np.roll(forward, 1, axis=1)[:, None] * potentials * backward[None]
        residuals = pair_scores / pair_scores.sum(axis=(0, 1))
        residuals[np.roll(tags, 1), tags, np.arange(len(tags))] -= 1
        tag_residuals = residuals.sum(axis=0)
        weight_grad = np.bincount(
            features.ravel(),
            np.tile(tag_residuals[1], len(features)),
            len(self.weights),
        )
        pair_grad = residuals[..., ~is_start].sum(axis=2)
        start_grad = tag_residuals[:, is_start].sum(axis=1)
        return weight_grad, np.vstack([pair_grad, start_grad])

    def _messages(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's potentials (previous tag x tag) and forward and backward messages."""
        exp_transitions = np.exp(self.transitions)
        potentials = np.repeat(
            exp_transitions[[_AFTER_0, _AFTER_1], :, None], len(is_start), axis=2
        )
        potentials[..., is_start] = exp_transitions[_AT_START, :, None]
        log_odds = self.weights[features].sum(axis=0)
        potentials[:, 1] *= np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        backward = np.ones((2, len(is_start)))
        backward[:, :-1] = _prefix_scan(potentials.transpose(1, 0, 2)[..., :0:-1])[
            :, ::-1
        ]
        return potentials, _prefix_scan(potentials), backward


def fit_chain_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    n_steps: int = 400,
    batch_tokens: int = 8192,
    l2_penalty: float = 0.5,
) -> ChainCrf:
    """Fit a CRF to tagged sequences by maximising the L2-regularised likelihood with AdaGrad.

    The sequences should be shuffled. Feature 0 is reserved for unknown features and has weight 0.
    """
    model = ChainCrf(np.zeros(n_features), np.tile([0.0, _PRIOR_LOG_ODDS], (3, 1)))
    starts = np.flatnonzero(is_start)
    batch_bounds = [
        *starts[np.diff(starts // batch_tokens, prepend=-1) > 0],
        len(is_start),
    ]
    grad_sq_sums = [
        np.full_like(model.weights, 1.0),
        np.full_like(model.transitions, 1.0),
    ]
    for step in range(n_steps if len(is_start) else 0):
        batch_idx = step % (len(batch_bounds) - 1)
        batch = slice(batch_bounds[batch_idx], batch_bounds[batch_idx + 1])
        weight_grad, transition_grad = model.gradient(
            features[:, batch], is_start[batch], tags[batch]
        )
        weight_grad += l2_penalty / (len(batch_bounds) - 1) * model.weights
        weight_grad[0] = 0
        for params, grad, grad_sq_sum in zip(
            (model.weights, model.transitions),
            (weight_grad, transition_grad),
            grad_sq_sums,
        ):
            grad_sq_sum += grad * grad
            params -= grad / np.sqrt(grad_sq_sum)
    return model


def _normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / (vectors[0] + vectors[1])


def _prefix_scan(matrices: np.ndarray) -> np.ndarray:
    """Return ``(1, 1)`` times each prefix product, normalised, by recursing on matrix pairs."""
    length = matrices.shape[2]
    vectors = np.empty((2, length))
    vectors[:, :1] = _normalise(matrices[0, :, :1] + matrices[1, :, :1])
    if length > 1:
        left = matrices[..., : length - 1 : 2]
        right = matrices[..., 1::2]
        products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        vectors[:, 1::2] = _prefix_scan(products / (products[0, 0] + products[0, 1]))
        prev_vectors = vectors[:, 1 : length - 1 : 2]
        even_matrices = matrices[..., 2::2]
        vectors[:, 2::2] = _normalise(
            prev_vectors[0] * even_matrices[0] + prev_vectors[1] * even_matrices[1]
        )
    return vectors
