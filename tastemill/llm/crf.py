"""A linear-chain conditional random field (CRF) with two tags, for sequences concatenated in one array."""

from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# L2 penalties for the current, previous and next token weights, and for transitions.
_TOKEN_PENALTIES = np.array([[0.02], [3.0], [3.0]])
_TRANSITION_PENALTY = 1.0
_LARGEST_SCORE = 30.0


def _forward(potentials: np.ndarray) -> np.ndarray:
    """Compute the normalized forward message at each position from the 2 x 2 x n `potentials`.

    Uses a parallel prefix scan: multiply adjacent matrices in pairs, then recurse on the half-length chain. This is
    exact, takes linear work, and needs only O(log n) array operations regardless of individual sequence lengths.
    """
    n_steps = potentials.shape[-1]
    messages = np.ones((2, n_steps + 1))
    if n_steps > 1:
        first = potentials[..., : n_steps - 1 : 2]
        second = potentials[..., 1::2]
        products = first[:, :1] * second[0] + first[:, 1:] * second[1]
        messages[:, 2::2] = _forward(products / products.sum(axis=(0, 1)))
    unnormalized = (
        messages[0, :n_steps:2] * potentials[0, :, ::2]
        + messages[1, :n_steps:2] * potentials[1, :, ::2]
    )
    messages[:, 1::2] = unnormalized / unnormalized.sum(axis=0)
    return messages[:, 1:]


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the potential matrices and scaled forward and backward messages, given each token's score for tag 1.

    No transition score is applied to the first token of a sequence, which keeps the sequences independent.
    """
    potentials = np.where(is_first, 1.0, np.exp(transitions)[..., None])
    potentials[:, 1] *= np.exp(np.clip(scores, -_LARGEST_SCORE, _LARGEST_SCORE))
    backward = np.ones((2, len(scores)))
    backward[:, :-1] = _forward(potentials.transpose(1, 0, 2)[..., :0:-1])[:, ::-1]
    return potentials, _forward(potentials), backward


def _marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    unnormalized = forward * backward
    return unnormalized[1] / unnormalized.sum(axis=0)


def _extract_features(
    vocabulary: np.ndarray, tokens: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return vocabulary indices of the current, previous and next tokens, or `len(vocabulary)` if unknown or absent."""
    missing_index = len(vocabulary)
    ids = (
        pc.index_in(pa.array(tokens), pa.array(vocabulary))
        .fill_null(missing_index)
        .to_numpy()
        .astype(np.intp)
    )
    is_last = np.roll(is_first, -1)
    return np.stack(
        [
            ids,
            np.where(is_first, missing_index, np.roll(ids, 1)),
            np.where(is_last, missing_index, np.roll(ids, -1)),
        ]
    )


def _in_lexicon(lexicon: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the tokens found in `lexicon`, which must be sorted."""
    if not len(lexicon):
        return np.zeros(len(tokens), bool)
    return lexicon.take(np.searchsorted(lexicon, tokens), mode="clip") == tokens


def _score_tokens(weights: np.ndarray, bias: float, features: np.ndarray) -> np.ndarray:
    return bias + sum(
        row.take(indices) for row, indices in zip(weights, features, strict=True)
    )


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF with weights for hashed tokens and their neighbours, a bias, and four transition scores.

    Tokens in the sorted `lexicon` share an additional weight, which generalizes to entries unseen during training.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    lexicon: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    lexicon_weight: float = 0.0

    @classmethod
    def fit(
        cls,
        tokens: np.ndarray,
        is_first: np.ndarray,
        tags: np.ndarray,
        lexicon: np.ndarray,
        iterations: int = 50,
    ) -> Self:
        """Maximize the L2-regularized conditional likelihood of the tags using resilient propagation (Rprop)."""
        vocabulary = np.unique(tokens)
        features = _extract_features(vocabulary, tokens, is_first)
        size = len(vocabulary) + 1
        non_initial = np.flatnonzero(~is_first)
        in_lexicon = _in_lexicon(lexicon, tokens)
        observed_counts = np.bincount(
            2 * tags[non_initial - 1] + tags[non_initial], minlength=4
        ).reshape(2, 2)

        def build_model(params: np.ndarray) -> Self:
            return cls(
                vocabulary,
                params[6:].reshape(3, size),
                params[0],
                params[1:5].reshape(2, 2),
                lexicon,
                params[5],
            )

        def compute_gradient(model: Self) -> np.ndarray:
            scores = (
                _score_tokens(model.weights, model.bias, features)
                + model.lexicon_weight * in_lexicon
            )
            potentials, forward, backward = forward_backward(
                scores, model.transitions, is_first
            )
            errors = _marginals(forward, backward) - tags
            pair_scores = forward[:, None, :-1] * potentials[..., 1:] * backward[:, 1:]
            expected_counts = (
                pair_scores * (~is_first[1:] / pair_scores.sum(axis=(0, 1)))
            ).sum(axis=2)
            transition_grad = (
                expected_counts
                - observed_counts
                + _TRANSITION_PENALTY * model.transitions
            )
            token_grad = (
                np.stack([np.bincount(row, errors, size) for row in features])
                + _TOKEN_PENALTIES * model.weights
            )
            token_grad[:, -1] = 0
            lexicon_grad = (
                errors[in_lexicon].sum() + _TOKEN_PENALTIES[0] * model.lexicon_weight
            )
            return np.concatenate(
                [
                    [errors.sum()],
                    transition_grad.ravel(),
                    lexicon_grad,
                    token_grad.ravel(),
                ]
            )

        params = np.zeros(6 + 3 * size)
        params[0] = np.log(tags.mean()) if tags.any() else -_LARGEST_SCORE
        step_sizes = np.full_like(params, 0.2)
        last_signs = np.zeros_like(params)
        for _ in range(iterations if tags.any() else 0):
            signs = np.sign(compute_gradient(build_model(params)))
            agreement = signs * last_signs
            step_sizes = np.minimum(
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0),
                1.0,
            )
            last_signs = np.where(agreement < 0, 0.0, signs)
            params -= step_sizes * last_signs
        return build_model(params)

    def marginals(self, tokens: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its full sequence."""
        scores = _score_tokens(
            self.weights,
            self.bias,
            _extract_features(self.vocabulary, tokens, is_first),
        )
        scores = scores + self.lexicon_weight * _in_lexicon(self.lexicon, tokens)
        return _marginals(*forward_backward(scores, self.transitions, is_first)[1:])
