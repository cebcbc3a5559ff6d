"""A linear-chain conditional random field over hashed word features (Lafferty et al., 2001)."""

import copy
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

from comptoir.llm.batches import distinct, hash_pairs
from comptoir.llm.tokens import Tokens

# One feature type: the indices of the words that have it, and the hashed value for each.
Feature = tuple[np.ndarray, np.ndarray]


class Chain:
    """Concatenated token sequences, with features stored once per distinct word.

    Token ``i`` is word ``word[i]``, and word ``owner[j]`` has feature ``feature[j]``.
    ``extract_features`` receives one representative token index for each distinct word.
    """

    def __init__(
        self,
        tokens: Tokens,
        extract_features: Callable[[Tokens, np.ndarray], Iterable[Feature]],
    ) -> None:
        words, self.word = distinct(tokens.hashes)
        token_indices = np.empty(len(words), np.int64)
        token_indices[self.word] = np.arange(len(tokens))
        bias = (np.arange(len(words)), np.zeros_like(words))
        word_indices, values = zip(bias, *extract_features(tokens, token_indices))
        self.first = tokens.first
        self.owner = np.concatenate(word_indices)
        self.feature = np.concatenate(
            [hash_pairs(v, kind) for kind, v in enumerate(values)]
        )

    def excerpts(self, token_indices: np.ndarray) -> "Chain":
        """Select ascending ``token_indices``, treating each contiguous run as its own sequence."""
        subset = copy.copy(self)
        words, subset.word = np.unique(self.word[token_indices], return_inverse=True)
        subset.first = self.first[token_indices] | (
            np.diff(token_indices, prepend=-2) > 1
        )
        used = np.isin(self.owner, words)
        subset.owner, subset.feature = (
            words.searchsorted(self.owner[used]),
            self.feature[used],
        )
        return subset


def affixes(
    tokens: Tokens, token_indices: np.ndarray, lengths: Iterable[int]
) -> Iterable[Feature]:
    """Yield prefix and suffix features of the given ``lengths`` for words that are long enough."""
    start = tokens.start[token_indices]
    end = tokens.end[token_indices]
    for length in lengths:
        words = np.flatnonzero(end - start >= length)
        yield words, tokens.hash(start[words], start[words] + length)
        yield words, tokens.hash(end[words] - length, end[words])


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights`` per label and hashed feature, and label-to-label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple[Chain, np.ndarray]],
        n_labels: int,
        n_features: int,
        lr: float,
    ) -> "Crf":
        """Maximise the likelihood of labelled tokens, with one AdaGrad step per batch."""
        model = cls(
            np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels, n_labels))
        )
        sum_sq = np.ones_like(model.weights)
        transition_sum_sq = np.ones((n_labels, n_labels))
        for chain, y_true in batches:
            active, gradient, transition_gradient = model.gradient(chain, y_true)
            sum_sq[:, active] += np.square(gradient)
            model.weights[:, active] += lr * gradient / np.sqrt(sum_sq[:, active])
            transition_sum_sq += np.square(transition_gradient)
            model.transitions[:] += (
                lr * transition_gradient / np.sqrt(transition_sum_sq)
            )
        return model

    def marginals(self, chain: Chain) -> np.ndarray:
        """Return the probability of each label (rows) per token (columns), given its sequence."""
        forward, emissions, backward = self._forward_backward(chain)
        return _normalised(forward * emissions * backward)

    def gradient(self, chain: Chain, y_true: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the active features and the weight and transition log-likelihood gradients."""
        forward, emissions, backward = self._forward_backward(chain)
        observed = np.eye(len(self.transitions))[:, y_true]
        errors = observed - _normalised(forward * emissions * backward)
        active, inverse = distinct(chain.feature % self.weights.shape[1])
        grads = [
            np.bincount(inverse, np.bincount(chain.word, row)[chain.owner])
            for row in errors
        ]

        to_idx = np.flatnonzero(~chain.first[1:]) + 1
        left = (forward * emissions)[:, to_idx - 1]
        right = (emissions * backward)[:, to_idx]
        factors = np.exp(self.transitions)
        expected = factors * ((left / (left * (factors @ right)).sum(0)) @ right.T)
        return (
            active,
            np.array(grads),
            observed[:, to_idx - 1] @ observed[:, to_idx].T - expected,
        )

    def _forward_backward(self, chain: Chain) -> tuple[np.ndarray, ...]:
        buckets = chain.feature % self.weights.shape[1]
        scores = np.array(
            [np.bincount(chain.owner, row[buckets]) for row in self.weights]
        )
        emissions = np.exp(scores - scores.max(0)).take(chain.word, axis=1)
        factors = np.exp(self.transitions)
        is_last = np.roll(chain.first, -1)
        backward = _forward_messages(emissions[:, ::-1], is_last[::-1], factors.T)[
            :, ::-1
        ]
        return _forward_messages(emissions, chain.first, factors), emissions, backward


def _normalised(columns: np.ndarray) -> np.ndarray:
    return columns / columns.sum(0)


def _forward_messages(
    emissions: np.ndarray, is_first: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Compute each token's forward message from the preceding tokens in its sequence.

    The chain is split into chunks processed in lockstep, so one long sequence costs no more than
    many short ones. Each chunk starts from the previous chunk's final message, and the pass repeats
    until these messages converge. Influence decays quickly, so two passes usually suffice.
    """
    n_labels, n_tokens = emissions.shape
    steps = math.isqrt(n_tokens // 4) + 1
    padding = steps - n_tokens % steps
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    emissions = np.ascontiguousarray(
        emissions.reshape(n_labels, -1, steps).transpose(2, 0, 1)
    )
    is_first = np.pad(is_first, (0, padding)).reshape(-1, steps).T
    messages = np.empty_like(emissions)
    incoming = np.ones(emissions.shape[1:])
    for _ in range(emissions.shape[2]):
        message = incoming
        for step in range(steps):
            messages[step] = np.where(is_first[step], 1.0, message)
            message = factors.T @ _normalised(messages[step] * emissions[step])
        if np.allclose(incoming[:, 1:], message[:, :-1], rtol=1e-10, atol=0):
            break
        incoming[:, 1:] = message[:, :-1]
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_tokens]
