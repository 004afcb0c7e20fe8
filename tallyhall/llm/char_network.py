"""A small character convolutional network, in NumPy, that judges a string in its context.

Characters are embedded, convolved and rectified. The result is pooled by maximum and by mean,
separately over the text before the candidate, the candidate and the text after it, and a hidden
layer turns that into one logit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyhall.llm.arrays import lengths_to_offsets

_VOCAB_SIZE = 128
_EMBEDDING = 8
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
_NUM_ZONES = 3


class Finding(NamedTuple):
    """A candidate string and the text around it."""

    before: str
    value: str
    after: str


@dataclass(frozen=True)
class CharNetwork:
    """The network's weights, a few tens of kilobytes in all."""

    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, random: np.random.Generator) -> "CharNetwork":
        """Random weights, with letters, capitals and digits starting out near their own kind."""

        def layer(inputs: int, outputs: int) -> np.ndarray:
            return random.normal(0, inputs**-0.5, (inputs, outputs))

        embedding = random.normal(0, 0.3, (_VOCAB_SIZE, _EMBEDDING))
        kinds = (str.islower, str.isupper, str.isdigit, lambda c: c.lower() in "aeiou")
        embedding[:, : len(kinds)] += [
            [is_(chr(c)) for is_ in kinds] for c in range(_VOCAB_SIZE)
        ]
        weights = {
            "embedding": embedding,
            "filters": layer(_KERNEL * _EMBEDDING, _FILTERS),
            "filter_bias": np.zeros(_FILTERS),
            "hidden": layer(2 * _NUM_ZONES * _FILTERS, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": layer(_HIDDEN, 1)[:, 0],
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def train(
        cls,
        findings: Sequence[Finding],
        labels: np.ndarray,
        epochs: int = 6,
        batch_size: int = 32,
        rate: float = 0.01,
        seed: int = 0,
    ) -> "CharNetwork":
        """Minimise the logistic loss with Adam, at a rate that falls to zero."""
        random = np.random.default_rng(seed)
        network = cls.initial(random)
        order = np.concatenate(
            [random.permutation(len(findings)) for _ in range(epochs)]
        )
        batches = np.array_split(order, max(len(order) // batch_size, 1))
        means, squares = (dict.fromkeys(network.weights, 0.0) for _ in range(2))
        for step, batch in enumerate(batches, start=1):
            gradients = network.gradients(
                [findings[index] for index in batch], labels[batch]
            )
            unbiased = (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            size = rate * unbiased * (1 - (step - 1) / len(batches))
            for name, gradient in gradients.items():
                means[name] = 0.9 * means[name] + 0.1 * gradient
                squares[name] = 0.999 * squares[name] + 0.001 * gradient**2
                network.weights[name] -= (
                    size * means[name] / (squares[name] ** 0.5 + 1e-8)
                )
        return network

    def logits(self, findings: Sequence[Finding], at_once: int = 256) -> np.ndarray:
        """One logit per finding, which does not depend on the others."""
        starts = range(0, len(findings), at_once)
        passes = (
            _ForwardPass(self.weights, findings[start : start + at_once])
            for start in starts
        )
        return np.concatenate([np.empty(0), *(done.logits for done in passes)])

    def gradients(
        self, findings: Sequence[Finding], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """The gradient of the mean logistic loss by each weight."""
        done = _ForwardPass(self.weights, findings)
        errors = (sigmoid(done.logits) - labels) / len(labels)
        return done.backward(errors.astype(done.logits.dtype))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class _ForwardPass:
    """A forward pass over findings laid end to end, so that none is padded or cut."""

    def __init__(self, weights: dict[str, np.ndarray], findings: Sequence[Finding]):
        margin = "\0" * (_KERNEL // 2)
        padded = (
            (margin + before, value, after + margin)
            for before, value, after in findings
        )
        zones = [zone for finding in padded for zone in finding]
        text = margin + "".join(zones) + margin
        codes = np.minimum(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), _VOCAB_SIZE - 1
        )
        self._weights = weights
        self._lengths = np.array([len(zone) for zone in zones])
        self._windows = np.lib.stride_tricks.sliding_window_view(codes, _KERNEL)
        self._embedded = weights["embedding"][self._windows].reshape(
            len(self._windows), -1
        )
        self._active = np.maximum(
            self._embedded @ weights["filters"] + weights["filter_bias"], 0
        )
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._peaks = np.maximum.reduceat(self._active, self._starts)
        self._shares = (1 / self._lengths[:, None]).astype(self._active.dtype)
        means = np.add.reduceat(self._active, self._starts) * self._shares
        self._pooled = np.hstack([self._peaks, means]).reshape(len(findings), -1)
        self._hidden = np.maximum(
            self._pooled @ weights["hidden"] + weights["hidden_bias"], 0
        )
        self.logits = self._hidden @ weights["output"]

    def backward(self, by_logit: np.ndarray) -> dict[str, np.ndarray]:
        weights = self._weights
        by_hidden = np.outer(by_logit, weights["output"]) * (self._hidden > 0)
        by_peak, by_mean = np.hsplit(
            (by_hidden @ weights["hidden"].T).reshape(-1, 2 * _FILTERS), 2
        )
        is_peak = self._active == self._spread(self._peaks)
        ties = np.add.reduceat(is_peak, self._starts, dtype=by_peak.dtype)
        by_active = self._spread(by_peak / ties) * is_peak + self._spread(
            by_mean * self._shares
        )
        by_active *= self._active > 0
        by_embedded = (by_active @ weights["filters"].T).reshape(-1, _EMBEDDING)
        codes = self._windows.ravel()
        return {
            "embedding": np.stack(
                [np.bincount(codes, by, _VOCAB_SIZE) for by in by_embedded.T], 1
            ),
            "filters": self._embedded.T @ by_active,
            "filter_bias": by_active.sum(axis=0),
            "hidden": self._pooled.T @ by_hidden,
            "hidden_bias": by_hidden.sum(axis=0),
            "output": self._hidden.T @ by_logit,
        }

    def _spread(self, per_zone: np.ndarray) -> np.ndarray:
        return np.repeat(per_zone, self._lengths, axis=0)
