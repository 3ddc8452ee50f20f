"""A small NumPy network that predicts a masked token's class from its left and right context.

Context embeddings feed one hidden layer. Classes are arranged in a square grid, and a hierarchical
softmax predicts a row and then a column, using two small softmaxes instead of a large one.
Activations have one column per token, so reductions over a layer operate on contiguous rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

BATCH_TOKENS = 1024

# Adam's default decay rates (Kingma and Ba, ICLR 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are kept in one flat array so they are easy to average."""

    reach: int = 2
    side: int = 24
    embedding: int = 8
    hidden: int = 24

    @property
    def classes(self) -> int:
        return self.side**2

    def layers(self, weights: np.ndarray) -> SimpleNamespace:
        """Return named views into the flat weight array."""
        shapes = self._shapes()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return SimpleNamespace(
            **{n: part.reshape(shapes[n]) for n, part in zip(shapes, parts)}
        )

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return random weights whose predictions approximate the class priors in any context."""
        num_weights = sum(math.prod(shape) for shape in self._shapes().values())
        weights = (
            np.random.default_rng(seed).normal(0, 0.2, num_weights).astype(np.float32)
        )
        layers = self.layers(weights)
        prior_grid = class_priors.reshape(self.side, self.side)
        layers.output *= 0.1
        layers.row_bias[:, 0] = np.log(prior_grid.sum(axis=1))
        layers.column_bias[:] = np.log(prior_grid.T / prior_grid.sum(axis=1))
        return weights

    def log_probabilities(
        self, weights: np.ndarray, tokens: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token's class given its context in the same text."""
        layers = self.layers(weights)
        batch_log_probs = [
            self._forward(layers, contexts, targets).log_probabilities
            for contexts, targets in self._batches(
                tokens, text_indices, np.arange(len(tokens))
            )
        ]
        return np.concatenate([np.zeros(0), *batch_log_probs])

    def train(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        text_indices: np.ndarray,
        learning_rate: float,
        seed: int,
    ) -> np.ndarray:
        """Return the weights after one Adam epoch that masks each token once, in a seeded order."""
        weights, (gradient, first_moment, second_moment) = weights.copy(), np.zeros(
            (3, len(weights)), np.float32
        )
        layers = self.layers(weights)
        layer_grads = self.layers(gradient)
        order = np.random.default_rng(seed).permutation(len(tokens))
        for step, (contexts, targets) in enumerate(
            self._batches(tokens, text_indices, order), 1
        ):
            self.fill_gradient(layer_grads, layers, contexts, targets)
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            step_size = (
                learning_rate
                * math.sqrt(1 - _SQUARE_DECAY**step)
                / (1 - _MEAN_DECAY**step)
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
        return weights

    def fill_gradient(
        self,
        layer_grads: SimpleNamespace,
        layers: SimpleNamespace,
        contexts: np.ndarray,
        targets: np.ndarray,
    ) -> float:
        """Return a batch's negative log-likelihood and write its gradient to ``layer_grads``."""
        activations = self._forward(layers, contexts, targets)
        delta = activations.odds
        delta *= 1 / activations.totals
        delta.reshape(-1)[activations.chosen] -= 1
        row_one_hot = np.eye(self.side, dtype=delta.dtype).take(
            targets // self.side, axis=0
        )
        layer_grads.row_bias[:, 0] = delta[0].sum(axis=1)
        layer_grads.column_bias[:] = delta[1] @ row_one_hot

        delta = delta.reshape(2 * self.side, -1)
        layer_grads.output[:] = delta @ activations.hidden.T
        delta = layers.output.T @ delta
        delta *= activations.hidden > 0
        layer_grads.hidden[:] = delta @ activations.inputs
        layer_grads.hidden_bias[:, 0] = delta.sum(axis=1)

        delta = (layers.hidden.T @ delta).reshape(2 * self.reach, self.embedding, -1)
        context_ids = contexts.T.ravel()
        for dim in range(self.embedding):
            dim_delta = delta[:, dim].ravel()
            layer_grads.embedding[:, dim] = np.bincount(
                context_ids, dim_delta, self.classes + 1
            )
        return -activations.log_probabilities.sum()

    def _shapes(self) -> dict[str, tuple[int, int]]:
        return {
            "embedding": (self.classes + 1, self.embedding),
            "hidden": (self.hidden, 2 * self.reach * self.embedding),
            "hidden_bias": (self.hidden, 1),
            "output": (2 * self.side, self.hidden),
            "row_bias": (self.side, 1),
            "column_bias": (self.side, self.side),
        }

    def _batches(
        self, tokens: np.ndarray, text_indices: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (contexts, targets) batches. A padding class keeps windows from crossing texts."""
        positions = np.arange(len(tokens)) + (text_indices + 1) * self.reach
        padded = np.full(
            positions.max(initial=0) + self.reach + 1, self.classes, np.int32
        )
        padded[positions] = tokens
        offsets = np.delete(np.arange(-self.reach, self.reach + 1), self.reach)
        for start in range(0, len(tokens), BATCH_TOKENS):
            masked = positions[order[start : start + BATCH_TOKENS]]
            yield padded[masked[:, None] + offsets].astype(np.intp), padded[
                masked
            ].astype(np.intp)

    def _forward(
        self, layers: SimpleNamespace, contexts: np.ndarray, targets: np.ndarray
    ) -> SimpleNamespace:
        batch_size, (rows, columns) = len(targets), np.divmod(targets, self.side)
        inputs = layers.embedding.take(contexts, axis=0).reshape(batch_size, -1)
        hidden = layers.hidden @ inputs.T
        hidden += layers.hidden_bias
        np.maximum(hidden, 0, out=hidden)

        logits = (layers.output @ hidden).reshape(2, self.side, batch_size)
        logits[0] += layers.row_bias
        logits[1] += layers.column_bias.take(rows, axis=1)
        logits -= logits.max(axis=1, keepdims=True)
        target_indices = np.stack([rows, self.side + columns]) * batch_size + np.arange(
            batch_size
        )
        target_logits = logits.take(target_indices)
        exp_logits = np.exp(logits, out=logits)
        normalizers = exp_logits.sum(axis=1, keepdims=True)
        return SimpleNamespace(
            inputs=inputs,
            hidden=hidden,
            odds=exp_logits,
            totals=normalizers,
            chosen=target_indices,
            log_probabilities=(target_logits - np.log(normalizers[:, 0])).sum(axis=0),
        )
