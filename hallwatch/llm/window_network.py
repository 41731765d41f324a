"""A small feed-forward network that predicts a masked token's class from its left and right context."""

from dataclasses import dataclass

import numpy as np

# Initial Adagrad accumulator value. It damps the first updates so that they do not disrupt well-trained weights.
_INITIAL_SQUARED_GRADIENT = 1e-4


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: `reach` context tokens per side, embedding size `width`, `hidden` units and `classes` outputs."""

    inputs: int = 2048
    reach: int = 2
    width: int = 12
    hidden: int = 32
    classes: int = 64

    def layers(self) -> list[tuple[int, ...]]:
        context_dim = 2 * self.reach * self.width
        hidden_dim = self.hidden
        num_classes = self.classes
        return [
            (self.inputs, self.width),
            (context_dim, hidden_dim),
            (hidden_dim,),
            (hidden_dim, num_classes),
            (num_classes,),
        ]


def init_weights(
    shape: NetworkShape, class_priors: np.ndarray, seed: int
) -> np.ndarray:
    """Return the initial weights as one flat vector. The untrained network predicts `class_priors` for any context."""
    rng = np.random.default_rng(seed)
    embedding_shape, hidden_weight_shape, hidden_bias_shape, output_weight_shape, _ = (
        shape.layers()
    )
    layers = (
        rng.normal(0, 0.3, embedding_shape),
        rng.normal(0, hidden_weight_shape[0] ** -0.5, hidden_weight_shape),
        np.zeros(hidden_bias_shape),
        np.zeros(output_weight_shape),
        np.log(np.maximum(class_priors, 1e-12)),
    )
    return np.concatenate([layer.ravel() for layer in layers], dtype=np.float32)


class WindowNetwork:
    """Softmax classifier for masked tokens. Each row of `contexts` holds the surrounding input ids, left to right."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.weights = weights.copy()
        self._squares = np.full_like(weights, _INITIAL_SQUARED_GRADIENT)
        flat_layers = np.split(
            self.weights,
            np.cumsum([np.prod(layer_shape) for layer_shape in shape.layers()])[:-1],
        )
        layers = map(np.reshape, flat_layers, shape.layers())
        (
            self._embeddings,
            self._to_hidden,
            self._hidden_bias,
            self._to_classes,
            self._class_bias,
        ) = layers
        self._embedding_cells = np.arange(self._embeddings.size).reshape(
            self._embeddings.shape
        )

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the context embeddings, hidden activations, exponentiated logits and softmax normalisers."""
        embedded = self._embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = embedded @ self._to_hidden
        hidden += self._hidden_bias
        np.tanh(hidden, out=hidden)
        # tanh bounds the activations and therefore the logits, so no max subtraction is needed to prevent overflow.
        scores = hidden @ self._to_classes
        scores += self._class_bias
        np.exp(scores, out=scores)
        return embedded, hidden, scores, scores @ np.ones_like(self._class_bias)

    def log_probabilities(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        _, _, scores, normalisers = self._forward(contexts)
        return np.log(scores[np.arange(len(labels)), labels] / normalisers)

    def gradient(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the same layout as `weights`."""
        embedded, hidden, logit_grads, normalisers = self._forward(contexts)
        logit_grads *= (1 / (normalisers * len(labels)))[:, None]
        logit_grads[np.arange(len(labels)), labels] -= 1 / len(labels)
        hidden_grads = logit_grads @ self._to_classes.T
        hidden_grads *= 1 - hidden * hidden
        embedding_indices = self._embedding_cells.take(contexts, axis=0).ravel()
        ones = np.ones_like(normalisers)
        layer_grads = (
            np.bincount(
                embedding_indices,
                (hidden_grads @ self._to_hidden.T).ravel(),
                self._embeddings.size,
            ),
            embedded.T @ hidden_grads,
            ones @ hidden_grads,
            hidden.T @ logit_grads,
            ones @ logit_grads,
        )
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=self.weights.dtype
        )

    def learn(
        self, contexts: np.ndarray, labels: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one Adagrad update."""
        gradient = self.gradient(contexts, labels)
        self._squares += gradient * gradient
        self.weights -= learning_rate * gradient / np.sqrt(self._squares)
