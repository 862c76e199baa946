"""A small convolutional classifier for byte windows (based on Kim, 2014), implemented in NumPy.

Filters of several widths slide over one-hot bytes, so a convolution is a sum of table lookups. Each
feature map is max-pooled over the window and passed through a ReLU into a softmax layer.

Windows are the columns of an integer matrix, padded with `PADDING`. This layout keeps every sum and
maximum on contiguous memory.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

PADDING = 256


class ByteConvNet:
    """A byte-level CNN. `filters` holds a (width, symbol, filter) weight tensor per width."""

    def __init__(
        self,
        n_classes: int,
        widths: Sequence[int],
        n_filters: int,
        rng: np.random.Generator,
    ):
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.filters = [init_weights(width, PADDING + 1, n_filters) for width in widths]
        self.dense = init_weights(len(widths) * n_filters, n_classes)
        self.bias = np.zeros(n_classes, np.float32)

    @property
    def widest(self) -> int:
        return max(map(len, self.filters))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.hstack(
            [feature_map.max(axis=0) for feature_map in self._responses(windows)]
        )
        return self._classify(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of `parameters`."""
        feature_maps = list(self._responses(windows))
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        sample_indices = np.arange(len(labels))
        logit_grads = self._classify(features)
        logit_grads[sample_indices, labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            logit_grads @ self.dense.T * (features > 0), len(self.filters)
        )

        # Max pooling backpropagates only to the bytes at each filter's argmax position.
        filter_grads = [np.zeros_like(kernel) for kernel in self.filters]
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(filter_grad):
                symbols = windows[max_positions + offset, sample_indices[:, None]]
                np.add.at(
                    offset_grad, (symbols, np.arange(offset_grad.shape[1])), pooled_grad
                )
        return [*filter_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.dense, self.bias]

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step (Kingma and Ba, 2015) per batch of windows and labels."""
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights))
            for weights in self.parameters()
        ]
        for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
            step_size = learning_rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            updates = zip(self.parameters(), self.gradients(*batch), moments)
            for weights, grad, (exp_avg, exp_avg_sq) in updates:
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
                weights -= (
                    np.float32(step_size) * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
                )

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for kernel in self.filters:
            n_positions = len(windows) - len(kernel) + 1
            feature_map = kernel[0].take(windows[:n_positions], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    windows[offset : offset + n_positions], axis=0
                )
            yield feature_map

    def _classify(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
