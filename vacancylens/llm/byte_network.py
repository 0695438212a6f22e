"""A small convolutional classifier over fixed-length byte windows (based on Kim, 2014).

The network consists of a byte embedding, 1D convolutions of several widths, global max pooling with ReLU, and a
softmax output layer.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vacancylens.llm.optimizer import Adam

# Inference batch size, chosen so that the activations fit in the CPU cache.
WINDOWS_PER_STEP = 32


class ByteNetwork:
    def __init__(
        self,
        n_classes: int,
        widths: Sequence[int],
        filters: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ):
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.span = max(widths)
        filter_widths = np.repeat(widths, filters)
        # All filters share one kernel matrix; this mask zero-pads the narrower ones to the maximum width.
        self.within_width = (
            np.arange(self.span * embedding_dim)[:, None]
            < filter_widths * embedding_dim
        )
        self.embedding = sample_normal(0.5, 256, embedding_dim)
        self.kernels = sample_normal(0.2, *self.within_width.shape) * self.within_width
        self.thresholds = sample_normal(0, len(filter_widths))
        self.weights = sample_normal(0.05, len(filter_widths), n_classes)
        self.biases = sample_normal(0, n_classes)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.kernels,
            self.thresholds,
            self.weights,
            self.biases,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        pooled = np.empty((len(windows), len(self.thresholds)), np.float32)
        for start in range(0, len(windows), WINDOWS_PER_STEP):
            batch_slice = slice(start, start + WINDOWS_PER_STEP)
            pooled[batch_slice] = self._responses(
                self._patches(windows[batch_slice])
            ).max(axis=0)
        return self._softmax(np.maximum(pooled - self.thresholds, 0))

    def fit(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], rates: Iterable[float]
    ) -> None:
        """Run one Adam step per ``(windows, labels)`` batch, using ``rates`` as the learning rate schedule."""
        optimizer = Adam(self.parameters)
        for learning_rate, (windows, labels) in zip(rates, batches):
            optimizer.step(self.gradients(windows, labels), learning_rate)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, in the order of ``parameters``."""
        row_indices = np.arange(len(windows))[:, None]
        patches = self._patches(windows)
        activations = self._responses(patches)
        max_positions = activations.argmax(axis=0)
        features = np.maximum(activations.max(axis=0) - self.thresholds, 0)
        logit_grads = (
            self._softmax(features) - (labels[:, None] == np.arange(len(self.biases)))
        ) / len(windows)
        # With max pooling, only the patch with the highest activation contributes to a filter's gradient.
        feature_grads = (logit_grads @ self.weights.T) * (features > 0)
        kernel_grads = (
            np.einsum("wfp,wf->pf", patches[max_positions, row_indices], feature_grads)
            * self.within_width
        )
        max_patch_bytes = sliding_window_view(windows, self.span, axis=1)[
            row_indices, max_positions
        ]
        embedding_grads = np.zeros_like(self.embedding)
        patch_grads = feature_grads[:, :, None] * self.kernels.T
        np.add.at(
            embedding_grads,
            max_patch_bytes,
            patch_grads.reshape(*max_patch_bytes.shape, -1),
        )
        return [
            embedding_grads,
            kernel_grads,
            -feature_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return embedded byte patches of the maximum filter width, indexed by position and window."""
        byte_patches = sliding_window_view(windows, self.span, axis=1).swapaxes(0, 1)
        return self.embedding.take(byte_patches, axis=0).reshape(
            *byte_patches.shape[:2], -1
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(self.kernels)) @ self.kernels).reshape(
            *patches.shape[:2], -1
        )

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
