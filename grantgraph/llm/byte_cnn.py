"""A CNN classifier for byte windows (based on Kim 2014), with multiple filter widths, max pooling and softmax."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows are zero-padded so that a filter can start at every byte.
_PADDED_WINDOW_BYTES = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
_PREDICT_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 96
# Fraction of training windows that are truncated to simulate texts shorter than one window.
_TRUNCATION_RATE = 0.25
# Learning rate and moment decay rates for the Adam optimizer.
_RATE, _BETA_1, _BETA_2 = 0.02, 0.9, 0.999


@dataclass(frozen=True)
class ByteCnn:
    """Model weights. Filters are stored as columns of one matrix, with narrower filters zero-padded at the end."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        embed_dim = self.embedding.shape[1]
        pooled = np.full(
            (len(windows), self.filters.shape[1]), -np.inf, self.filters.dtype
        )
        for batch_start in range(0, len(windows), _PREDICT_BATCH_SIZE):
            batch_max = pooled[batch_start : batch_start + _PREDICT_BATCH_SIZE]
            embedded = self.embedding.take(
                windows[batch_start : batch_start + _PREDICT_BATCH_SIZE], axis=0
            ).reshape(len(batch_max), -1)
            for start in range(WINDOW_BYTES):
                np.maximum(
                    batch_max,
                    embedded[
                        :, start * embed_dim : (start + _MAX_FILTER_WIDTH) * embed_dim
                    ]
                    @ self.filters,
                    out=batch_max,
                )
        return _softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def weights(self) -> tuple[np.ndarray, ...]:
        """Return the trainable parameters, which training updates in place."""
        return (
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradient of the mean cross-entropy loss with respect to each array in ``weights``.

        Max pooling backpropagates only through the position of each filter's maximum activation.
        """
        n = len(windows)
        embed_dim = self.embedding.shape[1]
        rows = np.arange(len(windows))
        spans = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)
        patches = self.embedding.take(spans, axis=0).reshape(n, WINDOW_BYTES, -1)
        max_positions = (self.filters.T @ patches.transpose(0, 2, 1)).argmax(axis=2)
        max_patches = patches[rows[:, None], max_positions]
        hidden = np.maximum(
            np.einsum("nfk,kf->nf", max_patches, self.filters) + self.filter_bias, 0
        )

        grad_logits = _softmax(hidden @ self.output + self.output_bias) / n
        grad_logits[rows, labels] -= 1 / n
        grad_hidden = grad_logits @ self.output.T * (hidden > 0)
        grad_bytes = (grad_hidden[:, :, None] * self.filters.T).reshape(-1, embed_dim)
        patch_bytes = spans[rows[:, None], max_positions].ravel().astype(np.intp)
        grad_embedding = np.stack(
            [np.bincount(patch_bytes, column, 256) for column in grad_bytes.T], axis=1
        )
        grad_filters = np.einsum("nfk,nf->kf", max_patches, grad_hidden)
        return (
            grad_embedding,
            grad_filters,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract one zero-padded window per start offset, with ``lengths`` bytes of ``data`` up to ``WINDOW_BYTES``."""
    windows = sliding_window_view(
        np.pad(data, (0, _PADDED_WINDOW_BYTES)), _PADDED_WINDOW_BYTES
    )[starts]
    return windows * (
        np.arange(_PADDED_WINDOW_BYTES, dtype=np.uint8)
        < np.minimum(lengths, WINDOW_BYTES).astype(np.uint8)[:, None]
    )


def train_cnn(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteCnn:
    """Train on random windows from the texts delimited by ``offsets``, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    embed_dim = max(8, filters_per_width // 2)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * embed_dim)[:, None]
        < np.repeat(FILTER_WIDTHS, filters_per_width) * embed_dim
    )
    n_filters = filter_mask.shape[1]
    n_classes = labels.max() + 1
    initial_weights = (
        rng.normal(0, 1, (256, embed_dim)),
        rng.normal(0, 1, filter_mask.shape)
        * filter_mask
        / np.sqrt(filter_mask.sum(axis=0)),
        np.zeros(n_filters),
        rng.normal(0, 0.05, (n_filters, n_classes)),
        np.zeros(n_classes),
    )
    network = ByteCnn(*(weights.astype(np.float32) for weights in initial_weights))
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in network.weights()
    ]

    sample_weights = 1 / np.bincount(labels)[labels]
    for step, batch_indices in enumerate(
        rng.choice(
            len(labels),
            (steps, _TRAIN_BATCH_SIZE),
            p=sample_weights / sample_weights.sum(),
        ),
        1,
    ):
        text_lengths = offsets[batch_indices + 1] - offsets[batch_indices]
        truncated_lengths = rng.integers(
            WINDOW_BYTES // 8, WINDOW_BYTES, _TRAIN_BATCH_SIZE
        )
        lengths = np.minimum(
            text_lengths,
            np.where(
                rng.random(_TRAIN_BATCH_SIZE) < _TRUNCATION_RATE,
                truncated_lengths,
                WINDOW_BYTES,
            ),
        )
        windows = extract_windows(
            data,
            offsets[batch_indices] + rng.integers(text_lengths - lengths + 1),
            lengths,
        )

        learning_rate = (
            _RATE
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - _BETA_2**step) ** 0.5
            / (1 - _BETA_1**step)
        )
        gradients = network.gradients(windows, labels[batch_indices])
        for weights, gradient, (first_moment, second_moment) in zip(
            network.weights(), gradients, moments, strict=True
        ):
            first_moment += (1 - _BETA_1) * (gradient - first_moment)
            second_moment += (1 - _BETA_2) * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        network.filters[~filter_mask] = 0
    return network


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
