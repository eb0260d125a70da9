"""A small convolutional classifier for byte windows.

Based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014): byte embeddings, filters of
several widths, max pooling over the window, and a softmax.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linkwright.llm.ragged import Ragged

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# This byte does not occur in UTF-8.
_PAD_BYTE = 0xFF
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
# Classes are sampled in proportion to their size raised to this power, so that rare classes are learnt
# without giving much weight to spurious labels.
_SIZE_EXPONENT = 0.3


def split_into_windows(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return windows covering all the texts, each window's text index, and the number of bytes it covers.

    Consecutive windows overlap enough for the widest filter, so no byte n-gram is missed.
    """
    window_counts = -(-texts.lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = texts.offsets[text_indices] + WINDOW_BYTES * (
        np.arange(len(text_indices))
        - (np.cumsum(window_counts) - window_counts)[text_indices]
    )
    remaining_bytes = texts.offsets[text_indices + 1] - starts
    window_length = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    windows = sliding_window_view(
        np.pad(texts.values, (0, window_length)), window_length
    )[starts]
    return (
        _pad_windows(windows, remaining_bytes),
        text_indices,
        np.minimum(remaining_bytes, WINDOW_BYTES),
    )


@dataclass(eq=False)
class ByteNetwork:
    """A byte-level CNN. All filters share one matrix, with narrower filters zero-padded at the end."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> "ByteNetwork":
        """Train with Adam on zero-based labels. Windows are randomly truncated to mimic a text's final window."""
        rng = np.random.default_rng(seed)
        mask = _filter_mask()
        num_classes = labels.max() + 1
        initial_weights = [
            rng.normal(0, 0.3, (256, _EMBEDDING_DIM)),
            rng.normal(0, 0.2, mask.shape) * mask,
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.1, (mask.shape[1], num_classes)),
            np.zeros(num_classes),
        ]
        weights = [param.astype(np.float32) for param in initial_weights]
        network = cls(*weights)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
        sample_weights = np.bincount(labels)[labels] ** (_SIZE_EXPONENT - 1)
        for step, batch_indices in enumerate(
            rng.choice(
                len(windows),
                (steps, _BATCH_SIZE),
                p=sample_weights / sample_weights.sum(),
            ),
            1,
        ):
            batch = _pad_windows(
                windows[batch_indices],
                rng.integers(2 * _MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, size=_BATCH_SIZE),
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
            for param, grad, (exp_avg, exp_avg_sq) in zip(
                weights, network.gradients(batch, labels[batch_indices]), moments
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                param -= (
                    learning_rate
                    * exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
                )
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities, with one row per window and one column per class."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            pooled[start : start + _BATCH_SIZE] = self._responses(
                _runs(windows[start : start + _BATCH_SIZE])
            ).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients in field order. Only each filter's maximum response contributes."""
        ngrams = _runs(windows)
        responses = self._responses(ngrams)
        hidden, grad_logits = self._classify(responses.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)

        argmax_ngrams = ngrams[
            responses.argmax(axis=0), np.arange(len(labels))[:, None]
        ]
        patches = self.embedding.take(argmax_ngrams, axis=0).reshape(
            *grad_pooled.shape, -1
        )
        num_positions = grad_pooled.shape[1] * _MAX_FILTER_WIDTH
        flat_indices = argmax_ngrams.reshape(len(labels), num_positions).astype(
            np.int64
        ) * num_positions + np.arange(num_positions)
        grad_by_byte = np.bincount(
            flat_indices.ravel(),
            np.repeat(grad_pooled, _MAX_FILTER_WIDTH),
            256 * num_positions,
        ).reshape(256, num_positions)
        return [
            grad_by_byte @ self.filters.T.reshape(num_positions, _EMBEDDING_DIM),
            np.einsum("wfp,wf->pf", patches, grad_pooled) * _filter_mask(),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _responses(self, ngrams: np.ndarray) -> np.ndarray:
        patches = self.embedding.take(ngrams, axis=0).reshape(*ngrams.shape[:2], -1)
        return patches @ self.filters

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _runs(windows: np.ndarray) -> np.ndarray:
    """Return the byte n-grams fed to the filters, indexed by position, window and offset within the filter."""
    return sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1).transpose(1, 0, 2)


def _filter_mask() -> np.ndarray:
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
        < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH) * _EMBEDDING_DIM
    )


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(
        np.arange(windows.shape[1]) < lengths[:, None], windows, np.uint8(_PAD_BYTE)
    )
