"""A small character-level CNN that classifies a string together with its surrounding context.

Characters pass through an embedding and a convolution. Each feature map is pooled separately over the left context,
the string and the right context, and one hidden layer maps the pooled features to a logit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from foldbook.llm.learning import minimise_with_adam, sigmoid

LEFT, MIDDLE, RIGHT = 24, 40, 8
_WIDTH = 4
_EMBEDDING = 12
_FILTERS = 32
_HIDDEN = 24
_CONV_POSITIONS = LEFT + MIDDLE + RIGHT - _WIDTH + 1
_POOLING_REGIONS = (
    slice(0, LEFT),
    slice(LEFT, LEFT + MIDDLE),
    slice(LEFT + MIDDLE, _CONV_POSITIONS),
)
_VOCAB_SIZE = 128

# With a learning rate of 0.02, some random initializations collapse to a constant prediction.
_STEPS, _BATCH_ROWS, _RATE = 700, 48, 0.005
_INFERENCE_BATCH_SIZE = 1024


class Snippet(NamedTuple):
    """A string with its left and right context, as ASCII bytes."""

    before: bytes
    string: bytes
    after: bytes

    def windows(self) -> list[bytes]:
        """Return fixed-width input windows that together cover the string, each with the same context."""
        last_start = max(len(self.string) - MIDDLE, 0)
        left = self.before[-LEFT:].rjust(LEFT, b"\0")
        right = self.after[:RIGHT].ljust(RIGHT, b"\0")
        starts = [*range(0, last_start, MIDDLE), last_start]
        return [
            left + self.string[start : start + MIDDLE].ljust(MIDDLE, b"\0") + right
            for start in starts
        ]


def encode_windows(windows: Sequence[bytes]) -> np.ndarray:
    """Encode windows as a matrix of character ids with one row per window."""
    return np.frombuffer(b"".join(windows), np.uint8).reshape(
        len(windows), LEFT + MIDDLE + RIGHT
    )


class CharCnn:
    """Character-level CNN binary classifier. Weights are random until ``fit`` is called."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        # Initialize digits, uppercase and lowercase around per-class centroids so the classes need not be learned.
        char_classes = [
            chr(code).isdigit() + 2 * chr(code).isupper() + 3 * chr(code).islower()
            for code in range(_VOCAB_SIZE)
        ]
        embedding = self._random.normal(size=(4, _EMBEDDING))[
            char_classes
        ] + self._random.normal(scale=0.5, size=(_VOCAB_SIZE, _EMBEDDING))
        self.parameters = [embedding.astype(np.float32)]
        for fan_in, fan_out in (
            (_WIDTH * _EMBEDDING, _FILTERS),
            (4 * _FILTERS, _HIDDEN),
            (_HIDDEN, 1),
        ):
            weights = self._random.normal(scale=fan_in**-0.5, size=(fan_in, fan_out))
            self.parameters += [
                weights.astype(np.float32),
                np.zeros(fan_out, np.float32),
            ]

    def fit(self, snippets: Sequence[Snippet], labels: Sequence[bool]) -> CharCnn:
        """Train on random mini-batches, sampling one window from each selected snippet."""
        windows = [snippet.windows() for snippet in snippets]
        targets = np.array(labels, np.float32)

        def iter_batch_gradients() -> Iterator[list[np.ndarray]]:
            while True:
                indices, draws = self._random.integers(
                    len(windows), size=_BATCH_ROWS
                ), self._random.random(_BATCH_ROWS)
                batch_windows = [
                    windows[i][int(draw * len(windows[i]))]
                    for i, draw in zip(indices, draws)
                ]
                yield self.gradients(encode_windows(batch_windows), targets[indices])

        minimise_with_adam(self.parameters, iter_batch_gradients(), _STEPS, _RATE)
        return self

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return each snippet's logit, taken as the maximum over its windows."""
        if not snippets:
            return np.empty(0)
        windows = [snippet.windows() for snippet in snippets]
        char_ids = encode_windows(
            [window for snippet_windows in windows for window in snippet_windows]
        )
        logits = [
            self.forward(char_ids[i : i + _INFERENCE_BATCH_SIZE])[-1]
            for i in range(0, len(char_ids), _INFERENCE_BATCH_SIZE)
        ]
        return np.maximum.reduceat(
            np.concatenate(logits), np.cumsum([0, *map(len, windows[:-1])])
        ).astype(float)

    def forward(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass on a batch of windows and return each layer's activations, ending with the logits."""
        (
            embedding,
            filters,
            filter_bias,
            hidden_weights,
            hidden_bias,
            output_weights,
            output_bias,
        ) = self.parameters
        patches = embedding[
            np.lib.stride_tricks.sliding_window_view(char_ids, _WIDTH, axis=1)
        ]
        patches = patches.reshape(-1, _WIDTH * _EMBEDDING)
        conv_out = np.maximum(patches @ filters + filter_bias, 0).reshape(
            len(char_ids), _CONV_POSITIONS, _FILTERS
        )
        pooled = np.hstack(
            [
                *(conv_out[:, region].max(axis=1) for region in _POOLING_REGIONS),
                conv_out[:, _POOLING_REGIONS[1]].mean(axis=1),
            ]
        )
        hidden = np.tanh(pooled @ hidden_weights + hidden_bias)
        return (
            patches,
            conv_out,
            pooled,
            hidden,
            (hidden @ output_weights + output_bias)[:, 0],
        )

    def gradients(self, char_ids: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss, in the same order as ``parameters``."""
        _, filters, _, hidden_weights, _, output_weights, _ = self.parameters
        patches, conv_out, pooled, hidden, logits = self.forward(char_ids)
        grad_logits = (sigmoid(logits) - targets)[:, None] / len(char_ids)
        grad_hidden = grad_logits @ output_weights.T * (1 - hidden**2)
        grad_pooled = (grad_hidden @ hidden_weights.T).reshape(
            len(char_ids), 4, 1, _FILTERS
        )

        grad_conv = np.zeros_like(conv_out)
        for region_index, region in enumerate(_POOLING_REGIONS):
            max_indices = conv_out[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                grad_conv[:, region], max_indices, grad_pooled[:, region_index], axis=1
            )
        grad_conv[:, _POOLING_REGIONS[1]] += grad_pooled[:, 3] / MIDDLE
        grad_conv = (grad_conv * (conv_out > 0)).reshape(-1, _FILTERS)

        grad_patches = (grad_conv @ filters.T).reshape(
            len(char_ids), _CONV_POSITIONS, _WIDTH, _EMBEDDING
        )
        grad_positions = np.zeros((*char_ids.shape, _EMBEDDING), grad_patches.dtype)
        for offset in range(_WIDTH):
            grad_positions[:, offset : offset + _CONV_POSITIONS] += grad_patches[
                :, :, offset
            ]
        grad_embedding = [
            np.bincount(char_ids.ravel(), column, _VOCAB_SIZE)
            for column in grad_positions.reshape(-1, _EMBEDDING).T
        ]

        layers = ((patches, grad_conv), (pooled, grad_hidden), (hidden, grad_logits))
        layer_grads = [
            grad
            for inputs, grad_output in layers
            for grad in (inputs.T @ grad_output, grad_output.sum(axis=0))
        ]
        return [np.column_stack(grad_embedding), *layer_grads]
