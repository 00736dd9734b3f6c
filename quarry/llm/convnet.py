"""A small byte convolutional network in NumPy: multi-width filters, max pooling, softmax.

A text window is a row of ``length`` byte values. Each byte has a learned vector; filters of
several widths slide over the vectors, each filter keeps its largest response in the window,
and a linear layer with softmax turns these responses into class probabilities. Filters narrower
than the widest one are rows of the same weight matrix with zeros beyond their width, so one
matrix product evaluates all of them.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

VECTOR = 8


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class ByteConvNet:
    """Weights and their use; train with ``fit``, apply with ``log_probabilities``."""

    def __init__(self, classes: int, length: int, widths: tuple[int, ...] = (2, 3, 4), filters: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.length, self.span = length, max(widths)
        self.mask = np.concatenate([np.repeat((np.arange(self.span) < w)[:, None], filters, axis=1)
                                    for w in widths], axis=1).repeat(VECTOR, axis=0).astype(np.float32)
        total = filters * len(widths)
        self.bytes = rng.normal(0, 0.5, (256, VECTOR)).astype(np.float32)
        self.bytes[0] = 0
        self.conv = rng.normal(0, 0.3, (self.span * VECTOR, total)).astype(np.float32) * self.mask
        self.bias = np.zeros(total, np.float32)
        self.out = rng.normal(0, 0.1, (total, classes)).astype(np.float32)
        self.out_bias = np.zeros(classes, np.float32)

    def weights(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([p.ravel() for p in (self.bytes, self.conv, self.bias, self.out, self.out_bias)])

    def with_weights(self, row: np.ndarray) -> ByteConvNet:
        """Take over the weights of a network of the same form."""
        at = 0
        for p in (self.bytes, self.conv, self.bias, self.out, self.out_bias):
            p[...] = row[at:at + p.size].reshape(p.shape)
            at += p.size
        return self

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """(rows, positions, span * VECTOR): the byte vectors under the filters at each position."""
        vectors = self.bytes[windows].reshape(len(windows), -1)
        return sliding_window_view(vectors, self.span * VECTOR, axis=1)[:, ::VECTOR]

    def _pooled(self, windows: np.ndarray) -> np.ndarray:
        patches = self._patches(windows)
        flat = np.ascontiguousarray(patches).reshape(-1, patches.shape[2])
        return (flat @ self.conv).reshape(len(windows), -1, self.conv.shape[1])

    def log_probabilities(self, windows: np.ndarray, rows: int = 64) -> np.ndarray:
        """Log class probabilities of each window, evaluated ``rows`` windows at a time."""
        out = np.empty((len(windows), len(self.out_bias)), np.float32)
        for i in range(0, len(windows), rows):
            h = np.maximum(self._pooled(windows[i:i + rows]).max(axis=1) + self.bias, 0)
            out[i:i + rows] = np.log(softmax(h @ self.out + self.out_bias) + 1e-9)
        return out

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 4, batch: int = 64,
            rate: float = 4e-3, seed: int = 11) -> ByteConvNet:
        """Adam on cross-entropy. Max pooling sends each filter's gradient to one position only."""
        rng = np.random.default_rng(seed)
        params = [self.bytes, self.conv, self.bias, self.out, self.out_bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), batch):
                step += 1
                x, y = windows[order[i:i + batch]], labels[order[i:i + batch]]
                for p, g, m, v in zip(params, self._gradients(x, y), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        response = self._pooled(x)
        best = response.argmax(axis=1)
        rows = np.arange(len(x))[:, None]
        pooled = np.take_along_axis(response, best[:, None, :], axis=1)[:, 0] + self.bias
        h = np.maximum(pooled, 0)
        error = softmax(h @ self.out + self.out_bias)
        error[np.arange(len(x)), y] -= 1
        error /= len(x)
        back = (error @ self.out.T) * (pooled > 0)
        picked = self._patches(x)[rows, best]
        conv = np.einsum("nf,nfk->kf", back, picked) * self.mask
        under = x[rows[:, :, None], best[:, :, None] + np.arange(self.span)]
        spread = np.einsum("nf,kf->nfk", back, self.conv).reshape(*under.shape, VECTOR)
        vectors = np.stack([np.bincount(under.ravel(), part, 256) for part in spread.reshape(-1, VECTOR).T], axis=1).astype(np.float32)
        vectors[0] = 0
        return [vectors, conv, back.sum(axis=0), h.T @ error, error.sum(axis=0)]
