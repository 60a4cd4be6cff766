"""A bidirectional LSTM in numpy that labels every element of a sequence with a probability."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One LSTM over sequences of vectors, shaped (steps, sequences, values)."""

    def __init__(self, weights: np.ndarray, size: int) -> None:
        self.weights, self.size = weights, size

    def forward(self, x: np.ndarray, keep: bool = False) -> np.ndarray:
        """The hidden states. ``keep`` stores what :meth:`backward` needs."""
        steps, n, width = x.shape
        h, c, s = np.zeros((n, self.size), x.dtype), np.zeros((n, self.size), x.dtype), self.size
        entering = x @ self.weights[:width] + self.weights[-1]
        inner, out, self.kept = self.weights[width:-1], np.empty((steps, n, s), x.dtype), []
        for t in range(steps):
            z = entering[t] + h @ inner
            gates, new = sigmoid(z[:, : 3 * s]), np.tanh(z[:, 3 * s :])
            before = c
            c = gates[:, s : 2 * s] * c + gates[:, :s] * new
            bent = np.tanh(c)
            if keep:
                self.kept.append((h, before, gates, new, bent))
            h = out[t] = gates[:, 2 * s :] * bent
        return out

    def backward(self, x: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the weights and of ``x``, given those of the hidden states."""
        s, width = self.size, x.shape[2]
        slope, into = np.zeros_like(self.weights), np.empty_like(x)
        dh, dc = np.zeros_like(back[0]), np.zeros_like(back[0])
        for t in range(len(x) - 1, -1, -1):
            h, before, gates, new, bent = self.kept[t]
            dh = dh + back[t]
            dc = dc + dh * gates[:, 2 * s :] * (1 - bent**2)
            dgates = np.concatenate([dc * new, dc * before, dh * bent], axis=1) * gates * (1 - gates)
            dz = np.concatenate([dgates, dc * gates[:, :s] * (1 - new**2)], axis=1)
            slope[:width] += x[t].T @ dz
            slope[width:-1] += h.T @ dz
            slope[-1] += dz.sum(axis=0)
            into[t], dh, dc = dz @ self.weights[:width].T, dz @ self.weights[width:-1].T, dc * gates[:, s : 2 * s]
        return slope, into


class Labeller:
    """Reads each sequence in both directions; ``weights`` holds everything that is learned."""

    def __init__(self, width: int, size: int = 16, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        shape = (width + size + 1, 4 * size)
        self.weights = {k: rng.normal(0, 0.2, shape).astype(np.float32) for k in ("ahead", "behind")}
        self.weights["out"] = rng.normal(0, 0.2, 2 * size + 1).astype(np.float32)
        self.size = size

    def layout(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows in reading order and in reverse, padded to the longest sequence, and which places are real."""
        first, step = np.cumsum(lengths) - lengths, np.arange(lengths.max(initial=0))[:, None]
        real = step < lengths
        return np.where(real, first + step, 0), np.where(real, first + lengths - 1 - step, 0), real

    def probabilities(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One probability per row of ``x``, whose sequences follow each other with these lengths."""
        total = np.full(len(x), self.weights["out"][-1])
        for name, rows, real, part in self.directions(lengths):
            h = Direction(self.weights[name], self.size).forward(x[rows])
            total[rows[real]] += (h @ self.weights["out"][part])[real]
        return sigmoid(total)

    def directions(self, lengths: np.ndarray):
        ahead, behind, real = self.layout(lengths)
        yield "ahead", ahead, real, slice(0, self.size)
        yield "behind", behind, real, slice(self.size, 2 * self.size)

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss by the weights and by ``x``."""
        runs, total = [], np.full(len(x), self.weights["out"][-1])
        for name, rows, real, part in self.directions(lengths):
            lstm = Direction(self.weights[name], self.size)
            h = lstm.forward(x[rows], keep=True)
            total[rows[real]] += (h @ self.weights["out"][part])[real]
            runs.append((name, rows, real, part, lstm, h))
        error = ((sigmoid(total) - labels) / len(x)).astype(x.dtype)
        slopes, into = {"out": np.zeros_like(self.weights["out"])}, np.zeros_like(x)
        slopes["out"][-1] = error.sum()
        for name, rows, real, part, lstm, h in runs:
            back = np.where(real, error[rows], 0)[:, :, None]
            slopes["out"][part] = (h * back).sum(axis=(0, 1))
            slopes[name], dx = lstm.backward(x[rows], back * self.weights["out"][part])
            into[rows[real]] += dx[real]
        return slopes, into
