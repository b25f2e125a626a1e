"""Gated recurrent layers in numpy: a step over many sequences at once, and
backpropagation through a window of steps."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def step(gates: np.ndarray, state: np.ndarray, recurrent: np.ndarray) -> np.ndarray:
    """The next state of every row. ``gates`` holds what the inputs add to the
    update, reset and candidate gates; see ``forward``."""
    size = state.shape[1]
    past = state @ recurrent
    both = gates[:, : 2 * size] + past[:, : 2 * size]
    both *= 0.5  # the logistic curve as a hyperbolic tangent, which cannot overflow
    np.tanh(both, out=both)
    both += 1
    both *= 0.5
    new = past[:, 2 * size :]
    new *= both[:, size:]
    new += gates[:, 2 * size :]
    np.tanh(new, out=new)
    out = state - new
    out *= both[:, :size]
    out += new
    return out


def forward(gates: np.ndarray, state: np.ndarray, recurrent: np.ndarray):
    """States after each of the steps of ``gates`` (steps, rows, 3 * size), and
    what ``backward`` needs."""
    size = state.shape[1]
    kept, states = [], np.empty((*gates.shape[:2], size), gates.dtype)
    for t, given in enumerate(gates):
        past = state @ recurrent
        both = given[:, : 2 * size] + past[:, : 2 * size]
        both *= 0.5  # the logistic curve, as in ``sigmoid``
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        update, reset, past = (np.ascontiguousarray(x) for x in (both[:, :size], both[:, size:], past[:, 2 * size :]))
        new = reset * past
        new += given[:, 2 * size :]
        np.tanh(new, out=new)
        kept.append((state, update, reset, new, past))
        state = state - new
        state *= update
        state += new
        states[t] = state
    return states, kept


def backward(slopes: np.ndarray, kept: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and the recurrent weights, given those of the states.
    Nothing flows back beyond the window."""
    size = recurrent.shape[0]
    d_gates = np.empty((*slopes.shape[:2], 3 * size), slopes.dtype)
    d_recurrent = np.zeros_like(recurrent)
    d_past = np.empty_like(d_gates[0])
    flow = np.zeros_like(slopes[0])
    for t in range(len(slopes) - 1, -1, -1):
        state, update, reset, new, past = kept[t]
        flow += slopes[t]
        rest = 1 - update
        d_new = flow * rest
        d_new *= 1 - new * new
        d_update = state - new
        d_update *= flow
        d_update *= update
        d_update *= rest
        d_reset = d_new * past
        d_reset *= reset
        d_reset *= 1 - reset
        d_past[:, :size], d_past[:, size : 2 * size] = d_update, d_reset
        d_gates[t, :, : 2 * size] = d_past[:, : 2 * size]
        d_gates[t, :, 2 * size :] = d_new
        np.multiply(d_new, reset, out=d_past[:, 2 * size :])
        d_recurrent += state.T @ d_past
        flow *= update
        flow += d_past @ recurrent.T
    return d_gates, d_recurrent


class Adam:
    """Adaptive gradient steps on a dictionary of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.count = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def __call__(self, slopes: dict[str, np.ndarray]) -> None:
        self.count += 1
        size = np.sqrt(sum(float((g * g).sum()) for g in slopes.values()))
        shrink = min(1.0, 5.0 / (size + 1e-9))
        for k, g in slopes.items():
            g = g * shrink
            self.mean[k] += 0.1 * (g - self.mean[k])
            g *= g
            g -= self.square[k]
            g *= 0.01
            self.square[k] += g
            size = self.square[k] / (1 - 0.99**self.count)
            np.sqrt(size, out=size)
            size += 1e-6
            step = self.mean[k] / (1 - 0.9**self.count)
            step *= self.rate
            step /= size
            self.weights[k] -= step.astype(self.weights[k].dtype, copy=False)
