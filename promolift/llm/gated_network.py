"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of steps x features and returns the chance that a window is
of the positive class.
"""

from __future__ import annotations

import numpy as np

UNITS = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(features: int, seed: int = 7) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    w = {"attend": draw.normal(0, 0.3, 2 * UNITS), "out": draw.normal(0, 0.3, 2 * UNITS), "bias": np.zeros(1)}
    for way in ("f", "b"):
        w |= {
            f"{way}_in": draw.normal(0, 0.4, (features, 3 * UNITS)), f"{way}_state": draw.normal(0, 0.3, (UNITS, 3 * UNITS)),
            f"{way}_bias": np.zeros(3 * UNITS),
        }
    return {k: v.astype(np.float32) for k, v in w.items()}


def _read(w: dict, way: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step; ``x`` is steps x windows x features."""
    u, state, out = UNITS, np.zeros((x.shape[1], UNITS), np.float32), np.empty((*x.shape[:2], UNITS), np.float32)
    gates = x @ w[f"{way}_in"] + w[f"{way}_bias"]
    for t in range(len(x)):
        inner = state @ w[f"{way}_state"]
        zr = _sigmoid(gates[t, :, : 2 * u] + inner[:, : 2 * u])
        z, r = zr[:, :u], zr[:, u:]
        new = np.tanh(gates[t, :, 2 * u :] + r * inner[:, 2 * u :])
        if keep is not None:
            keep.append((state, z, r, new, inner[:, 2 * u :]))
        state = new + z * (state - new)
        out[t] = state
    return out


def _read_back(w: dict, way: str, x: np.ndarray, kept: list, d_out: np.ndarray, grad: dict) -> None:
    """Gradients of one direction's weights from those of its states."""
    d_state = np.zeros_like(d_out[0])
    d_gates = np.empty((*x.shape[:2], 3 * UNITS), np.float32)
    d_inner_weights = np.zeros_like(w[f"{way}_state"])
    for t in range(len(x) - 1, -1, -1):
        state, z, r, new, inner_new = kept[t]
        d = d_state + d_out[t]
        d_new = d * (1 - z) * (1 - new**2)
        d_z = d * (state - new) * z * (1 - z)
        d_r = d_new * inner_new * r * (1 - r)
        d_gates[t] = np.concatenate([d_z, d_r, d_new], axis=1)
        d_inner = np.concatenate([d_z, d_r, d_new * r], axis=1)
        d_inner_weights += state.T @ d_inner
        d_state = d * z + d_inner @ w[f"{way}_state"].T
    grad[f"{way}_state"] = d_inner_weights
    grad[f"{way}_in"] = np.einsum("tbf,tbg->fg", x, d_gates)
    grad[f"{way}_bias"] = d_gates.sum(axis=(0, 1))


def _pool(w: dict, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    attention = np.where(real, states @ w["attend"], -1e9)
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tbu->bu", attention, states)
    return attention, pooled, _sigmoid(pooled @ w["out"] + w["bias"])


def predict(w: dict, x: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Chance per window; ``real`` marks the steps that hold a word."""
    states = np.concatenate([_read(w, "f", x), _read(w, "b", x[::-1])[::-1]], axis=2)
    return _pool(w, states, real)[2]


def gradients(w: dict, x: np.ndarray, real: np.ndarray, target: np.ndarray) -> tuple[float, dict]:
    """Mean log loss and its gradients."""
    kept_f, kept_b = [], []
    states = np.concatenate([_read(w, "f", x, kept_f), _read(w, "b", x[::-1], kept_b)[::-1]], axis=2)
    attention, pooled, chance = _pool(w, states, real)
    loss = -np.mean(np.log(np.where(target > 0, chance, 1 - chance) + 1e-7))
    d = ((chance - target) / len(target)).astype(np.float32)
    grad = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
    d_pooled = d[:, None] * w["out"]
    d_attention = np.einsum("bu,tbu->tb", d_pooled, states)
    d_attention = attention * (d_attention - (attention * d_attention).sum(axis=0))
    grad["attend"] = np.einsum("tb,tbu->u", d_attention, states)
    d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * w["attend"]
    _read_back(w, "f", x, kept_f, d_states[:, :, :UNITS], grad)
    _read_back(w, "b", x[::-1], kept_b, d_states[::-1, :, UNITS:], grad)
    return float(loss), grad


def train(x: np.ndarray, real: np.ndarray, target: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.02, seed: int = 7) -> dict:
    """Fit the weights by at least ``steps`` steps of Adam; ``x`` is steps x windows x features."""
    w, draw = new_weights(x.shape[2], seed), np.random.default_rng(seed)
    mean, square, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    while step < steps:
        order = draw.permutation(x.shape[1])
        for at in range(0, len(order), batch):
            use, step = order[at : at + batch], step + 1
            _, grad = gradients(w, x[:, use], real[:, use], target[use])
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                w[k] = (w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return w
