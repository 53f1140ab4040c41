"""Arithmetic of the dense sigmoid/softmax network, on NumPy arrays.

A model is a flat float64 vector: for each dense layer the kernel in row-major
(in, out) order, then the bias. Hidden layers use the sigmoid, the last layer the
softmax. These helpers run inside Spark tasks on one Arrow batch at a time.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np

EPSILON = 1e-7
# Adam defaults: decay rates of the first and second moments and the denominator guard.
BETA1 = 0.9
BETA2 = 0.999
ADAM_EPSILON = 1e-7


def num_params(layers) -> int:
    return int(sum(a * b + b for a, b in zip(layers[:-1], layers[1:])))


def expected_length(layers):
    """Parameter count of a layer list, or None when the list is unusable."""
    if layers is None or len(layers) < 2 or any(x is None or x <= 0 for x in layers):
        return None
    return num_params(layers)


def unpack(params: np.ndarray, layers):
    """Views of the flat vector as (kernel, bias) pairs."""
    out, o = [], 0
    for a, b in zip(layers[:-1], layers[1:]):
        w = params[o:o + a * b].reshape(a, b)
        o += a * b
        bias = params[o:o + b]
        o += b
        out.append((w, bias))
    return out


def hashed_value(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def init_params(layers, seed: int = 42) -> np.ndarray:
    """Seeded Glorot-uniform kernels and zero biases; entry (i, j) of layer l is
    (2*H(seed,'w',l,i,j)/2**32 - 1) * sqrt(6/(in+out))."""
    parts = []
    for l, (a, b) in enumerate(zip(layers[:-1], layers[1:]), start=1):
        limit = math.sqrt(6.0 / (a + b))
        w = np.empty(a * b)
        k = 0
        for i in range(a):
            for j in range(b):
                w[k] = (2.0 * hashed_value(f"{seed}:w:{l}:{i}:{j}") / 2.0**32 - 1.0) * limit
                k += 1
        parts.append(w)
        parts.append(np.zeros(b))
    return np.concatenate(parts)


def sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def softmax(z):
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def forward(x: np.ndarray, layers_wb):
    """Activations of every layer; the last is the softmax output."""
    acts = [x]
    for k, (w, b) in enumerate(layers_wb):
        z = acts[-1] @ w + b
        acts.append(softmax(z) if k == len(layers_wb) - 1 else sigmoid(z))
    return acts


def row_losses(p: np.ndarray, labels: np.ndarray) -> np.ndarray:
    picked = p[np.arange(len(labels)), labels]
    return -np.log(np.clip(picked, EPSILON, 1.0 - EPSILON))


def row_correct(p: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.argmax(p, axis=1) == labels


def gradients(acts, layers_wb, labels: np.ndarray, num_classes: int):
    """Gradient of the mean cross-entropy over the batch, in the flat layout."""
    n = len(labels)
    target = np.zeros((n, num_classes))
    target[np.arange(n), labels] = 1.0
    delta = (acts[-1] - target) / n
    grads = [None] * len(layers_wb)
    for k in range(len(layers_wb) - 1, -1, -1):
        grads[k] = (acts[k].T @ delta, delta.sum(axis=0))
        if k > 0:
            h = acts[k]
            delta = (delta @ layers_wb[k][0].T) * h * (1.0 - h)
    return np.concatenate([np.concatenate([g.ravel(), gb]) for g, gb in grads])


class Adam:
    """Adam with a fresh state; ``step`` updates the parameters in place."""

    def __init__(self, size: int, lr: float):
        self.m = np.zeros(size)
        self.v = np.zeros(size)
        self.t = 0
        self.lr = lr

    def step(self, params: np.ndarray, grad: np.ndarray) -> None:
        self.t += 1
        self.m = BETA1 * self.m + (1.0 - BETA1) * grad
        self.v = BETA2 * self.v + (1.0 - BETA2) * grad * grad
        rate = self.lr * math.sqrt(1.0 - BETA2**self.t) / (1.0 - BETA1**self.t)
        params -= rate * self.m / (np.sqrt(self.v) + ADAM_EPSILON)


class EpochTrainer:
    """One epoch of mini-batch Adam over rows that arrive in training order.

    Rows can arrive in Arrow batches of any size; they are regrouped into
    mini-batches of ``batch_size`` so the result does not depend on how Spark
    cut the stream. Running loss and accuracy are measured on each mini-batch
    before its update.
    """

    def __init__(self, params: np.ndarray, layers, lr: float, batch_size: int):
        self.params = np.array(params, dtype=np.float64, copy=True)
        self.layers = list(layers)
        self.batch_size = batch_size
        self.adam = Adam(self.params.size, lr)
        self.pending_x: list[np.ndarray] = []
        self.pending_y: list[np.ndarray] = []
        self.pending = 0
        self.n = 0
        self.loss_sum = 0.0
        self.correct = 0

    def _step(self, x: np.ndarray, y: np.ndarray) -> None:
        wb = unpack(self.params, self.layers)
        acts = forward(x, wb)
        self.loss_sum += float(row_losses(acts[-1], y).sum())
        self.correct += int(row_correct(acts[-1], y).sum())
        self.n += len(y)
        grad = gradients(acts, wb, y, self.layers[-1])
        self.adam.step(self.params, grad)

    def feed(self, x: np.ndarray, y: np.ndarray) -> None:
        self.pending_x.append(x)
        self.pending_y.append(y)
        self.pending += len(y)
        if self.pending < self.batch_size:
            return
        xs = np.concatenate(self.pending_x)
        ys = np.concatenate(self.pending_y)
        full = (len(ys) // self.batch_size) * self.batch_size
        for s in range(0, full, self.batch_size):
            self._step(xs[s:s + self.batch_size], ys[s:s + self.batch_size])
        self.pending_x = [xs[full:]] if full < len(ys) else []
        self.pending_y = [ys[full:]] if full < len(ys) else []
        self.pending = len(ys) - full

    def finish(self):
        if self.pending:
            self._step(np.concatenate(self.pending_x), np.concatenate(self.pending_y))
            self.pending_x, self.pending_y, self.pending = [], [], 0
        loss = self.loss_sum / self.n if self.n else None
        acc = self.correct / self.n if self.n else None
        return self.n, loss, acc, self.params
