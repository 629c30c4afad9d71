"""NumPy kernels of a small feed-forward classifier.

A network is ``input -> [dense + ReLU + dropout]* -> dense -> softmax`` with an
optional dropout on the input. The first layer may read sparse rows
(``indices, values``), which touch only the weight rows of terms present.
Training uses label-smoothed cross-entropy and Adam or SGD with momentum; with
sparse input the first layer's Adam update is lazy (only touched rows move).

Parameters and optimizer state live in one flat float32 vector so a whole
state can be broadcast, averaged and stored as fixed-size chunks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Sparse rows are multiplied in blocks of so many, so memory does not grow with the rows of a batch.
BLOCK_ROWS = 64
#: Rows of weights that are updated at a time.
UPDATE_ROWS = 128


@dataclass(frozen=True)
class NetSpec:
    input_size: int
    hidden: tuple[int, ...]
    classes: int
    sparse_input: bool = False
    dropout: float = 0.2
    input_dropout: float = 0.0
    optimizer: str = "adam"
    learning_rate: float = 0.001
    momentum: float = 0.9
    smoothing: float = 0.1
    batch_size: int = 96
    seed: int = 42
    sizes: tuple[int, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "sizes", (self.input_size, *self.hidden, self.classes))

    def shapes(self) -> list[tuple[int, ...]]:
        out = []
        for a, b in zip(self.sizes[:-1], self.sizes[1:]):
            out += [(a, b), (b,)]
        return out

    def n_params(self) -> int:
        return sum(int(np.prod(s)) for s in self.shapes())

    def slots(self) -> int:
        """Copies of the parameters in a full state: weights, plus optimizer moments."""
        return 3 if self.optimizer == "adam" else 2

    def state_size(self) -> int:
        return self.slots() * self.n_params() + 1  # trailing step counter


def split_params(spec: NetSpec, flat: np.ndarray) -> list[np.ndarray]:
    out, pos = [], 0
    for s in spec.shapes():
        n = int(np.prod(s))
        out.append(flat[pos:pos + n].reshape(s))
        pos += n
    return out


def init_state(spec: NetSpec) -> np.ndarray:
    """Glorot-uniform weights, zero biases and zero optimizer state."""
    rng = np.random.default_rng(spec.seed)
    parts = []
    for s in spec.shapes():
        if len(s) == 2:
            limit = np.sqrt(6.0 / (s[0] + s[1]))
            parts.append(rng.uniform(-limit, limit, size=s).astype(np.float32).reshape(-1))
        else:
            parts.append(np.zeros(s, dtype=np.float32))
    params = np.concatenate(parts)
    state = np.zeros(spec.state_size(), dtype=np.float32)
    state[: params.size] = params
    return state


def views(spec: NetSpec, state: np.ndarray) -> tuple[list[np.ndarray], list[list[np.ndarray]]]:
    """Parameter arrays and optimizer slot arrays, all views into ``state``."""
    n = spec.n_params()
    params = split_params(spec, state[:n])
    slots = [split_params(spec, state[n * k: n * (k + 1)]) for k in range(1, spec.slots())]
    return params, slots


@dataclass
class Batch:
    """A batch of rows: dense ``x`` (n, d) or CSR ``indptr, indices, values``."""

    n: int
    x: np.ndarray | None = None
    indptr: np.ndarray | None = None
    indices: np.ndarray | None = None
    values: np.ndarray | None = None

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), np.diff(self.indptr))

    def take(self, idx: np.ndarray) -> "Batch":
        if self.x is not None:
            return Batch(len(idx), x=self.x[idx])
        starts, ends = self.indptr[idx], self.indptr[idx + 1]
        lengths = ends - starts
        indptr = np.zeros(len(idx) + 1, dtype=np.int64)
        np.cumsum(lengths, out=indptr[1:])
        pick = np.arange(indptr[-1], dtype=np.int64) - np.repeat(indptr[:-1] - starts, lengths)
        return Batch(len(idx), indptr=indptr, indices=self.indices[pick], values=self.values[pick])


def _over_terms(batch: Batch, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of a sparse batch, and its rows as a dense matrix over these terms only."""
    terms, place = np.unique(batch.indices, return_inverse=True)
    x = np.zeros((batch.n, terms.size), dtype=dtype)
    np.add.at(x.reshape(-1), batch.rows() * terms.size + place, batch.values.astype(dtype))
    return terms, x


def _first_layer(batch: Batch, w: np.ndarray, b: np.ndarray, dtype) -> np.ndarray:
    if batch.x is not None:
        return batch.x.astype(dtype, copy=False) @ w.astype(dtype, copy=False) + b
    out = np.zeros((batch.n, w.shape[1]), dtype=dtype)
    for start in range(0, batch.n, BLOCK_ROWS):
        terms, x = _over_terms(batch.take(np.arange(start, min(start + BLOCK_ROWS, batch.n))), dtype)
        out[start:start + BLOCK_ROWS] = x @ w[terms].astype(dtype, copy=False)
    return out + b


def forward(spec: NetSpec, params: list[np.ndarray], batch: Batch, dtype=np.float64) -> tuple[np.ndarray, list[np.ndarray]]:
    """Inference pass: class probabilities and the hidden activations."""
    ws = [params[0], *(p.astype(dtype, copy=False) for p in params[1:])]
    hidden = []
    z = _first_layer(batch, ws[0], ws[1], dtype)
    for k in range(1, len(spec.sizes) - 1):
        a = np.maximum(z, 0)
        hidden.append(a)
        z = a @ ws[2 * k] + ws[2 * k + 1]
    return softmax(z), hidden


def softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def smoothed_targets(labels: np.ndarray, classes: int, smoothing: float) -> np.ndarray:
    t = np.full((len(labels), classes), smoothing / classes)
    t[np.arange(len(labels)), labels] += 1.0 - smoothing
    return t


def cross_entropy(p: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return -(targets * np.log(np.clip(p, 1e-12, 1.0))).sum(axis=1)


def _dropout(rng: np.random.Generator, shape: tuple[int, ...], rate: float) -> np.ndarray:
    """Inverted dropout: zero for the units left out, the others scaled up."""
    return (rng.random(shape) >= rate) * np.float32(1 / (1 - rate))


def train_epoch(spec: NetSpec, state: np.ndarray, batch: Batch, labels: np.ndarray, rng: np.random.Generator) -> tuple[float, float]:
    """One pass over ``batch`` in shuffled mini-batches, updating ``state`` in place.

    Returns the summed training loss and the number of correct predictions
    (with dropout active, as usual for training metrics).
    """
    params, slots = views(spec, state)
    order = rng.permutation(batch.n)
    loss_sum, correct = 0.0, 0
    n_layers = len(spec.sizes) - 1
    for start in range(0, batch.n, spec.batch_size):
        idx = order[start:start + spec.batch_size]
        mb = batch.take(idx)
        y = labels[idx]
        m = len(idx)
        terms, x = (slice(None), mb.x) if mb.x is not None else _over_terms(mb, np.float32)
        if mb.x is not None and spec.input_dropout > 0:
            x = x * _dropout(rng, x.shape, spec.input_dropout)
        acts, masks = [], []
        z = x @ params[0][terms] + params[1]
        for k in range(1, n_layers):
            a = np.maximum(z, 0)
            mask = _dropout(rng, a.shape, spec.dropout) if spec.dropout > 0 else None
            if mask is not None:
                a = a * mask
            acts.append(a)
            masks.append((z > 0) if mask is None else (z > 0) * mask)
            z = a @ params[2 * k] + params[2 * k + 1]
        p = softmax(z.astype(np.float64))
        t = smoothed_targets(y, spec.classes, spec.smoothing)
        loss_sum += float(cross_entropy(p, t).sum())
        correct += int((p.argmax(axis=1) == y).sum())
        # backward
        delta = ((p - t) / m).astype(np.float32)
        grads: list[np.ndarray | None] = [None] * (2 * n_layers)
        for k in range(n_layers - 1, 0, -1):
            grads[2 * k] = acts[k - 1].T @ delta
            grads[2 * k + 1] = delta.sum(axis=0)
            delta = (delta @ params[2 * k].T) * masks[k - 1]
        grads[1] = delta.sum(axis=0)
        grads[0] = x.T @ delta
        _apply(spec, state, params, slots, grads, terms)
    return loss_sum, float(correct)


def _apply(spec, state, params, slots, grads, terms) -> None:
    state[-1] += 1
    step = float(state[-1])
    for i, (p, g) in enumerate(zip(params, grads)):
        rows = terms if i == 0 else slice(None)
        if spec.optimizer == "adam":
            m, v = slots[0][i], slots[1][i]
            # So few weights at a time that all values in between stay in the processor's cache.
            for start in range(0, len(g), UPDATE_ROWS):
                part = slice(start, start + UPDATE_ROWS)
                _adam(p, m, v, terms[part] if i == 0 and spec.sparse_input else part, g[part], step, spec.learning_rate)
        else:
            vel = slots[0][i]
            vel[rows] = spec.momentum * vel[rows] - spec.learning_rate * g
            p[rows] += vel[rows]


def _adam(p, m, v, rows, g, step: float, rate: float) -> None:
    b1, b2, eps = 0.9, 0.999, 1e-7
    mean, square = b1 * m[rows], b2 * v[rows]
    mean += (1 - b1) * g
    square += (1 - b2) * g * g
    m[rows], v[rows] = mean, square
    square /= 1 - b2 ** step
    np.sqrt(square, out=square)
    square += eps
    mean *= rate / (1 - b1 ** step)
    mean /= square
    p[rows] -= mean


def evaluate(spec: NetSpec, params: list[np.ndarray], batch: Batch, labels: np.ndarray) -> tuple[float, float]:
    """Summed smoothed cross-entropy and number of correct predictions (no dropout), in single precision as in training."""
    p, _ = forward(spec, params, batch, np.float32)
    t = smoothed_targets(labels, spec.classes, spec.smoothing)
    return float(cross_entropy(p, t).sum()), float((p.argmax(axis=1) == labels).sum())
