"""Small neural models in NumPy: a one-layer LSTM regressor and a dense
autoencoder, both trained with Adam on mean squared error."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam over all parameters at once: they become views into one flat buffer,
    so a step is a handful of vector operations whatever the layer count."""

    def __init__(self, params: dict, lr: float = 1e-3, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-7):
        self.keys = list(params)
        self.flat = np.concatenate([params[k].ravel() for k in self.keys])
        off = 0
        for k in self.keys:
            size, shape = params[k].size, params[k].shape
            params[k] = self.flat[off:off + size].reshape(shape)
            off += size
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps
        self.m = np.zeros_like(self.flat)
        self.v = np.zeros_like(self.flat)
        self.t = 0
        # Gradients can be written straight into views of one buffer.
        self.grad = np.zeros_like(self.flat)
        self.grads, off = {}, 0
        for k in self.keys:
            size, shape = params[k].size, params[k].shape
            self.grads[k] = self.grad[off:off + size].reshape(shape)
            off += size

    def step(self, grads: dict | None = None) -> None:
        """One update; with no argument the gradients are read from ``self.grads``."""
        g = self.grad if grads is None else np.concatenate([grads[k].ravel() for k in self.keys])
        self.t += 1
        self.m *= self.b1
        self.m += (1 - self.b1) * g
        self.v *= self.b2
        self.v += (1 - self.b2) * g * g
        mh = self.m / (1 - self.b1 ** self.t)
        vh = self.v / (1 - self.b2 ** self.t)
        self.flat -= self.lr * mh / (np.sqrt(vh) + self.eps)


def glorot(rng, fan_in: int, fan_out: int) -> np.ndarray:
    lim = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-lim, lim, size=(fan_in, fan_out))


def orthogonal(rng, n: int, m: int) -> np.ndarray:
    a = rng.standard_normal((max(n, m), min(n, m)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q if n >= m else q.T


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


class LSTMRegressor:
    """One LSTM layer (tanh) followed by a linear output unit."""

    def __init__(self, units: int = 64, rng: np.random.Generator | None = None):
        rng = rng or np.random.default_rng(0)
        h = units
        self.h = h
        b = np.zeros(4 * h)
        b[h:2 * h] = 1.0
        self.p = {
            "wx": glorot(rng, 1, 4 * h),
            "wh": np.hstack([orthogonal(rng, h, h) for _ in range(4)]),
            "b": b,
            "wy": glorot(rng, h, 1),
            "by": np.zeros(1),
        }

    def _forward(self, x: np.ndarray):
        n, steps = x.shape
        h = np.zeros((n, self.h))
        c = np.zeros((n, self.h))
        cache = []
        for t in range(steps):
            z = x[:, t:t + 1] @ self.p["wx"] + h @ self.p["wh"] + self.p["b"]
            i = _sigmoid(z[:, :self.h])
            f = _sigmoid(z[:, self.h:2 * self.h])
            g = np.tanh(z[:, 2 * self.h:3 * self.h])
            o = _sigmoid(z[:, 3 * self.h:])
            c_prev, h_prev = c, h
            c = f * c + i * g
            tc = np.tanh(c)
            h = o * tc
            cache.append((x[:, t:t + 1], h_prev, c_prev, i, f, g, o, tc))
        y = (h @ self.p["wy"] + self.p["by"]).ravel()
        return y, h, cache

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self._forward(np.asarray(x, dtype=np.float64))[0]

    def _grads(self, x: np.ndarray, y: np.ndarray) -> dict:
        pred, h_last, cache = self._forward(x)
        n = len(y)
        dy = (2.0 / n) * (pred - y)[:, None]
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        grads["wy"] = h_last.T @ dy
        grads["by"] = dy.sum(axis=0)
        dh = dy @ self.p["wy"].T
        dc = np.zeros_like(dh)
        for xt, h_prev, c_prev, i, f, g, o, tc in reversed(cache):
            do = dh * tc
            dc = dc + dh * o * (1 - tc * tc)
            di, df, dg = dc * g, dc * c_prev, dc * i
            dz = np.hstack([di * i * (1 - i), df * f * (1 - f), dg * (1 - g * g), do * o * (1 - o)])
            grads["wx"] += xt.T @ dz
            grads["wh"] += h_prev.T @ dz
            grads["b"] += dz.sum(axis=0)
            dh = dz @ self.p["wh"].T
            dc = dc * f
        return grads

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 1, batch: int = 8, lr: float = 1e-3,
            rng: np.random.Generator | None = None) -> "LSTMRegressor":
        rng = rng or np.random.default_rng(0)
        opt = Adam(self.p, lr)
        x = np.asarray(x, dtype=np.float64)
        y = np.asarray(y, dtype=np.float64)
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for s in range(0, len(y), batch):
                idx = order[s:s + batch]
                opt.step(self._grads(x[idx], y[idx]))
        return self


class Autoencoder:
    """Dense layers d-32-8-32-d with ReLU inside and a linear output."""

    def __init__(self, dim: int, hidden: int = 32, code: int = 8, rng: np.random.Generator | None = None):
        rng = rng or np.random.default_rng(0)
        sizes = [dim, hidden, code, hidden, dim]
        self.p = {}
        for k in range(4):
            self.p[f"w{k}"] = glorot(rng, sizes[k], sizes[k + 1])
            self.p[f"b{k}"] = np.zeros(sizes[k + 1])

    def _forward(self, x):
        acts = [x]
        a = x
        for k in range(4):
            z = a @ self.p[f"w{k}"] + self.p[f"b{k}"]
            a = np.maximum(z, 0.0) if k < 3 else z
            acts.append(a)
        return acts

    def reconstruct(self, x: np.ndarray) -> np.ndarray:
        return self._forward(np.asarray(x, dtype=np.float64))[-1]

    def loss(self, x: np.ndarray) -> float:
        return float(np.mean((self.reconstruct(x) - x) ** 2)) if len(x) else float("nan")

    def _grads(self, x: np.ndarray) -> dict:
        """Gradients of the mean squared error."""
        flat = np.concatenate([v.ravel() for v in self.p.values()])[None]
        steps = _Steps(flat, [v.shape for k, v in self.p.items() if k[0] == "w"], len(x))
        steps.use(1)
        steps.gradients(np.c_[x, np.ones(len(x))][None], np.full((1, len(x), 1), 2.0 / x.size))
        return {k: v[0].reshape(self.p[k].shape) for k, v in _SideBySide(steps.grad, {k: v.shape for k, v in self.p.items()}).p.items()}

    def fit(self, x: np.ndarray, epochs: int = 100, batch: int = 16, lr: float = 1e-3, val_share: float = 0.1,
            patience: int = 10, rng: np.random.Generator | None = None) -> dict:
        """Train with the last ``val_share`` of rows held out; stop after ``patience``
        epochs without a better validation loss and keep the best weights."""
        return fit_autoencoders([self], [x], [rng or np.random.default_rng(0)], epochs, batch, lr, val_share, patience)[0]


class _SideBySide(Autoencoder):
    """Autoencoders in one buffer with a line for each; every parameter has the models as its first axis."""

    def __init__(self, flat: np.ndarray, shapes: dict[str, tuple]):
        self.p, off = {}, 0
        for k, shape in shapes.items():
            size = int(np.prod(shape))
            self.p[k] = flat[:, off:off + size].reshape(len(flat), *(shape if len(shape) == 2 else (1, size)))
            off += size


class _Steps:
    """Training steps of autoencoders side by side, in buffers that all steps share.

    ``flat`` has a line for each model. A layer's biases follow its weights there, so both are
    one matrix, and a last column of ones in the layer's input adds the biases in the same product.
    """

    def __init__(self, flat: np.ndarray, layers: list[tuple[int, int]], batch: int):
        self.layers, widths = layers, [b for _, b in layers]
        self.flat, self.grad, self.part = flat, np.empty_like(flat), np.empty_like(flat)
        self.mean, self.square, self.taken = np.zeros_like(flat), np.zeros_like(flat), np.zeros(len(flat))
        inner = lambda make: [make((len(flat), batch, n + 1)) for n in widths[:-1]]
        self.acts, self.active, self.deltas = inner(np.ones), inner(np.ones), inner(np.empty)
        self.last = np.empty((len(flat), batch, widths[-1]))

    def keep(self, lines: np.ndarray) -> None:
        """Go on with these models only."""
        for name in ("flat", "grad", "part", "mean", "square", "taken"):
            setattr(self, name, getattr(self, name)[lines])

    def use(self, m: int) -> None:
        """Let the next steps be those of the first ``m`` models."""
        self.now = [a[:m] for a in (self.flat, self.grad, self.part, self.mean, self.square, self.taken)]
        ends = np.cumsum([(a + 1) * b for a, b in self.layers])
        matrices = lambda flat: [flat[:, end - (a + 1) * b:end].reshape(m, a + 1, b) for end, (a, b) in zip(ends, self.layers)]
        self.weights, self.slopes = matrices(self.now[0]), matrices(self.now[1])
        self.turned = [w.swapaxes(1, 2) for w in self.weights]
        self.hidden = [(a[:m], a[:m, :, :-1], a[:m].swapaxes(1, 2), on[:m], d[:m], d[:m, :, :-1])
                       for a, on, d in zip(self.acts, self.active, self.deltas)]
        self.out = self.last[:m]

    def gradients(self, x: np.ndarray, share: np.ndarray) -> None:
        """Gradients for the rows ``x``, whose last column is ones; ``share`` is what each row's error counts."""
        values = x
        for w, (act, inner, _, on, _, _) in zip(self.weights, self.hidden):
            np.matmul(values, w, out=inner)
            on[...] = act > 0
            act *= on
            values = act
        delta = np.matmul(values, self.weights[-1], out=self.out)
        delta -= x[:, :, :-1]
        delta *= share
        for k in reversed(range(len(self.hidden))):
            _, _, turned, on, back, inner = self.hidden[k]
            np.matmul(turned, delta, out=self.slopes[k + 1])
            np.matmul(delta, self.turned[k + 1], out=back)
            back *= on
            delta = inner
        np.matmul(x.swapaxes(1, 2), delta, out=self.slopes[0])

    def update(self, lr: float, b1: float = 0.9, b2: float = 0.999, eps: float = 1e-7) -> None:
        """One Adam update of every model, each after its own number of steps.

        The means leave out their constant factors, which one factor per model makes up for.
        """
        flat, grad, part, mean, square, taken = self.now
        taken += 1
        mean *= b1
        mean += grad
        square *= b2
        grad *= grad
        square += grad
        root = np.sqrt((1 - b2) / (1 - b2 ** taken))[:, None]
        np.sqrt(square, out=part)
        part += eps / root
        np.divide(mean, part, out=part)
        part *= lr * (1 - b1) / (1 - b1 ** taken)[:, None] / root
        flat -= part


def fit_autoencoders(models: list[Autoencoder], xs: list[np.ndarray], rngs: list[np.random.Generator], epochs: int = 100,
                     batch: int = 16, lr: float = 1e-3, val_share: float = 0.1, patience: int = 10) -> list[dict]:
    """Train each model on its own rows as ``Autoencoder.fit`` describes, all side by side.

    The models take their n-th steps together, those with the most batches first, so
    that the ones still at work are always the first lines of the buffers.
    """
    held = [int(len(x) * val_share) for x in xs]
    train = [np.asarray(x[:len(x) - n], dtype=np.float64) for x, n in zip(xs, held)]
    judged = [np.asarray(x[len(x) - n:], dtype=np.float64) if n else t for x, n, t in zip(xs, held, train)]
    shapes = {k: v.shape for k, v in models[0].p.items()}
    on = np.argsort([-len(t) for t in train], kind="stable")  # models still in training
    flat = np.stack([np.concatenate([models[i].p[k].ravel() for k in shapes]) for i in on])
    steps = _Steps(flat, [shape for shape in shapes.values() if len(shape) == 2], batch)
    best, best_flat, waited, ran = np.full(len(xs), np.inf), np.empty_like(flat), np.zeros(len(xs), int), np.zeros(len(xs), int)
    best_flat[on] = flat
    dim = xs[0].shape[1]
    for _ in range(epochs):
        if not len(on):
            break
        batches = np.array([-(-len(train[i]) // batch) for i in on])
        x, share = np.zeros((len(on), batches[0] * batch, dim + 1)), np.zeros((len(on), batches[0] * batch, 1))
        x[:, :, dim] = 1.0
        for line, i in enumerate(on):
            n = len(train[i])
            x[line, :n, :dim] = train[i][rngs[i].permutation(n)]
            share[line, :n] = 2.0 / (batch * dim)
            if n % batch:
                share[line, n - n % batch:n] = 2.0 / (n % batch * dim)
        at_work = 0
        for s in range(batches[0]):
            if (m := int((batches > s).sum())) != at_work:
                at_work = m
                steps.use(m)
            rows = slice(s * batch, (s + 1) * batch)
            steps.gradients(x[:m, rows], share[:m, rows])
            steps.update(lr)
        now = _SideBySide(steps.flat, shapes)
        rows = np.zeros((len(on), max(len(judged[i]) for i in on), dim))
        for line, i in enumerate(on):
            rows[line, :len(judged[i])] = judged[i]
        errors = np.square(now.reconstruct(rows) - rows)
        for line, i in enumerate(on):
            ran[i] += 1
            score = float(np.mean(errors[line, :len(judged[i])]))
            waited[i] += 1
            if score < best[i]:
                best[i], waited[i], best_flat[i] = score, 0, steps.flat[line]
        more = waited[on] < patience
        if not more.all():
            on = on[more]
            steps.keep(more)
    for i, model in enumerate(models):
        model.p = {k: v[0].reshape(shapes[k]) for k, v in _SideBySide(best_flat[i:i + 1], shapes).p.items()}
    return [{"epochs": int(n), "best_loss": float(b)} for n, b in zip(ran, best)]
