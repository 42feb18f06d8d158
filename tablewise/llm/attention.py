"""A small causal self-attention language model in NumPy.

One attention layer reads a window of subword ids and predicts the class of the next one. Which id of the class
it is follows from counts over the whole corpus, given the class before. Classes hold ids that follow similar ids.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

WIDTH, WINDOW, FRESH, CLASSES = 24, 32, 24, 96
#: Training steps of one run, and windows in each; gradients are taken of so many windows at once, which stay in a core's cache.
STEPS, BATCH, SLICE = 1200, 96, 24


#: The places of a window that each of its places may read: those before it and itself.
EARLIER = np.tril(np.ones((WINDOW, WINDOW), np.float32))


def _in_range(x: np.ndarray, seen: np.ndarray | None = None) -> np.ndarray:
    """Shift rows in place where powers of e would overflow or vanish; that leaves the softmax of a row as it is."""
    if max(x.max(), -x.min()) > 60:
        if seen is not None:
            np.copyto(x, -np.inf, where=seen == 0)
        x -= x.max(-1, keepdims=True)
    return x


def _attend(q: np.ndarray, k: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How much each place reads of each other one, before division by the sum of its row."""
    a = _in_range(q @ k.transpose(0, 2, 1), seen)
    np.exp(a, out=a)
    a *= seen
    return a


def _with_ones(x: np.ndarray) -> np.ndarray:
    """One more column, of ones: products with it add up rows on the way."""
    wide = np.ones((*x.shape[:-1], x.shape[-1] + 1), x.dtype)
    wide[..., :-1] = x
    return wide


def _softmax(x: np.ndarray) -> np.ndarray:
    """Softmax over the last axis, in place."""
    x -= x.max(-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(-1, keepdims=True)
    return x


def frequent(times: np.ndarray, cues: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Ids that occur often enough for a class of their own choice, and the most frequent ones, which tell classes apart."""
    order = np.argsort(-times, kind="stable")
    return order[:int((times > 4).sum())], order[:cues]


def group_ids(times: np.ndarray, before: np.ndarray, ids: np.ndarray, n: np.ndarray, seed: int = 5) -> np.ndarray:
    """A class for each id, by k-means over which frequent ids come before it; rare ids share class 0.

    ``times`` counts each id, and ``n`` how often one of ``ids`` follows one of ``before``.
    """
    rng = np.random.default_rng(seed)
    size = len(times)
    top, cue = frequent(times)
    classes = np.zeros(size, np.int64)
    if len(top) < 2:
        return classes
    row, column = np.full(size, -1), np.full(size, -1)
    row[top], column[cue] = np.arange(len(top)), np.arange(len(cue))
    a, b = column[before], row[ids]
    ok = (a >= 0) & (b >= 0)
    pairs = np.zeros((len(top), len(cue)), np.float32)
    pairs[b[ok], a[ok]] = n[ok]
    share = (pairs + 5 * pairs.sum(0) / max(pairs.sum(), np.float32(1))) / (pairs.sum(1, keepdims=True) + 5)
    points = np.sqrt(share)
    centres = points[:min(CLASSES - 1, len(points))]
    for _ in range(12):
        near = np.argmax(points @ centres.T - (centres**2).sum(1) / 2, axis=1)
        mass = np.zeros((len(centres), len(top)), np.float32)
        mass[near, np.arange(len(top))] = times[top]
        total = mass.sum(1, keepdims=True)
        centres = np.where(total > 0, mass @ points / np.maximum(total, 1), points[rng.integers(0, len(points), len(centres))])
    classes[top] = near + 1
    return classes


@dataclass
class Attention:
    """Weights, the class of each id, and by class before the log10 probability of each id within its class."""

    classes: np.ndarray
    weights: dict[str, np.ndarray]
    within: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def count_within(self, before: np.ndarray, ids: np.ndarray, times: np.ndarray, trust: float = 20.0) -> None:
        """Learn from how often each id follows each class."""
        size, count = len(self.classes), int(self.classes.max()) + 1
        plain = np.bincount(ids, times, minlength=size) + 0.5
        plain /= np.bincount(self.classes, plain, minlength=count)[self.classes]
        pairs = np.bincount(before * size + ids, times, minlength=count * size).reshape(count, size)
        mass = np.stack([np.bincount(self.classes, row, minlength=count) for row in pairs])
        self.within = np.log10((pairs + trust * plain) / (mass[:, self.classes] + trust)).astype(np.float32)

    def hidden(self, rows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """States of a batch of windows of classes (rows); with ``keep`` the steps stay for training."""
        w, places = self.weights, rows.shape[1]
        x = w["table"][rows] + w["places"][:places]
        q, k, v = x @ w["q"], x @ w["k"], x @ w["v"]
        a = q @ k.transpose(0, 2, 1)
        a *= np.float32(WIDTH**-0.5)
        a += np.triu(np.full((places, places), -1e9, np.float32), 1)
        c = (_softmax(a) @ v).reshape(-1, WIDTH)
        r = c @ w["o"]
        r += x.reshape(-1, WIDTH)
        h = r @ w["up"]
        np.maximum(h, 0, out=h)
        if keep is not None:
            keep.update(x=x.reshape(-1, WIDTH), q=q, k=k, v=v, a=a, c=c, r=r, h=h)
        y = h @ w["down"]
        y += r
        return y.reshape(x.shape)

    @cached_property
    def projections(self) -> tuple[np.ndarray, ...]:
        """Input, query, key and value of each class at each place, in row place * classes + class; for a model that is done learning."""
        w = self.weights
        x = (w["places"][:, None] + w["table"]).reshape(-1, WIDTH)
        return x, x @ (w["q"] * np.float32(WIDTH**-0.5)), x @ w["k"], _with_ones(x @ w["v"])

    def score(self, texts: list[np.ndarray], first: int, batch: int = 64) -> np.ndarray:
        """log10 probability of each text, a sequence of ids that starts after ``first``; none may be empty.

        Windows overlap, so that each id is scored once, with at least WINDOW - FRESH ids before it where there are
        so many.
        """
        w, (x, q, k, v) = self.weights, self.projections
        count, lead = len(w["bias"]), WINDOW - FRESH
        ids, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
        spans = -(-sizes // FRESH)
        # The texts in one line, each with ``first`` before it, and after it up to the end of its last window.
        room = lead + 1 + spans * FRESH
        opens, text, span = (np.cumsum(n) - n for n in (room, sizes, spans))
        at = np.repeat(opens + lead + 1 - text, sizes) + np.arange(len(ids))
        line = np.full(room.sum(), self.classes[first])
        line[at] = self.classes[ids]
        starts = np.repeat(opens - span * FRESH, spans) + np.arange(spans.sum()) * FRESH
        parts = []
        for begin in range(0, len(starts), batch):
            some = line[starts[begin:begin + batch, None] + np.arange(WINDOW + 1)]
            rows = some[:, :-1] + np.arange(WINDOW) * count
            late = rows[:, lead:]
            c = (_attend(q.take(late, 0), k.take(rows, 0), EARLIER[lead:]) @ v.take(rows, 0)).reshape(-1, WIDTH + 1)
            r = c[:, :-1] / c[:, -1:] @ w["o"]
            r += x.take(late.ravel(), 0)
            h = r @ w["up"]
            y = np.maximum(h, np.zeros_like(h), out=h) @ w["down"]  # much faster than with a single zero
            y += r
            logits = y @ w["out"]
            logits += w["bias"]
            _in_range(logits)
            chosen = logits.take(np.arange(0, logits.size, count) + some[:, 1 + lead:].ravel())
            parts.append(chosen - np.log(np.exp(logits, out=logits) @ np.ones(count, np.float32)))
        scored = np.concatenate(parts)[np.repeat(span * FRESH - text, sizes) + np.arange(len(ids))]
        return np.add.reduceat(scored / np.log(10) + self.within[line[at - 1], ids], text)


def untrained(classes: np.ndarray, times: np.ndarray, seed: int = 5) -> Attention:
    """A model that knows how frequent each class is, and nothing else."""
    rng = np.random.default_rng(seed)
    count = int(classes.max()) + 1
    shapes = {"places": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH), "o": (WIDTH, WIDTH),
              "up": (WIDTH, 2 * WIDTH), "down": (2 * WIDTH, WIDTH), "out": (WIDTH, count)}
    w = {n: (rng.standard_normal(s) * s[0]**-0.5 * 0.5).astype(np.float32) for n, s in shapes.items()}
    # Ids of a class share an input state: that keeps rare ids sensible and the model small.
    w["table"] = (rng.standard_normal((count, WIDTH)) * 0.5).astype(np.float32)
    w["bias"] = np.log(np.bincount(classes, times, minlength=count) + 1.0).astype(np.float32)
    w["bias"] -= w["bias"].max()
    return Attention(classes, w)


def windows_of(length: int, shift: int) -> np.ndarray:
    """Where windows start that together predict every id of a line but the first."""
    return np.unique(np.clip(np.arange(-shift, length - 1, WINDOW), 0, length - 1 - WINDOW))


def train(model: Attention, line: np.ndarray, top_rate: float = 0.01, seed: int = 5) -> Attention:
    """A copy of the model, fitted further by Adam to a whole line of classes, more than once if it is short."""
    rng = np.random.default_rng(seed)
    w = {n: x.copy() for n, x in model.weights.items()}
    model = Attention(model.classes, w)
    if len(line) > WINDOW + 1:
        passes = max(1, STEPS * BATCH * WINDOW // len(line))
        starts = np.concatenate([rng.permutation(windows_of(len(line), rng.integers(WINDOW))) for _ in range(passes)])
        moments = {n: (np.zeros_like(x), np.zeros_like(x)) for n, x in w.items()}
        steps = -(-len(starts) // BATCH)
        for step, some in enumerate(np.array_split(starts, steps), 1):
            rate = top_rate * min(1, step / 50) * (1 - step / (steps + 1))
            total = dict.fromkeys(w, 0)
            for at in range(0, len(some), SLICE):
                rows = line[some[at:at + SLICE, None] + np.arange(WINDOW + 1)]
                for n, g in _gradients(model, rows).items():
                    total[n] += g * np.float32(len(rows) / len(some))
            for n, g in total.items():
                m, v = moments[n]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w[n] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _gradients(model: Attention, rows: np.ndarray) -> dict[str, np.ndarray]:
    w, s = model.weights, {}
    ids, target = rows[:, :-1], rows[:, 1:].ravel()
    y = model.hidden(ids, keep=s).reshape(-1, WIDTH)
    d = y @ w["out"]
    d += w["bias"]
    _softmax(d)[np.arange(len(target)), target] -= 1
    d /= len(target)
    flat = lambda x: x.reshape(-1, x.shape[-1])
    g = {"out": y.T @ d, "bias": d.sum(0)}
    dy = d @ w["out"].T
    g["down"] = s["h"].T @ dy
    dh = dy @ w["down"].T
    dh *= s["h"] > 0
    g["up"] = s["r"].T @ dh
    dr = dy + dh @ w["up"].T
    g["o"] = s["c"].T @ dr
    dc = (dr @ w["o"].T).reshape(s["v"].shape)
    ds = dc @ s["v"].transpose(0, 2, 1)
    dv = flat(s["a"].transpose(0, 2, 1) @ dc)
    ds -= (ds * s["a"]).sum(-1, keepdims=True)
    ds *= s["a"]
    ds *= np.float32(WIDTH**-0.5)
    dq, dk = flat(ds @ s["k"]), flat(ds.transpose(0, 2, 1) @ s["q"])
    for n, part in (("q", dq), ("k", dk), ("v", dv)):
        g[n] = s["x"].T @ part
    dx = dr + dq @ w["q"].T + dk @ w["k"].T + dv @ w["v"].T
    g["places"] = dx.reshape(*ids.shape, -1).sum(0)
    chosen = np.zeros((ids.size, len(w["table"])), dx.dtype)
    chosen[np.arange(ids.size), ids.ravel()] = 1
    g["table"] = chosen.T @ dx
    return g
