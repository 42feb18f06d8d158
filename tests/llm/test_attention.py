"""The attention network on invented lines of ids."""

from __future__ import annotations

import numpy as np

from tablewise.llm import attention


def test_every_layer_learns_by_its_gradient():
    rng = np.random.default_rng(1)
    line = rng.integers(0, 9, 3000)
    model = attention.untrained(np.arange(9), np.bincount(line))
    w = model.weights
    for n in w:
        w[n] = w[n].astype(float)
    rows = model.classes[line[:5 * (attention.WINDOW + 1)]].reshape(5, -1)

    def loss():
        logits = model.hidden(rows[:, :-1]) @ w["out"] + w["bias"]
        return (np.log(np.exp(logits).sum(-1)) - np.take_along_axis(logits, rows[:, 1:, None], -1)[..., 0]).mean()

    gradients = attention._gradients(model, rows)
    assert {"q", "k", "v", "o", "up", "down", "out"} <= set(gradients)
    for n, g in gradients.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[n][at] += 1e-5
        more = loss()
        w[n][at] -= 2e-5
        assert np.isclose((more - loss()) / 2e-5, g[at], rtol=1e-3), n
        w[n][at] += 1e-5


def test_training_predicts_every_id_of_a_line():
    for length in (attention.WINDOW + 2, 100, 1000):
        for shift in (0, 7, attention.WINDOW - 1):
            starts = attention.windows_of(length, shift)
            assert set((starts[:, None] + 1 + np.arange(attention.WINDOW)).ravel()) == set(range(1, length))


def _plain_score(model, text, first):
    """One place at a time, in double precision."""
    w = {n: x.astype(float) for n, x in model.weights.items()}
    lead, total = attention.WINDOW - attention.FRESH, 0.0
    line = np.concatenate([np.full(lead + 1, first), text])
    for at, target in enumerate(text):
        begin = at // attention.FRESH * attention.FRESH
        seen = model.classes[line[begin:at + lead + 1]]
        x = w["table"][seen] + w["places"][:len(seen)]
        a = (x @ w["k"]) @ (x[-1] @ w["q"]) / attention.WIDTH**0.5
        a = np.exp(a - a.max())
        r = x[-1] + a @ (x @ w["v"]) / a.sum() @ w["o"]
        logits = (r + np.maximum(r @ w["up"], 0) @ w["down"]) @ w["out"] + w["bias"]
        logits -= logits.max()
        total += (logits[model.classes[target]] - np.log(np.exp(logits).sum())) / np.log(10) + model.within[seen[-1], target]
    return total


def test_scores_of_many_texts_equal_the_formula():
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 40, n) for n in (1, 23, 24, 25, 1, 300, 49)]
    times = np.bincount(np.concatenate(texts), minlength=40)
    for strength in (1, 100):  # the second one has powers of e that a float cannot hold
        model = attention.untrained(np.arange(40) % 9, times)
        for n in ("q", "k", "out"):
            model.weights[n] *= np.float32(strength)
        model.count_within(np.arange(40) % 9, np.arange(40), times)
        for batch in (2, 64):
            assert np.allclose(model.score(texts, 7, batch), [_plain_score(model, t, 7) for t in texts], rtol=1e-4)
