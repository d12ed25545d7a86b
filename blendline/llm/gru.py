"""A small bidirectional gated recurrent network over windows of words, in numpy.

Every word enters as the sum of a word vector and the vectors of its letter
sequences of four bytes, both from hashed tables, so unseen forms of a known stem
are understood. The states of both reading directions are pooled by attention into
one logit per window, and a text's logit is the largest of its overlapping windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from blendline.llm.words import LOWER, word_spans, hash_spans

WINDOW, STRIDE = 40, 30
WORD_BITS, GRAM_BITS = 14, 15
WIDTH, HIDDEN = 10, 8
#: While training: the share of words hidden from each window, and the decay of weights.
HIDE, DECAY = 0.3, 3.0

#: Bytes of words: letters in lower case, ASCII digits and marks turned to spaces.
LETTERS = np.where((np.arange(256) < 128) & ~np.isin(LOWER, np.arange(97, 123)), 32, LOWER
                   ).astype(np.uint8)

Model = dict[str, np.ndarray]


def new_model(seed: int = 0) -> Model:
    rng = np.random.default_rng(seed)
    draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    return {
        "words": draw(0.05, 1 << WORD_BITS, WIDTH), "grams": draw(0.3, 1 << GRAM_BITS, WIDTH),
        "input": draw(0.4, 2, WIDTH, 3 * HIDDEN), "state": draw(0.3, 2, HIDDEN, 3 * HIDDEN),
        "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
        "attend": draw(0.3, 2 * HIDDEN), "out": draw(0.3, 2 * HIDDEN), "shift": draw(0, 1)}


class Words:
    """The distinct words of some texts, and which of them each window holds."""

    def __init__(self, texts: pa.Array):
        data, starts, ends, counts = word_spans(texts, LETTERS)
        hashes = hash_spans(data, starts, ends)
        distinct, first, places = np.unique(hashes, return_index=True, return_inverse=True)
        self.word_rows = (distinct >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        lengths = np.maximum(ends[first] - starts[first] - 1, 0)
        self.gram_word = np.repeat(np.arange(len(distinct)), lengths)
        at = np.repeat(starts[first] - np.cumsum(lengths) + lengths, lengths) \
            + np.arange(lengths.sum())
        padded = np.concatenate([[32], np.where(data < 33, 32, data), [32, 32]]).astype(np.uint32)
        codes = padded[at] | padded[at + 1] << 8 | padded[at + 2] << 16 | padded[at + 3] << 24
        self.gram_rows = (codes * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)
                          ).astype(np.int64)
        # Windows step through each text; the last one reaches its end.
        windows = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
        self.text = np.repeat(np.arange(len(counts)), windows)
        begin = np.cumsum(counts) - counts
        step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        start = begin[self.text] + step * STRIDE
        index = start[:, None] + np.arange(WINDOW)
        inside = index < (begin + counts)[self.text][:, None]
        places = np.append(places, 0)
        self.windows = np.where(inside, places[np.minimum(index, len(places) - 1)], len(distinct))

    def vectors(self, model: Model) -> np.ndarray:
        """One input vector per distinct word, and zeros for places without a word."""
        grams = model["grams"][self.gram_rows]
        out = np.zeros((len(self.word_rows) + 1, WIDTH), np.float32)
        for k in range(WIDTH):
            out[:-1, k] = np.bincount(self.gram_word, grams[:, k], len(self.word_rows))
        out[:-1] += model["words"][self.word_rows]
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: Model, vectors: np.ndarray, windows: np.ndarray, keep: bool = False):
    """Logits of windows; with ``keep`` also what the backward pass needs."""
    count, h = len(windows), HIDDEN
    gates = vectors @ model["input"] + model["bias"]
    both = np.stack([windows.T, windows.T[::-1]])
    state = np.zeros((2, count, h), np.float32)
    states = np.zeros((WINDOW, 2, count, h), np.float32)
    trace = []
    for t in range(WINDOW):
        x = np.stack([gates[0][both[0, t]], gates[1][both[1, t]]])
        u = state @ model["state"]
        zr = sigmoid(x[..., :2 * h] + u[..., :2 * h])
        new = np.tanh(x[..., 2 * h:] + zr[..., h:] * u[..., 2 * h:])
        if keep:
            trace.append((state, zr, new, u[..., 2 * h:]))
        state = new + zr[..., :h] * (state - new)
        states[t] = state
    joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
    filled = (windows < len(vectors) - 1).T
    weight = np.exp(np.clip(joined @ model["attend"], -30, 30)) * filled + 1e-9
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weight, joined)
    logits = pooled @ model["out"] + model["shift"]
    return (logits, (both, trace, joined, weight, pooled)) if keep else logits


def gradients(model: Model, words: Words, windows: np.ndarray, targets: np.ndarray) -> Model:
    """Gradients of the cross-entropy of some windows."""
    h, vectors = HIDDEN, words.vectors(model)
    logits, (both, trace, joined, weight, pooled) = forward(model, vectors, windows, keep=True)
    error = ((sigmoid(logits) - targets) / len(windows)).astype(np.float32)
    grad = {"out": error @ pooled, "shift": error.sum(keepdims=True)}
    to_pooled = error[:, None] * model["out"]
    along = np.einsum("tbh,bh->tb", joined, to_pooled)
    to_score = weight * (along - (weight * along).sum(axis=0))
    grad["attend"] = np.einsum("tb,tbh->h", to_score, joined)
    to_joined = weight[..., None] * to_pooled + to_score[..., None] * model["attend"]
    to_states = np.stack([to_joined[..., :h], to_joined[::-1, :, h:]], axis=1)
    grad["state"], grad["bias"] = np.zeros_like(model["state"]), np.zeros_like(model["bias"])
    to_gates = np.zeros((2, len(vectors), 3 * h), np.float32)
    carried = np.zeros_like(to_states[0])
    back = model["state"].transpose(0, 2, 1)
    for t in range(WINDOW - 1, -1, -1):
        state, zr, new, u_new = trace[t]
        z, r = zr[..., :h], zr[..., h:]
        carried = carried + to_states[t]
        d_new = carried * (1 - z) * (1 - new * new)
        d_zr = np.concatenate([carried * (state - new), d_new * u_new], axis=2) * zr * (1 - zr)
        d_u = np.concatenate([d_zr, d_new * r], axis=2)
        d_x = np.concatenate([d_zr, d_new], axis=2)
        grad["state"] += state.transpose(0, 2, 1) @ d_u
        grad["bias"] += d_x.sum(axis=1, keepdims=True)
        for side in (0, 1):
            np.add.at(to_gates[side], both[side, t], d_x[side])
        carried = carried * z + d_u @ back
    grad["input"] = vectors.T @ to_gates
    to_words = (to_gates @ model["input"].transpose(0, 2, 1)).sum(axis=0)[:-1]
    used = np.abs(to_words).sum(axis=1) > 0
    grad["words"], grad["grams"] = np.zeros_like(model["words"]), np.zeros_like(model["grams"])
    np.add.at(grad["words"], words.word_rows[used], to_words[used])
    chosen = used[words.gram_word]
    np.add.at(grad["grams"], words.gram_rows[chosen], to_words[words.gram_word[chosen]])
    return grad


def text_logits(model: Model, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's largest window logit, and which window has it."""
    vectors, size = words.vectors(model), 1 << 13
    logits = np.concatenate([forward(model, vectors, words.windows[at:at + size])
                             for at in range(0, len(words.windows), size)])
    order = np.lexsort((logits, words.text))
    last = np.append(np.flatnonzero(np.diff(words.text[order])), len(order) - 1)
    return logits[order[last]], order[last]


def train(texts: pa.Array, targets: np.ndarray, rounds: int = 12, steps: int = 14,
          batch: int = 128, rate: float = 0.02, seed: int = 0) -> Model:
    """Fit a model to labelled texts.

    A label holds for a whole text, so each round first finds every text's highest
    window and then takes Adam steps on those windows, half of them of either label.
    """
    model, words, rng = new_model(seed), Words(texts), np.random.default_rng(seed)
    sides = [side for side in (np.flatnonzero(targets == 1), np.flatnonzero(targets != 1))
             if len(side)]
    first = {name: np.zeros_like(value) for name, value in model.items()}
    second = {name: np.zeros_like(value) for name, value in model.items()}
    for step in range(1, rounds * steps + 1 if sides else 1):
        if step % steps == 1:
            highest = text_logits(model, words)[1]
        part = np.concatenate([rng.choice(side, batch // len(sides)) for side in sides])
        windows = words.windows[highest[part]]
        hidden = rng.random(windows.shape) < HIDE
        grad = gradients(model, words, np.where(hidden, len(words.word_rows), windows),
                         targets[part])
        pace = rate * (1 - step / (rounds * steps + 1))
        for name, g in grad.items():
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g * g - second[name])
            model[name] -= pace * (first[name] / (1 - 0.9 ** step)) / (
                np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)
        for name in ("words", "grams", "input"):
            model[name] *= 1 - pace * DECAY
    return model


def scores(model: Model, texts: pa.Array) -> np.ndarray:
    """The probability of each text's highest window; 0 for texts without words."""
    words = Words(texts)
    logits, _ = text_logits(model, words)
    filled = np.zeros(len(texts), dtype=bool)
    filled[words.text[(words.windows < len(words.word_rows)).any(axis=1)]] = True
    return np.where(filled, sigmoid(logits.astype(np.float64)), 0.0)
