"""A character-level tagger: bidirectional LSTM with CRF transitions, in numpy.

Characters are read as a few classes (each digit sign, letters by case, the
signs that matter). The forward and the backward LSTM give every character a
score for each tag; learned transition scores tie neighbouring tags together.
Training maximises the probability of the labelled tag sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SIGNS = " \n@.-+()_:/,%="
CLASSES = 5 + len(SIGNS)
PAD = 0  # past a window's end
_CLASS = np.full(128, 1, dtype=np.uint8)
for _c in range(128):
    _CLASS[_c] = 2 if chr(_c).isdigit() else 3 if chr(_c).islower() else 4 if chr(_c).isupper() else 1
    if chr(_c) in SIGNS:
        _CLASS[_c] = 5 + SIGNS.index(chr(_c))


def classes_of(text: str) -> np.ndarray:
    """The class of every character; letters outside ASCII count as lower case."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where(codes < 128, _CLASS[np.minimum(codes, 127)], 3).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(weights: dict[str, np.ndarray], side: str, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states (time, batch, size) of one direction; ``x`` is in reading order."""
    table, inner = weights[side + "x"], weights[side + "h"]
    size = inner.shape[0]
    h = np.zeros((x.shape[1], size), dtype=np.float32)
    c, states, trace = h, np.empty((*x.shape, size), dtype=np.float32), []
    for t in range(len(x)):
        z = table[x[t]] + h @ inner
        gates = _sigmoid(z[:, : 3 * size])
        new = np.tanh(z[:, 3 * size :])
        i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        before, c = c, f * c + i * new
        squashed = np.tanh(c)
        if keep:
            trace.append((h, before, i, f, o, new, squashed))
        h = o * squashed
        states[t] = h
    return states, trace


def _lstm_slopes(weights: dict, side: str, x: np.ndarray, trace: list, wanted: np.ndarray, slopes: dict) -> None:
    """Add the slopes of one direction, given those of its hidden states."""
    inner = weights[side + "h"]
    dh = dc = np.zeros_like(trace[0][0])
    by_input = np.empty((*x.shape, inner.shape[1]), dtype=np.float32)
    for t in range(len(x) - 1, -1, -1):
        h, before, i, f, o, new, squashed = trace[t]
        dh = dh + wanted[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)])
        by_input[t] = dz
        slopes[side + "h"] += h.T @ dz
        dh, dc = dz @ inner.T, dc * f
    seen = np.eye(CLASSES, dtype=np.float32)[x.ravel()]
    slopes[side + "x"] += seen.T @ by_input.reshape(len(seen), -1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass(frozen=True)
class Tagger:
    """Weights of a trained tagger."""

    weights: dict[str, np.ndarray]

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores (window, character, tag) of windows of character classes."""
        x = windows.T
        ahead, _ = _lstm(self.weights, "f", x, False)
        back, _ = _lstm(self.weights, "b", x[::-1], False)
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return (both @ self.weights["out"] + self.weights["bias"]).transpose(1, 0, 2)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Best tag sequence of each row of (row, character, tag) scores."""
        moves = self.weights["moves"]
        best, came = scores[:, 0], np.zeros(scores.shape, dtype=np.int8)
        for t in range(1, scores.shape[1]):
            reach = best[:, :, None] + moves
            came[:, t] = reach.argmax(axis=1)
            best = reach.max(axis=1) + scores[:, t]
        tags = np.zeros(scores.shape[:2], dtype=np.int8)
        tags[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(tags))
        for t in range(scores.shape[1] - 1, 0, -1):
            tags[:, t - 1] = came[rows, t, tags[:, t]]
        return tags


def _crf_slopes(scores: np.ndarray, tags: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the negative log-likelihood by scores (time, batch, tag) and by moves."""
    steps, batch, _ = scores.shape
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        back[t] = _log_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    by_score = np.exp(ahead + back - total[None, :, None])
    pair = ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - total[None, :, None, None]
    by_move = np.exp(pair).sum(axis=(0, 1))
    rows = np.arange(batch)
    for t in range(steps):
        by_score[t, rows, tags[t]] -= 1
    np.subtract.at(by_move, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    return by_score / batch, by_move / batch


def train_tagger(windows: np.ndarray, tags: np.ndarray, count: int, hidden: int = 16, epochs: int = 10, batch: int = 64) -> Tagger:
    """Fit on windows of classes and their tags (row, character) by Adam."""
    chance = np.random.default_rng(3)
    draw = lambda *shape: chance.normal(0, 0.2, shape).astype(np.float32)
    weights = {s + "x": draw(CLASSES, 4 * hidden) for s in "fb"} | {s + "h": draw(hidden, 4 * hidden) for s in "fb"}
    for s in "fb":
        weights[s + "x"][:, hidden : 2 * hidden] += 1  # remember at first
    weights |= {"out": draw(2 * hidden, count), "bias": draw(count), "moves": draw(count, count)}
    mean, spread = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = chance.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            x, y = windows[rows].T, tags[rows].T
            (ahead, seen), (back, seen_back) = _lstm(weights, "f", x, True), _lstm(weights, "b", x[::-1], True)
            both = np.concatenate([ahead, back[::-1]], axis=2)
            by_score, by_move = _crf_slopes(both @ weights["out"] + weights["bias"], y, weights["moves"])
            slopes = {k: np.zeros_like(w) for k, w in weights.items()}
            slopes["out"] = np.tensordot(both, by_score, ((0, 1), (0, 1)))
            slopes["bias"], slopes["moves"] = by_score.sum(axis=(0, 1)), by_move
            by_state = by_score @ weights["out"].T
            _lstm_slopes(weights, "f", x, seen, by_state[:, :, :hidden], slopes)
            _lstm_slopes(weights, "b", x[::-1], seen_back, by_state[::-1, :, hidden:], slopes)
            step += 1
            rate = 0.03 * 0.75**epoch
            for k, slope in slopes.items():
                slope = np.clip(slope, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                spread[k] = 0.99 * spread[k] + 0.01 * slope**2
                weights[k] -= (rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return Tagger(weights)
