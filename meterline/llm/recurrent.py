"""A gated recurrent network that predicts the next token, in numpy.

Words have a number in a short list of frequent ones, or else one of TAILS
numbers shared by all words with like endings. The output is factored: a softmax
over classes, then one over the numbers of the class. The most frequent words are
in small classes and rare ones in large classes, so that a token takes few
exponentials. Words of one tail are told apart by their frequency alone. Texts run
side by side in lanes, in windows of some steps: gradients stop at a window's
border, while the state is carried across it.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

#: Size of the state, listed words, and tails.
STATE, LISTED, TAILS = 16, 4096, 64
#: How many numbers each class holds, the tails coming last, and where the classes begin and end.
SIZES = np.repeat([16, 32, 64, 128, 16], [4, 6, 12, 24, 4])
BOUNDS = np.concatenate([[0], np.cumsum(SIZES)])
CLASS_OF = np.repeat(np.arange(len(SIZES), dtype=np.int16), SIZES)
#: Texts side by side and steps of a window, for scoring and for learning.
LANES, STEPS = 512, 32
LEARNING_LANES, RATE = 64, 0.05
#: Tokens whose classes are predicted at once, so that their shares stay in the processor's cache.
BLOCK = 2048


@dataclass
class Weights:
    """The network: gates of each input, gates of the state, and both softmaxes."""

    inputs: np.ndarray  # (LISTED + TAILS, 3 * STATE)
    state: np.ndarray  # (STATE, 3 * STATE)
    classes: np.ndarray  # (STATE + 1, classes), the last row being the bias
    words: np.ndarray  # (STATE + 1, LISTED + TAILS), likewise

    @classmethod
    def fresh(cls, listed: np.ndarray, tails: np.ndarray, seed: int = 7) -> Weights:
        """Predicts every token by its share: counts of the LISTED words, and of all words of each tail."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.1, shape)
        counts = np.concatenate([listed, tails])
        by_class = np.add.reduceat(counts, BOUNDS[:-1]) + 1.0
        classes = np.concatenate([draw(STATE, len(SIZES)), np.log(by_class / by_class.sum())[None]])
        words = np.concatenate([draw(STATE, LISTED + TAILS), np.log(counts + 0.01)[None]])
        return cls(*(w.astype(np.float32) for w in (draw(LISTED + TAILS, 3 * STATE), draw(STATE, 3 * STATE) * 3, classes, words)))

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.classes, self.words]

    def packed(self) -> bytes:
        return np.concatenate([a.ravel() for a in self.arrays()]).tobytes()

    def unpacked(self, packed: np.ndarray) -> Weights:
        """Weights of the same shapes from their packed values."""
        ends = np.cumsum([a.size for a in self.arrays()])
        return Weights(*(part.reshape(a.shape).astype(np.float32) for part, a in zip(np.split(packed, ends[:-1]), self.arrays())))


def in_lanes(texts: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lay texts end to end in lanes of about equal length, the longest lane first.

    Returns the tokens by step and lane (-1 behind the last text), whether a text
    starts there, and each text's lane and first step.
    """
    longest = max(map(len, texts))
    lanes = max(1, min(lanes, len(texts), 2 * sum(map(len, texts)) // longest))  # a very long text leaves others little room to waste
    heap = [(0, lane) for lane in range(lanes)]
    lane, at = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        at[i], lane[i] = heap[0]
        heapq.heapreplace(heap, (int(at[i]) + len(texts[i]), int(lane[i])))
    place = np.empty(lanes, np.int64)
    place[[number for _, number in sorted(heap, reverse=True)]] = np.arange(lanes)
    lane = place[lane]
    tokens = np.full((max(heap)[0], lanes), -1, np.int32)
    starts = np.zeros(tokens.shape, bool)
    for i, text in enumerate(texts):
        tokens[at[i] : at[i] + len(text), lane[i]] = text
    starts[at, lane] = True
    return tokens, starts, lane, at


def _filled(tokens: np.ndarray) -> np.ndarray:
    """A window without the lanes that have ended before it; where one ends in it, any token stands."""
    return np.maximum(tokens[:, : np.count_nonzero(tokens[0] >= 0)], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(x * np.float32(0.5))
    x += 1
    x *= np.float32(0.5)
    return x


def _run(w: Weights, tokens: np.ndarray, starts: np.ndarray, h: np.ndarray, kept: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States before each token of a window, and the state after it."""
    before = np.empty((*tokens.shape, STATE), np.float32)
    for t in range(len(tokens)):
        if starts[t].any():
            h = np.where(starts[t][:, None], np.float32(0), h)
        before[t] = h
        x, g = w.inputs[tokens[t]], h @ w.state
        gates = _sigmoid(x[:, : 2 * STATE] + g[:, : 2 * STATE])
        z, r = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(x[:, 2 * STATE :] + r * g[:, 2 * STATE :])
        if kept is not None:
            kept.append((z, r, new, g[:, 2 * STATE :]))
        h = new + z * (h - new)
    return before, h


def _bounded(w: Weights) -> bool:
    """Whether no power of a softmax, nor a sum of them times weights, can overflow; its inputs lie from -1 to 1."""
    return max(np.abs(w.classes).sum(axis=0).max(), np.abs(w.words).sum(axis=0).max()) < 60


def _softmax(weights: np.ndarray, inputs: np.ndarray, wanted: np.ndarray, bounded: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Natural log probability of the wanted columns, and all probabilities as shares of each row's total."""
    logits = inputs @ weights
    if not bounded:
        logits -= logits.max(axis=1, keepdims=True)
    picked = logits[np.arange(len(wanted)), wanted]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    return picked - np.log(total), logits, total


def _with_one(before: np.ndarray) -> np.ndarray:
    """States in rows, each followed by a one for the bias."""
    rows = np.ones((before.shape[0] * before.shape[1], STATE + 1), before.dtype)
    rows[:, :-1] = before.reshape(-1, STATE)
    return rows


def _blocks(tokens: np.ndarray) -> list[slice]:
    return [slice(a, a + BLOCK) for a in range(0, len(tokens), BLOCK)]


def _by_class(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
    """An order of the tokens by class, their classes in it, and for each class its numbers and its place in the order."""
    classes = CLASS_OF[tokens]
    order = np.argsort(classes, kind="stable")
    classes = classes[order]
    cuts = np.searchsorted(classes, np.arange(len(SIZES) + 1))
    return order, classes, [(slice(*BOUNDS[c : c + 2]), slice(a, b)) for c, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def log_probabilities(w: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each whole text, where a tail word counts as its tail."""
    if not texts:
        return np.zeros(0)
    tokens, starts, lane, at = in_lanes(texts, LANES)
    total = np.zeros((len(tokens) + 1, tokens.shape[1]))
    h = np.zeros((tokens.shape[1], STATE), np.float32)
    bounded = _bounded(w)
    for t in range(0, len(tokens), STEPS):
        part = _filled(tokens[t : t + STEPS])
        live = part.shape[1]
        before, h = _run(w, part, starts[t : t + STEPS, :live], h[:live])
        flat, states = part.ravel(), _with_one(before)
        order, classes, places = _by_class(flat)
        states, flat = states[order], flat[order]
        ordered = np.concatenate([_softmax(w.classes, states[b], classes[b], bounded)[0] for b in _blocks(flat)])
        for numbers, place in places:
            ordered[place] += _softmax(w.words[:, numbers], states[place], flat[place] - numbers.start, bounded)[0]
        found = np.empty_like(ordered)
        found[order] = ordered
        sums = total[t + 1 : t + 1 + len(part), :live]
        np.cumsum(found.reshape(part.shape), axis=0, dtype=np.float64, out=sums)
        sums += total[t, :live]
    return total[at + [len(text) for text in texts], lane] - total[at, lane]


def learnt(w: Weights, texts: list[np.ndarray], lanes: int = LEARNING_LANES) -> Weights:
    """Weights after one pass over the texts, by truncated backpropagation and adaptive steps."""
    if not texts:
        return w
    w = Weights(*(a.copy() for a in w.arrays()))
    squares = [np.full_like(a, 1e-4) for a in w.arrays()]
    tokens, starts, _, _ = in_lanes(texts, lanes)
    h = np.zeros((tokens.shape[1], STATE), np.float32)
    for t in range(0, len(tokens), STEPS):
        part = _filled(tokens[t : t + STEPS])
        slopes, h = _slopes(w, part, starts[t : t + STEPS, : part.shape[1]], h[: part.shape[1]])
        for a, square, slope in zip(w.arrays(), squares, slopes):
            square += slope * slope
            a -= RATE * slope / np.sqrt(square)
    return w


def _slopes(w: Weights, tokens: np.ndarray, starts: np.ndarray, h: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradients of a window's mean loss, and the state after it."""
    kept: list = []
    before, h = _run(w, tokens, starts, h, kept)
    flat, states = tokens.ravel(), before.reshape(-1, STATE)
    n = np.float32(1 / len(flat))
    order, of_class, places = _by_class(flat)
    with_one, wanted = _with_one(before)[order], flat[order]
    bounded = _bounded(w)

    def missed(weights: np.ndarray, inputs: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the weights and of the states. Rows are brought to their shares where they are short."""
        _, error, total = _softmax(weights, inputs, wanted, bounded)
        error[np.arange(len(wanted)), wanted] -= total
        share = (n / total)[:, None]
        return (inputs * share).T @ error, (error @ weights[:-1].T) * share

    classes, words, ordered = np.zeros_like(w.classes), np.zeros_like(w.words), np.empty_like(states)
    for block in _blocks(wanted):
        slope, ordered[block] = missed(w.classes, with_one[block], of_class[block])
        classes += slope
    for numbers, place in places:
        words[:, numbers], slope = missed(w.words[:, numbers], with_one[place], wanted[place] - numbers.start)
        ordered[place] += slope
    back = np.empty_like(ordered)
    back[order] = ordered
    back = back.reshape(before.shape)

    z, r, new, g = (np.stack(values) for values in zip(*kept))
    to_new, to_z, to_r = (1 - z) * (1 - new * new), (before - new) * z * (1 - z), g * r * (1 - r)
    gates, gated = np.empty((*tokens.shape, 3 * STATE), before.dtype), np.empty((*tokens.shape, 3 * STATE), before.dtype)
    later = np.zeros_like(h)
    for t in range(len(tokens) - 1, -1, -1):
        inner = later * to_new[t]
        np.multiply(later, to_z[t], out=gates[t, :, :STATE])
        np.multiply(inner, to_r[t], out=gates[t, :, STATE : 2 * STATE])
        gates[t, :, 2 * STATE :] = inner
        gated[t, :, : 2 * STATE] = gates[t, :, : 2 * STATE]
        np.multiply(inner, r[t], out=gated[t, :, 2 * STATE :])
        later = later * z[t] + gated[t] @ w.state.T + back[t]
        if starts[t].any():
            later[starts[t]] = 0
    order = np.argsort(flat, kind="stable")
    first = np.flatnonzero(np.diff(flat[order], prepend=-1))
    inputs = np.zeros_like(w.inputs)
    inputs[flat[order][first]] = np.add.reduceat(gates.reshape(-1, 3 * STATE)[order], first, axis=0)
    return [inputs, states.T @ gated.reshape(-1, 3 * STATE), classes, words], h
