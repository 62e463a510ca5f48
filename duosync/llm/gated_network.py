"""A gated recurrent network over word symbols, in numpy.

The output is factored: a softmax over classes, then one over the words of a class.  The most
frequent words have symbols of their own and form classes of like frequency; every other word is
known by its ending only, and each ending is a class.  What comes after a text's last window is not
needed before it, so texts of any length run through in windows that hand on their state.
"""

from __future__ import annotations

import heapq

import numpy as np

UNITS = 16
WORDS_IN_CLASS = 64
WORD_CLASSES = 64
WORDS = WORDS_IN_CLASS * WORD_CLASSES
ENDINGS = 64
CLASSES = WORD_CLASSES + ENDINGS
SYMBOLS = WORDS + ENDINGS
ROWS_AT_ONCE = 1024
WEIGHTS_AT_ONCE = 1 << 14
SHAPES = {
    "x": (SYMBOLS, 3 * UNITS), "u": (UNITS, 3 * UNITS), "c": (UNITS, CLASSES), "c0": (CLASSES,),
    "w": (WORD_CLASSES, UNITS, WORDS_IN_CLASS), "w0": (WORD_CLASSES, WORDS_IN_CLASS),
}
SIZE = sum(int(np.prod(s)) for s in SHAPES.values())


def views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The weights by name, as parts of one array."""
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(flat, ends[:-1]))}


def untrained(counts: np.ndarray) -> np.ndarray:
    """Weights that give every symbol about its share of ``counts``, whatever came before."""
    draw = np.random.default_rng(7)
    flat = draw.normal(0, 0.1, SIZE).astype(np.float32)
    p = views(flat)
    p["u"][:] = draw.normal(0, UNITS ** -0.5, p["u"].shape)
    words = counts[:WORDS].reshape(WORD_CLASSES, WORDS_IN_CLASS)
    # Symbols that never occur keep a trace of probability.
    classes = np.concatenate([words.sum(1), counts[WORDS:]]) + 0.01
    p["c0"][:] = np.log(classes / classes.sum())
    p["w0"][:] = np.log((words + 1e-6) / (words + 1e-6).sum(1, keepdims=True))
    return flat


class Lanes:
    """Texts side by side: each lane holds whole texts one after the other, the longest lane first.

    ``at[t, lane]`` is the place of a token in the array of all symbols, -1 behind the end of a lane.
    """

    def __init__(self, bounds: np.ndarray, width: int) -> None:
        sizes = np.diff(bounds)
        lanes: list[list[int]] = [[] for _ in range(min(width, len(sizes)))]
        load = [(0, k) for k in range(len(lanes))]
        for text in np.argsort(-sizes, kind="stable").tolist():
            full, k = heapq.heappop(load)
            lanes[k].append(text)
            heapq.heappush(load, (full + int(sizes[text]), k))
        order = [k for _, k in sorted(load, reverse=True)]
        self.active = np.array([-n for n, _ in sorted((-n, k) for n, k in load)])
        self.at = np.full((self.active.max(initial=0), len(lanes)), -1, np.int64)
        for column, k in enumerate(order):
            places = [np.arange(bounds[text], bounds[text + 1]) for text in lanes[k]]
            if places:
                places = np.concatenate(places)
                self.at[:len(places), column] = places

    def windows(self, length: int):
        """Rows ``first`` to ``last`` and how many lanes reach into them."""
        for first in range(0, len(self.at), length):
            yield first, min(first + length, len(self.at)), int((self.active > first).sum())


def _states(p: dict, before: np.ndarray, h: np.ndarray, goes_on: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """The state from which each token of a window is predicted, and what the way back needs of it.

    ``before`` are the symbols one step earlier; a text begins with a state of zeros.  Units come
    before lanes, so that each gate is one stretch of memory.
    """
    states, trace = np.empty((len(before), *h.shape), np.float32), []
    # A sigmoid is half a hyperbolic tangent of half its input, plus a half.
    given, u = p["x"][before].transpose(0, 2, 1).copy(), p["u"].T.copy()
    given[:, :2 * UNITS] *= 0.5
    u[:2 * UNITS] *= 0.5
    for t in range(len(before)):
        own = u @ h
        gates = given[t, :2 * UNITS] + own[:2 * UNITS]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        reset, stay = gates[:UNITS], gates[UNITS:]
        new = reset * own[2 * UNITS:]
        new += given[t, 2 * UNITS:]
        np.tanh(new, out=new)
        moved = h - new
        if keep:
            trace.append((h, own[2 * UNITS:], reset, stay, new, moved))
        h = stay * moved
        h += new
        h *= goes_on[t]
        states[t] = h
    return states, trace


def class_of(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < WORDS, symbols // WORDS_IN_CLASS, symbols - WORDS + WORD_CLASSES)


def _softmax(h: np.ndarray, w: np.ndarray, w0: np.ndarray, target: np.ndarray,
             back: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each target; with ``back``, adds to those gradients and gives that of ``h``."""
    # States lie between -1 and 1 and biases start as shares, so no exponent comes near its limit.
    rows, off = np.arange(len(target)), h @ w
    off += w0
    said = off[rows, target]
    np.exp(off, out=off)
    total = off @ np.ones(off.shape[1], off.dtype)
    said -= np.log(total)
    if back is None:
        return said, None
    # Rows are divided by their totals where they are narrow.
    off[rows, target] -= total
    part = 1 / total
    back[0][:] += (h * part[:, None]).T @ off
    back[1][:] += part @ off
    return said, (off @ w.T) * part[:, None]


def _surprise(p: dict, h: np.ndarray, symbols: np.ndarray, back: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each symbol given its state; with ``back``, also all gradients."""
    classes = class_of(symbols)
    order = np.argsort(classes.astype(np.uint8), kind="stable")
    h, classes, words = h[order], classes[order], symbols[order] % WORDS_IN_CLASS
    said, dh = np.empty(len(h), h.dtype), None if back is None else np.empty_like(h)
    for a in range(0, len(h), ROWS_AT_ONCE):
        rows = slice(a, a + ROWS_AT_ONCE)
        said[rows], d = _softmax(h[rows], p["c"], p["c0"], classes[rows], back and (back["c"], back["c0"]))
        if back is not None:
            dh[rows] = d
    edges = np.searchsorted(classes, np.arange(WORD_CLASSES + 1))
    for k in np.flatnonzero(np.diff(edges)):
        rows = slice(edges[k], edges[k + 1])
        word, d = _softmax(h[rows], p["w"][k], p["w0"][k], words[rows], back and (back["w"][k], back["w0"][k]))
        said[rows] += word
        if back is not None:
            dh[rows] += d
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return said[place], None if dh is None else dh[place]


def _through_time(p: dict, back: dict, before: np.ndarray, goes_on: np.ndarray, trace: list, dstates: np.ndarray) -> None:
    """Gradients of the recurrent weights; they end at the window's first token."""
    dh = np.zeros_like(dstates[0])
    dgiven = np.empty((len(before), 3 * UNITS, before.shape[1]), np.float32)
    for t in range(len(before) - 1, -1, -1):
        h, own, reset, stay, new, moved = trace[t]
        dh += dstates[t]
        dh *= goes_on[t]
        down = dgiven[t]
        dreset, dstay, dnew = down[:UNITS], down[UNITS:2 * UNITS], down[2 * UNITS:]
        kept = dh * stay
        np.multiply(dh - kept, 1 - new * new, out=dnew)
        np.multiply(kept * moved, 1 - stay, out=dstay)
        through = dnew * reset
        np.multiply(through * own, 1 - reset, out=dreset)
        down = np.concatenate([down[:2 * UNITS], through])
        back["u"] += h @ down.T
        dh = p["u"] @ down
        dh += kept
    order = np.argsort(before.astype(np.uint16), axis=None, kind="stable")
    symbols, first = np.unique(before.ravel()[order], return_index=True)
    back["x"][symbols] += np.add.reduceat(dgiven.transpose(0, 2, 1).reshape(-1, 3 * UNITS)[order], first)


def _each_window(p: dict, symbols: np.ndarray, bounds: np.ndarray, width: int, length: int, keep: bool):
    """Runs all texts through the network: places of the tokens, states and what training needs, window by window."""
    lanes = Lanes(bounds, width)
    starts = np.zeros(len(symbols) + 1, bool)
    starts[bounds[:-1]] = True
    h, last = np.zeros((UNITS, lanes.at.shape[1]), np.float32), np.zeros(lanes.at.shape[1], np.int64)
    for first, end, k in lanes.windows(length):
        at = lanes.at[first:end, :k]
        now = np.where(at >= 0, symbols[at], 0)
        before = np.concatenate([last[None, :k], now[:-1]])
        goes_on = ((at >= 0) & ~starts[at]).astype(np.float32)
        states, trace = _states(p, before, h[:, :k], goes_on, keep)
        h, last = states[-1], now[-1]
        yield at, now, before, goes_on, states.transpose(0, 2, 1), trace


def log_probabilities(flat: np.ndarray, symbols: np.ndarray, bounds: np.ndarray, width: int = 256) -> np.ndarray:
    """Natural log-probability of every symbol of texts ``symbols[bounds[i]:bounds[i + 1]]`` given those before it."""
    p, said = views(flat), np.zeros(len(symbols), np.float32)
    for at, now, _, _, states, _ in _each_window(p, symbols, bounds, width, 256, False):
        real = at >= 0
        said[at[real]], _ = _surprise(p, states[real], now[real])
    return said


class Trainer:
    """Fits weights by truncated backpropagation, with steps scaled for each weight."""

    def __init__(self, flat: np.ndarray, rate: float) -> None:
        self.flat, self.rate, self.steps = flat.copy(), rate, 0
        self.mean, self.square = np.zeros_like(self.flat), np.zeros_like(self.flat)

    def read(self, symbols: np.ndarray, bounds: np.ndarray, width: int = 32, length: int = 24, longest: int = 1200) -> None:
        """One pass over all texts; of a text longer than ``longest``, each such stretch is read like one of its own."""
        bounds = np.unique(np.concatenate([np.arange(a, b, longest) for a, b in zip(bounds[:-1], bounds[1:])] + [bounds[-1:]]))
        p, gradient = views(self.flat), np.zeros_like(self.flat)
        for at, now, before, goes_on, states, trace in _each_window(p, symbols, bounds, width, length, True):
            real = at >= 0
            gradient[:] = 0
            back = views(gradient)
            dstates = np.zeros(states.shape, np.float32)
            _, dstates[real] = _surprise(p, states[real], now[real], back)
            _through_time(p, back, before, goes_on, trace, dstates.transpose(0, 2, 1).copy())
            # Where only the longest texts go on, the step is as small as their part of a window.
            self._step(gradient / real.sum(), real.sum() / (width * length))

    def _step(self, gradient: np.ndarray, part: float) -> None:
        self.steps += 1
        rate = part * self.rate * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
        # Stretches of the weights that stay in the processor's cache.
        for a in range(0, len(gradient), WEIGHTS_AT_ONCE):
            g, mean, square, flat = (x[a:a + WEIGHTS_AT_ONCE] for x in (gradient, self.mean, self.square, self.flat))
            mean += 0.1 * (g - mean)
            g *= g
            g -= square
            g *= 0.01
            square += g
            np.sqrt(square, out=g)
            g += 1e-6
            np.divide(mean, g, out=g)
            g *= rate
            flat -= g
