"""A small causal self-attention model of subword ids, in numpy.

One attention head looks back over a window, with a learned weight for each distance. What it finds
weighs a number of components, each of which has its own frequencies of ids: together they tell apart
languages, styles and places within a word at a small cost for each id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

WINDOW = 32
WIDTH = 24
COMPONENTS = 48
# The most frequent ids are classes of their own; the rest share classes by frequency.
OWN_CLASSES, SHARED_CLASSES = 4064, 32
_CLASSES = OWN_CLASSES + SHARED_CLASSES
# Windows worked on together: few enough that their arrays stay in the processor's cache.
_AT_ONCE = 96
# Weights changed together by a step of training.
_PIECE = 1 << 14
# Windows in a step of training.
BATCH = 96


class Vocabulary:
    """Class of each id, and its log probability within the class, from the counts of a corpus."""

    def __init__(self, counts: np.ndarray):
        counts = counts.astype(np.float64) + 0.05
        order = np.argsort(-counts, kind="stable")
        self.of = np.zeros(len(counts), np.int64)
        self.of[order[:OWN_CLASSES]] = np.arange(min(OWN_CLASSES, len(counts)))
        rest = order[OWN_CLASSES:]
        mass = np.cumsum(counts[rest]) / max(1.0, counts[rest].sum())
        self.of[rest] = OWN_CLASSES + np.minimum((mass * SHARED_CLASSES).astype(int), SHARED_CLASSES - 1)
        total = np.bincount(self.of, counts, _CLASSES)
        self.within = np.log(counts / total[self.of])
        self.prior = np.log((total + 1) / (total + 1).sum())


def _frequencies(classes: np.ndarray) -> np.ndarray:
    """A row for each class: its frequency in each component."""
    table = classes.T
    p = np.subtract(table, table.max(axis=0))
    np.exp(p, out=p)
    p *= 1 / p.sum(axis=0)
    return p


def _turned(x: np.ndarray) -> np.ndarray:
    """Each matrix of a stack with rows and columns exchanged, copied, as products of small matrices are faster so."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _add_rows(to: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``to`` that ``at`` names; names may repeat."""
    # Classes fit 16 bits, which sort much faster than wider numbers.
    order = np.argsort(at.astype(np.uint16), kind="stable")
    at = at[order]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    to[at[first]] += np.add.reduceat(np.take(rows, order, axis=0), first, axis=0)


def _adam(weight: np.ndarray, slope: np.ndarray, mean: np.ndarray, square: np.ndarray, rate: float, step: int) -> None:
    """One step of Adam, in place, on pieces that stay in the processor's cache."""
    rate, root = rate / (1 - 0.9**step), (1 - 0.99**step) ** -0.5
    for at in range(0, len(weight), _PIECE):
        s, m, q = slope[at : at + _PIECE], mean[at : at + _PIECE], square[at : at + _PIECE]
        m *= 0.9
        change = s * 0.1
        m += change
        q *= 0.99
        np.multiply(s, s, out=change)
        change *= 0.01
        q += change
        np.sqrt(q, out=change)
        change *= root
        change += 1e-8
        np.divide(m, change, out=change)
        change *= rate
        weight[at : at + _PIECE] -= change


def all_windows(ids: np.ndarray, seed: int) -> Callable[[int], np.ndarray]:
    """A function that hands out so many windows at a time, in random order, until each id was predicted.

    The last of a stream of more than ``WINDOW`` ids may overlap the one before it.
    """
    count = window_count(ids)
    starts = np.random.default_rng(seed).permutation(np.minimum(np.arange(count) * WINDOW, len(ids) - WINDOW - 1))
    given = 0

    def more(count: int) -> np.ndarray:
        nonlocal given
        given += count
        return ids[starts[given - count : given, None] + np.arange(WINDOW + 1)]

    return more


def window_count(ids: np.ndarray) -> int:
    """Windows that it takes to predict every id of a stream but the first."""
    return -(-(len(ids) - 1) // WINDOW)


def random_windows(ids: np.ndarray, seed: int) -> Callable[[int], np.ndarray]:
    """A function that draws so many windows from anywhere in a stream of more than ``WINDOW`` ids."""
    rng = np.random.default_rng(seed)
    return lambda count: ids[rng.integers(0, len(ids) - WINDOW, count)[:, None] + np.arange(WINDOW + 1)]


class AttentionModel:
    """Predicts the class of each id from those before it."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.vocabulary = vocabulary
        self.w = {
            "embed": rng.standard_normal((_CLASSES, WIDTH)).astype(np.float32) * np.float32(0.3),
            "query": draw(WIDTH, WIDTH),
            "key": draw(WIDTH, WIDTH),
            "value": draw(WIDTH, WIDTH),
            "out": draw(WIDTH, COMPONENTS),
            "distance": np.zeros(WINDOW, np.float32),
            "bias": np.zeros(COMPONENTS, np.float32),
            # Log frequencies of the classes in each component.
            "classes": (vocabulary.prior + 0.5 * rng.standard_normal((COMPONENTS, _CLASSES))).astype(np.float32),
        }
        self._by_class()

    def _by_class(self) -> None:
        """Lay the components' frequencies of a class side by side in memory, as they are looked up together."""
        self.w["classes"] = np.asfortranarray(self.w["classes"])

    def _forward(self, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores of the components at each place of windows of ids before it, and what led to them."""
        w, (count, length) = self.w, before.shape
        x = np.take(w["embed"], before.ravel(), axis=0)
        q, k, v = [(x @ w[name]).reshape(count, length, WIDTH) for name in ("query", "key", "value")]
        q *= np.float32(WIDTH**-0.5)
        back = np.arange(length)[:, None] - np.arange(length)
        weight = q @ _turned(k)
        weight += np.where(back >= 0, w["distance"][np.maximum(back, 0)], np.float32(-1e9))
        np.exp(np.minimum(weight, 40, out=weight), out=weight)
        weight *= 1 / (weight @ np.ones((length, 1), weight.dtype))
        found = (weight @ v).reshape(-1, WIDTH)
        state = found + x
        scores = state @ w["out"]
        scores += w["bias"]
        return scores.reshape(count, length, -1), state, found, weight, q, k, v, x, np.maximum(back, 0)

    def _scorer(self, queries: int) -> Callable[[np.ndarray], np.ndarray]:
        """A function for the components' scores at the last ``queries`` places of windows.

        Everything that depends on a single class is worked out beforehand, once for each class.
        """
        w, embed = self.w, self.w["embed"]
        asks, keys = embed @ w["query"] * np.float32(WIDTH**-0.5), embed @ w["key"]
        # A last column of ones adds up the weights.
        values = np.hstack([embed @ w["value"], np.ones((len(embed), 1), np.float32)])
        own = embed @ w["out"] + w["bias"]

        def scores(before: np.ndarray) -> np.ndarray:
            length = before.shape[1]
            late = before[:, length - queries :]
            back = np.arange(length - queries, length)[:, None] - np.arange(length)
            distance = np.where(back >= 0, w["distance"][np.maximum(back, 0)], np.float32(-1e9))
            weight = np.take(asks, late, axis=0) @ np.ascontiguousarray(np.take(keys, before, axis=0).transpose(0, 2, 1))
            weight += distance
            np.exp(np.minimum(weight, 40, out=weight), out=weight)
            found = (weight @ np.take(values, before, axis=0)).reshape(-1, WIDTH + 1)
            return (found[:, :-1] / found[:, -1:] @ w["out"]).reshape(*late.shape, -1) + np.take(own, late, axis=0)

        return scores

    def log_probabilities(self, ids: np.ndarray, first: np.ndarray, start_id: int) -> np.ndarray:
        """Natural log probability of every id; ``first[r]:first[r + 1]`` are the ids of text ``r``.

        Windows overlap by half: each id is scored once, in the window in which it is in the later half,
        or in its text's first window.
        """
        half = WINDOW // 2
        component_scores = self._scorer(half)
        kind = self.vocabulary.of[ids]
        out = self.vocabulary.within[ids].copy()
        frequency = _frequencies(self.w["classes"])
        every, size = np.ones(COMPONENTS, np.float32), np.diff(first)
        # Every text in stretches of half a window; a window is a stretch and the one before it.
        stretches = -(-size // half)
        row = np.repeat(np.arange(len(size)), stretches)
        number = np.arange(len(row)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begin = first[row] + number * half
        count = np.minimum(half, first[row + 1] - begin)
        offset = np.arange(-half, half)
        for some in np.array_split(np.arange(len(row)), max(1, len(row) // _AT_ONCE)):
            for early in (True, False):
                own = some[(number[some] == 0) == early]
                if not len(own):
                    continue
                places = begin[own, None] + (offset[half:] if early else offset)
                before = kind[np.clip(places - 1, 0, len(kind) - 1)]
                # Windows that begin with their text.
                before[number[own] <= 1, 0] = self.vocabulary.of[start_id]
                scores = np.exp(np.minimum(component_scores(before), 80))
                target = places[:, -half:]
                held = np.arange(half) < count[own, None]
                chosen = (scores * np.take(frequency, kind[np.minimum(target, len(kind) - 1)], axis=0)) @ every
                out[target[held]] += np.log(np.maximum(chosen / (scores @ every), 1e-30))[held]
        return out

    def train(self, windows: Callable[[int], np.ndarray], steps: int, rate: float, batch: int = BATCH) -> None:
        """Adam on ``windows(batch)``, rows of ``WINDOW + 1`` ids drawn anew for each step."""
        moments = {name: (np.zeros(x.size, x.dtype), np.zeros(x.size, x.dtype)) for name, x in self.w.items()}
        for step in range(1, steps + 1):
            kind = self.vocabulary.of[windows(batch)]
            slopes = self._slopes(kind[:, :-1], kind[:, 1:])
            now = rate * min(1, step / 20) * (1 - step / (steps + 1))
            for name, slope in slopes.items():
                _adam(self.w[name].ravel("K"), slope.ravel("K"), *moments[name], now, step)

    def weights(self) -> np.ndarray:
        """All weights on end."""
        return np.concatenate([x.ravel() for x in self.w.values()])

    def set_weights(self, weights: np.ndarray) -> None:
        """Take over what :meth:`weights` of a model of this kind returned."""
        ends = np.cumsum([x.size for x in self.w.values()])[:-1]
        self.w = {n: part.reshape(x.shape).astype(np.float32) for (n, x), part in zip(self.w.items(), np.split(weights, ends))}
        self._by_class()

    def _slopes(self, before: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        w = self.w
        scores, state, found, weight, q, k, v, x, back = self._forward(before)
        every, frequency = np.ones((COMPONENTS, 1), np.float32), _frequencies(w["classes"])
        chance = np.exp(np.minimum(scores, 80, out=scores), out=scores).reshape(-1, COMPONENTS)
        # How far each component accounts for each target.
        share = np.take(frequency, target.ravel(), axis=0)
        share *= chance
        share *= 1 / (np.maximum(share @ every, 1e-30) * target.size)
        chance *= 1 / ((chance @ every) * target.size)
        p = np.subtract(chance, share, out=chance)
        classes = frequency * share.sum(axis=0)
        _add_rows(classes, target.ravel(), np.negative(share, out=share))
        d_state = p @ w["out"].T
        in_windows = d_state.reshape(v.shape)
        d_score = in_windows @ _turned(v)
        d_score -= np.einsum("ij,ij->i", d_state, found).reshape(*before.shape, 1)
        d_score *= weight
        d_q = (d_score @ k).reshape(x.shape) * np.float32(WIDTH**-0.5)
        d_k = (d_score.transpose(0, 2, 1) @ q).reshape(x.shape)
        d_v = (weight.transpose(0, 2, 1) @ in_windows).reshape(x.shape)
        slopes = {
            "query": x.T @ d_q,
            "key": x.T @ d_k,
            "value": x.T @ d_v,
            "out": state.T @ p,
            "distance": np.bincount(back.ravel(), d_score.sum(axis=0).ravel(), WINDOW).astype(np.float32),
            "bias": p.sum(axis=0),
            "classes": classes.T,
        }
        d_state += d_q @ w["query"].T
        d_state += d_k @ w["key"].T
        d_state += d_v @ w["value"].T
        slopes["embed"] = np.zeros_like(w["embed"])
        _add_rows(slopes["embed"], before.ravel(), d_state)
        return slopes
