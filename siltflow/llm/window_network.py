"""A small network that predicts a hidden token from the tokens on both sides of it.

The neighbours' embeddings feed one tanh layer. Two softmaxes choose a group of classes and a class of
tokens in it, and a binary tree chooses the token (Morin and Bengio, "Hierarchical Probabilistic Neural
Network Language Model", 2005). That is exactly normalised, and a token costs only the logarithm of the
vocabulary's size. All weights are views of one flat vector, so that tasks can exchange and average them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from siltflow.llm.words import distinct, concat_ranges, prefix_sums

# Logits saturate here, far beyond any that training reaches, so their exponentials cannot overflow.
_MAX_LOGIT = 50
# A larger vocabulary gets deeper trees, which cost less than wider softmaxes.
_NUM_CLASSES = 512
# Squares that are stored over a smaller scale could overflow single precision.
_MIN_SCALE = 1e-12
# These only divide the work, into parts that fit the processor's cache.
_POSITIONS_PER_MATMUL = 64
_POSITIONS_PER_TILE = 32
_ROWS_PER_UPDATE = 1536
_CELLS_PER_STEP = 64


class Layers(NamedTuple):
    """The parts of a weight or gradient vector. The last hidden unit is always 1, which gives biases."""

    embeddings: np.ndarray
    mixing: np.ndarray
    group_outputs: np.ndarray
    class_outputs: np.ndarray
    fork_outputs: np.ndarray


class SparseGradient(NamedTuple):
    """The gradient by some distinct rows of a layer. That by all others is 0."""

    rows: np.ndarray
    values: np.ndarray


class Network(NamedTuple):
    """The architecture. Adjacent tokens should be alike in frequency, and ``blank`` lies beyond a text."""

    group_bounds: np.ndarray  # among the classes
    class_bounds: np.ndarray  # among the tokens
    classes: np.ndarray  # per token, its class
    depths: np.ndarray  # and the number of forks above it
    radius: int
    embedding_size: int
    hidden_size: int

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, radius: int, embedding_size: int, hidden_size: int
    ) -> Network:
        """Classes with equal sums of frequency, so that common tokens are in small ones."""
        bounds = _balanced_bounds(counts, min(len(counts) // 3 + 1, _NUM_CLASSES))
        groups = _balanced_bounds(
            np.add.reduceat(counts, bounds[:-1]), math.isqrt(len(bounds))
        )
        sizes = np.diff(bounds)
        depths = (np.frexp(concat_ranges(sizes, sizes))[1] - 1).astype(np.uint8)
        classes = np.arange(len(sizes), dtype=np.uint16).repeat(sizes)
        return cls(groups, bounds, classes, depths, radius, embedding_size, hidden_size)

    @property
    def blank(self) -> int:
        """The number that pads texts. It is never predicted."""
        return int(self.class_bounds[-1])

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.blank + 1, self.embedding_size),
            (2 * self.radius, self.embedding_size, self.hidden_size),
            (len(self.group_bounds) - 1, self.hidden_size),
            (len(self.class_bounds) - 1, self.hidden_size),
            (self.blank, self.hidden_size),
        ]

    def layers(self, vector: np.ndarray) -> Layers:
        """Views of a flat vector."""
        parts = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return Layers(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, self._shapes, strict=True)
            )
        )

    def initial_weights(self, counts: np.ndarray) -> np.ndarray:
        """Weights that predict every token by its frequency alone."""
        weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        layers = self.layers(weights)
        random = np.random.default_rng(0)
        layers.embeddings[:] = random.normal(0, 0.1, layers.embeddings.shape)
        layers.mixing[:] = random.normal(
            0, self.embedding_size**-0.5, layers.mixing.shape
        )
        of_class = np.add.reduceat(counts, self.class_bounds[:-1]) / counts.sum()
        layers.group_outputs[:, -1] = np.log(
            np.add.reduceat(of_class, self.group_bounds[:-1])
        )
        layers.class_outputs[:, -1] = np.log(of_class)
        for first, stop in pairwise(self.class_bounds):
            layers.fork_outputs[first + 1 : stop, -1] = _branch_log_odds(
                counts[first:stop]
            )
        return weights

    def windows(self, tokens: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Stretches that predict ``size`` places each, with ``radius`` more tokens at both ends."""
        for first in range(0, len(tokens) - 2 * self.radius, size):
            yield tokens[first : first + size + 2 * self.radius]

    def log_probabilities(
        self,
        weights: np.ndarray,
        window: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Those of a window's inner tokens, 0 for blanks. ``gradient`` is set to that of their sum."""
        found = _ForwardPass(self, self.layers(weights), window)
        if gradient is not None:
            gradient[:] = 0
            for layer, (rows, slopes) in zip(
                self.layers(gradient), found.backward(), strict=True
            ):
                layer[rows] = slopes
        return found.log_probabilities()

    def slopes(self, layers: Layers, window: np.ndarray) -> list[SparseGradient]:
        """That gradient layer by layer, in only the rows that the window touches."""
        return _ForwardPass(self, layers, window).backward()


class RmsProp:
    """Gradient ascent in which each weight's step is scaled by the size of its recent gradients.

    The mean squares are stored over a common scale. Shrinking that lets all of them fade at once, so a
    step visits only the rows that have a gradient.
    """

    def __init__(self, network: Network, weights: np.ndarray, rate: float) -> None:
        self.weights = weights.copy()
        self.layers = network.layers(self.weights)
        self._squares = network.layers(np.zeros_like(weights))
        self._rate = rate
        self._steps = 0
        self._scale = 1.0

    def step(self, gradient: Sequence[SparseGradient]) -> None:
        """Move the weights along ``gradient``."""
        self._steps += 1
        share = max(1 / self._steps, 0.02)
        if self._steps > 1:
            self._scale *= 1 - share
        if self._scale < _MIN_SCALE:
            for squares in self._squares:
                squares *= self._scale
            self._scale = 1.0
        for weights, squares, layer in zip(
            self.layers, self._squares, gradient, strict=True
        ):
            for first in range(0, len(layer.rows), _ROWS_PER_UPDATE):
                rows, slopes = (
                    part[first : first + _ROWS_PER_UPDATE] for part in layer
                )
                work = np.square(slopes)
                work *= share / self._scale
                work += squares.take(rows, axis=0)
                _put_rows(squares, rows, work)
                work += 0.01 / self._scale
                np.divide(slopes, np.sqrt(work, out=work), out=work)
                work *= self._rate / math.sqrt(self._scale)
                work += weights.take(rows, axis=0)
                _put_rows(weights, rows, work)


class _ForwardPass:
    """The network applied to one window."""

    def __init__(self, network: Network, layers: Layers, window: np.ndarray) -> None:
        self._layers = layers
        self._window = window
        self._radius = network.radius
        self._size = len(window) - 2 * network.radius
        span = 2 * network.radius + 1
        inner = window[network.radius : network.radius + self._size]
        places = np.flatnonzero(inner != network.blank)

        # In class order, the places of each group are adjacent.
        self._order = order = places[
            np.argsort(network.classes[inner[places]], kind="stable")
        ]
        classes = network.classes[inner[order]].astype(np.int64)

        # A place reads the whole span around it, in which the hidden token meets only zeros.
        self._mixing = np.insert(layers.mixing, network.radius, 0, axis=0)
        padding = np.full(
            -len(window) % (span * _POSITIONS_PER_MATMUL) + span - 1, network.blank
        )
        self._around = _sliding_windows(
            layers.embeddings.take(np.concatenate([window, padding]), axis=0), span
        )
        self._states = states = _convolve(self._around, self._mixing).take(
            order, axis=0
        )
        np.tanh(states, out=states)
        states[:, -1] = 1
        self._class = _GroupedSoftmax(network, layers, states, classes)
        self._token = _TreePaths(network, layers.fork_outputs, states, inner[order])

    def log_probabilities(self) -> np.ndarray:
        result = np.zeros(self._size)
        result[self._order] = (
            self._class.log_probabilities() + self._token.log_probabilities()
        )
        return result

    def backward(self) -> list[SparseGradient]:
        """The gradient by each layer."""
        by_group, by_class, pulls = self._class.backward()
        by_fork, more = self._token.backward()
        pulls += more
        pulls *= np.subtract(1, np.square(self._states, out=more), out=more)

        products, span, places, _ = self._around.shape
        in_text_order = np.zeros(
            (span - 1 + products * places * span, pulls.shape[1]), pulls.dtype
        )
        _put_rows(in_text_order[span - 1 :], self._order, pulls)
        by_product = self._around.swapaxes(2, 3) @ _strided_view(
            in_text_order[span - 1 :], span
        )
        by_mixing = np.delete(
            by_product.sum(axis=(0, 1)).reshape(self._mixing.shape),
            self._radius,
            axis=0,
        )
        moves = _convolve(
            _sliding_windows(in_text_order, span), self._mixing[::-1].swapaxes(1, 2)
        )
        by_token = _sum_by_row(
            self._window, moves[: len(self._window)], len(self._layers.embeddings)
        )
        return [
            by_token,
            *(
                SparseGradient(np.arange(len(s)), s)
                for s in (by_mixing, by_group, by_class)
            ),
            by_fork,
        ]


class _GroupedSoftmax:
    """Each group of states against all groups and its own classes, in one product."""

    def __init__(
        self, network: Network, layers: Layers, states: np.ndarray, classes: np.ndarray
    ) -> None:
        self._layers = layers
        self._states = states
        self._groups = len(layers.group_outputs)
        bounds = np.searchsorted(classes, network.group_bounds)
        self._bounds = np.column_stack([network.group_bounds, bounds]).tolist()
        counts = np.diff(bounds)
        origins = (self._groups - network.group_bounds[:-1]) * counts - bounds[:-1]
        self._cells = (
            origins.repeat(counts)
            + classes * counts.repeat(counts)
            + np.arange(len(classes))
        )

    def log_probabilities(self) -> np.ndarray:
        chosen, totals = np.empty((2, 2, len(self._states)), self._states.dtype)
        for group, _, own, _, values in self._forward():
            chosen[0, own], chosen[1, own] = values[group], values.take(
                self._cells[own]
            )
            np.add.reduce(values[: self._groups], out=totals[0, own])
            np.add.reduce(values[self._groups :], out=totals[1, own])
        return (np.log(chosen) - np.log(totals)).sum(axis=0)

    def backward(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The gradient by the groups' outputs, by the classes' and by the states."""
        by_group, by_class = map(
            np.zeros_like, (self._layers.group_outputs, self._layers.class_outputs)
        )
        pulls = np.empty_like(self._states)
        for group, rows, own, outputs, values in self._forward():
            for part in values[: self._groups], values[self._groups :]:
                part *= -1 / np.add.reduce(part)
            values[group] += 1
            values.ravel()[self._cells[own]] += 1
            slopes = values @ self._states[own]
            by_group += slopes[: self._groups]
            by_class[rows] = slopes[self._groups :]
            np.matmul(values.T, outputs, out=pulls[own])
        return by_group, by_class, pulls

    def _forward(self) -> Iterator[tuple[int, slice, slice, np.ndarray, np.ndarray]]:
        """Per group: its number, classes and places, its output rows and their logits' exponentials."""
        of_groups = self._layers.group_outputs
        of_classes = self._layers.class_outputs
        # States lie within -1 and 1, so no logit exceeds the absolute sum of its row.
        saturates = any(
            np.abs(part).sum(axis=1).max() > _MAX_LOGIT
            for part in (of_groups, of_classes)
        )
        for group, (begin, end) in enumerate(pairwise(self._bounds)):
            rows, own = map(slice, begin, end)
            if own.start < own.stop:
                outputs = np.concatenate([of_groups, of_classes[rows]])
                values = outputs @ self._states[own].T
                if saturates:
                    np.clip(values, -_MAX_LOGIT, _MAX_LOGIT, out=values)
                yield group, rows, own, outputs, np.exp(values, out=values)


class _TreePaths:
    """Each state against the forks between its target's class and the target.

    A class of n tokens has the forks 1 to n - 1 and the leaves n to 2n - 1. Fork i leads to 2i and
    2i + 1, and its output row, the class's first plus i, gives the log-odds of the latter.

    Paths in one class share forks, which are fetched once. A tile, the states of a few classes, is
    multiplied by the forks that the window uses in them, and each step of a path is one cell of that.
    """

    def __init__(
        self,
        network: Network,
        outputs: np.ndarray,
        states: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self._states, self._size = states, len(outputs)
        depths = network.depths[targets]
        classes = network.classes[targets].astype(np.int64)
        firsts = network.class_bounds[classes]
        leaves = targets - firsts + np.diff(network.class_bounds)[classes]
        self._owners = owners = np.arange(len(targets)).repeat(depths)
        below = leaves[owners] >> (np.arange(len(owners)) - prefix_sums(depths)[owners])
        self._signs = 2 * (below & 1).astype(states.dtype) - 1
        cuts, row_bounds, self._rows, numbers = _tiles(
            firsts, owners, below >> 1, len(outputs)
        )
        self._forks = forks = outputs.take(self._rows, axis=0)

        widths = np.diff(cuts)
        starts = prefix_sums(widths * np.diff(row_bounds))
        origins = concat_ranges(starts[:-1] - row_bounds[:-1] * widths, widths)
        self._cells = origins[owners] + numbers * widths.repeat(widths)[owners]
        self._values = np.empty(starts[-1], states.dtype)
        self._tiles = []
        bounds = np.column_stack([cuts, row_bounds, starts])
        filled = np.hstack([bounds[:-1], bounds[1:]])[starts[:-1] < starts[1:]]
        for first, low, begin, stop, high, end in filled.tolist():
            tile = self._values[begin:end].reshape(high - low, -1)
            forks[low:high].dot(states[first:stop].T, tile)
            self._tiles.append((slice(low, high), slice(first, stop), tile))
        self._odds = np.exp(
            np.clip(self._signs * self._values[self._cells], -_MAX_LOGIT, _MAX_LOGIT)
        )

    def log_probabilities(self) -> np.ndarray:
        return np.bincount(
            self._owners, np.log(self._odds / (1 + self._odds)), len(self._states)
        )

    def backward(self) -> tuple[SparseGradient, np.ndarray]:
        """The gradient by the outputs, and that by the states."""
        self._values.fill(0)
        self._values[self._cells] = self._signs / (1 + self._odds)
        slopes = np.empty_like(self._forks)
        pulls = np.zeros(self._states.shape, self._states.dtype)
        for rows, own, tile in self._tiles:
            tile.dot(self._states[own], slopes[rows])
            tile.T.dot(self._forks[rows], pulls[own])
        if np.all(self._rows[:-1] < self._rows[1:]):
            return SparseGradient(self._rows, slopes), pulls
        return _sum_by_row(self._rows, slopes, self._size), pulls


def _tiles(
    firsts: np.ndarray, owners: np.ndarray, forks: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """The tiles' bounds among the places and among their rows, those rows, and each step's among them."""
    rows = firsts[owners] + forks
    used, numbers = _unique_with_inverse(rows, size)
    cuts = distinct(
        np.append(np.searchsorted(firsts, firsts[::_POSITIONS_PER_TILE]), len(firsts))
    )
    bounds = np.append(np.searchsorted(used, firsts[cuts[:-1]]), len(used))
    if np.diff(cuts) @ np.diff(bounds) <= _CELLS_PER_STEP * len(rows):
        return cuts, bounds, used, numbers
    # A crowded class, as in a word list, would cost the square of its places, so tiles cut through it.
    cuts = np.append(np.arange(0, len(firsts), _POSITIONS_PER_TILE), len(firsts))
    used, numbers = np.unique(
        owners // _POSITIONS_PER_TILE * size + rows, return_inverse=True
    )
    return (
        cuts,
        np.searchsorted(used, np.arange(len(cuts)) * size),
        used % size,
        numbers,
    )


def _strided_view(rows: np.ndarray, span: int) -> np.ndarray:
    """A view of ``rows`` as a stack of matrices, each of rows that lie ``span`` apart."""
    return rows.reshape(-1, _POSITIONS_PER_MATMUL, span, rows.shape[1]).swapaxes(1, 2)


def _sliding_windows(rows: np.ndarray, span: int) -> np.ndarray:
    """Every ``span`` adjacent rows as one. Those of a matrix do not overlap, so products need no copy."""
    return _strided_view(
        sliding_window_view(rows.ravel(), span * rows.shape[1])[:: rows.shape[1]], span
    )


def _convolve(spans: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Per span, in their first order, the sum of each of its rows times that row's matrix."""
    result = np.empty((math.prod(spans.shape[:3]), matrices.shape[2]), spans.dtype)
    np.matmul(
        spans,
        matrices.reshape(spans.shape[3], -1),
        out=_strided_view(result, len(matrices)),
    )
    return result


def _unique_with_inverse(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` of a layer of that ``size`` in order, and the place of each among them."""
    is_used = np.zeros(size, bool)
    numbers = np.empty(size, np.int64)
    is_used[rows] = True
    used = np.flatnonzero(is_used)
    numbers[used] = np.arange(len(used))
    return used, numbers[rows]


def _sum_by_row(rows: np.ndarray, vectors: np.ndarray, size: int) -> SparseGradient:
    """For each distinct value of ``rows``, all below ``size``, the sum of the vectors at its places."""
    used, numbers = _unique_with_inverse(rows, size)
    sums = np.zeros((len(used), vectors.shape[1]), vectors.dtype)
    cells = np.arange(sums.size).reshape(sums.shape).take(numbers, axis=0)
    np.add.at(sums.ravel(), cells.ravel(), vectors.ravel())
    return SparseGradient(used, sums)


def _put_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``target[rows] = values`` for contiguous arrays of one type. Rows move faster as single items."""
    row = f"V{target[0].nbytes}"
    target.ravel().view(row).put(rows, values.ravel().view(row))


def _branch_log_odds(counts: np.ndarray) -> np.ndarray:
    """Per fork of one class, from 1, the log-odds of its second branch by the tokens' ``counts``."""
    below = np.r_[np.zeros(len(counts)), counts]
    stop = len(counts)
    while stop > 1:
        first = (stop + 1) // 2
        below[first:stop] = below[2 * first : 2 * stop].reshape(-1, 2).sum(axis=1)
        stop = first
    return np.log(below[3::2] / below[2::2])


def _balanced_bounds(counts: np.ndarray, parts: int) -> np.ndarray:
    """The bounds of at most ``parts`` runs of ``counts`` with about equal sums."""
    mass = np.cumsum(counts)
    firsts = np.searchsorted(mass, np.linspace(0, mass[-1], parts, endpoint=False))
    return np.unique(np.r_[firsts, len(counts)])
