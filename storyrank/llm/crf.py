"""Linear-chain conditional random fields over long runs of words or lines.

Labels of neighbours depend on each other through learned transitions.  Many texts are
laid end to end and cut into equal blocks; the blocks are worked on side by side, and
what passes between them is found from each block's product of transitions.  This gives
exact marginals at the same cost for one huge text as for many short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Items:
    """Things to label, each with a few binary features: item i has ``features[starts[i]:starts[i + 1]]``."""

    features: np.ndarray
    starts: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each item's weights; every item needs a feature."""
        return np.add.reduceat(weights[self.features], self.starts[:-1], axis=0)


@dataclass(frozen=True)
class Field:
    """Learned weights: of features and labels, of a label after another, of a first label."""

    weights: np.ndarray
    moves: np.ndarray
    begin: np.ndarray

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of each label at each place; ``first`` marks where texts begin."""
        return forward_backward(scores, first, self.moves, self.begin)[0]


def forward_backward(scores: np.ndarray, first: np.ndarray, moves: np.ndarray, begin: np.ndarray,
                     count_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Marginals of all places, and with ``count_moves`` the expected number of each move inside the texts."""
    size, labels = scores.shape
    steps = max(1, int(size ** 0.5))
    blocks = -(-size // steps)
    seen = np.ones((blocks * steps, labels))
    seen[:size] = np.exp(scores - scores.max(axis=1, keepdims=True))
    opens = np.ones(blocks * steps, bool)
    opens[:size] = first
    step = np.where(opens[:, None, None], np.exp(begin), np.exp(moves)) * seen[:, None, :]
    step = step.reshape(blocks, steps, labels, labels)

    through = step[:, 0]
    for s in range(1, steps):
        through = through @ step[:, s]
        through /= through.max(axis=(1, 2), keepdims=True)
    enter, leave = np.ones((blocks, labels)), np.ones((blocks, labels))
    for k in range(1, blocks):
        enter[k] = enter[k - 1] @ through[k - 1]
        enter[k] /= enter[k].sum()
    for k in range(blocks - 2, -1, -1):
        leave[k] = through[k + 1] @ leave[k + 1]
        leave[k] /= leave[k].sum()

    before, ahead = np.empty((steps + 1, blocks, labels)), np.empty((steps, blocks, labels))
    before[0] = enter
    for s in range(steps):
        now = (before[s][:, None] @ step[:, s])[:, 0]
        before[s + 1] = now / now.sum(axis=1, keepdims=True)
    for s in range(steps - 1, -1, -1):
        ahead[s] = leave
        leave = (step[:, s] @ leave[..., None])[..., 0]
        leave /= leave.sum(axis=1, keepdims=True)
    both = before[1:] * ahead
    both = (both / both.sum(axis=2, keepdims=True)).transpose(1, 0, 2).reshape(-1, labels)[:size]
    if not count_moves:
        return both, None
    pairs = before[:-1].transpose(1, 0, 2)[..., None] * step * ahead.transpose(1, 0, 2)[..., None, :]
    pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).reshape(-1, labels, labels)
    return both, pairs[~opens].sum(axis=0)


def fit(batches: list[tuple[Items, np.ndarray, np.ndarray, np.ndarray]], features: int, labels: int,
        rounds: int, rate: float = 0.3) -> Field:
    """Learn a field from batches of (items, which item each place holds, its label, where texts begin).

    Maximises the likelihood of the labels with steps that shrink for often-updated weights.
    """
    values = [np.zeros((features, labels)), np.zeros((labels, labels)), np.zeros(labels)]
    squares = [np.full_like(v, 1e-4) for v in values]
    for _ in range(rounds):
        for items, places, truth, first in batches:
            weights, moves, begin = values
            found, pairs = forward_backward(items.scores(weights)[places], first, moves, begin, count_moves=True)
            wrong = found
            wrong[np.arange(len(truth)), truth] -= 1
            count = len(items.starts) - 1
            each = np.column_stack([np.bincount(places, wrong[:, k], count) for k in range(labels)])
            spread = np.repeat(each, np.diff(items.starts), axis=0)
            slope = np.column_stack([np.bincount(items.features, spread[:, k], features) for k in range(labels)])
            inside = np.flatnonzero(~first)
            np.subtract.at(pairs, (truth[inside - 1], truth[inside]), 1)
            for value, square, g in zip(values, squares, (slope, pairs, wrong[first].sum(axis=0)), strict=True):
                g = g / len(truth)
                square += g * g
                value -= rate * g / np.sqrt(square)
    return Field(*(v.astype(np.float64) for v in values))
