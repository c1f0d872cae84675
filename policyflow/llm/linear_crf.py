"""A linear-chain conditional random field over sequences of feature sets.

Small enough to train on the driver in seconds and to ship to tasks by
closure. Labels are integers from 0; a feature is any string.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np


@dataclass
class LinearChainCRF:
    n_labels: int
    emissions: dict[str, np.ndarray] = field(default_factory=dict)
    transitions: np.ndarray | None = None

    def __post_init__(self) -> None:
        if self.transitions is None:
            self.transitions = np.zeros((self.n_labels, self.n_labels))

    def score(self, features: Iterable[str]) -> np.ndarray:
        """Summed weights of the known features, one value per label."""
        total = np.zeros(self.n_labels)
        for name in features:
            weights = self.emissions.get(name)
            if weights is not None:
                total = total + weights
        return total

    def fit(self, sequences: Sequence[tuple[list[list[str]], list[int]]], epochs: int = 12,
            rate: float = 0.3, penalty: float = 1e-3) -> LinearChainCRF:
        """Maximise the penalised conditional likelihood by AdaGrad, sequence by sequence."""
        n = self.n_labels
        seen = {name: np.full(n, 1e-6) for rows, _ in sequences for row in rows for name in row}
        self.emissions = {name: np.zeros(n) for name in seen}
        seen_transitions = np.full((n, n), 1e-6)
        for _ in range(epochs):
            for rows, labels in sequences:
                if not rows:
                    continue
                unary = np.array([self.score(row) for row in rows])
                node, edge = self._marginals(unary)
                for row, label, expected in zip(rows, labels, node, strict=True):
                    gradient = -expected
                    gradient[label] += 1
                    for name in row:
                        step = gradient - penalty * self.emissions[name]
                        seen[name] += step * step
                        self.emissions[name] += rate * step / np.sqrt(seen[name])
                step = -edge - penalty * self.transitions
                for a, b in zip(labels, labels[1:], strict=False):
                    step[a, b] += 1
                seen_transitions += step * step
                self.transitions = self.transitions + rate * step / np.sqrt(seen_transitions)
        return self

    def _marginals(self, unary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities per position and expected transition counts."""
        potential = np.exp(self.transitions)
        local = np.exp(unary - unary.max(axis=1, keepdims=True))
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[0] = local[0] / local[0].sum()
        for i in range(1, len(local)):
            row = (forward[i - 1] @ potential) * local[i]
            forward[i] = row / row.sum()
        for i in range(len(local) - 2, -1, -1):
            row = potential @ (local[i + 1] * backward[i + 1])
            backward[i] = row / row.sum()
        node = forward * backward
        node /= node.sum(axis=1, keepdims=True)
        edge = np.zeros_like(potential)
        for i in range(1, len(local)):
            pair = forward[i - 1][:, None] * potential * (local[i] * backward[i])[None, :]
            edge += pair / pair.sum()
        return node, edge

    def decode(self, unary: Sequence[Sequence[float]]) -> list[int]:
        """The most probable label sequence (Viterbi), from scores per position."""
        if not len(unary):
            return []
        labels, move = range(self.n_labels), self.transitions.tolist()
        best, back = list(unary[0]), []
        for row in unary[1:]:
            step, came = [], []
            for b in labels:
                top, at = -math.inf, 0
                for a in labels:
                    value = best[a] + move[a][b]
                    if value > top:
                        top, at = value, a
                step.append(top + row[b])
                came.append(at)
            best = step
            back.append(came)
        label = max(labels, key=best.__getitem__)
        path = [label]
        for came in reversed(back):
            label = came[label]
            path.append(label)
        return path[::-1]
