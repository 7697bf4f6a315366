"""Sparse matrices in rows (CSR) as plain arrays, with the products that token alignment needs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Sparse:
    """Row ``i`` has ``values[starts[i]:starts[i + 1]]`` in the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @staticmethod
    def of(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Sparse:
        """From single entries in any order; those at the same place add up."""
        key = rows * width + columns
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        rows, columns = np.divmod(key[first], max(width, 1))
        values = np.add.reduceat(values[order], first) if len(first) else values[:0]
        return Sparse(np.searchsorted(rows, np.arange(height + 1)), columns, values, width)

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Sparse:
        return Sparse.of(self.columns, self.rows, self.values, self.width, len(self.starts) - 1)

    def times(self, other: Sparse) -> Sparse:
        """Matrix product row by row: each entry of a row adds its multiple of a row of ``other``."""
        begin = other.starts[self.columns]
        n = other.starts[self.columns + 1] - begin
        taken = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        return Sparse.of(np.repeat(self.rows, n), other.columns[taken], np.repeat(self.values, n) * other.values[taken], len(self.starts) - 1, other.width)
