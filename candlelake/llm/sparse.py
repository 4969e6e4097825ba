"""Sparse 0/1 matrices in compressed rows, and their products row by row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of ranges that start at ``starts`` and have ``sizes``, one range after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


@dataclass
class Incidence:
    """Row ``i`` has its ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        sizes = np.bincount(self.columns, minlength=self.width)
        return Incidence(np.append(0, np.cumsum(sizes)), rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1)


def product(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of all entries of ``left`` times ``right``.

    A row of the product is the sum of those rows of ``right`` that the row of ``left``
    names (Gustavson's order), so the work follows the ones and not the widths.
    """
    sizes = np.diff(right.starts)[left.columns]
    row_of = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))
    columns = right.columns[places(right.starts[:-1][left.columns], sizes)]
    entries, values = np.unique(np.repeat(row_of, sizes) * right.width + columns, return_counts=True)
    return entries // max(right.width, 1), entries % max(right.width, 1), values


def row_terms(left: Incidence, right: Incidence) -> np.ndarray:
    """How many ones add up in each row of the product, found without the product itself."""
    sums = np.append(0, np.cumsum(np.diff(right.starts)[left.columns]))
    return sums[left.starts[1:]] - sums[left.starts[:-1]]
