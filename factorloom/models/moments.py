"""Single-pass means and covariances: the sufficient statistics for the linear regressions in this package."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np


def product_sums(values: Sequence[str], weight: str = "1D") -> str:
    """Build a SQL aggregate that returns the weighted sums of all pairwise products of ``1, *values`` as an array.

    The sums are additive across groups. Values should be close to 0 relative to their spread, or
    precision is lost when computing covariances.
    """
    pairs = combinations_with_replacement(["1D", *values], 2)
    products = (
        " * ".join(term for term in (weight, *pair) if term != "1D") or "1D"
        for pair in pairs
    )
    return f"array({', '.join(f'sum({product})' for product in products)})"


def product_matrix(sums: Sequence[float]) -> np.ndarray:
    """Expand the upper triangle returned by ``product_sums`` into a full symmetric matrix."""
    size = int(np.sqrt(2 * len(sums)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = sums
    return matrix + np.triu(matrix, 1).T


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix of a set of columns."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_sums(
        cls, sums: Sequence[float], origin: Sequence[float] | float = 0.0
    ) -> "Moments":
        """Compute moments from ``product_sums``. ``origin`` is the offset that was subtracted before summing."""
        raw_moments = product_matrix(sums) / sums[0]
        mean = raw_moments[0, 1:]
        return cls(
            int(sums[0]), mean + origin, raw_moments[1:, 1:] - np.outer(mean, mean)
        )

    def ridge_slopes(
        self, penalty: float, scales: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Regress the last column on the others, each divided by its scale, with an unpenalized intercept.

        Minimizes the mean squared error plus ``penalty`` times the sum of the squared slopes.
        """
        feature_cov = self.covariance[:-1, :-1] / np.outer(scales, scales)
        return np.linalg.solve(
            feature_cov + penalty * np.eye(len(feature_cov)),
            self.covariance[:-1, -1] / scales,
        )
