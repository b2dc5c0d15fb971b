"""Prune pairs of series that cannot reach a correlation threshold, for any pattern of missing days.

Mean-center each series over its observed days, normalize it to unit length and zero-fill missing days. Over the ``n``
days that two series share, let ``s`` be a series' sum and ``d <= 1`` its norm after re-centering. Their correlation is::

    (x . y - s_x s_y / n) / (d_x d_y)

Since ``d_x d_y >= d_x + d_y - 1`` and ``|s_x s_y| <= (s_x^2 + s_y^2) / 2``, it reaches a threshold ``t > 0`` only if::

    x . y + slack_x + slack_y >= t,  where  slack = t (1 - d) + s^2 / 2n

A series' slack depends only on the other series' trading calendar, and most symbols share the same calendar. Evaluating
the bound therefore costs little more than one single-precision matrix product.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Directions:
    """Series as unit vectors (``units``), distinct day masks (``calendars``) and per-series mask indices (``calendar``)."""

    units: np.ndarray
    calendars: np.ndarray
    calendar: np.ndarray

    @classmethod
    def of(cls, series: np.ndarray) -> "Directions":
        """Build from a matrix with one row per series, where NaN marks a missing day."""
        is_observed = np.isfinite(series)
        centered = np.where(
            is_observed, series - np.nanmean(series, axis=1, keepdims=True), 0
        )
        norms = np.linalg.norm(centered, axis=1, keepdims=True)
        masks = np.ascontiguousarray(np.packbits(is_observed, axis=1))
        keys = masks.view(f"V{masks.shape[1]}")[:, 0]
        _, unique_idx, calendar_idx = np.unique(
            keys, return_index=True, return_inverse=True
        )
        return cls(
            centered / np.where(norms > 0, norms, 1),
            is_observed[unique_idx].astype(float),
            calendar_idx,
        )


def may_reach_threshold(
    left: Directions, right: Directions, threshold: float, min_days: int
) -> np.ndarray:
    """Return a mask of pairs that may reach ``threshold`` over at least ``min_days`` shared days (no false negatives)."""
    shared_days = left.calendars @ right.calendars.T
    bound = left.units.astype(np.float32) @ right.units.astype(np.float32).T
    bound += _compute_slack(left, right, shared_days, threshold, min_days).take(
        right.calendar, axis=1
    )
    bound += _compute_slack(right, left, shared_days.T, threshold, min_days).T.take(
        left.calendar, axis=0
    )
    tolerance = (left.units.shape[1] + 16) * float(np.finfo(np.float32).eps)
    return bound >= threshold - tolerance


def _compute_slack(
    series: Directions,
    other: Directions,
    shared_days: np.ndarray,
    threshold: float,
    min_days: int,
) -> np.ndarray:
    """Return each series' slack against each calendar in ``other``, or ``-inf`` if they share too few days."""
    n_days = shared_days[series.calendar]
    mean_correction = (series.units @ other.calendars.T) ** 2 / np.maximum(n_days, 1)
    centered_norm = np.sqrt(
        np.maximum(series.units**2 @ other.calendars.T - mean_correction, 0)
    )
    return np.where(
        n_days >= min_days,
        max(threshold, 0) * (1 - centered_norm) + mean_correction / 2,
        -np.inf,
    ).astype(np.float32)
