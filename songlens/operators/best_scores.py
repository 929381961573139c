"""Which of many approximate scores can be among the highest, so that only these are computed in full."""

from __future__ import annotations

import numpy as np


def possible_best(scores, n, error):
    """For each row of ``scores``, the places that can hold its n highest, if each is wrong by ``error`` at most; minus infinity is no score."""
    groups = 4 * n
    lowest = np.full(len(scores), np.finfo(scores.dtype).min)
    if scores.shape[1] > groups:
        # The n-th highest of the maxima of separate groups is at most the n-th highest score.
        whole = scores[:, :scores.shape[1] // groups * groups].reshape(len(scores), -1, groups).max(axis=1)
        lowest = np.maximum(lowest, np.partition(whole, groups - n, axis=1)[:, groups - n] - 2 * error)
    return [np.flatnonzero(row >= least) for row, least in zip(scores, lowest.astype(scores.dtype))]
