"""The best rows of many groups, kept while rows stream by."""

from __future__ import annotations

import numpy as np


class BestRows:
    """Up to ``k`` rows with the highest scores for each group; equal scores go by the smaller id.

    Groups are numbered from 0.  ``least`` holds the lowest score that each group
    accepts.  Memory does not grow with the rows seen.
    """

    def __init__(self, k: int, least: np.ndarray) -> None:
        self.least = least.astype(np.int64)
        self.scores = np.full((len(least), k), np.iinfo(np.int64).min)
        self.ids = np.full((len(least), k), np.iinfo(np.int64).max)

    def kth(self) -> np.ndarray:
        """The score that a row must reach to enter each group."""
        return np.maximum(self.scores[:, -1], self.least)

    def add(self, groups: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer rows: row ``i`` has ``ids[i]`` and ``scores[i]`` in ``groups[i]``."""
        enters = scores >= np.maximum(self.scores[groups, -1], self.least[groups])
        groups, ids, scores = groups[enters], ids[enters], scores[enters]
        if not len(groups):
            return
        k = self.scores.shape[1]
        touched = np.unique(groups)
        groups = np.concatenate([np.repeat(touched, k), groups])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        # Every touched group has k rows at least, counting its empty places, which rank last.
        order = np.lexsort((ids, ~scores, groups))
        first = np.flatnonzero(np.diff(groups[order], prepend=-1))
        keep = order[first[:, None] + np.arange(k)]
        self.scores[touched], self.ids[touched] = scores[keep], ids[keep]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Groups, ids and scores of all rows kept."""
        group, place = np.nonzero(self.scores > np.iinfo(np.int64).min)
        return group, self.ids[group, place], self.scores[group, place]
