"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa 1999)."""

from dataclasses import dataclass

import numpy as np


@dataclass(slots=True)
class _CandidateSegment:
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, exclusive end, score)`` for each maximal scoring segment.

    These are the highest-scoring segment and, recursively, the highest-scoring segments to its left and right. A
    segment must start and end on a positive score, so only those positions are visited. Each candidate points to the
    nearest earlier candidate that starts at a lower prefix sum, which keeps the search linear.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    indices = np.flatnonzero(scores > 0)
    candidates = []
    for idx, sum_before, sum_after in zip(
        indices.tolist(),
        prefix_sums[indices].tolist(),
        prefix_sums[indices + 1].tolist(),
        strict=True,
    ):
        start, lower_idx = idx, len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].total_before >= sum_before:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].total_after >= sum_after:
                break
            merged = candidates[lower_idx]
            del candidates[lower_idx:]
            start = merged.start
            sum_before = merged.total_before
            lower_idx = merged.lower
        candidates.append(
            _CandidateSegment(start, idx + 1, sum_before, sum_after, lower_idx)
        )
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]
