"""Smith-Waterman local alignment of two sequences of words."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment score and the aligned span of the passage."""

    score: int
    start: int
    stop: int


def align(
    query: np.ndarray, passage: np.ndarray, min_score: int = 1
) -> Alignment | None:
    """Return the best local alignment, or None below ``min_score``. Ties go to the earliest, then shortest."""
    if _score_upper_bound(query, passage) < min_score:
        return None
    score, query_stop, stop = _find_best_end_cell(query, passage, min_score)
    if score < min_score:
        return None
    _, _, length = _find_best_end_cell(
        query[:query_stop][::-1], passage[:stop][::-1], score
    )
    return Alignment(score, stop - length, stop)


def _score_upper_bound(query: np.ndarray, passage: np.ndarray) -> int:
    """Compute an upper bound on the alignment score by letting the query's words match in any order."""
    sorted_query = np.sort(query)
    in_query = sorted_query.searchsorted(passage, "right") > sorted_query.searchsorted(
        passage
    )
    prefix_sums = np.cumulative_sum(
        np.where(in_query, MATCH, max(MISMATCH, GAP)), include_initial=True
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _find_best_end_cell(
    query: np.ndarray, passage: np.ndarray, min_score: int
) -> tuple[int, int, int]:
    """Return the best score with its row and column in the scoring matrix.

    Keeps only one row in memory, and exits early once the remaining rows cannot reach ``min_score``
    or improve on the best score.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, word in enumerate(query, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # Subtracting the cumulative gap penalty reduces the horizontal gap recurrence to a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = int(row[col_idx]), row_idx, col_idx
        if row[col_idx] + MATCH * (len(query) - row_idx) < max(min_score, best[0] + 1):
            break
    return best
