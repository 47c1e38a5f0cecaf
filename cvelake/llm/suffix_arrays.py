"""Suffix arrays, longest common prefix (LCP) arrays and longest previous factors, computed within a single task."""

from collections.abc import Iterator

import numpy as np


def suffix_arrays_by_column(
    strings: np.ndarray, last_column: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort the suffixes starting at each column of a byte matrix, from `last_column` down to 0.

    Yields the column index, the row indices in suffix order, and each suffix's LCP with its
    predecessor. Only the first ordering needs a comparison sort. Each later one is induced from the
    column to its right by a stable sort on the prepended byte.
    """
    suffixes = np.ascontiguousarray(strings[:, last_column:])
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    mismatches = suffixes[order[1:]] != suffixes[order[:-1]]
    lcp = np.append(
        0,
        np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]),
    ).astype(np.int32)
    yield last_column, order, lcp
    prefix_columns = np.ascontiguousarray(strings[:, :last_column].T)
    for column in reversed(range(last_column)):
        first_bytes = prefix_columns[column][order]
        permutation = np.argsort(first_bytes, kind="stable")
        first_bytes = first_bytes[permutation]
        order = order[permutation]
        lcp = subset_lcp(lcp, permutation) + 1
        lcp[np.append(True, first_bytes[1:] != first_bytes[:-1])] = 0
        yield column, order, lcp


def subset_lcp(lcp: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the LCP of each suffix in `indices` with the previous one listed. Only valid where `indices` ascend."""
    range_minima = np.minimum.reduceat(np.append(lcp, np.int32(0)), indices + 1)
    return np.append(np.int32(0), range_minima)[:-1]


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and suffix array index of each suffix's longest match that starts earlier in the text.

    The match is the previous or next suffix with a smaller position (Crochemore and Ilie,
    "Computing Longest Previous Factor in Linear Time and Applications", 2008). The index is
    undefined where the length is 0.
    """
    prev_lcp, prev_indices = _previous_smaller_values(positions, lcp)
    next_lcp, next_indices = (
        values[::-1]
        for values in _previous_smaller_values(
            positions[::-1], np.append(0, lcp[:0:-1])
        )
    )
    return np.maximum(prev_lcp, next_lcp), np.where(
        prev_lcp >= next_lcp, prev_indices, len(positions) - 1 - next_indices
    )


def _previous_smaller_values(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP and index of the nearest preceding suffix with a smaller position, using vectorized binary lifting.

    The stride is bounded by the longest run of suffixes that share a prefix.
    """
    longest_run = int(np.diff(np.flatnonzero(lcp == 0), append=len(lcp)).max())
    min_positions = [np.append(-1, positions[:-1])]
    min_lcps = [lcp]
    for level in range(longest_run.bit_length() - 1):
        for sparse_table in (min_positions, min_lcps):
            minima, stride = sparse_table[-1], 1 << level
            sparse_table.append(
                np.append(
                    minima[:stride], np.minimum(minima[stride:], minima[:-stride])
                )
            )
    cursors = np.arange(len(positions))
    match_lengths = lcp.copy()
    for level in reversed(range(len(min_positions))):
        active = np.flatnonzero(min_positions[level][cursors] > positions)
        match_lengths[active] = np.minimum(
            match_lengths[active], min_lcps[level][cursors[active]]
        )
        cursors[active] -= 1 << level
    return np.minimum(match_lengths, lcp[cursors]), cursors - 1
