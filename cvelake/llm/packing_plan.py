"""Plan how to bin-pack chunks into sequences, using only the number of chunks of each length.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved
within 1 + epsilon in Linear Time" (1981). Sequences with the same layout are handled as one pattern,
so runtime and plan size depend on the capacity rather than the number of chunks.
"""

import warnings
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Pairs of (maximum small-chunk length as a fraction of the capacity, number of groups for large chunks).
# A low fraction lets the linear program combine more chunks; a high one leaves more to fill its gaps.
Groupings = Sequence[tuple[float, int]]
GROUPINGS = ((1 / 5, 64), (1 / 4, 128), (1 / 3, 512))

# Stop the simplex method once it is provably within this many sequences of the optimum.
_OPTIMALITY_GAP = 0.25
_EPSILON = 1e-7


class PackingPattern(NamedTuple):
    """A layout shared by `sequences` sequences, with chunk counts by length (`pieces`) and `free` unused tokens each."""

    pieces: Counter
    sequences: int
    free: int


def plan_sequences(
    counts: Mapping[int, int], capacity: int, groupings: Groupings = GROUPINGS
) -> list[PackingPattern]:
    """Return patterns holding exactly `counts[length]` chunks of each length, using the best of the `groupings`."""
    plans = (_plan_for_grouping(counts, capacity, *grouping) for grouping in groupings)
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _plan_for_grouping(
    counts: Mapping[int, int], capacity: int, small_fraction: float, n_groups: int
) -> list[PackingPattern]:
    large_counts = {
        length: count
        for length, count in counts.items()
        if small_fraction * capacity < length < capacity
    }
    groups_by_size = group_by_length(large_counts, n_groups)
    sizes = np.array(list(groups_by_size), int)
    demands = np.array([group.total() for group in groups_by_size.values()])
    patterns = [
        pattern
        for slot_counts, n_sequences in solve_configuration_lp(sizes, demands, capacity)
        for pattern in _fill_slots(
            [groups_by_size[size] for size in np.repeat(sizes, slot_counts)],
            n_sequences,
            capacity,
        )
    ]
    ungrouped_counts = Counter(
        {
            length: count
            for length, count in counts.items()
            if length not in large_counts
        }
    )
    return best_fit_decreasing(
        patterns, sum(groups_by_size.values(), ungrouped_counts), capacity
    )


def group_by_length(counts: Mapping[int, int], n_groups: int) -> dict[int, Counter]:
    """Split the chunks, longest first, into groups of equal count, keyed by each group's maximum length."""
    chunks_per_group = ceil(sum(counts.values()) / n_groups)
    groups_by_size = defaultdict(Counter)
    size = 0
    remaining = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not remaining:
                size, remaining = length, chunks_per_group
            n_assigned = min(count, remaining)
            groups_by_size[size][length] += n_assigned
            count = count - n_assigned
            remaining = remaining - n_assigned
    return groups_by_size


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP and return each configuration's slots per size and rounded-down sequence count.

    Uses the revised simplex method with knapsack-based column generation (Gilmore and Gomory, 1961).
    Rounding down leaves less than one sequence per size unassigned.
    If floating-point errors cause cycling, the solver stops and warns with the remaining optimality gap.
    Every iteration is a feasible packing, so no chunks are lost.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution, visited_bases = basis_inverse @ demands, set()
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _max_price_configurations(sizes, dual_prices, capacity)
        total_prices = candidates @ dual_prices
        gap = solution.sum() * (1 - 1 / total_prices.max())
        basis_hash = hash(basis.tobytes())
        if gap <= _OPTIMALITY_GAP or total_prices.max() - 1 <= _EPSILON:
            break
        if basis_hash in visited_bases:
            warnings.warn(
                f"packing stopped up to {gap:.1f} sequences above the optimum of its groups",
                stacklevel=2,
            )
            break
        visited_bases.add(basis_hash)
        for entering in candidates[np.argsort(-total_prices, kind="stable")]:
            if (gain := entering @ dual_prices - 1) <= _EPSILON:
                continue
            direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
            leaving = np.where(
                direction > _EPSILON,
                (solution + _EPSILON) / np.maximum(direction, _EPSILON),
                np.inf,
            ).argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step_size = solution[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            solution = np.maximum(solution - step_size * direction, 0)
            basis[leaving], basis_inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step_size,
            )
            dual_prices = dual_prices - gain * pivot_row
    return [
        (slot_counts, int(n_sequences + _EPSILON))
        for slot_counts, n_sequences in zip(basis, solution)
    ]


def best_fit_decreasing(
    patterns: list[PackingPattern], counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Add each chunk, longest first, to the fullest sequence it fits in, or to a new sequence if there is none."""
    get_free_tokens = attrgetter("free")
    patterns = sorted(patterns, key=get_free_tokens)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(patterns, length, key=get_free_tokens)
            target = (
                patterns.pop(best_fit_index)
                if best_fit_index < len(patterns)
                else PackingPattern(Counter(), count, capacity)
            )
            per_sequence = min(target.free // length, count)
            n_filled = min(target.sequences, count // per_sequence)
            count -= per_sequence * n_filled
            updated = PackingPattern(
                target.pieces + Counter({length: per_sequence}),
                n_filled,
                target.free - per_sequence * length,
            )
            insort(patterns, updated, key=get_free_tokens)
            if target.pieces and n_filled < target.sequences:
                insort(
                    patterns,
                    target._replace(sequences=target.sequences - n_filled),
                    key=get_free_tokens,
                )
    return patterns


def _max_price_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-priced configuration that contains it (an unbounded knapsack problem)."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        totals = np.where(remaining >= 0, best_value[remaining] + prices, 0)
        best_value[capacities] = totals.max(axis=1).clip(0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, totals.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes), dtype=int)
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(best_item[capacities] >= 0)):
        configurations[active_rows, best_item[capacities[active_rows]]] += 1
        capacities[active_rows] -= sizes[best_item[capacities[active_rows]]]
    return configurations


def _fill_slots(
    slot_groups: list[Counter], n_sequences: int, capacity: int
) -> Iterator[PackingPattern]:
    """Fill each slot of a configuration with the longest remaining chunks of its group, removing them in place."""
    slots_per_group = [
        sum(other is group for other in slot_groups) for group in slot_groups
    ]
    while n_sequences and all(
        group.total() >= n_slots for group, n_slots in zip(slot_groups, slots_per_group)
    ):
        n_identical = max(
            1,
            min(
                n_sequences,
                *(
                    group[max(+group)] // n_slots
                    for group, n_slots in zip(slot_groups, slots_per_group)
                ),
            ),
        )
        lengths = []
        for group in slot_groups:
            lengths.append(max(+group))
            group[lengths[-1]] -= n_identical
        yield PackingPattern(Counter(lengths), n_identical, capacity - sum(lengths))
        n_sequences -= n_identical
