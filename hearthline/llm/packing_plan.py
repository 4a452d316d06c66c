"""Bin packing on a histogram of lengths, using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large items, split them into groups of equal cardinality, and round each group up to its maximum length.
2. Solve the configuration linear programme (LP) over the few remaining sizes by column generation.
3. Replace the rounded sizes with the actual lengths, which frees some capacity.
4. Pack the small items, and the few large ones left over from rounding down the LP solution, by best-fit decreasing.

Identical sequences are stored as one pattern with a count, so time and memory depend on capacity, not corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping

import numpy as np

type Pattern = tuple[int, ...]

TOLERANCE = 1e-7


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, large_fraction: float, max_groups: int
) -> Counter[Pattern]:
    """Return the number of sequences per packing pattern, such that every item in `histogram` has exactly one slot."""
    large_items = {
        length: count
        for length, count in histogram.items()
        if large_fraction * capacity < length < capacity
    }
    queues = _build_size_groups(large_items, max_groups)
    demand = np.array(
        [sum(count for _, count in queue) for queue in queues.values()], float
    )
    patterns: Counter[Pattern] = Counter()
    for sizes, count in _solve_configuration_lp(
        np.array(list(queues), int), demand, capacity
    ):
        for pattern, n_sequences in _assign_actual_lengths(
            [queues[size] for size in sizes], count
        ):
            patterns[pattern] += n_sequences

    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_items
        }
    )
    for length, count in (run for queue in queues.values() for run in queue):
        remaining[length] += count
    return _pack_best_fit(patterns, remaining, capacity)


def _build_size_groups(
    histogram: Mapping[int, int], max_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to a queue of its items as ``(length, count)`` runs, longest first."""
    pending = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // max_groups)
    queues: dict[int, deque[tuple[int, int]]] = {}
    while pending:
        queues.setdefault(pending[0][0], deque()).extend(
            _pop_items(pending, cardinality)
        )
    return queues


def _pop_items(queue: deque[tuple[int, int]], limit: int) -> list[tuple[int, int]]:
    popped = []
    while queue and limit:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        popped.append((length, min(count, limit)))
        limit -= popped[-1][1]
    return popped


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Cover `demand` with the fewest sequences using the revised simplex method, and round the counts down."""
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Equal demands make the LP degenerate. A small random perturbation keeps the simplex method from cycling.
    counts = inverse @ (demand + np.random.default_rng(0).uniform(0, 0.01, len(sizes)))
    improved = True
    while improved:
        improved = False
        columns = _solve_knapsacks(sizes, inverse.sum(axis=0), capacity)
        while (values := columns @ inverse.sum(axis=0)).max() > 1 + TOLERANCE:
            entering = columns[values.argmax()]
            direction = inverse @ entering
            eligible_rows = np.flatnonzero(direction > TOLERANCE)
            leaving = eligible_rows[
                np.argmin(counts[eligible_rows] / direction[eligible_rows])
            ]
            step = counts[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            counts -= step * direction
            nonzero_rows = np.flatnonzero(direction)
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            counts[leaving], inverse[leaving], basis[:, leaving], improved = (
                step,
                pivot_row,
                entering,
                True,
            )
    for column, count in zip(basis.T, counts.astype(np.int64), strict=True):
        if count > 0:
            yield np.repeat(sizes, column).tolist(), int(count)


def _solve_knapsacks(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a matrix whose row i is the highest-value pattern containing size i, as a count per size."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity - min_size + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_value[residuals] + dual_prices, 0
        )
        best_value[capacities] = candidate_values.max(axis=1).clip(0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    columns = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(best_item[capacities] >= 0)):
        next_items = best_item[capacities[active_rows]]
        columns[active_rows, next_items] += 1
        capacities[active_rows] -= sizes[next_items]
    return columns


def _assign_actual_lengths(
    slot_queues: list[deque[tuple[int, int]]], total_sequences: int
) -> list[tuple[Pattern, int]]:
    """Fill each slot of `total_sequences` identical sequences with actual lengths until its queue is exhausted."""
    runs: list[tuple[Pattern, int]] = [((), total_sequences)]
    for queue in slot_queues:
        next_runs = []
        for pattern, n_sequences in runs:
            popped = _pop_items(queue, n_sequences)
            next_runs += [((*pattern, length), count) for length, count in popped]
            if n_unfilled := n_sequences - sum(count for _, count in popped):
                next_runs.append((pattern, n_unfilled))
        runs = next_runs
    return [(pattern, n_sequences) for pattern, n_sequences in runs if pattern]


def _pack_best_fit(
    patterns: Counter[Pattern], remaining: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    bins = sorted(
        (capacity - sum(pattern), pattern, n_sequences)
        for pattern, n_sequences in patterns.items()
    )
    for length, n_pending in sorted(remaining.items(), reverse=True):
        while n_pending:
            best_index = bisect_left(bins, (length,))
            free_space, pattern, n_sequences = (
                bins.pop(best_index)
                if best_index < len(bins)
                else (capacity, (), n_pending)
            )
            # The best-fit sequence remains the best fit until this length no longer fits in it.
            per_sequence = min(free_space // length, n_pending)
            n_used = min(n_sequences, n_pending // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_used,
                ),
            )
            if pattern and n_used < n_sequences:
                insort(bins, (free_space, pattern, n_sequences - n_used))
            n_pending -= per_sequence * n_used
    packed: Counter[Pattern] = Counter()
    for _, pattern, n_sequences in bins:
        packed[pattern] += n_sequences
    return packed
