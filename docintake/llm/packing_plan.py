"""Bin packing on a histogram of lengths, so that the cost scales with bin capacity rather than corpus size.

``histogram[length]`` is the number of items of that length. A pattern lists (length, repeats) for one
bin, and a plan lists (pattern, number of bins using that pattern).
"""

from __future__ import annotations

import numpy as np

Pattern = tuple[tuple[int, int], ...]
Plan = list[tuple[Pattern, int]]


def _largest_fitting(histogram: np.ndarray, free_space: int) -> int:
    """Return the largest available length that fits in ``free_space``, or 0 if there is none."""
    return int(np.flatnonzero(histogram[: free_space + 1]).max(initial=0))


def _can_fit_items(
    histogram: np.ndarray, count: int, free_space: int, above: int = 0
) -> bool:
    """Check whether some ``count`` items, each longer than ``above``, fit together in ``free_space``."""
    lengths = np.flatnonzero(histogram[above + 1 :])[:count] + above + 1
    smallest = np.repeat(lengths, np.minimum(histogram[lengths], count))[:count]
    return len(smallest) == count and smallest.sum() <= free_space


def _has_longer_fitting_pair(
    histogram: np.ndarray, length: int, free_space: int
) -> bool:
    """Check whether two items fit in ``free_space`` with a combined length greater than ``length``."""
    first_lengths = np.flatnonzero(histogram[: free_space + 1])
    cumulative_counts = np.cumsum(histogram[: free_space + 1])
    lower = np.maximum(length - first_lengths, 0)
    upper = free_space - first_lengths
    n_matches = (
        cumulative_counts[upper]
        - cumulative_counts[lower]
        - ((lower < first_lengths) & (first_lengths <= upper))
    )
    return bool((n_matches > 0).any())


def find_dominant_set(histogram: np.ndarray, free_space: int) -> list[int] | None:
    """Return the item lengths of a dominant set for the ``free_space`` left in a bin after its first item.

    A set dominates another if the other can be partitioned into subsets that each fit into one of its items.
    By an exchange argument, any optimal packing can then be turned into one that uses the dominant set. Applies
    the Martello-Toth criteria for up to two additional items, and returns None if they are inconclusive.
    """
    largest = _largest_fitting(histogram, free_space)
    if not largest:
        return []
    if largest == free_space or not _can_fit_items(histogram, 2, free_space):
        return [largest]
    if _can_fit_items(histogram, 3, free_space):
        return None
    if not _has_longer_fitting_pair(histogram, largest, free_space):
        return [largest]
    remaining = histogram.copy()
    remaining[largest] -= 1
    second = _largest_fitting(remaining, free_space - largest)
    return (
        [largest, second]
        if second and not _can_fit_items(histogram, 2, free_space, above=second)
        else None
    )


def reduce_by_dominance(
    histogram: np.ndarray, capacity: int
) -> tuple[Plan, np.ndarray]:
    """Return the bins that provably belong to an optimal packing, and the histogram of the remaining items."""
    histogram = histogram.copy()
    plan = []
    prev_plan_size = None
    # Iterate to a fixed point: fixing a bin removes alternatives, which can make another set dominant.
    while prev_plan_size != len(plan):
        prev_plan_size = len(plan)
        for length in np.flatnonzero(histogram)[::-1].tolist():
            while histogram[length]:
                remaining = histogram.copy()
                remaining[length] -= 1
                dominant_set = find_dominant_set(remaining, capacity - length)
                if dominant_set is None:
                    break
                # A dominant set stays dominant until its items run out, so fill as many bins as possible.
                lengths, repeats = np.unique(
                    [length, *dominant_set], return_counts=True
                )
                n_bins = int((histogram[lengths] // repeats).min())
                histogram[lengths] -= n_bins * repeats
                plan.append(
                    (tuple(zip(lengths.tolist(), repeats.tolist()))[::-1], n_bins)
                )
    return plan, histogram


def best_fit_decreasing(histogram: np.ndarray, capacity: int) -> Plan:
    """Assign each item, longest first, to the fullest bin it fits in. Identical bins are processed in bulk."""
    bins_by_space: list[Plan] = [[] for _ in range(capacity)] + [
        [((), int(histogram.sum()))]
    ]
    has_bins = np.arange(capacity + 1) == capacity
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space = length + int(has_bins[length:].argmax())
            pattern, n_bins = bins_by_space[free_space].pop()
            # The same bin remains the best fit for this length until it runs out of space.
            repeats = min(free_space // length, n_remaining)
            n_filled = min(n_bins, n_remaining // repeats)
            n_remaining -= n_filled * repeats
            if n_filled < n_bins:
                bins_by_space[free_space].append((pattern, n_bins - n_filled))
            bins_by_space[free_space - repeats * length].append(
                ((*pattern, (length, repeats)), n_filled)
            )
            has_bins[free_space], has_bins[free_space - repeats * length] = (
                bool(bins_by_space[free_space]),
                True,
            )
    return [entry for entries in bins_by_space[:capacity] for entry in entries]
