"""Bin packing on a histogram of item sizes: Martello-Toth reduction, then best-fit decreasing.

Items of the same size are interchangeable, so identical bins are represented as one *pattern* with a
count. Time and memory scale with the bin capacity, not the number of items.
"""

import bisect
from collections import Counter
from collections.abc import Mapping

import numpy as np

# A bin's contents as (item size, count) pairs, in descending order of size.
Pattern = tuple[tuple[int, int], ...]


def find_dominant_patterns(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and a histogram of the remaining items.

    Item set A dominates set B if B's items can be packed into bins the sizes of A's items. A bin that dominates
    every other feasible bin containing a given item can be fixed without losing optimality (Martello and Toth,
    "Lower bounds and reduction procedures for the bin packing problem", 1990). Removing items only eliminates
    alternatives, so a dominant pattern is repeated until its items run out, which may make others dominant.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    fixed_patterns: Counter[Pattern] = Counter()
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[size]
                and (completion := _find_dominant_completion(size, remaining, capacity))
                is not None
            ):
                pattern = tuple(
                    sorted(Counter([size, *completion]).items(), reverse=True)
                )
                bin_count = int(
                    min(remaining[item_size] // count for item_size, count in pattern)
                )
                for item_size, count in pattern:
                    remaining[item_size] -= bin_count * count
                fixed_patterns[pattern] += bin_count
                changed = True
    return fixed_patterns, {
        size: int(remaining[size]) for size in np.flatnonzero(remaining).tolist()
    }


def _find_dominant_completion(
    size: int, remaining: np.ndarray, capacity: int
) -> list[int] | None:
    """Return the item sizes that optimally complete a bin holding one item of ``size``.

    Return ``None`` if no completion can be proven dominant.
    """
    free_space = capacity - size
    sizes = np.arange(free_space + 1)
    # The dominance checks below need at most three items of each size.
    candidates = np.repeat(
        sizes, np.minimum(remaining[: free_space + 1] - (sizes == size), 3)
    )
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the largest earlier candidate that fits alongside it.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_idx >= 0]
    smaller = candidates[pair_idx[pair_idx >= 0]]
    if (larger + smaller).max() <= largest:
        return [largest]
    if larger[-1] == largest and np.all(
        (smaller <= smaller[-1]) | (larger + smaller <= largest)
    ):
        return [largest, int(smaller[-1])]
    return None


def best_fit_patterns(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Pack items using best-fit decreasing and return the number of bins per pattern."""
    bin_groups: list[tuple[int, Pattern, int]] = [
        (capacity, (), sum(histogram.values()))
    ]
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern, bin_count = bin_groups.pop(
                bisect.bisect_left(bin_groups, (size,))
            )
            # The selected bin remains the best fit for items of this size until no more fit.
            items_per_bin = min(free_space // size, remaining)
            bins_used = min(bin_count, remaining // items_per_bin)
            bisect.insort(
                bin_groups,
                (
                    free_space - items_per_bin * size,
                    (*pattern, (size, items_per_bin)),
                    bins_used,
                ),
            )
            if bins_used < bin_count:
                bisect.insort(bin_groups, (free_space, pattern, bin_count - bins_used))
            remaining -= bins_used * items_per_bin
    patterns: Counter[Pattern] = Counter()
    for _, pattern, bin_count in bin_groups:
        if pattern:
            patterns[pattern] += bin_count
    return patterns
