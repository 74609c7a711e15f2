"""Bin packing on a length histogram: the Martello and Toth (1990) reduction, then best-fit decreasing.

Pieces of equal length are interchangeable, so every step works on counts and returns the number of
sequences to fill with each pattern. Runtime and plan size depend only on the capacity, not the piece count.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

# Dominance checks consider a piece and at most three others, so additional copies make no difference.
_COPIES_CONSIDERED = 4


@dataclass(frozen=True)
class PackingPattern:
    """A layout of ``pieces``, as ordered (length, count) pairs, and the number of ``sequences`` that use it."""

    pieces: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that together hold exactly the pieces counted in ``histogram``."""
    fixed_patterns, remaining = fix_dominant_sets(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter]:
    """Return patterns of up to three pieces that belong to some optimal packing, and the remaining piece counts.

    Set A dominates set B if B's pieces can be grouped so that each group is no longer than a distinct
    piece of A: swapping them never worsens a packing. A set that dominates all others with the same first
    piece stays dominant when pieces are removed, so it is fixed as many times as the counts allow.
    """
    remaining = +Counter(histogram)
    fixed_patterns = []
    converged = False
    sorted_lengths = [
        length
        for length in sorted(remaining)
        for _ in range(min(remaining[length], _COPIES_CONSIDERED))
    ]
    while not converged:
        converged = True
        for length in sorted(remaining, reverse=True):
            while (
                remaining[length]
                and (
                    partners := _find_dominant_partners(
                        length, sorted_lengths, capacity
                    )
                )
                is not None
            ):
                pieces = Counter([length, *partners])
                n_sequences = min(
                    remaining[size] // copies for size, copies in pieces.items()
                )
                for size, copies in pieces.items():
                    remaining[size] -= copies * n_sequences
                    del sorted_lengths[
                        bisect_left(sorted_lengths, size)
                        + remaining[size] : bisect_right(sorted_lengths, size)
                    ]
                fixed_patterns.append(
                    PackingPattern(tuple(pieces.items()), n_sequences)
                )
                converged = False
    return fixed_patterns, +remaining


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that can hold it.

    That sequence remains the best fit until it cannot hold another piece of that length, so each length
    is assigned to whole patterns at a time and splits at most one of them.
    """
    patterns_by_free_space: list[tuple[int, PackingPattern]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(
                patterns_by_free_space, length, key=_get_remaining_capacity
            )
            is_new = index == len(patterns_by_free_space)
            free_space, pattern = (
                (capacity, PackingPattern((), count))
                if is_new
                else patterns_by_free_space.pop(index)
            )
            copies_per_sequence = free_space // length
            n_filled, remainder = divmod(
                min(count, copies_per_sequence * pattern.sequences), copies_per_sequence
            )
            n_unchanged = (
                0 if is_new else pattern.sequences - n_filled - bool(remainder)
            )
            for copies, n_sequences in (
                (copies_per_sequence, n_filled),
                (remainder, int(remainder > 0)),
                (0, n_unchanged),
            ):
                if n_sequences:
                    pieces = (
                        (*pattern.pieces, (length, copies))
                        if copies
                        else pattern.pieces
                    )
                    insort(
                        patterns_by_free_space,
                        (
                            free_space - copies * length,
                            PackingPattern(pieces, n_sequences),
                        ),
                        key=_get_remaining_capacity,
                    )
            count -= copies_per_sequence * n_filled + remainder
    return [pattern for _, pattern in patterns_by_free_space]


def _find_dominant_partners(
    length: int, sorted_lengths: list[int], capacity: int
) -> list[int] | None:
    """Return the lengths that form a dominant set with the given piece, or None if the checks are inconclusive."""
    free_space = capacity - length
    candidates = sorted_lengths[: bisect_right(sorted_lengths, free_space)]
    if length <= free_space:
        del candidates[bisect_left(candidates, length)]
    if not candidates:
        return []
    longest = candidates[-1]
    if longest == free_space:
        return [longest]
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None
    if longest >= _find_best_fit_pair(candidates, free_space):
        return [longest]
    n_feasible = bisect_right(candidates, free_space - longest, hi=len(candidates) - 1)
    if not n_feasible:
        return None
    # The longest piece plus its longest partner dominates any pair, unless both pieces are longer than that partner.
    partner = candidates[n_feasible - 1]
    alternative_pair = candidates[bisect_right(candidates, partner) :][:2]
    return (
        [longest, partner]
        if len(alternative_pair) < 2 or sum(alternative_pair) > free_space
        else None
    )


def _find_best_fit_pair(sorted_lengths: list[int], free_space: int) -> int:
    best_sum = 0
    low = 0
    high = len(sorted_lengths) - 1
    while low < high:
        if sorted_lengths[low] + sorted_lengths[high] > free_space:
            high -= 1
        else:
            best_sum = max(best_sum, sorted_lengths[low] + sorted_lengths[high])
            low += 1
    return best_sum


def _get_remaining_capacity(entry: tuple[int, PackingPattern]) -> int:
    return entry[0]
