"""Find maximal repeats in an integer sequence using its suffix array and longest common prefix (LCP) array.

The sequence must end with a unique sentinel symbol. Memory usage is linear in the sequence length.
"""

from __future__ import annotations

import numpy as np

MAX_COMPARISONS_PER_BATCH = 1 << 21


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of repeated spans not contained in a longer repeated span.

    Suffixes with a common prefix form an LCP interval of the suffix array. The depth of a suffix's innermost
    interval is the length of the longest repeat starting there. Start and end offsets are both ascending.
    """
    suffixes = suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffixes)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    suffixes = np.argsort(symbols)
    keys = symbols[suffixes]
    unresolved = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    prefix_length = 1
    while len(unresolved):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes[unresolved]] = np.maximum.accumulate(
            np.where(is_group_start, unresolved, 0)
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = suffixes[unresolved]
        keys = (
            ranks[tied_suffixes] * len(symbols) + ranks[tied_suffixes + prefix_length]
        )
        sort_order = np.argsort(keys)
        suffixes[unresolved], keys = tied_suffixes[sort_order], keys[sort_order]
        prefix_length *= 2
    return suffixes


def build_lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array ``suffixes``.

    If both are preceded by the same symbol, the match ends at the same position as that of the suffix one
    symbol longer. Only the remaining (irreducible) pairs are compared, for O(n log n) comparisons in total.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    preceding_symbols = np.roll(symbols, 1)
    is_irreducible = preceding_symbols != preceding_symbols[predecessors]
    is_irreducible[suffixes[0]] = False
    starts = np.flatnonzero(is_irreducible)
    ends = np.arange(len(symbols))
    ends[starts] += _compute_match_lengths(symbols, starts, predecessors[starts])
    return np.maximum.accumulate(ends)[suffixes] - suffixes


def _compute_match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, active_pairs, window_size = (
        np.zeros(len(left), np.int64),
        np.arange(len(left)),
        1,
    )
    while len(active_pairs):
        offsets = lengths[active_pairs, None] + np.arange(window_size)
        left_window, right_window = (
            symbols.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        n_matched = np.logical_and.accumulate(left_window == right_window, axis=1).sum(
            axis=1
        )
        lengths[active_pairs] += n_matched
        active_pairs = active_pairs[n_matched == window_size]
        window_size = min(
            2 * window_size, 1 + MAX_COMPARISONS_PER_BATCH // (1 + len(active_pairs))
        )
    return lengths
