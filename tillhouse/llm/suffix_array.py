"""Depth-limited two-stage suffix sorting (Itoh and Tanaka, 1999) for one block of text.

Only S-type suffixes, which are smaller than their successors, are sorted by comparison. Each
remaining (L-type) suffix starts one byte before a smaller suffix, so its position can be induced
in a single ascending scan over the buckets.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import sliding_uint64_view, ranges, find_runs

# An ascending byte pair. Its first suffix is S-type and sorted directly, ending any induction chain.
TERMINATOR = b"\x00\xff"


def build_suffix_array(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts``, each at least ``depth`` long, by their first ``depth`` bytes.

    Returns the sorted positions and the LCP array: the length of each suffix's longest common
    prefix with the previous one, capped at ``depth``.
    """
    text = np.concatenate(
        [text, np.frombuffer(TERMINATOR + bytes(depth + 8), np.uint8)]
    )
    is_requested = np.zeros(len(text), bool)
    is_requested[starts] = True
    is_s_type = _s_type_mask(text)
    is_indexed = _add_inducing_suffixes(is_requested, is_s_type)
    sorted_s_type = _sort_suffixes_by_prefix(
        text, np.flatnonzero(is_indexed & is_s_type), depth
    )
    suffixes = _induced_sort(text, sorted_s_type, is_indexed & ~is_s_type)
    suffixes = suffixes[is_requested[suffixes]]
    return suffixes, _compute_lcp_array(text, suffixes, depth)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    is_s_type = np.append(text[:-1] < text[1:], False)
    # In a run of equal bytes, every suffix has the same type as the last one in the run.
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_starts, run_lengths = find_runs(ties - np.arange(len(ties)))
    is_s_type[ties] = np.repeat(is_s_type[ties[run_starts] + run_lengths], run_lengths)
    return is_s_type


def _add_inducing_suffixes(
    is_requested: np.ndarray, is_s_type: np.ndarray
) -> np.ndarray:
    """Extend the mask with the suffixes needed to induce the order of the requested ones."""
    is_indexed = is_requested.copy()
    missing = (
        np.flatnonzero(is_requested[:-1] & ~is_s_type[:-1] & ~is_requested[1:]) + 1
    )
    while len(missing):
        is_indexed[missing] = True
        missing = missing[~is_s_type[missing] & ~is_indexed[missing + 1]] + 1
    return is_indexed


def _sort_suffixes_by_prefix(
    text: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Sort by the first eight bytes as an integer, then break ties by string comparison."""
    prefixes = sliding_uint64_view(text)[positions].byteswap()
    order = np.argsort(prefixes)
    positions = positions[order]
    prefixes = prefixes[order]
    equals_next = prefixes[1:] == prefixes[:-1]
    ties = np.flatnonzero(np.append(equals_next, False) | np.append(False, equals_next))
    strings = np.ndarray(len(text) - depth - 7, f"S{max(depth, 8)}", text, strides=1)
    positions[ties] = positions[ties][
        np.argsort(strings[positions[ties]], kind="stable")
    ]
    return positions


def _induced_sort(
    text: np.ndarray, sorted_s_type: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Place sorted S-type suffixes at the bucket ends, then induce L-type suffixes in one scan."""
    s_type_counts = np.bincount(text[sorted_s_type], minlength=256)
    bucket_sizes = s_type_counts + np.bincount(
        text[np.flatnonzero(is_l_type)], minlength=256
    )
    bucket_ends = np.cumsum(bucket_sizes)
    next_free = bucket_ends - bucket_sizes
    suffixes = np.empty(bucket_ends[-1], np.int64)
    suffixes[ranges(bucket_ends - s_type_counts, s_type_counts)] = sorted_s_type
    cursor = 0
    for bucket in np.flatnonzero(bucket_sizes):
        while cursor < bucket_ends[bucket]:
            # Runs of a bucket's own byte can extend its L-type section while it is being scanned.
            stop = (
                next_free[bucket] if cursor < next_free[bucket] else bucket_ends[bucket]
            )
            predecessors = suffixes[cursor:stop] - 1
            predecessors = predecessors.compress(is_l_type[predecessors])
            first_bytes = text[predecessors]
            counts = np.bincount(first_bytes, minlength=256)
            suffixes[ranges(next_free, counts)] = predecessors[
                np.argsort(first_bytes, kind="stable")
            ]
            next_free += counts
            cursor = stop
    return suffixes


def _compute_lcp_array(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    def count_common_prefix_bytes(diff: np.ndarray) -> np.ndarray:
        return np.bitwise_count((diff - 1) & ~diff) >> 3

    words = sliding_uint64_view(text)
    prefixes = words[suffixes]
    lcp = np.zeros(len(suffixes), np.int32)
    lcp[1:] = count_common_prefix_bytes(prefixes[1:] ^ prefixes[:-1])
    ties = np.flatnonzero(lcp == 8)
    for offset in range(8, depth, 8):
        diff = words[suffixes[ties] + offset] ^ words[suffixes[ties - 1] + offset]
        lcp[ties] += count_common_prefix_bytes(diff)
        ties = ties[diff == 0]
    return np.minimum(lcp, depth)
