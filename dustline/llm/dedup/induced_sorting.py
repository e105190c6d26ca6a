"""Suffix array construction by induced sorting (SA-IS), and permuted longest-common-prefix (PLCP) arrays.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is *S-type* if it is
smaller than the next suffix and *L-type* if it is larger. An S-type suffix that follows an L-type suffix is
*leftmost S-type* (LMS).
"""

from collections.abc import Callable

import numpy as np

from dustline.llm.hashing import sliding_uint64
from dustline.llm.ragged import run_start_mask, concat_ranges, runs

PENDING = -1
NO_SYMBOL = -1
MIN_BLOCK_SIZE = 256


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end in a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] > is_s_type[:-1])
    starts = np.flatnonzero(is_lms)

    induced_sort = _make_induced_sorter(symbols, is_s_type)
    by_substring = induced_sort(starts[_stable_sort_with_indices(symbols[starts])[1]])
    lms_indices = np.empty(len(symbols), np.int64)
    lms_indices[starts] = np.arange(len(starts))
    order = lms_indices[by_substring.compress(is_lms[by_substring])]
    names = _name_lms_substrings(symbols, starts, order)
    if names.max() + 1 < len(starts):
        order = _sort_suffixes(names)
    return induced_sort(starts[order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The type of a run of equal symbols depends on the symbol after it."""
    is_s_type = np.append(symbols[:-1] < symbols[1:], True)
    starts, stops = runs(symbols[:-1] == symbols[1:], np.zeros(1, np.int64))
    is_s_type[concat_ranges(starts, stops)] = np.repeat(
        is_s_type[stops], stops - starts
    )
    return is_s_type


def _name_lms_substrings(
    symbols: np.ndarray, starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank in ``order``, so equal substrings share a name."""
    lengths = (np.diff(starts, append=starts[-1]) + 1)[order]
    starts = starts[order]
    tied_indices = 1 + np.flatnonzero(lengths[1:] == lengths[:-1])
    is_new_name = np.ones(len(order), bool)
    is_new_name[tied_indices] = False
    offset = 0
    while len(tied_indices):
        is_mismatch = (
            symbols[starts[tied_indices] + offset]
            != symbols[starts[tied_indices - 1] + offset]
        )
        is_new_name[tied_indices[is_mismatch]] = True
        offset += 1
        tied_indices = tied_indices.compress(
            ~is_mismatch & (lengths[tied_indices] > offset)
        )
    names = np.empty(len(order), np.int32)
    names[order] = np.cumsum(is_new_name) - 1
    return names


def _make_induced_sorter(
    symbols: np.ndarray, is_s_type: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that induces the suffix order from sorted LMS suffixes.

    It places L-type suffixes left to right, then S-type suffixes right to left.
    """
    type_counts = np.bincount(2 * symbols + is_s_type, minlength=2 * symbols.max() + 2)
    ends = np.cumsum(type_counts)
    heads = ends[::2] - type_counts[::2]
    s_heads = ends[::2]
    tails = ends[1::2]
    is_s_slot = np.repeat(np.arange(len(type_counts)) % 2 == 1, type_counts)
    prev_l_symbols, prev_s_symbols = (
        np.roll((symbols + 1) * type_mask - 1, 1)
        for type_mask in (~is_s_type, is_s_type)
    )
    prev_s_symbols[0] = NO_SYMBOL

    def induced_sort(lms_starts: np.ndarray) -> np.ndarray:
        # Slots that a pass will not fill hold suffix 0, which has no predecessor to induce.
        slots = np.where(is_s_slot, 0, PENDING)
        buckets = symbols[lms_starts]
        slots[s_heads[buckets] + _offsets_within_runs(buckets)] = lms_starts
        _induce_pass(slots, heads.copy(), prev_l_symbols)
        slots[1:][is_s_slot[1:]] = PENDING
        reversed_slots = slots[::-1].copy()
        _induce_pass(reversed_slots, len(slots) - tails, prev_s_symbols)
        return reversed_slots[::-1].copy()

    return induced_sort


def _induce_pass(
    slots: np.ndarray, bucket_heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan ``slots``, writing each suffix's predecessor to the next free slot of its bucket.

    Slots up to the next pending one are processed as a block, since no suffix they induce can fall inside it.
    """
    offset, block_size = 0, MIN_BLOCK_SIZE
    while offset < len(slots):
        block = slots[offset : offset + block_size]
        min_index = block.argmin()
        block = block[:min_index] if block[min_index] == PENDING else block
        offset = offset + len(block)
        block_size = max(MIN_BLOCK_SIZE, 2 * len(block), block_size // 2)
        buckets = prev_symbols[block]
        source_indices = (buckets != NO_SYMBOL).nonzero()[0]
        buckets, order = _stable_sort_with_indices(buckets[source_indices])
        target_indices = bucket_heads[buckets] + _offsets_within_runs(buckets)
        slots[target_indices] = block[source_indices[order]] - 1
        bucket_heads[buckets] = target_indices + 1


def _stable_sort_with_indices(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted symbols and their original indices."""
    packed = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _offsets_within_runs(symbols: np.ndarray) -> np.ndarray:
    positions = np.arange(len(symbols))
    return positions - np.maximum.accumulate(positions * run_start_mask(symbols))


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length in bytes of its suffix and the previous one in the suffix array.

    If the same byte precedes both suffixes, the value is one less than at the previous position. Only the
    remaining (irreducible) values are computed by direct comparison, eight bytes at a time.
    """
    size = len(data)
    positions = np.arange(size)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.append(size, suffix_array)[:size]
    is_reducible = np.append(
        False,
        (predecessor[1:] == predecessor[:-1] + 1)
        & (data[:-1] == data[predecessor[1:] - 1]),
    )[:size]

    blocks = sliding_uint64(data)
    match_ends = np.zeros(size, np.int64)
    pending = np.flatnonzero(~is_reducible)
    left, right = pending, predecessor[pending]
    while len(pending):
        diff_bits = blocks[left] ^ blocks[right]
        n_matched = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8,
            size - np.maximum(left, right),
        )
        match_ends[pending] = left + n_matched
        is_full_match = n_matched == 8
        pending = pending[is_full_match]
        left = left[is_full_match] + 8
        right = right[is_full_match] + 8
    return np.maximum.accumulate(match_ends) - positions
