"""Bit-sliced Hamming distance search that compares 64 fingerprints at a time using carry-save counters."""

from collections.abc import Iterator

import numpy as np

from dustline.llm.ragged import concat_ranges, iter_batch_bounds

FINGERPRINT_BITS = 64
ALL_LANES_MASK = np.uint64(2**64 - 1)
LOW_LANE_MASKS = np.array([2**lanes - 1 for lanes in range(65)], np.uint64)
PLANES_BETWEEN_CHECKS = 8
COMPARISONS_PER_BATCH = 2**16


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so lane ``j`` of ``planes[bit, block]`` is that bit of fingerprint ``64 * block + j``."""
    padded = np.append(fingerprints, np.zeros(-len(fingerprints) % 64, np.uint64))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def find_near_duplicate_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < stops[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = to_bit_planes(fingerprints)
    query_indices = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_block = (query_indices + 1) // 64
    stop_block = (stops[query_indices] + 63) // 64
    for low, high in iter_batch_bounds(stop_block - first_block, COMPARISONS_PER_BATCH):
        blocks = concat_ranges(first_block[low:high], stop_block[low:high])
        queries = np.repeat(
            query_indices[low:high], stop_block[low:high] - first_block[low:high]
        )
        before_stop = LOW_LANE_MASKS[np.minimum(stops[queries] - 64 * blocks, 64)]
        after_query = ~LOW_LANE_MASKS[np.maximum(queries + 1 - 64 * blocks, 0)]
        match_indices, lanes = _find_lanes_within_radius(
            planes, fingerprints[queries], blocks, before_stop & after_query, radius
        )
        row, lane = np.nonzero(_unpack_bits(lanes))
        yield queries[match_indices[row]], 64 * blocks[match_indices[row]] + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the query-block comparisons with active lanes within ``radius``.

    Each lane has a bit-sliced mismatch counter, stored as one word per counter bit. The counter is biased to
    overflow as soon as the distance exceeds the radius. A block is pruned once all its lanes have overflowed.
    """
    counter_width = max(1, radius.bit_length())
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(blocks), ALL_LANES_MASK * (bias >> i & 1))
        for i in range(counter_width)
    ]
    active_indices = np.arange(len(blocks))
    for bit in range(0, FINGERPRINT_BITS, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ -(queries >> plane & 1) for plane in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit at once; only its carry propagates.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (counter_bits[0] & partial_sum)
        counter_bits[0] ^= partial_sum
        for i in range(1, counter_width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        active_lanes = active_lanes & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(active_lanes)
            active_indices, queries, blocks, active_lanes, *counter_bits = (
                array[remaining]
                for array in (
                    active_indices,
                    queries,
                    blocks,
                    active_lanes,
                    *counter_bits,
                )
            )
            if not len(active_indices):
                break
    return active_indices, active_lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
