"""64-bit hashing of byte spans and n-grams, and fingerprint selection by winnowing."""

from collections.abc import Callable

import numpy as np

from dustline.llm.ragged import Ragged, run_start_mask, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LOW_32_BITS_MASK = np.uint64(2**32 - 1)
LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset from 0 to ``len(data)`` inclusive."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span."""
    blocks = sliding_uint64(data)
    lengths = stops - starts
    hashes = (
        mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tails = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(n_tails), n_tails + 1)
    span_ids = np.repeat(long_spans, n_tails)
    tails = mix64(
        blocks[starts[span_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tails + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        np.cumsum(n_tails) - n_tails,
    )
    return mix64(hashes)


def _sliding_reduce(
    values: np.ndarray,
    window: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeatedly doubling the covered width. The combined halves may overlap."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def hash_ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete n-gram of ``tokens``, which are bytes or word hashes."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = left * GOLDEN_RATIO_64
        combined ^= combined >> 29
        combined += right
        return combined

    return mix64(
        _sliding_reduce(tokens.astype(np.uint64, copy=False), n, combine_hashes)
    )


def winnow(
    tokens: Ragged, hashes: np.ndarray, window_ngrams: int, window_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the minimum n-gram hash in each window of a row as its fingerprint, taking the leftmost on ties.

    Returns each fingerprint's position and the start and stop of the run of windows that select it. Identical
    windows select the same n-gram at the same offset, so a run never contains duplicate windows. See Schleimer,
    Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
    """
    indexed_hashes = (hashes & ~LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    positions = (
        _sliding_reduce(indexed_hashes, window_ngrams, np.minimum) & LOW_32_BITS_MASK
    ).view(np.int64)
    positions[~tokens.window_starts(window_tokens)[: len(positions)]] = -1
    run_bounds = np.append(np.flatnonzero(run_start_mask(positions)), len(positions))
    positions = positions[run_bounds[:-1]]
    is_valid = positions >= 0
    return positions[is_valid], run_bounds[:-1][is_valid], run_bounds[1:][is_valid]
