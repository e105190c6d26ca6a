"""Ragged arrays: variable-length rows in one flat array, so that numpy calls are vectorized across many texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**19
LONG_SPAN_THRESHOLD = 256


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``. Rows cover ``values`` without gaps."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str = np.uint8
    ) -> "Ragged":
        """Interpret the bytes of an Arrow string or binary array as ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        offsets = self.bounds * self.values.itemsize
        data = np.ascontiguousarray(self.values)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def take(self, row_indices: np.ndarray) -> "Ragged":
        return cut(
            self.values, self.bounds[:-1][row_indices], self.bounds[1:][row_indices]
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of ``weights``, which has one entry per value."""
        dtype = weights.dtype if weights.dtype.kind == "f" else np.int64
        totals = np.zeros((len(self), *weights.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.starts[non_empty], dtype=dtype
        )
        return totals

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def window_starts(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``length`` values fits within one row."""
        mask = np.ones(len(self.values), bool)
        stops = self.bounds[1:]
        mask[concat_ranges(np.maximum(self.starts, stops - length + 1), stops)] = False
        return mask


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, stop)`` for each start/stop pair."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def cut(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Ragged:
    """Extract spans as rows. Short spans are gathered by index; long ones are sliced to avoid a large index array."""
    lengths = stops - starts
    if lengths.sum() > LONG_SPAN_THRESHOLD * len(lengths):
        return Ragged.of_lengths(
            np.concatenate([values[start:stop] for start, stop in zip(starts, stops)]),
            lengths,
        )
    return Ragged.of_lengths(values[concat_ranges(starts, stops)], lengths)


def span_coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any span. Spans may overlap and need not be sorted."""
    starts, stops = np.sort(starts), np.sort(stops)
    stops = np.minimum(stops, np.append(starts[1:], size)[: len(stops)])
    edges = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of the maximal runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def iter_batch_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Iterate over consecutive batch ranges. Each batch's total size, excluding its last item, is below ``limit``."""
    batch_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise([*np.flatnonzero(run_start_mask(batch_ids)).tolist(), len(sizes)])


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    return iter_batch_bounds(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    )


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
