"""Byte-level substring deduplication using one suffix array per corpus shard."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dustline.llm.dedup.induced_sorting import compute_permuted_lcp, build_suffix_array
from dustline.llm.dedup.passages import (
    Slicer,
    Windows,
    extract_segments,
    find_first_occurrences,
    find_duplicate_candidates,
    remove_duplicate_spans,
    shard_passages,
    split_passages,
)
from dustline.llm.ragged import Ragged, run_start_mask, cut

RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept_bytes binary"


def remove_repeated_bytes(
    documents: DataFrame, length: int = 100, shard_size: int = 8192
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset, and may overlap. Substrings never cross document
    boundaries, and duplicates are detected in the original input. Adds ``n_bytes``, ``n_removed``, the maximal
    ``removed_spans`` and ``kept_bytes``, which is binary because a span may end inside a multibyte character.

    Candidate passages are partitioned into shards of about ``shard_size`` so that identical substrings are
    co-located. They are then adjacent in the shard's suffix array, so matching is exact rather than hash-based.

    Null texts are treated as empty, and nothing is removed from texts shorter than ``length``. Texts are never
    truncated. Duplicate rows count as one document and get the same result. Different texts with the same id are
    ordered by hash, and null ids sort last. Empty input produces empty output. Existing columns with the same
    name as a result column are replaced.
    """
    windows = Windows(
        Ragged.from_binary, _make_byte_slicer, length, gram=max(1, length // 3 - 1)
    )
    candidates = find_duplicate_candidates(documents, windows)
    passages = split_passages(extract_segments(documents, candidates, windows), windows)
    first_occurrences = find_first_occurrences(
        shard_passages(passages, windows, shard_size), windows, _mark_duplicate_windows
    )
    return remove_duplicate_spans(
        documents, candidates, first_occurrences, windows, _join_bytes, RESULT_SCHEMA
    )


def _make_byte_slicer(texts: pa.Array) -> Slicer:
    return partial(cut, Ragged.from_binary(texts).values)


def _mark_duplicate_windows(passages: Ragged, length: int) -> np.ndarray:
    """Mark all but the earliest of each group of suffixes sharing a ``length``-byte prefix within their passages."""
    suffix_array = build_suffix_array(passages.values)
    group_ids = np.cumsum(
        (compute_permuted_lcp(passages.values, suffix_array) < length)[suffix_array]
    )
    is_duplicate = passages.window_starts(length)
    has_full_window = is_duplicate[suffix_array]
    is_duplicate[
        np.minimum.reduceat(
            suffix_array[has_full_window],
            np.flatnonzero(run_start_mask(group_ids[has_full_window])),
        )
    ] = False
    return is_duplicate


def _join_bytes(texts: pa.Array, kept: np.ndarray) -> pa.Array:
    data = Ragged.from_binary(texts)
    return Ragged.of_lengths(data.values[kept], data.sums(kept)).to_binary()
