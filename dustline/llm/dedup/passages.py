"""Partition a corpus into small shards that co-locate identical windows, and remove duplicate spans.

A text is a sequence of *units* (words or bytes), and a *window* is a fixed number of consecutive units. A
window's *anchor* is its minimizer (minimum n-gram hash), so identical windows have the same anchor. A *passage*
is the text covered by consecutive windows that share one occurrence of an anchor. The steps are:

1. ``find_duplicate_candidates`` shuffles only anchors. A window whose anchor occurs once cannot be a duplicate.
2. ``extract_segments`` extracts the candidate text. ``split_passages`` and ``shard_passages`` partition it by anchor.
3. A caller-supplied index finds the first occurrence of every window in each shard.
4. ``remove_duplicate_spans`` removes all candidate windows except those first occurrences.

Identical passages are deduplicated to their first occurrence before the shuffle, and later copies never need
a lookup, so even a passage shared by a third of the corpus does not become a hot key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, xxhash64

from dustline.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    join_lookup_table,
    map_batches,
    with_text_metrics,
    materialize,
    unique_column_name,
    text_or_empty,
)
from dustline.llm.hashing import hash_ngrams, mix64, winnow
from dustline.llm.ragged import (
    CHUNK_BYTES,
    Ragged,
    chunk_bounds,
    span_coverage_mask,
    list_array,
    runs,
    iter_batch_bounds,
)
from dustline.operators.groups import broadcast_if_small

POSITION_KEY = (*DOCUMENT_KEY_COLUMNS, "start")
SPAN_SCHEMA = "rank long, version long, start long, stop long"
SEGMENT_SCHEMA = "rank long, version long, start long, text binary"
PASSAGE_SCHEMA = f"{SEGMENT_SCHEMA}, anchor long"

# The number of n-grams per window shrinks by this factor each time a skewed anchor's passages are resharded.
NARROWING_FACTOR = 4
UNITS_PER_BATCH = 2**18
ROWS_PER_BATCH = 2**16

Slicer = Callable[[np.ndarray, np.ndarray], Ragged]
"""Returns the bytes of unit spans, given their start and stop offsets into the flattened units of a text batch."""


@dataclass(frozen=True)
class Windows:
    """Windowing configuration: how to tokenize and slice texts, the window length and the anchor n-gram length."""

    units_of: Callable[[pa.Array], Ragged]
    cutter_of: Callable[[pa.Array], Slicer]
    length: int
    gram: int

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.length:
            raise ValueError(
                "A gram must have at least one unit and fit into a window."
            )

    @property
    def width(self) -> int:
        return self.length - self.gram + 1

    def anchored(self, units: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's anchor and the start and stop of its window span. Long texts are hashed in blocks."""
        parts = [np.empty((3, 0), np.int64)]
        for offset in range(0, len(units.values), UNITS_PER_BATCH):
            values = units.values[offset : offset + UNITS_PER_BATCH + self.length - 1]
            block = Ragged(values, (units.bounds - offset).clip(0, len(values)))
            ngram_hashes = hash_ngrams(values, self.gram)
            anchor_indices, starts, stops = winnow(
                block, ngram_hashes, self.width, self.length
            )
            parts.append(
                np.stack(
                    [
                        ngram_hashes[anchor_indices].view(np.int64),
                        offset + starts,
                        offset + stops,
                    ]
                )
            )
        return tuple(np.concatenate(parts, axis=1))

    def narrower(self) -> "Windows":
        return replace(
            self, gram=self.length - max(1, self.width // NARROWING_FACTOR) + 1
        )


def find_duplicate_candidates(documents: DataFrame, windows: Windows) -> DataFrame:
    """Return the spans of windows whose anchor occurs more than once in the corpus.

    ``uses`` is the number of occurrences of ``anchor`` that a row represents. It is 0 for occurrences already
    counted in another row.
    """

    def extract_anchors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys, parts = [], []
        for chunk in _iter_sorted_chunks(batch, DOCUMENT_KEY_COLUMNS):
            units = windows.units_of(chunk["text"])
            anchors, starts, stops = windows.anchored(units)
            rows = units.row_of(starts)
            row_offsets = units.starts[rows]
            parts.append(
                np.stack(
                    [
                        anchors,
                        sum(map(len, keys)) + rows,
                        starts - row_offsets,
                        stops - row_offsets,
                    ]
                )
            )
            keys.append(chunk.select(DOCUMENT_KEY_COLUMNS))
        if parts:
            parts = np.concatenate(parts, axis=1)
            yield from _aggregate_by_anchor(pa.concat_batches(keys), *parts)

    spans = map_batches(
        select_keyed_texts(documents),
        extract_anchors,
        f"{SPAN_SCHEMA}, anchor long, uses long",
    )
    counted = spans.withColumn(
        "all_uses", F.sum("uses").over(Window.partitionBy("anchor"))
    )
    return materialize(
        counted.filter((col("all_uses") > 1) | (col("uses") == 0)).drop("all_uses")
    )


def _aggregate_by_anchor(
    keys: pa.RecordBatch,
    anchors: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a batch so that the first occurrence of each anchor carries its count.

    The other occurrences are merged where adjacent and given evenly distributed synthetic anchors to avoid skew.
    """

    def build_span_batch(
        first: np.ndarray,
        last: np.ndarray,
        span_anchors: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        columns = [
            *keys.take(rows[first]).columns,
            starts[first],
            stops[last],
            span_anchors,
            counts,
        ]
        return pa.record_batch(columns, names=[*POSITION_KEY, "stop", "anchor", "uses"])

    distinct_anchors, first_indices, counts = np.unique(
        anchors, return_index=True, return_counts=True
    )
    order = np.argsort(first_indices)
    for indices in np.array_split(order, len(order) // ROWS_PER_BATCH + 1):
        yield build_span_batch(
            first_indices[indices],
            first_indices[indices],
            distinct_anchors[indices],
            counts[indices],
        )

    is_duplicate = np.ones(len(anchors), bool)
    is_duplicate[first_indices] = False
    run_starts, run_stops = runs(
        is_duplicate, np.searchsorted(rows, np.arange(len(keys)))
    )
    synthetic_anchors = mix64(
        (keys["rank"].to_numpy()[rows[run_starts]] + (run_starts << 32)).view(np.uint64)
    ).view(np.int64)
    yield build_span_batch(
        run_starts, run_stops - 1, synthetic_anchors, np.zeros_like(run_starts)
    )


def extract_segments(
    documents: DataFrame, spans: DataFrame, windows: Windows
) -> DataFrame:
    """Merge adjacent window spans and return the text and start offset of each resulting segment."""

    def extract_batch_segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk_start, chunk_stop in chunk_bounds(batch["text"]):
            chunk = batch[chunk_start:chunk_stop]
            units = windows.units_of(chunk["text"])
            starts, stops = runs(_spans_to_mask(units, chunk["spans"]), units.bounds)
            rows = units.row_of(starts)
            text = windows.cutter_of(chunk["text"])(
                starts, stops + windows.length - 1
            ).to_binary()
            keys = chunk.select(DOCUMENT_KEY_COLUMNS).take(rows).columns
            yield pa.record_batch(
                [*keys, starts - units.starts[rows], text], [*POSITION_KEY, "text"]
            )

    spans_by_document = spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    return materialize(
        map_batches(
            select_keyed_texts(documents).join(
                spans_by_document, list(DOCUMENT_KEY_COLUMNS)
            ),
            extract_batch_segments,
            SEGMENT_SCHEMA,
        )
    )


def split_passages(
    segments: DataFrame,
    windows: Windows,
    batch_filter: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Split segments into passages, deduplicate them within each batch and apply ``batch_filter``."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_sorted_chunks(batch, POSITION_KEY):
            yield from map(batch_filter, _split_segment_batch(chunk, windows))

    return map_batches(
        segments.select(*POSITION_KEY, "text"), split_batch, PASSAGE_SCHEMA
    )


def _split_segment_batch(
    segments: pa.RecordBatch, windows: Windows
) -> Iterator[pa.RecordBatch]:
    units = windows.units_of(segments["text"])
    slicer = windows.cutter_of(segments["text"])
    anchors, starts, stops = windows.anchored(units)
    stops = stops + windows.length - 1
    for batch_start, batch_stop in iter_batch_bounds(stops - starts, UNITS_PER_BATCH):
        encoded = (
            slicer(starts[batch_start:batch_stop], stops[batch_start:batch_stop])
            .to_binary()
            .dictionary_encode()
        )
        first_indices = (
            batch_start + np.unique(encoded.indices.to_numpy(), return_index=True)[1]
        )
        rows = units.row_of(starts[first_indices])
        rank, version, segment_starts = segments.select(POSITION_KEY).take(rows).columns
        start = segment_starts.to_numpy() + starts[first_indices] - units.starts[rows]
        yield pa.record_batch(
            [rank, version, start, encoded.dictionary, anchors[first_indices]],
            [*POSITION_KEY, "text", "anchor"],
        )


def shard_passages(passages: DataFrame, windows: Windows, shard_size: int) -> DataFrame:
    """Assign the first occurrence of each distinct passage to a shard of about ``shard_size`` passages.

    If an anchor has more passages than that, such as a common phrase in many different contexts, they are
    recursively resharded using longer n-grams. Recursion ends at the latest when the n-gram is the whole window.
    """
    first_position = F.min(struct(*POSITION_KEY)).alias("place")
    distinct = materialize(
        passages.groupBy("anchor", "text")
        .agg(first_position)
        .select("anchor", "text", "place.*")
    )
    skewed_anchors = materialize(
        distinct.groupBy("anchor")
        .count()
        .filter(col("count") > shard_size)
        .select("anchor")
    )
    shard_id = pmod(xxhash64("anchor"), lit(distinct.count() // shard_size + 1))
    sharded = distinct.withColumns({"gram": lit(windows.gram), "shard": shard_id})
    if windows.width == 1 or skewed_anchors.isEmpty():
        return sharded
    narrower_windows = windows.narrower()
    skewed_anchors = broadcast_if_small(skewed_anchors)
    subpassages = split_passages(
        distinct.join(skewed_anchors, "anchor", "semi"), narrower_windows
    )
    return sharded.join(skewed_anchors, "anchor", "anti").unionByName(
        shard_passages(subpassages, narrower_windows, shard_size)
    )


def find_first_occurrences(
    shards: DataFrame,
    windows: Windows,
    mark_duplicates: Callable[[Ragged, int], np.ndarray],
) -> DataFrame:
    """Return the spans of windows that occur for the first time.

    ``mark_duplicates`` takes a shard's passages in corpus order and the window length. It returns a mask of the
    start positions of windows that also occur in an earlier passage. A passage whose anchor is unique after
    deduplication shares no window with any other passage, so it is not indexed.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = sort_by_corpus_position(shard)
        units = windows.units_of(shard["text"])
        is_first = units.window_starts(windows.length)
        _, anchor_indices, n_passages = np.unique(
            shard["anchor"].to_numpy(), return_inverse=True, return_counts=True
        )
        if (shares_anchor := n_passages[anchor_indices] > 1).any():
            is_indexed = np.repeat(shares_anchor, units.lengths)
            is_first[is_indexed] &= ~mark_duplicates(
                units.take(np.flatnonzero(shares_anchor)), windows.length
            )
        starts, stops = runs(is_first, units.bounds)
        rows = units.row_of(starts)
        rank, version, passage_starts = shard.select(POSITION_KEY).take(rows).columns
        offsets = passage_starts.to_numpy() - units.starts[rows]
        return pa.table(
            [rank, version, starts + offsets, stops + offsets],
            names=[*POSITION_KEY, "stop"],
        )

    return materialize(
        shards.groupBy("gram", "shard").applyInArrow(search_shard, SPAN_SCHEMA)
    )


def remove_duplicate_spans(
    documents: DataFrame,
    candidates: DataFrame,
    first_occurrences: DataFrame,
    windows: Windows,
    rebuild_text: Callable[[pa.Array, np.ndarray], pa.Array],
    result_schema: str,
) -> DataFrame:
    """Remove the candidate windows that are not first occurrences.

    Adds the four columns in ``result_schema``: the unit count, the removed unit count, the maximal removed spans
    and the text that ``rebuild_text`` builds from the remaining units.
    """

    def remove_spans(texts: pa.Array, labeled_spans: pa.Array) -> tuple:
        units = windows.units_of(texts)
        is_candidate, is_first = (
            _spans_to_mask(units, spans) for spans in labeled_spans.flatten()
        )
        starts, stops = runs(is_candidate & ~is_first, units.bounds)
        is_removed = span_coverage_mask(
            len(units.values), starts, stops + windows.length - 1
        )
        starts, stops = runs(is_removed, units.bounds)
        spans = Ragged(stops - starts, np.searchsorted(starts, units.bounds))
        row_offsets = units.starts[spans.rows()]
        pairs = pa.StructArray.from_arrays(
            [starts - row_offsets, stops - row_offsets], names=["start", "stop"]
        )
        return (
            units.lengths,
            spans.sums(spans.values),
            list_array(spans.lengths, pairs),
            rebuild_text(texts, ~is_removed),
        )

    labels = ("suspect", "original")
    span = struct("start", "stop")
    candidate_spans, first_spans = (
        spans.select(*DOCUMENT_KEY_COLUMNS, span.alias(label))
        for spans, label in zip((candidates, first_occurrences), labels)
    )
    all_spans = candidate_spans.unionByName(first_spans, allowMissingColumns=True)
    spans_column = unique_column_name(documents, "verdicts")
    spans_by_document = all_spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        struct(*(collect_set(label).alias(label) for label in labels)).alias(
            spans_column
        )
    )
    joined = join_lookup_table(documents, document_key(), spans_by_document)
    return with_text_metrics(
        joined, remove_spans, result_schema, text_or_empty(), col(spans_column)
    ).drop(spans_column)


def sort_by_corpus_position(table: pa.Table) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in POSITION_KEY])


def _iter_sorted_chunks(
    batch: pa.RecordBatch, sort_columns: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in sorted order, in small chunks to avoid copying the whole batch at once."""
    order = pc.sort_indices(
        batch, [(name, "ascending") for name in sort_columns]
    ).to_numpy()
    for chunk_start, chunk_stop in iter_batch_bounds(
        pc.binary_length(batch["text"]).to_numpy()[order], CHUNK_BYTES
    ):
        yield batch.take(order[chunk_start:chunk_stop])


def _spans_to_mask(units: Ragged, spans: pa.Array) -> np.ndarray:
    """Return a mask of the positions covered by each row's list of spans."""
    row_offsets = units.starts[pc.list_parent_indices(spans).to_numpy()]
    starts, stops = (
        bound.to_numpy() + row_offsets for bound in spans.flatten().flatten()
    )
    return span_coverage_mask(len(units.values), starts, stops)
