"""Detect benchmark contamination in training documents using winnowing fingerprints.

Documents and benchmark items are fingerprinted by the minimum n-gram hash in each window. A shared window has the
same minimum n-gram at the same offset, so joining on fingerprints finds every shared span of at least one window.
Each hit is then extended word by word to verify that a full window matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    octet_length,
    sort_array,
    struct,
)

from dustline.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    join_lookup_table,
    with_text_metrics,
    materialize,
    unique_column_name,
    text_or_empty,
)
from dustline.llm.hashing import hash_ngrams, winnow
from dustline.llm.ragged import (
    Ragged,
    span_coverage_mask,
    list_array,
    concat_ranges,
    iter_batch_bounds,
)
from dustline.llm.words import LETTER_OR_DIGIT, Words, lower_ascii

CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>"
WINDOW_DTYPE = np.dtype(
    [(name, np.int64) for name in ("row", "start", "length", "print", "hash")]
)
WINDOW_LIST_SCHEMA = (
    "windows array<struct<start: long, length: long, print: long, hash: long>>"
)
WINDOW_JOIN_KEYS = ["length", "hash"]
HITS_PER_BATCH = 2**18
# Per-item index overhead in bytes, excluding the id and text.
ITEM_OVERHEAD = 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    one_in: int = 20,
    broadcast_bytes: int = 2**23,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the matching ``item_ids`` (sorted as strings) and a ``contaminated`` flag.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are compared by
    64-bit hash. A word is a hit if it is part of a match with ``window`` consecutive words of a benchmark item, or
    with an entire shorter item. A document is contaminated if at least ``1 / one_in`` of its words are hits.

    A benchmark of at most ``broadcast_bytes`` is indexed once and broadcast to avoid shuffling the documents.
    A larger one uses a shuffle join on fingerprints, which gives the same result.

    Null and empty texts have no words: such documents are clean, and such items match nothing. Texts are never
    truncated. Duplicate documents get the same result, duplicate items count once, and items with a null id produce
    hits but are not listed. Either table may be empty. Input columns with a result column's name are overwritten.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    size_bytes = F.sum(octet_length(concat_ws("", "item_id", "text")) + ITEM_OVERHEAD)
    match_fn = (
        _match_broadcast
        if (items.agg(size_bytes).first()[0] or 0) <= broadcast_bytes
        else _match_shuffled
    )
    n_hit = col("n_hit")
    result_columns = {
        "item_ids": sort_array("item_ids"),
        "contaminated": (n_hit > 0) & (one_in * n_hit >= col("n_words")),
    }
    return match_fn(documents, items, window).withColumns(result_columns)


def _match_broadcast(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    index = documents.sparkSession.sparkContext.broadcast(
        ItemIndex.build(items.toArrow(), window)
    )
    return with_text_metrics(
        documents,
        lambda texts: index.value.match(texts),
        CONTAMINATION_SCHEMA,
        text_or_empty(),
    )


def _match_shuffled(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Match by shuffle join, pairing documents with items only on full windows so common phrases do not fan out."""

    def count_hits(texts: pa.Array, matches: pa.Array) -> tuple:
        words, (spans, ids) = _words(texts), matches.flatten()
        starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
        starts = starts + words.starts[pc.list_parent_indices(spans).to_numpy()]
        hit_mask = span_coverage_mask(len(words.values), starts, starts + lengths)
        return (
            words.lengths,
            words.counts(hit_mask),
            list_array(ids.value_lengths().fill_null(0), ids.flatten()),
        )

    item_windows_df = materialize(_fingerprint_item_windows(items, window))
    matched_windows_df = materialize(
        _find_candidate_windows(documents, item_windows_df).join(
            item_windows_df, WINDOW_JOIN_KEYS, "semi"
        )
    )
    spans_df = matched_windows_df.select(
        *DOCUMENT_KEY_COLUMNS, struct("start", "length").alias("span")
    )
    matched_items_df = (
        matched_windows_df.select(*DOCUMENT_KEY_COLUMNS, *WINDOW_JOIN_KEYS)
        .distinct()
        .join(item_windows_df, WINDOW_JOIN_KEYS)
        .select(*DOCUMENT_KEY_COLUMNS, "item_id")
    )
    matches_column = unique_column_name(documents, "matches")
    matches_agg = struct(collect_set("span"), collect_set("item_id")).alias(
        matches_column
    )
    matches_df = (
        spans_df.unionByName(matched_items_df, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(matches_agg)
    )
    joined_df = join_lookup_table(documents, document_key(), materialize(matches_df))
    return with_text_metrics(
        joined_df,
        count_hits,
        CONTAMINATION_SCHEMA,
        text_or_empty(),
        col(matches_column),
    ).drop(matches_column)


def _fingerprint_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Return the distinct windows of each benchmark item, with their fingerprints."""

    def extract_windows(texts: pa.Array) -> list[pa.Array]:
        words = _words(texts)
        lengths = np.minimum(words.lengths, window)
        windows = _windows(words, np.unique(lengths[lengths > 0]).tolist())
        return [
            _build_window_lists(
                words, windows[windows["length"] == lengths[windows["row"]]]
            )
        ]

    window_lists_df = with_text_metrics(
        items.distinct(), extract_windows, WINDOW_LIST_SCHEMA, col("text")
    )
    return window_lists_df.select("item_id", inline("windows")).drop("start").distinct()


def _find_candidate_windows(
    documents: DataFrame, item_windows_df: DataFrame
) -> DataFrame:
    """Semi-join document and benchmark fingerprints, then expand each hit to the windows with that fingerprint."""
    lengths = [
        row.length for row in item_windows_df.select("length").distinct().collect()
    ]

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        words = _words(texts)
        return [
            _build_fingerprint_lists(
                words, [Fingerprints.of(words, length) for length in lengths]
            )
        ]

    def expand_hits(texts: pa.Array, hits: pa.Array) -> list[pa.Array]:
        words = _words(texts)
        windows = _windows(words, lengths)
        return [
            _build_window_lists(
                words, windows[np.isin(windows["print"], hits.flatten().to_numpy())]
            )
        ]

    fingerprint_lists_df = with_text_metrics(
        select_keyed_texts(documents),
        compute_fingerprints,
        "prints array<long>",
        col("text"),
    )
    fingerprints_df = fingerprint_lists_df.select(
        *DOCUMENT_KEY_COLUMNS, explode(array_distinct("prints")).alias("print")
    )
    matched_df = fingerprints_df.join(
        materialize(item_windows_df.select("print").distinct()), "print", "semi"
    )
    hits_df = materialize(
        matched_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            collect_set("print").alias("hits")
        )
    )
    candidates_df = select_keyed_texts(documents).join(
        hits_df, list(DOCUMENT_KEY_COLUMNS)
    )
    return with_text_metrics(
        candidates_df, expand_hits, WINDOW_LIST_SCHEMA, col("text"), col("hits")
    ).select(*DOCUMENT_KEY_COLUMNS, inline("windows"))


@dataclass(frozen=True)
class Fingerprints:
    """The minimum n-gram hash and its position for each window of ``length`` words."""

    length: int
    gram: int
    hashes: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, words: Ragged, length: int) -> "Fingerprints":
        ngram_length = _ngram_length(length)
        ngram_hashes = hash_ngrams(words.values, ngram_length)
        positions = winnow(words, ngram_hashes, length - ngram_length + 1, length)[0]
        return cls(length, ngram_length, ngram_hashes[positions], positions)

    def take(self, selector: np.ndarray) -> "Fingerprints":
        return Fingerprints(
            self.length, self.gram, self.hashes[selector], self.positions[selector]
        )


@dataclass(frozen=True)
class ItemIndex:
    """Benchmark items and their fingerprints, sorted by hash per window length. In ``id_numbers``, -1 is a null id."""

    ids: pa.Array
    id_numbers: np.ndarray
    words: Ragged
    prints: list[Fingerprints]

    @classmethod
    def build(cls, items: pa.Table, window: int) -> "ItemIndex":
        items = items.group_by(["item_id", "text"], use_threads=False).aggregate([])
        words = _words(items["text"])
        ids = items["item_id"].combine_chunks().dictionary_encode()
        fingerprints = [
            group.take(np.argsort(group.hashes))
            for group in _fingerprint_items(words, window)
        ]
        return cls(
            ids.dictionary, ids.indices.fill_null(-1).to_numpy(), words, fingerprints
        )

    def match(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the word count, matched word count and matching item ids for each text."""
        words = _words(texts)
        hit_mask = np.zeros(len(words.values), bool)
        packed_pairs = np.empty(0, np.int64)
        for item_fingerprints in self.prints:
            for doc_pos, item_pos in _join_fingerprints(
                Fingerprints.of(words, item_fingerprints.length), item_fingerprints
            ):
                doc_rows = words.row_of(doc_pos)
                item_rows = self.words.row_of(item_pos)
                max_offset = item_fingerprints.length - item_fingerprints.gram
                max_before = np.minimum(
                    doc_pos - words.bounds[doc_rows],
                    item_pos - self.words.bounds[item_rows],
                ).clip(max=max_offset)
                max_after = np.minimum(
                    words.bounds[doc_rows + 1] - doc_pos,
                    self.words.bounds[item_rows + 1] - item_pos,
                )
                n_before = self._extend(
                    words, doc_pos - 1, item_pos - 1, -1, max_before
                )
                n_after = self._extend(
                    words,
                    doc_pos,
                    item_pos,
                    1,
                    max_after.clip(max=item_fingerprints.length),
                )
                is_full_match = n_before + n_after >= item_fingerprints.length
                hit_mask |= span_coverage_mask(
                    len(hit_mask),
                    (doc_pos - n_before)[is_full_match],
                    (doc_pos + n_after)[is_full_match],
                )
                is_match_with_id = is_full_match & (self.id_numbers[item_rows] >= 0)
                packed_pairs = np.union1d(
                    packed_pairs,
                    doc_rows[is_match_with_id] << 32
                    | self.id_numbers[item_rows[is_match_with_id]],
                )
        ids = list_array(
            np.bincount(packed_pairs >> 32, minlength=len(words)),
            self.ids.take(packed_pairs & 0xFFFFFFFF),
        )
        return words.lengths, words.counts(hit_mask), ids

    def _extend(
        self,
        words: Ragged,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
        step: int,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Count consecutive matching words from each position pair in direction ``step``, up to ``max_lengths``."""
        match_lengths = np.zeros(len(doc_pos), np.int64)
        active = np.flatnonzero(max_lengths)
        while len(active):
            offsets = step * match_lengths[active]
            active = active[
                words.values[doc_pos[active] + offsets]
                == self.words.values[item_pos[active] + offsets]
            ]
            match_lengths[active] += 1
            active = active[match_lengths[active] < max_lengths[active]]
        return match_lengths


def _words(texts: pa.Array) -> Ragged:
    return Words.split(lower_ascii(Ragged.from_binary(texts)), LETTER_OR_DIGIT).hashes()


def _ngram_length(window: int) -> int:
    """Return half the window length, but at least five words if they fit, since shorter n-grams match too often."""
    return max((window + 1) // 2, min(window, 5))


def _windows(words: Ragged, lengths: list[int]) -> np.ndarray:
    """Return all windows of the given lengths, each with its fingerprint and full-window hash."""
    windows = [np.empty(0, WINDOW_DTYPE)]
    for length in lengths:
        ngram_length = _ngram_length(length)
        ngram_hashes = hash_ngrams(words.values, ngram_length)
        positions, starts, stops = winnow(
            words, ngram_hashes, length - ngram_length + 1, length
        )
        window_starts = concat_ranges(starts, stops)
        rows = words.row_of(window_starts)
        span_fields = (
            rows,
            window_starts - words.starts[rows],
            np.full_like(window_starts, length),
        )
        fingerprints = np.repeat(ngram_hashes[positions], stops - starts)
        hashes = hash_ngrams(words.values, length)[window_starts]
        windows.append(
            np.rec.fromarrays([*span_fields, fingerprints, hashes], WINDOW_DTYPE)
        )
    return np.concatenate(windows)


def _build_window_lists(words: Ragged, windows: np.ndarray) -> pa.Array:
    windows, names = (
        windows[np.argsort(windows["row"], kind="stable")],
        WINDOW_DTYPE.names[1:],
    )
    records = pa.StructArray.from_arrays([windows[name] for name in names], names=names)
    return list_array(np.bincount(windows["row"], minlength=len(words)), records)


def _fingerprint_items(words: Ragged, window: int) -> Iterator[Fingerprints]:
    """Yield item fingerprints grouped by window length. An item shorter than ``window`` forms a single window."""
    lengths = np.minimum(words.lengths, window)
    for length in np.unique(lengths[lengths > 0]).tolist():
        fingerprints = Fingerprints.of(words, length)
        yield fingerprints.take(lengths[words.row_of(fingerprints.positions)] == length)


def _build_fingerprint_lists(
    words: Ragged, fingerprints: list[Fingerprints]
) -> pa.Array:
    rows = words.row_of(
        np.concatenate(
            [np.empty(0, np.int64), *(group.positions for group in fingerprints)]
        )
    )
    hashes = np.concatenate(
        [np.empty(0, np.uint64), *(group.hashes for group in fingerprints)]
    )
    return list_array(
        np.bincount(rows, minlength=len(words)),
        hashes[np.argsort(rows, kind="stable")].view(np.int64),
    )


def _join_fingerprints(
    doc_fingerprints: Fingerprints, item_fingerprints: Fingerprints
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions of matching fingerprints in bounded batches. ``item_fingerprints`` must be sorted by hash."""
    starts = np.searchsorted(item_fingerprints.hashes, doc_fingerprints.hashes)
    matched_indices = np.flatnonzero(
        item_fingerprints.hashes[np.minimum(starts, len(item_fingerprints.hashes) - 1)]
        == doc_fingerprints.hashes
    )
    doc_fingerprints = doc_fingerprints.take(matched_indices)
    starts = starts[matched_indices]
    stops = np.searchsorted(item_fingerprints.hashes, doc_fingerprints.hashes, "right")
    for low, high in iter_batch_bounds(stops - starts, HITS_PER_BATCH):
        batch_starts = starts[low:high]
        batch_stops = stops[low:high]
        yield np.repeat(
            doc_fingerprints.positions[low:high], batch_stops - batch_starts
        ), item_fingerprints.positions[concat_ranges(batch_starts, batch_stops)]
