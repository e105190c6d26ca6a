"""Word-level substring deduplication using matching statistics against suffix automata."""

import pickle
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from dustline.llm.dedup.passages import (
    POSITION_KEY,
    Slicer,
    Windows,
    extract_segments,
    find_first_occurrences,
    find_duplicate_candidates,
    sort_by_corpus_position,
    remove_duplicate_spans,
    shard_passages,
    split_passages,
)
from dustline.llm.dedup.suffix_automaton import SuffixAutomaton
from dustline.llm.frames import materialize
from dustline.llm.ragged import Ragged, cut
from dustline.llm.words import Words

RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept_text string"


def remove_repeated_words(
    documents: DataFrame,
    window: int = 20,
    shard_size: int = 4096,
    broadcast_passages: int = 16_384,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Words are split on ASCII whitespace and compared
    by 64-bit hash. Duplicates are detected in the original input, not in the text left after removal.
    Adds ``n_words``, ``n_removed``, the maximal ``removed_spans`` as word offsets, and ``kept_text``, the remaining
    words joined by single spaces.

    Candidate passages are partitioned into shards of about ``shard_size``, each indexed by a suffix automaton.
    The shards of the ``broadcast_passages`` most frequent passages, each under two windows long, are broadcast and
    all documents are streamed through them, which filters out boilerplate before the shuffle. Broadcasting every
    shard would cost O(shards * documents), so each remaining passage is routed to the only automaton it can match.

    Null and empty texts have no words, and no words are removed from texts shorter than a window. Texts are never
    truncated. Duplicate rows count as one document and get the same result. Different texts with the same id are
    ordered by hash, and null ids sort last. Empty input produces empty output. Existing columns with the same
    name as a result column are replaced.
    """
    windows = Windows(
        _hash_words, _make_word_slicer, window, gram=max(1, 2 * window // 5)
    )
    candidates = find_duplicate_candidates(documents, windows)
    broadcast_shards = _broadcast_frequent_passages(
        documents, candidates, windows, shard_size, broadcast_passages
    )
    segments = extract_segments(documents, candidates, windows)
    passages = split_passages(
        segments,
        windows,
        lambda batch: _drop_known_passages(batch, broadcast_shards.value, window),
    )
    first_occurrences = find_first_occurrences(
        shard_passages(passages, windows, shard_size), windows, _mark_duplicate_windows
    )
    broadcast_shards.unpersist()
    return remove_duplicate_spans(
        documents, candidates, first_occurrences, windows, _join_words, RESULT_SCHEMA
    )


def _broadcast_frequent_passages(
    documents: DataFrame,
    candidates: DataFrame,
    windows: Windows,
    shard_size: int,
    max_anchors: int,
) -> Broadcast:
    """Index the first passages of the most frequent anchors and broadcast ``(automaton, anchors, ranks)`` per shard."""

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = sort_by_corpus_position(shard)
        automaton = SuffixAutomaton.build(_hash_words(shard["text"]))
        return pa.table(
            {
                "shard": [
                    pickle.dumps(
                        (
                            automaton,
                            shard["anchor"].to_numpy(),
                            shard["rank"].to_numpy(),
                        )
                    )
                ]
            }
        )

    spans = _select_frequent_anchors(candidates, max_anchors)
    source_documents = documents.select("doc_id", "text").join(
        broadcast(spans), col("doc_id") == col("rank"), "semi"
    )
    shard_id = pmod(xxhash64("anchor"), lit(max(1, max_anchors // shard_size)))
    passages = split_passages(
        extract_segments(source_documents, spans, windows), windows
    ).distinct()
    shards = passages.withColumn("number", shard_id).groupBy("number")
    indexed_shards = [
        pickle.loads(row.shard)
        for row in shards.applyInArrow(build_shard_index, "shard binary").collect()
    ]
    return documents.sparkSession.sparkContext.broadcast(indexed_shards)


def _select_frequent_anchors(candidates: DataFrame, max_anchors: int) -> DataFrame:
    """Return the first span of each anchor that occurs at least ``2 ** n`` times.

    ``n`` is the smallest exponent that selects at most ``max_anchors`` anchors.
    """
    aggregations = floor(log2(F.sum("uses"))).alias("power"), F.min(
        struct(*POSITION_KEY, "stop")
    ).alias("first")
    anchors = materialize(
        candidates.filter(col("uses") > 0)
        .groupBy("anchor")
        .agg(*aggregations)
        .drop("anchor")
    )
    counts = sorted(anchors.groupBy("power").count().collect(), reverse=True)
    powers = [
        row.power
        for row, running_total in zip(
            counts, accumulate(row["count"] for row in counts)
        )
        if running_total <= max_anchors
    ]
    return anchors.filter(col("power").isin(powers)).select("first.*")


def _drop_known_passages(
    passages: pa.RecordBatch, shards: list[tuple], window: int
) -> pa.RecordBatch:
    """Drop passages whose windows all occur in broadcast passages from earlier documents."""
    keep_mask = np.ones(len(passages), bool)
    for automaton, anchors, ranks in shards:
        rows = np.flatnonzero(np.isin(passages["anchor"].to_numpy(), anchors))
        words = _hash_words(passages["text"].take(rows))
        is_duplicate = automaton.known_windows(
            words, np.searchsorted(ranks, passages["rank"].to_numpy()[rows]), window
        )
        keep_mask[rows] = words.counts(is_duplicate) < words.lengths - window + 1
    return passages.filter(keep_mask)


def _hash_words(texts: pa.Array) -> Ragged:
    return Words.split(Ragged.from_binary(texts)).hashes()


def _make_word_slicer(texts: pa.Array) -> Slicer:
    words = Words.split(Ragged.from_binary(texts)).single_spaced()
    return lambda starts, stops: cut(
        words.data, words.starts[starts], words.stops[stops - 1]
    )


def _mark_duplicate_windows(passages: Ragged, window: int) -> np.ndarray:
    return SuffixAutomaton.build(passages).known_windows(
        passages, np.arange(len(passages)), window
    )


def _join_words(texts: pa.Array, kept: np.ndarray) -> pa.Array:
    return (
        Words.split(Ragged.from_binary(texts))
        .only(kept)
        .joined()
        .to_binary()
        .view(pa.string())
    )
