"""Near-duplicate grouping by Hamming distance between SimHash fingerprints."""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    nullif,
    struct,
)
from pyspark.sql.types import StructType

from dustline.llm.dedup.bit_slices import FINGERPRINT_BITS, find_near_duplicate_pairs
from dustline.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_RANK,
    document_key,
    map_partitions,
    with_text_metrics,
    materialize,
    ship_library,
    unique_column_name,
    text_or_empty,
)
from dustline.llm.ragged import Ragged, run_start_mask
from dustline.llm.words import Words, lower_ascii
from dustline.operators.components import connected_components
from dustline.operators.groups import broadcast_if_small

SEED = 42
MAX_RADIUS = 10
BUCKET_KEY = ["bits", "mask"]
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint``, whose bits are those set in over half the XXH64 hashes of the text's shingles.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle`` words joined
    by spaces and is weighted by its frequency. A shorter text forms a single shingle. Null and blank texts get 0.
    """
    if shingle < 1:
        raise ValueError("A shingle must have at least one word.")
    return with_text_metrics(
        documents,
        lambda texts: [_compute_fingerprints(texts, shingle)],
        "fingerprint long",
        text_or_empty(),
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = Words.split(lower_ascii(Ragged.from_binary(texts))).single_spaced()
    word_offsets = Ragged(words.starts, words.bounds)
    is_shingle_start = word_offsets.window_starts(shingle)
    is_shingle_start[word_offsets.starts[word_offsets.lengths > 0]] = True
    first_words = np.flatnonzero(is_shingle_start)
    rows = word_offsets.rows()[first_words]
    last_words = np.minimum(first_words + shingle, words.bounds[rows + 1]) - 1

    data = words.data.tobytes()
    shingles = (
        data[start:stop]
        for start, stop in zip(
            words.starts[first_words].tolist(), words.stops[last_words].tolist()
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_words)
    )
    bit_counts = [
        np.bincount(256 * rows + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def group_near_duplicates(
    documents: DataFrame, shingle: int = 3, radius: int = 2, bucket_size: int = 4096
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id``, the document key, ``fingerprint``, ``component_id`` and ``is_first``.

    Fingerprints are connected if they differ in at most ``radius`` bits, and the search misses no such pair.
    ``component_id`` is the smallest ``doc_id`` in the component, and ``is_first`` marks that document. To avoid hot
    keys, fingerprints are deduplicated before the search and buckets with more than ``bucket_size`` distinct
    fingerprints are split.

    Null and blank texts have fingerprint 0 and are matched like any other. Texts are never truncated. Duplicate
    rows get the same result, and different texts with the same id are separate documents. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    keyed = documents.select("doc_id", "text").withColumns(document_key())
    fingerprints = materialize(with_fingerprints(keyed, shingle).drop("text"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("node")
        )
    )
    roots = connected_components(link_fingerprints(nodes, radius, bucket_size))
    groups = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("first")
    )
    return fingerprints.join(groups, "fingerprint").select(
        *fingerprints.columns,
        nullif(col("first.rank"), lit(NULL_ID_RANK)).alias("component_id"),
        (col("first") == struct(*DOCUMENT_KEY_COLUMNS)).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each ``group_near_duplicates`` group."""
    join_keys = [unique_column_name(documents, name) for name in DOCUMENT_KEY_COLUMNS]
    representatives = (
        group_near_duplicates(documents, shingle, radius)
        .filter("is_first")
        .select(*DOCUMENT_KEY_COLUMNS)
        .distinct()
        .toDF(*join_keys)
    )
    deduplicated = documents.withColumns(
        dict(zip(join_keys, document_key().values()))
    ).dropDuplicates(join_keys)
    return deduplicated.join(representatives, join_keys, "semi").drop(*join_keys)


def link_fingerprints(nodes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Return edges that connect ``node`` values whose distinct fingerprints differ in at most ``radius`` bits.

    Each bucket emits only a spanning forest, which preserves its connected components with fewer edges than
    bucket entries.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must lie between 0 and {MAX_RADIUS}.")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries, stops in _rebatch_by_bucket(batches):
            roots = _find_component_roots(
                len(entries),
                find_near_duplicate_pairs(
                    entries["fingerprint"].to_numpy().view(np.uint64), stops, radius
                ),
            )
            non_roots = np.flatnonzero(roots != np.arange(len(entries)))
            yield pa.record_batch(
                [
                    entries["node"].take(non_roots),
                    entries["node"].take(roots[non_roots]),
                ],
                ["one", "other"],
            )

    ship_library(nodes.sparkSession)
    masks = lit(_expand_mask(0, radius)).cast("array<long>")
    entries = _assign_buckets(
        nodes.withColumn("mask", explode(masks)),
        radius,
        max(bucket_size, 2 ** (radius + 1)),
    )
    node_type = nodes.schema["node"].dataType
    sorted_entries = entries.repartition(*BUCKET_KEY).sortWithinPartitions(
        *BUCKET_KEY, "node"
    )
    return map_partitions(
        sorted_entries,
        find_edges,
        StructType().add("one", node_type).add("other", node_type),
    )


def _assign_buckets(entries: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Bucket entries by the fingerprint bits in their ``mask``, splitting oversized buckets with wider masks.

    Fingerprints are unique within a bucket, so it cannot stay oversized as the unmasked bits run out.
    """

    def expand_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        expanded_masks = [
            _expand_mask(mask, radius) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(expanded_masks, pa.list_(pa.int64())).take(encoded.indices)

    bucketed = entries.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
    oversized_buckets = materialize(
        bucketed.groupBy(*BUCKET_KEY)
        .count()
        .filter(col("count") > bucket_size)
        .select(*BUCKET_KEY)
    )
    if oversized_buckets.isEmpty():
        return bucketed
    oversized_buckets = broadcast_if_small(oversized_buckets)
    expanded = bucketed.join(oversized_buckets, BUCKET_KEY, "semi").withColumn(
        "masks", arrow_udf(expand_masks, "array<long>")("mask")
    )
    expanded = materialize(
        expanded.select(
            "fingerprint", "node", explode_outer("masks").alias("mask")
        ).distinct()
    )
    return bucketed.join(oversized_buckets, BUCKET_KEY, "anti").unionByName(
        _assign_buckets(expanded, radius, bucket_size)
    )


def _expand_mask(mask: int, radius: int) -> list[int]:
    """Split the unmasked bits into ``radius + 2`` blocks and return the mask extended by each pair of blocks.

    Two fingerprints that agree on ``mask`` and are within the radius agree on at least one returned mask.
    """
    unmasked_bits = np.array(
        [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1], np.uint64
    ).view(np.int64)
    blocks = [
        int(np.bitwise_or.reduce(block))
        for block in np.array_split(unmasked_bits, radius + 2)
    ]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted entries on bucket boundaries, yielding each batch with the stop index of every entry's bucket."""
    carryover = []
    for batch in batches:
        entries = pa.concat_batches([*carryover, batch])
        starts = np.flatnonzero(
            run_start_mask(entries["bits"].to_numpy())
            | run_start_mask(entries["mask"].to_numpy())
        )
        yield entries[: starts[-1]], np.repeat(starts[1:], np.diff(starts))
        carryover = [entries[starts[-1] :]]
    for entries in carryover:
        yield entries, np.full(len(entries), len(entries))


def _find_component_roots(
    n_nodes: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    for src, dst in edges:
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots
