"""Split examples into segments, assign the segments to sequences, and assemble the sequences."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from dustline.llm.frames import (
    let,
    map_partitions,
    unique_column_name,
    with_struct_fields,
)
from dustline.llm.packing.dot_product import pack_bins
from dustline.llm.packing.tokens import ID
from dustline.llm.ragged import run_start_mask
from dustline.session import save

POOLS_PER_TASK = 8
PLACEMENT_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on tokens, segments and tokens that contribute to the loss."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def split_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per segment, with ``ids``, ``start``, ``length``, ``loss_tokens`` and ``example_tokens``.

    Examples that fit in a sequence are not split. Longer ones are split without dropping or repeating tokens.
    """
    prompt_tokens = col("prompt_tokens")

    def split_ids(ids: Column) -> Column:
        n_tokens = (octet_length(ids) / ID.itemsize).cast("long")
        fits = (n_tokens <= limits.tokens) & (
            n_tokens - prompt_tokens <= limits.loss_tokens
        )
        size = (
            when(fits, limits.tokens)
            .otherwise(min(limits.tokens, limits.loss_tokens))
            .cast("long")
        )

        def build_segment(start: Column) -> Column:
            stop = least(start + size, n_tokens)
            return struct(
                substring(ids, ID.itemsize * start + 1, ID.itemsize * size).alias(
                    "ids"
                ),
                start.alias("start"),
                (stop - start).alias("length"),
                greatest(stop - greatest(start, prompt_tokens), lit(0)).alias(
                    "loss_tokens"
                ),
                n_tokens.alias("example_tokens"),
            )

        return transform(
            sequence(lit(0).cast("long"), greatest(n_tokens - 1, lit(0)), size),
            build_segment,
        )

    name = unique_column_name(examples, "piece")
    return with_struct_fields(
        examples.withColumn(name, explode(let(col("ids"), split_ids))), col(name)
    ).drop(name)


def assign_to_sequences(
    segments: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 2048,
) -> DataFrame:
    """Assign each segment a ``sequence_id`` and an ``offset`` so that no sequence exceeds ``limits``.

    Segments are repartitioned round-robin, regardless of key, and packed with the dot-product heuristic in
    pseudorandom pools of ``pool_size``. Each pool's last, partially filled sequence carries over to the next pool.
    Offsets start at 0 and leave no gaps. Sequence ids are unique but not consecutive. Task retries are deterministic.

    Null or empty text yields one segment containing only the end token, and very long text yields multiple segments.
    Duplicate rows and rows with null ids are all packed. Segments with equal demand are taken in hash order. Empty
    input produces empty output. Other columns pass through, unless an output column of the same name replaces them.
    """
    segments = save(segments.drop(*PLACEMENT_COLUMNS)).select(
        struct("*").alias("piece")
    )
    schema = StructType(
        [*segments.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id, carryover = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            for start in range(0, len(batch), pool_size):
                pool = [
                    *(packed.drop_columns(PLACEMENT_COLUMNS) for packed in carryover),
                    batch[start : start + pool_size],
                ]
                packed = _pack_pool(pa.concat_batches(pool), limits, next_id)
                sequence_ids = packed["sequence_id"].to_numpy()
                next_id = sequence_ids[-1]
                carryover_start = np.searchsorted(sequence_ids, next_id)
                yield packed[:carryover_start]
                carryover = [packed[carryover_start:]]
        yield from carryover

    repartitioned_df = segments.repartition(
        segments.count() // (POOLS_PER_TASK * pool_size) + 1
    )
    sorted_df = repartitioned_df.sortWithinPartitions(
        xxhash64(col("piece").cast("string"))
    )
    return map_partitions(sorted_df, pack_partition, schema).select(
        "piece.*", *PLACEMENT_COLUMNS
    )


def _pack_pool(
    pool: pa.RecordBatch, limits: SequenceLimits, first_id: int
) -> pa.RecordBatch:
    lengths, loss_tokens = (
        pool["piece"].field(name).to_numpy() for name in ("length", "loss_tokens")
    )
    order, bins = pack_bins(
        np.column_stack([lengths, np.ones_like(lengths), loss_tokens]),
        np.array(astuple(limits)),
    )
    pool_offsets = np.cumsum(lengths[order]) - lengths[order]
    offsets = pool_offsets - pool_offsets[run_start_mask(bins)][bins]
    packed = pool.take(order).append_column("sequence_id", pa.array(first_id + bins))
    return packed.append_column("offset", pa.array(offsets))


def assemble_sequences(
    assigned_df: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to the limit and ``segments`` for attention and loss masks.

    Of a segment's ``length`` tokens, the last ``loss_tokens`` contribute to the loss.
    """
    segments = sort_array(
        collect_list(struct("offset", "length", "loss_tokens", "ids"))
    )
    token_ids = aggregate(
        segments, lit(b""), lambda acc, segment: concat(acc, segment["ids"])
    )
    padded_ids = rpad(
        token_ids, ID.itemsize * limits.tokens, lit(np.array(pad_id, ID).tobytes())
    )
    segment_metadata = transform(segments, lambda segment: segment.dropFields("ids"))
    return assigned_df.groupBy("sequence_id").agg(
        padded_ids.alias("ids"), segment_metadata.alias("segments")
    )
