"""Document quality scoring with a factorisation machine over hashed words, structural statistics and metadata."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    log2,
    octet_length,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from dustline.llm.frames import (
    hash_sample,
    with_text_metrics,
    materialize,
    text_or_empty,
)
from dustline.llm.quality.factorisation_machine import (
    FEATURE_DTYPE,
    FactorisationMachine,
)
from dustline.llm.quality.statistics import (
    RATIOS,
    aggregate_quality_labels,
    compute_ratios,
    compute_text_counts,
)
from dustline.llm.ragged import Ragged
from dustline.llm.words import Words

log = logging.getLogger(__name__)

# Feature vector layout, in order: word buckets, metadata buckets, the bins of each statistic, and the bias.
WORD_BUCKETS = 2**15
METADATA_BUCKETS = 2**10
BINS = 20
BIN_OFFSET = WORD_BUCKETS + METADATA_BUCKETS
BIAS_INDEX = BIN_OFFSET + BINS * (len(RATIOS) + 1)
N_FEATURES = BIAS_INDEX + 1


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality. ``machine`` is None if there was no training data."""

    machine: FactorisationMachine | None
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata_cols: Sequence[str] = (),
        rank: int = 8,
        sample_size: int = 8192,
        sample_bytes: int = 2**26,
    ) -> "QualityClassifier":
        """Fit to ``labels.quality`` on at most ``sample_size`` labelled documents, sampled by a hash of ``doc_id``.

        The sample is truncated if its features exceed ``sample_bytes``. Only the text and ``metadata_cols`` are used
        as inputs. Labels with nulls are ignored, and duplicate rows count once. If no label matches a document,
        a warning is logged and every score is 1, since there are no negative examples.
        """

        def encode_features(
            texts: pa.Array, metadata_hashes: pa.Array
        ) -> list[pa.Array]:
            return [extract_document_features(texts, metadata_hashes).to_binary()]

        matched_labels = materialize(
            aggregate_quality_labels(labels).join(
                documents.select("doc_id"), "doc_id", "semi"
            )
        )
        inputs = documents.select(
            "doc_id", "text", _hash_metadata(documents, metadata_cols).alias("metadata")
        )
        sampled = inputs.join(
            broadcast(hash_sample(matched_labels, "doc_id", sample_size)), "doc_id"
        )
        encoded = with_text_metrics(
            sampled,
            encode_features,
            "features binary",
            text_or_empty(),
            col("metadata"),
        )
        deduplicated = materialize(
            encoded.groupBy("doc_id", "good").agg(F.max("features").alias("features"))
        )
        sample = _collect_sample(deduplicated, sample_bytes)
        if not len(sample):
            log.warning(
                "No document has a quality label, so the classifier accepts all."
            )
            return cls(None, tuple(metadata_cols))
        features = Ragged.from_binary(sample["features"], FEATURE_DTYPE)
        is_good = sample["good"].to_numpy()
        return cls(
            FactorisationMachine.fit(features, is_good, N_FEATURES, rank),
            tuple(metadata_cols),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each document is good, without a shuffle.

        Null text is scored as empty, and null metadata is a distinct value. Texts are never truncated. Duplicate rows
        get the same score. Empty input gives an empty DataFrame, and an existing ``score`` column is replaced.
        """
        if self.machine is None:
            return documents.withColumn("score", lit(1.0))
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self.machine)

        def score_batch(texts: pa.Array, metadata_hashes: pa.Array) -> list[np.ndarray]:
            return [
                broadcast_model.value.probabilities(
                    extract_document_features(texts, metadata_hashes)
                )
            ]

        return with_text_metrics(
            documents,
            score_batch,
            "score double",
            text_or_empty(),
            _hash_metadata(documents, self.metadata),
        )


def extract_document_features(
    text_array: pa.Array, metadata_hashes: pa.Array
) -> Ragged:
    """Build a sparse feature vector for each document.

    Word buckets are weighted by the square root of their relative frequency. Each statistic is interpolated between
    two adjacent log-scale bins.
    """
    texts = Ragged.from_binary(text_array)
    words = Words.split(texts)
    word_hashes = words.hashes()
    row_offsets = np.arange(len(texts)) * N_FEATURES

    word_buckets = (word_hashes.values % WORD_BUCKETS).view(np.int64)
    word_keys, term_counts = np.unique(
        row_offsets[word_hashes.rows()] + word_buckets, return_counts=True
    )
    metadata_row_indices = pc.list_parent_indices(metadata_hashes).to_numpy()
    metadata_keys = np.unique(
        row_offsets[metadata_row_indices]
        + WORD_BUCKETS
        + metadata_hashes.flatten().to_numpy() % METADATA_BUCKETS
    )
    statistics = np.column_stack(
        [
            compute_ratios(compute_text_counts(texts, words, word_hashes)),
            word_hashes.lengths / 500,
        ]
    )
    bin_positions = np.minimum(2 * np.log2(1 + 32 * statistics), BINS - 2)
    lower_bin_keys = (
        row_offsets[:, None]
        + BIN_OFFSET
        + BINS * np.arange(bin_positions.shape[1])
        + bin_positions.astype(np.int64)
    )

    feature_groups = [
        (
            word_keys,
            np.sqrt(term_counts / word_hashes.lengths[word_keys // N_FEATURES]),
        ),
        (metadata_keys, np.ones(len(metadata_keys))),
        (lower_bin_keys.ravel(), 1 - bin_positions.ravel() % 1),
        (lower_bin_keys.ravel() + 1, bin_positions.ravel() % 1),
        (row_offsets + BIAS_INDEX, np.ones(len(texts))),
    ]
    keys, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(keys, kind="stable")
    features = np.empty(len(keys), FEATURE_DTYPE)
    features["index"], features["value"] = keys[order] % N_FEATURES, values[order]
    return Ragged(
        features, np.append(np.searchsorted(keys[order], row_offsets), len(keys))
    )


def _hash_metadata(documents: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Hash each metadata column's name and value. Numeric values are first bucketed by sign and power of two."""

    def bucket_if_numeric(name: str) -> Column:
        if isinstance(documents.schema[name].dataType, NumericType):
            return signum(name) * rint(log2(F.abs(col(name).cast("double")) + 1))
        return col(name)

    return array(
        *(xxhash64(lit(name), bucket_if_numeric(name)) for name in metadata_cols)
    ).cast("array<long>")


def _collect_sample(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect rows to the driver in ``doc_id`` hash order, up to ``max_bytes`` of features."""
    sample = sample.withColumn("draw", xxhash64("doc_id"))
    sizes = (
        sample.select("draw", octet_length("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    hashes_over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    ]
    return (
        (
            sample.filter(col("draw") < int(hashes_over_limit[0]))
            if len(hashes_over_limit)
            else sample
        )
        .toArrow()
        .sort_by("draw")
    )
