"""Two fixed quality rules, plus an isolation forest over text statistics to catch bad documents that pass them."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, when

from dustline.llm.frames import hash_sample, materialize, ship_library
from dustline.llm.quality.isolation_forest import IsolationForest
from dustline.llm.quality.statistics import (
    COUNTS,
    aggregate_quality_labels,
    compute_ratios,
    with_text_counts,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Number of anomaly score bins used to calibrate the threshold.
SCORE_STEPS = 1000
# Isolation forests only detect rare rows, so bad rows are downsampled to one per this many good rows for training.
GOOD_ROWS_PER_BAD = 40
# A statistic is selected as a feature if it alone detects this fraction of the bad rows, net of false positives.
MIN_YIELD = 0.01


def fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


@dataclass(frozen=True)
class QualityRules:
    """Flags documents whose anomaly score over the selected ``statistics`` is at least ``threshold``."""

    statistics: np.ndarray
    forest: IsolationForest
    threshold: float = np.inf

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        labels: DataFrame,
        sample_size: int,
        n_trees: int,
        tree_rows: int,
    ) -> Self:
        """Fit on the labelled rows that pass the base rules, since the rest are already rejected."""
        passing = counts.select("doc_id", *COUNTS).filter(~fails_base_rules())
        labelled = materialize(passing.join(aggregate_quality_labels(labels), "doc_id"))
        sample = hash_sample(labelled, "doc_id", sample_size).toArrow()
        features = compute_ratios({name: sample[name].to_numpy() for name in COUNTS})
        is_good = sample["good"].to_numpy()
        feature_mask = _select_informative_statistics(features, is_good)
        downsampled = features[
            is_good | (np.cumsum(~is_good) <= 1 + is_good.sum() // GOOD_ROWS_PER_BAD)
        ]
        rules = cls(
            feature_mask,
            IsolationForest.fit(downsampled[:, feature_mask], n_trees, tree_rows),
        )
        return replace(rules, threshold=_calibrate_threshold(rules.judge(labelled)))

    def judge(self, counts: DataFrame) -> DataFrame:
        """Add ``anomaly``, ``base_failed`` and ``kept`` to rows from ``with_text_counts``, without a shuffle."""

        def score_batch(*columns: pa.Array) -> pa.Array:
            features = compute_ratios(
                {name: column.to_numpy() for name, column in zip(COUNTS, columns)}
            )
            return pa.array(self.forest.anomaly(features[:, self.statistics]))

        ship_library(counts.sparkSession)
        scored = counts.withColumn(
            "anomaly", arrow_udf(score_batch, "double").asNondeterministic()(*COUNTS)
        )
        is_kept = ~fails_base_rules() & (col("anomaly") < self.threshold)
        return scored.withColumns({"base_failed": fails_base_rules(), "kept": is_kept})


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 32_768,
    n_trees: int = 200,
    tree_rows: int = 256,
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``anomaly``, ``base_failed`` and ``kept`` for each input row.

    The base rules reject texts with fewer than 10 words, or with over 20% of their words in repeated windows. The
    forest is trained on at most ``sample_size`` labelled rows, using the statistics that the labels show to be
    informative. Its threshold minimises misclassifications over all labelled rows, with ties broken in favour of
    keeping more rows. If no row is labelled bad, only the base rules apply.

    Null and blank texts have all-zero counts and are rejected. Texts are never truncated. Duplicate rows get the
    same result, and rows with a null id are evaluated normally. Labels with nulls are ignored. Either DataFrame may
    be empty, and other columns are ignored.
    """
    counts = materialize(
        with_text_counts(documents.select("doc_id", "text")).drop("text")
    )
    return QualityRules.fit(counts, labels, sample_size, n_trees, tree_rows).judge(
        counts
    )


def _select_informative_statistics(
    features: np.ndarray, is_good: np.ndarray
) -> np.ndarray:
    """Return a mask of the features whose outliers are mostly labelled bad, or of all features if none qualifies.

    This keeps rare but harmless traits from being flagged as anomalies.
    """
    if is_good.all():
        return np.ones(features.shape[1], bool)
    outlier_order = np.argsort(
        -np.abs(features - np.median(features, axis=0)), axis=0, kind="stable"
    )
    is_informative = (
        np.where(is_good, -1, 1)[outlier_order].cumsum(axis=0).max(axis=0)
        > MIN_YIELD * (~is_good).sum()
    )
    return is_informative | ~is_informative.any()


def _calibrate_threshold(scored: DataFrame) -> float:
    """Return the threshold that minimises misclassifications, midway between the kept and rejected score bins."""
    score_bin = floor(col("anomaly") * SCORE_STEPS).alias("step")
    histogram = sorted(
        scored.groupBy(score_bin)
        .agg(F.sum(when(col("good"), -1).otherwise(1)))
        .collect(),
        reverse=True,
    )
    n_rejected_bins = int(np.cumsum([0, *(gain for _, gain in histogram)]).argmax())
    if not n_rejected_bins:
        return np.inf
    rejected_lower_edge = histogram[n_rejected_bins - 1].step
    kept_upper_edge = (
        histogram[n_rejected_bins].step + 1
        if n_rejected_bins < len(histogram)
        else rejected_lower_edge
    )
    return (rejected_lower_edge + kept_upper_edge) / 2 / SCORE_STEPS
