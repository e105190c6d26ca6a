"""Structural text statistics and the ratio features derived from them for quality models."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from dustline.llm.frames import with_text_metrics, text_or_empty
from dustline.llm.hashing import hash_ngrams, mix64, hash_spans
from dustline.llm.ragged import Ragged, run_start_mask, span_coverage_mask, runs
from dustline.llm.words import Words, byte_class, byte_class_mask

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

NOT_NEWLINE = ~byte_class("\n")
CONTINUATION_BYTE = np.arange(256) >> 6 == 0b10
CHARACTER_CLASSES = {
    "n_symbols": byte_class("#*$%&|<>"),
    "n_punctuation": byte_class(string.punctuation),
    "n_capitals": byte_class(string.ascii_uppercase),
    "n_digits": byte_class(string.digits),
}
WORD_COUNTS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_doubled_words",
    "n_repeat_words",
)
COUNTS = (*WORD_COUNTS, "n_lines", "n_dup_lines", *CHARACTER_CLASSES)

# Ratio name -> (numerator, denominator, smoothing). Smoothing the denominator avoids extreme values for short texts.
RATIOS = {
    "word_length": ("word_chars", "n_words", 1),
    "short_words": ("n_short_words", "n_words", 1),
    "doubled_words": ("n_doubled_words", "n_words", 10),
    "repeated_words": ("n_repeat_words", "n_words", 10),
    "duplicate_lines": ("n_dup_lines", "n_lines", 5),
    "symbols": ("n_symbols", "n_words", 10),
    "punctuation": ("n_punctuation", "n_words", 10),
    "capitals": ("n_capitals", "word_chars", 50),
    "digits": ("n_digits", "word_chars", 50),
}


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns, computed over the full ``text``. All are 0 for null or blank text."""

    def compute_metrics(array: pa.Array) -> list[np.ndarray]:
        texts = Ragged.from_binary(array)
        words = Words.split(texts)
        counts = compute_text_counts(texts, words, words.hashes())
        return [counts[name] for name in COUNTS]

    return with_text_metrics(
        documents,
        compute_metrics,
        ", ".join(f"{name} long" for name in COUNTS),
        text_or_empty(),
    )


def compute_text_counts(
    texts: Ragged, words: Words, hashes: Ragged
) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` for each text.

    ``word_chars`` counts code points. Lines without words are ignored, and a line is a duplicate if it equals an
    earlier one. ``n_repeat_words`` counts the words covered by 5-grams that occur at least twice in the text.
    """
    word_lengths = words.stops - words.starts
    lines = _hash_lines(texts, words)
    return {
        "n_words": hashes.lengths,
        "word_chars": hashes.sums(word_lengths)
        - texts.counts(byte_class_mask(texts.values, CONTINUATION_BYTE)),
        "n_short_words": hashes.sums(word_lengths <= SHORT_WORD_BYTES),
        "n_doubled_words": hashes.counts(
            np.roll(~run_start_mask(hashes.values), -1) & hashes.window_starts(2)
        ),
        "n_repeat_words": _count_repeated_words(hashes),
        "n_lines": lines.lengths,
        "n_dup_lines": np.bincount(
            lines.rows()[_find_duplicate_pairs(lines.values, lines.rows())[1]],
            minlength=len(lines),
        ),
        **{
            name: texts.counts(byte_class_mask(texts.values, table))
            for name, table in CHARACTER_CLASSES.items()
        },
    }


def compute_ratios(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return a feature matrix with one column per entry in ``RATIOS``."""
    return np.column_stack(
        [
            counts[num] / (counts[denom] + smoothing)
            for num, denom, smoothing in RATIOS.values()
        ]
    )


def aggregate_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with ``good`` true if at least half of its labels are 1. Nulls are ignored."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isNotNull())
    return valid_labels.groupBy("doc_id").agg(
        (avg(col("quality").cast("int")) >= 0.5).alias("good")
    )


def _hash_lines(texts: Ragged, words: Words) -> Ragged:
    starts, stops = runs(byte_class_mask(texts.values, NOT_NEWLINE), texts.bounds)
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, stops
    )
    starts = starts[has_words]
    stops = stops[has_words]
    return Ragged(
        hash_spans(texts.values, starts, stops), np.searchsorted(starts, texts.bounds)
    )


def _count_repeated_words(hashes: Ragged) -> np.ndarray:
    starts = np.flatnonzero(hashes.window_starts(REPEAT_WINDOW))
    pairs = _find_duplicate_pairs(
        hash_ngrams(hashes.values, REPEAT_WINDOW)[starts], hashes.rows()[starts]
    )
    starts = starts[np.concatenate(pairs)]
    return hashes.counts(
        span_coverage_mask(len(hashes.values), starts, starts + REPEAT_WINDOW)
    )


def _find_duplicate_pairs(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of duplicate hashes within each row; n equal hashes yield a chain of n - 1 pairs."""
    keys = (
        hashes
        + mix64(np.arange(row_indices.max(initial=0) + 1, dtype=np.uint64))[row_indices]
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(~run_start_mask(keys[order]))
    return order[duplicate_indices - 1], order[duplicate_indices]
