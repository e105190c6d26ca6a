"""Test text statistics against brute force, and evaluate both quality models on held-out labels."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import length

from dustline.llm.quality.classifier import QualityClassifier
from dustline.llm.quality.factorisation_machine import (
    FEATURE_DTYPE,
    FactorisationMachine,
)
from dustline.llm.quality.isolation_forest import IsolationForest
from dustline.llm.quality.rules import apply_quality_rules
from dustline.llm.ragged import Ragged
from tests.llm.support import (
    assert_internal_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    prose,
    make_texts_df,
    split_words,
)

N_DOCUMENTS = 600


def is_low_quality(doc_id):
    return doc_id % 7 == 0


def corpus():
    """Return synthetic documents, with every seventh one deliberately corrupted."""
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:150] * 9,
    ]
    texts = [prose(i, 60 + i % 11 * 30) for i in range(N_DOCUMENTS)]
    return [
        (i, corruptions[i % 3](text) if is_low_quality(i) else text)
        for i, text in enumerate(texts)
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_noisy_labels(spark):
    """Build labels for the even document IDs, with a few incorrect, duplicate, null or orphaned entries."""
    rows = [
        (i, int(is_low_quality(i) == (i % 62 == 2))) for i in range(0, N_DOCUMENTS, 2)
    ]
    return make_labels_df(spark, [*rows, *rows[:5], (1, None), (None, 0), (10**9, 0)])


def base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 10 or 100 * n_repeat_words > 20 * len(words)


def test_statistics_match_reference_on_unlabeled_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "é# ",
        "\n",
        "\r\n",
        " \n",
        "<😀>\t",
        "a-rather-long-word-1 ",
        "a-rather-long-word-2 ",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(120)))) for i in range(200)
    ] + make_edge_case_rows()
    quality_df = apply_quality_rules(
        make_texts_df(spark, rows, "kept", "n_words", "good"), make_labels_df(spark, [])
    )
    actual_df = quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    expected = [
        (doc_id, *(stats := base_statistics(text)), not stats[-1])
        for doc_id, text in rows
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_isolation_forest_rejects_low_quality_documents_missed_by_base_rules(spark):
    held_out = (
        apply_quality_rules(make_texts_df(spark, corpus()), make_noisy_labels(spark))
        .filter("doc_id % 2 = 1")
        .collect()
    )
    missed_by_rules = [
        row for row in held_out if is_low_quality(row.doc_id) and not row.base_failed
    ]
    assert len(missed_by_rules) > 20 and not any(row.kept for row in missed_by_rules)
    assert (
        np.mean([row.kept for row in held_out if not is_low_quality(row.doc_id)])
        >= 0.98
    )


def test_outliers_get_highest_anomaly_scores():
    features = np.random.default_rng(0).normal(size=(1000, 3))
    features[:5] += 8
    scores = IsolationForest.fit(features, n_trees=100, tree_rows=256).anomaly(features)
    assert scores[:5].min() > scores[5:].max() > 0.5 > np.median(scores)


def test_classifier_scores_held_out_and_edge_case_rows(spark):
    rows = corpus() + make_edge_case_rows()
    documents_df = make_texts_df(
        spark, rows, "score", "good", "features", "metadata"
    ).withColumn("n_chars", length("text"))
    actual = (
        QualityClassifier.fit(documents_df, make_noisy_labels(spark), ["n_chars"])
        .score(documents_df)
        .collect()
    )
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert all(0 <= row.score <= 1 for row in actual)
    assert len({row.score for row in actual if row.doc_id == 905}) == 1
    held_out = [row for row in actual if row.doc_id in range(1, N_DOCUMENTS, 2)]
    assert (
        np.mean([(row.score < 0.7) == is_low_quality(row.doc_id) for row in held_out])
        >= 0.99
    )
    assert_internal_columns_preserved(actual)


def test_classifier_learns_nonlinear_feature_interaction(spark):
    """A document is high quality if and only if its topic matches its section."""
    rows = [
        (
            i,
            ["cooking ", "sailing "][i % 2] * 20 + prose(i, 20),
            ["kitchen", "harbour"][i // 2 % 2],
        )
        for i in range(400)
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, section string"
    )
    labels_df = make_labels_df(spark, [(i, int(i % 4 in (0, 3))) for i in range(300)])
    held_out = (
        QualityClassifier.fit(documents_df, labels_df, ["section"])
        .score(documents_df.filter("doc_id >= 300"))
        .collect()
    )
    assert all((row.score > 0.5) == (row.doc_id % 4 in (0, 3)) for row in held_out)


def test_factorisation_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(0, 0.3, 30), rng.normal(0, 0.3, (30, 4)))
    rows = [
        [(index, rng.normal()) for index in rng.permutation(30)[:size]]
        for size in (0, 1, 2, 9, 0, 30)
    ]
    logits = [
        sum(model.weights[i] * x for i, x in row)
        + sum(
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in combinations(row, 2)
        )
        for row in rows
    ]
    sparse_features = Ragged.of_lengths(
        np.array(sum(rows, []), FEATURE_DTYPE), np.array([*map(len, rows)])
    )
    assert model.probabilities(sparse_features) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits))), abs=1e-5
    )


def test_classifier_warns_and_accepts_all_without_labels(spark, caplog):
    documents_df = make_texts_df(spark, [(1, "a text"), (2, None)])
    classifier = QualityClassifier.fit(documents_df, make_labels_df(spark, []))
    assert [row.score for row in classifier.score(documents_df).collect()] == [1, 1]
    assert "accepts all" in caplog.text


def test_empty_tables(spark):
    empty_df = make_texts_df(spark, [])
    labels_df = make_labels_df(spark, [(1, 1)])
    assert apply_quality_rules(empty_df, labels_df).collect() == []
    assert (
        QualityClassifier.fit(make_texts_df(spark, [(1, None)]), labels_df)
        .score(empty_df)
        .collect()
        == []
    )
