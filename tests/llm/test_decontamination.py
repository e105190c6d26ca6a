"""Compare winnowing-based matching with a brute-force n-gram search, with and without broadcasting."""

import random

import pytest

from dustline.llm.decontamination import find_contamination
from tests.llm.brute_force import measure_contamination
from tests.llm.support import (
    assert_internal_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    get_executed_plan,
    prose,
    make_texts_df,
    split_words,
)

parametrize_join_strategies = pytest.mark.parametrize(
    "broadcast_bytes", [2**23, -1], ids=["broadcast", "shuffled"]
)


def make_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def check(spark, rows, items, broadcast_bytes, *conflicting_columns):
    documents_df = make_texts_df(spark, rows, *conflicting_columns)
    results = find_contamination(
        documents_df, make_items_df(spark, items), broadcast_bytes=broadcast_bytes
    ).collect()
    assert sort_rows(row[:2] for row in results) == sort_rows(rows)
    for row in results:
        n_words, n_hit, item_ids = measure_contamination(row.text, items)
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            n_hit,
            item_ids,
            0 < 20 * n_hit >= n_words,
        )
    return results


@parametrize_join_strategies
def test_handles_edge_case_rows_and_items(spark, broadcast_bytes):
    question = split_words(prose("question", 40))
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:25])),
        (9, " ".join(question[5:25])),
        (2, "Short_item, É"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (None, prose("passage", 70)),
        (5, prose("one", 60)),
        (5, prose("other", 60)),
    ]
    rows = [
        (size, f"{prose(size, 30)} {' '.join(question[7 : 7 + size])} zzz")
        for size in range(10, 17)
    ]
    rows += [
        (20, "-".join(question).title()),
        (21, "a SHORT item É"),
        (22, "short item é"),
        *make_edge_case_rows(),
    ]
    rows += [
        (23, " ".join(question[:13]) + " x" * 247),
        (24, " ".join(question[:13]) + " x" * 248),
    ]
    results = check(
        spark,
        rows,
        items,
        broadcast_bytes,
        "n_hit",
        "contaminated",
        "item_id",
        "prints",
    )
    assert {row.doc_id for row in results if row.contaminated} & {
        12,
        13,
        21,
        22,
        23,
        24,
    } == {13, 21, 23}
    assert_internal_columns_preserved(results)


@parametrize_join_strategies
def test_handles_repetitive_texts_and_items_of_varying_length(spark, broadcast_bytes):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices("ab", [4, 1], k=rng.randrange(90)))) for i in range(80)
    ]
    items = [
        (size, " ".join(rng.choices("ab", [size // 4, 2], k=size)))
        for size in range(1, 40)
    ]
    check(spark, rows, items, broadcast_bytes)


@parametrize_join_strategies
def test_common_phrase_matches_only_within_full_ngram(spark, broadcast_bytes):
    phrase = "which one of the following statements about the passage above is true"
    items = [(i, f"{phrase} answer{i // 2} {prose(i, 5)}") for i in range(200)]
    rows = [
        (i, f"{prose(-i - 1, 9)} {phrase} {'answer7' if i < 3 else 'nothing'} end")
        for i in range(200)
    ]
    results = check(spark, rows, items, broadcast_bytes)
    assert {row.doc_id: row.item_ids for row in results if row.n_hit} == dict.fromkeys(
        range(3), ["14", "15"]
    )


@parametrize_join_strategies
def test_empty_tables(spark, broadcast_bytes):
    check(spark, [], [(1, "an item")], broadcast_bytes)
    check(spark, [(1, "a document")], [], broadcast_bytes)


def test_small_benchmark_uses_single_udf_pass_without_shuffle(spark):
    documents_df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = get_executed_plan(
        find_contamination(documents_df, make_items_df(spark, [(1, "b")])).filter(
            "NOT contaminated"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
