"""Test substring and suffix-array deduplication, and their underlying indexes, against brute force."""

import os
import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from dustline.llm.dedup.induced_sorting import compute_permuted_lcp, build_suffix_array
from dustline.llm.dedup.passages import (
    Windows,
    extract_segments,
    find_duplicate_candidates,
    shard_passages,
    split_passages,
)
from dustline.llm.dedup.substrings import remove_repeated_words
from dustline.llm.dedup.suffix_arrays import remove_repeated_bytes
from dustline.llm.dedup.suffix_automaton import SuffixAutomaton
from dustline.llm.ragged import Ragged, cut
from dustline.session import session_settings
from tests.llm.brute_force import marked_spans, mark_repeated_units
from tests.llm.support import (
    assert_internal_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    prose,
    make_texts_df,
    split_words,
)


def check_words(spark, rows, *clashing, window=20, **settings):
    actual = remove_repeated_words(
        make_texts_df(spark, rows, *clashing), window, **settings
    ).collect()
    expected = mark_repeated_units(rows, lambda text: tuple(split_words(text)), window)
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    for row in actual:
        words, removed_mask = expected[row.doc_id, row.text]
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(words),
            sum(removed_mask),
            marked_spans(removed_mask),
        )
        assert row.kept_text == " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
    return actual


def check_bytes(spark, rows, *clashing, window=100, **settings):
    actual = remove_repeated_bytes(
        make_texts_df(spark, rows, *clashing), window, **settings
    ).collect()
    expected = mark_repeated_units(rows, lambda text: (text or "").encode(), window)
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    for row in actual:
        data, removed_mask = expected[row.doc_id, row.text]
        assert (row.n_bytes, row.n_removed, row.removed_spans) == (
            len(data),
            sum(removed_mask),
            marked_spans(removed_mask),
        )
        assert row.kept_bytes == bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
    return actual


parametrize_operators = pytest.mark.parametrize("check", [check_words, check_bytes])


@parametrize_operators
def test_handles_edge_case_rows_and_conflicting_columns(spark, check):
    shared = prose("shared", 60)
    rows = [
        (i, f"{prose(i, 50)} {shared if i % 3 else ''}\n{prose(f'end {i}', i)}")
        for i in range(30)
    ]
    rows += [
        (40, "ab " * 300),
        (41, "a" * 1000),
        (42, shared.replace(" ", " \t")),
        (43, shared[:99]),
        (44, shared[:100]),
    ]
    rows += [
        (45, " ".join(split_words(shared)[:19])),
        (46, " ".join(split_words(shared)[19:39])),
        *make_edge_case_rows(),
    ]
    assert_internal_columns_preserved(
        check(spark, rows, "n_removed", "removed_spans", "spans", "units")
    )


@parametrize_operators
@pytest.mark.parametrize("window", [1, 9, 20])
def test_dense_repeats_in_small_shards(spark, check, window):
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices(["a", "b", "é"], [9, 2, 1], k=rng.randrange(120))))
        for i in range(60)
    ]
    check(spark, rows, window=window, shard_size=40)


@parametrize_operators
@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, prose(1, 200)), (2, prose(2, 200))]],
    ids=["empty", "null", "new"],
)
def test_removes_nothing_without_duplicates(spark, check, rows):
    assert not any(row.n_removed for row in check(spark, rows))


@parametrize_operators
@pytest.mark.parametrize("shard_size", [3, 4096])
def test_handles_mixed_exact_and_near_duplicates(spark, check, shard_size):
    copied = prose("copied", 150)
    edited = prose("edited", 150)
    rows = [(i, copied) for i in range(3)] + [
        (offset, f"{edited[:offset]}#{edited[offset:]}") for offset in (300, 350, 700)
    ]
    assert {
        row.doc_id for row in check(spark, rows, shard_size=shard_size) if row.n_removed
    } == {1, 2, 350, 700}


@pytest.mark.parametrize("broadcast_passages", [0, 8])
def test_broadcast_size_does_not_affect_results(spark, broadcast_passages):
    rows = [
        (
            i,
            f"{prose(i, 25)} {prose('all', 30)} {prose(-i - 1, 5)} {prose(f'few {i % 9}', 50)}",
        )
        for i in range(45)
    ]
    check_words(spark, rows, broadcast_passages=broadcast_passages)


def test_broadcast_automata_keep_boilerplate_out_of_the_shuffle(spark, monkeypatch):
    shuffled_ranks = []

    def shard_passages_spy(passages_df, *args):
        shuffled_ranks.append({row.rank for row in passages_df.collect()})
        return shard_passages(passages_df, *args)

    monkeypatch.setattr(
        "dustline.llm.dedup.substrings.shard_passages", shard_passages_spy
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for broadcast_passages in (0, 100):
            check_words(
                spark,
                [(i, prose("licence", 80)) for i in range(30)],
                broadcast_passages=broadcast_passages,
            )
    assert len(shuffled_ranks[0]) > 1 and shuffled_ranks[1] == {0}


def test_common_phrase_in_distinct_contexts_does_not_skew_shards(spark):
    documents_df = make_texts_df(
        spark,
        [
            (i, f"{prose(i, 20)}{prose('common', 20)[:95]}{prose(f'{i}', 20)}")
            for i in range(900)
        ],
    )
    windows = Windows(
        Ragged.from_binary,
        lambda texts: partial(cut, Ragged.from_binary(texts).values),
        100,
        32,
    )
    passages_df = split_passages(
        extract_segments(
            documents_df, find_duplicate_candidates(documents_df, windows), windows
        ),
        windows,
    )
    shards_df = shard_passages(passages_df, windows, 100)
    assert (
        shards_df.groupBy("gram", "shard").count().agg(F.max("count")).first()[0] < 400
    )


def generate_edge_case_strings():
    rng = np.random.default_rng(0)
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 1500:
        previous, fibonacci = fibonacci, fibonacci + previous
    yield from (
        b"",
        b"\x00",
        b"\xff" * 700,
        b"mmiissiissiippii",
        b"ab" * 400,
        fibonacci,
        bytes(range(255, -1, -1)),
    )
    for _ in range(150):
        yield rng.integers(
            0, rng.choice([1, 2, 4, 256]), rng.integers(1, 600), np.uint8
        ).tobytes()


def test_suffix_array_and_lcp_match_brute_force():
    for text in generate_edge_case_strings():
        data = np.frombuffer(text, np.uint8)
        suffix_array = build_suffix_array(data)
        assert suffix_array.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )
        expected_lcp = [
            len(os.path.commonprefix([text[i:], text[j:]]))
            for i, j in zip([len(text), *suffix_array], suffix_array)
        ]
        assert (
            compute_permuted_lcp(data, suffix_array)[suffix_array].tolist()
            == expected_lcp
        )


def test_matching_statistics_use_only_earlier_passages():
    rng = random.Random(0)

    def to_ragged(texts):
        return Ragged.of_lengths(
            np.array([*b"".join(texts)], np.uint64), np.array([*map(len, texts)])
        )

    for _ in range(40):
        indexed = [bytes(rng.choices(b"abc", k=rng.randint(1, 25))) for _ in range(6)]
        queries = [
            bytes(rng.choices(b"aaabbbcccd", k=rng.randint(0, 25))) for _ in range(7)
        ]
        automaton = SuffixAutomaton.build(to_ragged(indexed))
        expected = [
            max(
                [
                    0,
                    *(
                        stop - start
                        for start in range(stop)
                        if any(
                            text[start:stop] in passage
                            for passage in indexed[:n_earlier]
                        )
                    ),
                ]
            )
            for n_earlier, text in enumerate(queries)
            for stop in range(1, len(text) + 1)
        ]
        assert (
            automaton.matching_statistics(to_ragged(queries), np.arange(7)).tolist()
            == expected
        )
        assert len(automaton.link) < 2 * automaton.passage_starts[-1]
