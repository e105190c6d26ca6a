"""Test SimHash fingerprints, bit-sliced Hamming distances and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from dustline.llm.dedup.bit_slices import find_near_duplicate_pairs
from dustline.llm.dedup.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from dustline.operators.components import connected_components
from tests.llm.brute_force import components, simhash
from tests.llm.support import (
    assert_internal_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    prose,
    make_texts_df,
)


def make_clustered_fingerprints(count, bit_positions=range(64)):
    """Generate fingerprints by random walks of 1-4 bit flips per step, producing chains, cliques and near misses."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        candidate = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 4))
        )
        fingerprints += [candidate] * (candidate not in fingerprints)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_pairs_match_brute_force_per_bucket(radius):
    fingerprints = make_clustered_fingerprints(150) * 2
    bucket_ends = np.repeat([1, 64, 65, 290, 300], [1, 63, 1, 225, 10])
    actual = [
        pair
        for pairs in find_near_duplicate_pairs(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*pairs)
    ]
    expected = [
        (i, j)
        for i, j in combinations(range(300), 2)
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert expected and sorted(actual) == expected


@pytest.mark.parametrize(
    ("radius", "bits", "bucket_size"),
    [(2, range(64), 1024), (2, range(20), 16), (3, range(64), 40)],
)
def test_splitting_oversized_buckets_preserves_components(
    spark, radius, bits, bucket_size
):
    fingerprints = make_clustered_fingerprints(400, bits)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "node long, fingerprint long"
    )
    roots = dict(
        connected_components(link_fingerprints(nodes_df, radius, bucket_size)).collect()
    )
    assert [roots.get(node, node) for node in range(400)] == components(
        fingerprints, radius
    )


def make_near_duplicates():
    original = prose("original", 3000)
    return [(i, f"{original} {prose(i, i % 4)}") for i in range(20)] + [
        (20, original.upper()),
        (21, "One"),
        (22, "a B"),
    ]


def test_groups_match_brute_force_on_edge_case_rows(spark):
    rows = sorted(
        make_near_duplicates() + make_edge_case_rows(),
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    fingerprints = [simhash(text) for _, text in rows]
    expected = [
        (row[0], fingerprint, rows[root][0])
        for row, fingerprint, root in zip(
            rows, fingerprints, components(fingerprints, 2)
        )
    ]
    actual = group_near_duplicates(
        make_texts_df(spark, rows, "fingerprint", "component_id")
    ).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sort_rows(expected)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 0
            }
        )
        > 1
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (1, "A  b c"),
        (1, "A  b c"),
        (None, "a b c"),
        (None, "alone"),
        (5, None),
        (4, ""),
        (6, "x"),
        (6, "y"),
    ]
    documents_df = make_texts_df(spark, rows, "fingerprint", "is_first")
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    actual = deduplicated_df.collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        [(1, "A  b c"), (None, "alone"), (4, ""), (6, "x"), (6, "y")]
    )
    assert_internal_columns_preserved(actual)


def test_empty_table(spark):
    assert drop_near_duplicates(make_texts_df(spark, [])).collect() == []
