"""Test that packing round-trips exactly: every example's token IDs can be recovered from the packed sequences."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dustline.llm.packing import tokens
from dustline.llm.packing.dot_product import pack_bins
from dustline.llm.packing.sequences import (
    SequenceLimits,
    assemble_sequences,
    split_examples,
    assign_to_sequences,
)
from dustline.llm.packing.tokens import (
    Encoder,
    tokenize_documents,
    tokenize_instructions,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    assert_internal_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    prose,
    make_texts_df,
)

EOS_TOKEN_ID = 2
WORD_BPE_TOKENIZER = "word_bpe_49k.json"


def encode_texts(texts, tokenizer_name=WORD_BPE_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def assert_within_limits(segments, limits):
    """Assert that each sequence is contiguous and within the limits, and return the number of sequences."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert (
            sum(segment.length for segment in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
    return len(sequences)


@pytest.mark.parametrize("cache_bytes", [0, 2**26])
@pytest.mark.parametrize("name", [WORD_BPE_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, cache_bytes, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", cache_bytes)
    encoder = Encoder.from_file(resolve_tokenizer_path(name))
    edge_cases = [
        "It's  ΟΔΟΣ e\u0301 \u0301x İ\x1c1234",
        "a<|endoftext|>b <|startoftext|>",
        "\u00a0 \u2003",
        "x" * 3000,
        "",
        None,
    ]
    for texts in (
        edge_cases,
        [prose(1, 3000), *edge_cases],
        [prose(2, 500), prose(1, 90)],
        [None],
    ):
        encoded = encoder.encode(pa.array(texts, pa.string())).to_binary().to_pylist()
        assert list(map(numbers, encoded)) == encode_texts(texts, name)


def test_round_trips_edge_case_rows(spark):
    limits = SequenceLimits(512, 64, 512)
    rows = [(i, prose(i, i * 7 % 300)) for i in range(300)] + make_edge_case_rows(
        30_000
    )
    examples_df = tokenize_documents(
        make_texts_df(spark, rows, "ids", "offset", "length"),
        resolve_tokenizer_path(WORD_BPE_TOKENIZER),
        EOS_TOKEN_ID,
    )
    assigned_df = assign_to_sequences(
        split_examples(examples_df.drop("text"), limits), limits, pool_size=128
    )
    segments = assigned_df.collect()
    sequences = {
        row.sequence_id: numbers(row.ids)
        for row in assemble_sequences(assigned_df, limits, pad_id=70_000).collect()
    }

    actual = [
        (row.doc_id, row.start, sequences[row.sequence_id][row.offset :][: row.length])
        for row in segments
    ]
    encoded_docs = [
        (row[0], [*ids, EOS_TOKEN_ID])
        for row, ids in zip(rows, encode_texts(text for _, text in rows))
    ]
    expected = [
        (doc_id, start, ids[start : start + 512])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 512)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert {len(ids) for ids in sequences.values()} == {512}
    padding = sum(ids.count(70_000) for ids in sequences.values())
    assert padding == 512 * assert_within_limits(segments, limits) - sum(
        len(ids) for _, ids in encoded_docs
    )
    assert padding < 0.05 * 512 * len(sequences)
    assert_internal_columns_preserved(segments)


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(256, 64, 256),
        SequenceLimits(256, 3, 256),
        SequenceLimits(256, 64, 60),
        SequenceLimits(256, 5, 110),
    ],
    ids=str,
)
def test_instruction_packing_is_close_to_lower_bound(spark, limits):
    # Prompts and responses are synthetic test data.
    rows = [(i, prose(i, i % 23), prose(f"answer {i}", i % 17)) for i in range(500)] + [
        (500, None, None),
        (501, "ask", prose(0, 400)),
    ]
    instructions_df = spark.createDataFrame(
        rows, "id long, prompt string, response string"
    )
    examples_df = tokenize_instructions(
        instructions_df, resolve_tokenizer_path(WORD_BPE_TOKENIZER), EOS_TOKEN_ID
    )
    segments = assign_to_sequences(
        split_examples(examples_df, limits), limits
    ).collect()

    loss_token_ids = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        loss_token_ids[segment.id] += numbers(segment.ids)[
            segment.length - segment.loss_tokens :
        ]
    assert [loss_token_ids[i] for i in range(502)] == [
        [*ids, EOS_TOKEN_ID] for ids in encode_texts(row[2] for row in rows)
    ]
    total_demand = np.sum(
        [(segment.length, 1, segment.loss_tokens) for segment in segments], axis=0
    )
    assert assert_within_limits(segments, limits) <= 1.12 * max(
        total_demand / (limits.tokens, limits.segments, limits.loss_tokens)
    )


def test_dot_product_packing_pairs_complementary_items():
    order, bins = pack_bins(
        np.array([[8, 2], [2, 2], [8, 2], [2, 8], [2, 6]]), np.array([10, 10])
    )
    assert (order.tolist(), bins.tolist()) == ([0, 3, 2, 4, 1], [0, 0, 1, 1, 2])
    with pytest.raises(ValueError, match="limits"):
        pack_bins(np.array([[1, 11]]), np.array([10, 10]))


def test_empty_table(spark):
    examples_df = tokenize_documents(
        make_texts_df(spark, []),
        resolve_tokenizer_path(WORD_BPE_TOKENIZER),
        EOS_TOKEN_ID,
    )
    assert (
        assemble_sequences(assign_to_sequences(split_examples(examples_df))).collect()
        == []
    )
