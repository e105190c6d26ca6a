"""Test PII detection against a Python regex reference, including checksum validation and context scoring."""

import random

from dustline.llm.privacy.personal_data import BASE_RECOGNIZERS, find_personal_data
from tests.llm.brute_force import base_personal_data
from tests.llm.support import (
    assert_internal_columns_preserved,
    make_edge_case_rows,
    sort_rows,
    get_executed_plan,
    make_texts_df,
)

# All addresses and numbers in this file are synthetic test data.
CARD_NUMBER = "4111 1111 1111 1111"


def findings(spark, texts):
    rows = find_personal_data(make_texts_df(spark, list(enumerate(texts)))).collect()
    return {
        row.text: [
            (span.kind, row.text[span.start : span.stop], span.score)
            for span in row.personal_data
        ]
        for row in rows
    }


def test_base_recognizers_match_reference_on_edge_case_and_random_rows(spark):
    rng = random.Random(0)
    fragments = [
        CARD_NUMBER,
        "1.2",
        "25",
        "6",
        "000",
        "7",
        ".",
        ".",
        ".9",
        " ",
        "-",
        "+",
        "+49 30",
        "(",
        ")",
        "a",
        "@",
        "b@c.d",
        "_",
        "😀",
        "٣",
        "\n",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=60))) for i in range(500)]
    rows += [
        (500, "é a@b.c " * 20_000),
        (501, "1 " * 200_000),
        (502, "a@b.c_d@e.f"),
        (503, "a@b" + ".c" * 50_000),
        *make_edge_case_rows(),
    ]
    actual = find_personal_data(
        make_texts_df(spark, rows, "personal_data"), BASE_RECOGNIZERS, threshold=1
    ).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert all(
        [span[:3] for span in row.personal_data] == base_personal_data(row.text)
        for row in actual
    )
    assert {span.kind for row in actual for span in row.personal_data} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert_internal_columns_preserved(actual)


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    expected = {
        f"it was {CARD_NUMBER}": [("card", CARD_NUMBER, 0.7)],
        f"my Visa card is {CARD_NUMBER}": [("card", CARD_NUMBER, 1.0)],
        f"tracking code {CARD_NUMBER}": [("card", CARD_NUMBER, 0.4)],
        f"the card, as was said so very much earlier in this text: {CARD_NUMBER}": [
            ("card", CARD_NUMBER, 0.7)
        ],
        "card 4111 1111 1111 1112": [],
        "4111111111111111 2031": [("listed_card", "4111111111111111", 0.6)],
        "+1 (202) 555-0100 20500": [("listed_phone", "+1 (202) 555-0100", 0.6)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.3)],
        "192.0.2.7 (server)": [("ip", "192.0.2.7", 0.9)],
        "pay GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN DE88370400440532013000": [],
        "amex 3782 822463 10005": [("short_card", "3782 822463 10005", 0.65)],
        "count 3782 822463 10005": [],
        "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "SSN: 666-45-6789 or": [],
        "123-45-6789": [],
        "Téléphone (030) 555-0100": [("local_phone", "(030) 555-0100", 0.6)],
        "hotel (030) 555-0100": [],
    }
    assert findings(spark, expected) == expected


def test_scans_long_character_runs_in_linear_time(spark):
    texts = ["a" * 1_000_000 + " @", "1" * 1_000_000 + ".", "+1" + " " * 1_000_000]
    assert findings(spark, texts) == dict.fromkeys(texts, [])


def test_handles_empty_table_and_plan_has_no_python_udf_or_shuffle(spark):
    result_df = find_personal_data(
        spark.createDataFrame([], "doc_id long, text string")
    )
    assert result_df.collect() == []
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
