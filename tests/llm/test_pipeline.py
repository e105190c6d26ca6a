"""Test that every pipeline stage takes effect on a small corpus with injected test cases."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from dustline.session import save
from tests.llm.support import (
    INTERNAL_COLUMNS,
    make_edge_case_rows,
    sort_rows,
    prose,
    make_texts_df,
)

CLEAN_DOCS = {i: prose(i, 80 + i % 13 * 40) for i in range(200)}
LOW_QUALITY_DOCS = {i: prose(i, 150).replace(" ", "$$$ ") for i in range(200, 240)}
QUESTION = prose("question", 30)
LONG_TEXT = prose("long", 4000)
# The password is a dummy test value.
INJECTED_DOCS = {
    300: LONG_TEXT,
    301: f"{LONG_TEXT} more",
    302: CLEAN_DOCS[7],
    303: f"{prose(303, 200)} {QUESTION}",
    304: f"{prose(304, 200)} password=made-up-one",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", None, len(text))
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ]
    tables = {
        "documents": (
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (
            [(doc_id, int(doc_id in CLEAN_DOCS), 0) for doc_id in range(0, 240, 2)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, corpus_dir):
    input_df = current_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    remaining_ids = set(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS)
    for (name, stage), removed_ids in zip(
        STAGES, [set(LOW_QUALITY_DOCS), {301, 302}, {303}, set()]
    ):
        current_df, remaining_ids = (
            save(stage(spark, current_df, corpus_dir)),
            remaining_ids - removed_ids,
        )
        assert current_df.dtypes == input_df.dtypes and sorted(
            row.doc_id for row in current_df.collect()
        ) == sorted(remaining_ids), name
    redacted_text = f"{prose(304, 200)} [REDACTED]"
    assert current_df.exceptAll(input_df).collect() == [
        (304, redacted_text, "en", None, len(redacted_text))
    ]

    segments = STAGES[-1][1](spark, current_df, corpus_dir).collect()
    assert {segment.doc_id for segment in segments} == remaining_ids
    assert sort_rows(run(spark, corpus_dir).collect()) == sort_rows(segments)


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, corpus_dir, name, stage
):
    conflicting_columns = (
        "score",
        "secrets",
        "contaminated",
        "n_words",
        "document",
        "fingerprint",
        "start",
        "ids",
    )
    null_columns = {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    input_df = save(
        make_texts_df(spark, make_edge_case_rows(), *conflicting_columns).withColumns(
            null_columns
        )
    )
    result_df = stage(spark, input_df, corpus_dir)
    rows = result_df.collect()
    assert 904 in {row.doc_id for row in rows}
    if name != "sequence_packing":
        assert result_df.columns == input_df.columns and set(rows) <= set(
            input_df.collect()
        )
        assert all(
            row[column] == "mine"
            for row in rows
            for column in conflicting_columns + INTERNAL_COLUMNS
        )
    assert stage(spark, save(input_df.filter(lit(False))), corpus_dir).collect() == []
