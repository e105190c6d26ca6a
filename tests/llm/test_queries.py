"""Test every report on the sample tables against reference SQL, brute force or held-out labels."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from duckdb import connect
from tokenizers import Tokenizer

from dustline.llm import queries
from dustline.llm.packing.tokens import resolve_tokenizer_path
from dustline.specification import build_specification_sql
from tests.llm import brute_force
from tests.llm.support import sort_rows, sha256


def table(data_dir, table_name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(data_dir):
    return sorted(table(data_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def labels(data_dir):
    return {
        doc_id: quality
        for doc_id, quality in table(data_dir, "labels", "doc_id", "quality")
        if quality is not None
    }


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.benchmark_decontamination]
)
def test_reports_match_reference_sql(spark, data_dir, query):
    with connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(build_specification_sql(query.__name__))
        actual_df = query(spark, data_dir)
        assert actual_df.columns == expected.columns and sort_rows(
            actual_df.collect()
        ) == sort_rows(expected.fetchall())


def test_suffix_array_dedup(spark, data_dir, texts):
    expected = []
    marked_docs = brute_force.mark_repeated_units(
        texts, lambda text: (text or "").encode(), 100
    )
    for (doc_id, _), (data, removed_mask) in marked_docs.items():
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                len(brute_force.marked_spans(removed_mask)),
                sha256(kept_bytes),
            )
        )
    assert sort_rows(
        queries.suffix_array_dedup(spark, data_dir).collect()
    ) == sort_rows(expected)


def test_simhash_near_dedup(spark, data_dir, texts):
    fingerprints = [brute_force.simhash(text) for _, text in texts]
    roots = brute_force.components(fingerprints, 2)
    expected = [
        (row[0], f"{fingerprint:016x}", texts[root][0])
        for row, fingerprint, root in zip(texts, fingerprints, roots)
    ]
    assert sort_rows(
        queries.simhash_near_dedup(spark, data_dir).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (queries.secret_scan, brute_force.base_secrets, ["assign", "access", "hex"]),
        (
            queries.personal_data_scan,
            brute_force.base_personal_data,
            ["email", "ip", "card", "phone"],
        ),
    ],
)
def test_span_reports(spark, data_dir, texts, query, find, kinds):
    for row, (doc_id, text) in zip(
        sorted(query(spark, data_dir).collect()), texts, strict=True
    ):
        spans = find(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (row.doc_id, row.base_sha256) == (
            doc_id,
            sha256(",".join(serialized_spans)),
        )
        assert Counter({kind: row[f"n_{kind}"] for kind in kinds}) == Counter(
            span[0] for span in spans
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_quality_rules(spark, data_dir, labels):
    rows = [
        row
        for row in queries.quality_rules(spark, data_dir).collect()
        if row.doc_id in labels
    ]
    assert not any(row.kept and row.base_failed for row in rows)
    passed_base_rules = [row for row in rows if not row.base_failed]
    assert np.mean([row.kept for row in passed_base_rules if labels[row.doc_id]]) > 0.98
    assert (
        np.mean([row.kept for row in passed_base_rules if not labels[row.doc_id]]) < 0.1
    )


def test_quality_classifier(spark, data_dir, texts, labels):
    rows = queries.quality_classifier(spark, data_dir).collect()
    assert len(rows) == len(texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.96
    )


def test_html_extraction(spark, data_dir):
    """The main text of each sample page is a single article element containing a heading and paragraphs."""
    expected = []
    for page_id, url, page in table(data_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?(?:p|h1)>",
            (page or "").partition("<article>")[2].partition("</article>")[0],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(queries.html_extraction(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_sequence_packing(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in texts
    }
    segments = queries.sequence_packing(spark, data_dir).collect()
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.doc_tokens) == (
            tokens_per_doc[segment.doc_id],
            len(token_ids[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
        tokens_per_doc[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == tokens_per_sequence[segment.sequence_id]
        tokens_per_sequence[segment.sequence_id] += segment.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        max(tokens_per_sequence.values()) <= 4096
        and len(tokens_per_sequence) <= 1.01 * tokens_per_sequence.total() / 4096 + 1
    )
