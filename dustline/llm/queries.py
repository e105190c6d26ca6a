"""Report queries that run each operator with its production settings on the tables in a data directory.

Reports contain digests instead of full texts, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from dustline.llm.decontamination import find_contamination
from dustline.llm.dedup.simhash import group_near_duplicates
from dustline.llm.dedup.substrings import remove_repeated_words
from dustline.llm.dedup.suffix_arrays import remove_repeated_bytes
from dustline.llm.frames import read_corpus_table
from dustline.llm.packing.sequences import split_examples, assign_to_sequences
from dustline.llm.packing.tokens import tokenize_documents, resolve_tokenizer_path
from dustline.llm.pages.extraction import Extractor
from dustline.llm.privacy.personal_data import BASE_RECOGNIZERS, find_personal_data
from dustline.llm.privacy.secret_rules import BASE_RULES
from dustline.llm.privacy.secret_scan import scan_secrets
from dustline.llm.quality.classifier import QualityClassifier
from dustline.llm.quality.rules import apply_quality_rules

TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN_ID = 2
ACCEPTANCE_THRESHOLD = 0.7


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows; report each document's removed word count and remaining-text digest."""
    deduplicated = remove_repeated_words(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte strings; report each document's removed byte count and remaining-text digest."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 2.
    """
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return group_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matching item ids."""
    return find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document by an initial scan with an empty ledger."""
    return _build_span_report(
        scan_secrets(_read_texts(spark, data_dir)),
        "secrets",
        [rule.kind for rule in BASE_RULES],
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) detected in each document."""
    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return _build_span_report(
        find_personal_data(_read_texts(spark, data_dir)), "personal_data", kinds
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics and whether it passes the base rules and the isolation forest."""
    evaluated = apply_quality_rules(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", "anomaly")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = fit_quality_classifier(
        documents, read_corpus_table(spark, data_dir, "labels")
    ).score(documents)
    predicted = (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = Extractor.fit(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the placement of each document chunk in packed sequences of at most 4096 tokens."""
    return build_packing_plan(_read_texts(spark, data_dir))


REPORTS = (
    substring_dedup,
    suffix_array_dedup,
    simhash_near_dedup,
    benchmark_decontamination,
    secret_scan,
    personal_data_scan,
    quality_rules,
    quality_classifier,
    html_extraction,
    sequence_packing,
)


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with a checksum instead of its token ids."""
    examples = tokenize_documents(
        documents.select("doc_id", "text"),
        resolve_tokenizer_path(TOKENIZER_FILE),
        END_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    doc_tokens = col("example_tokens").alias("doc_tokens")
    chunks = split_examples(examples).select(
        "doc_id", "start", "length", checksum, doc_tokens, "loss_tokens"
    )
    return assign_to_sequences(chunks).drop("loss_tokens")


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Fit on the non-holdout labels. Language and source are not features, so documents are not scored by origin."""
    metadata_cols = [name for name in documents.columns if name == "n_chars"]
    return QualityClassifier.fit(
        documents, labels.filter(~_is_holdout()), metadata_cols
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report(
    findings: DataFrame, spans_col: str, base_kinds: list[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.stop)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )
