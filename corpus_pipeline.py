"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared directory,
so losing an executor only reruns tasks of the current stage. All stages but the last preserve the input columns.
Null texts are treated as empty, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from dustline.llm.decontamination import find_contamination
from dustline.llm.dedup.simhash import drop_near_duplicates
from dustline.llm.frames import read_corpus_table, materialize
from dustline.llm.privacy.secret_scan import scan_secrets
from dustline.llm.privacy.spans import redact
from dustline.llm.queries import (
    ACCEPTANCE_THRESHOLD,
    fit_quality_classifier,
    build_packing_plan,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no document is labeled, all are kept."""
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    scored_df = classifier.score(_pack_row_with_inputs(docs, *classifier.metadata))
    return scored_df.filter(col("score") >= ACCEPTANCE_THRESHOLD).select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text."""
    flagged_df = find_contamination(
        _pack_row_with_inputs(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    redacted_df = scan_secrets(_pack_row_with_inputs(docs)).withColumn(
        "text", redact(col("text"), col("secrets"))
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(size("secrets") > 0, length("text")).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return redacted_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 4096 tokens, returning one row per document chunk."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_row_with_inputs(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's inputs plus the full row as a struct, so result columns cannot overwrite the originals."""
    return docs.select("doc_id", "text", *input_columns, struct("*").alias("document"))
