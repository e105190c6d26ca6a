"""Incremental secret scanning across all file versions, with a ledger that tracks completed scans."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from dustline.llm.frames import join_lookup_table, materialize, text_or_empty
from dustline.llm.privacy.secret_rules import DEFAULT_RULES, SecretRule
from dustline.session import create_scratch_folder
from dustline.sources.files import Location

LEDGER_SCHEMA = "blob_id binary, rule_versions array<string>, findings array<struct<rule_version: string, start: int, stop: int>>"


def blob_id() -> Column:
    """Return the content hash of a row: the SHA-256 of its text."""
    return unhex(sha2(text_or_empty(), 256))


class BlobLedger:
    """An append-only folder that records which rule versions have scanned each blob, and their findings.

    It stores only offsets, never secret values. Each scan is committed atomically, and duplicate entries,
    such as those from concurrent jobs, do not affect the results.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path).make_folder()

    def entries(self) -> DataFrame:
        reader = self.folder.spark.read.schema(LEDGER_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.folder.path)

    def unseen(
        self, file_versions: DataFrame, rules: Sequence[SecretRule]
    ) -> DataFrame:
        """Return the blobs in ``file_versions`` that still need scanning, with their pending ``rule_versions``."""
        input_blobs = file_versions.select(
            blob_id().alias("blob_id"),
            lit(None).cast("array<string>").alias("rule_versions"),
        )
        scanned_blobs = self.entries().select("blob_id", "rule_versions")
        pending_rule_versions = array_except(
            lit([rule.version for rule in rules]), flatten(collect_set("rule_versions"))
        )
        blobs = input_blobs.union(scanned_blobs).groupBy("blob_id")
        blobs = blobs.agg(
            pending_rule_versions.alias("rule_versions"),
            bool_or(col("rule_versions").isNull()).alias("present"),
        )
        return blobs.filter(col("present") & (size("rule_versions") > 0)).drop(
            "present"
        )

    def update(self, file_versions: DataFrame, rules: Sequence[SecretRule]) -> int:
        """Scan each pending (blob, rule) pair once, record the results and return the number of pairs."""
        pending_scans = materialize(self.unseen(file_versions, rules))
        n_pairs = pending_scans.agg(F.sum(size("rule_versions"))).first()[0] or 0
        if n_pairs:
            blobs = file_versions.select(
                blob_id().alias("blob_id"), text_or_empty().alias("text")
            )
            # If the materialized ids are small enough to broadcast, Spark filters first; otherwise it deduplicates first.
            blobs_to_scan = blobs.dropDuplicates(["blob_id"]).join(
                pending_scans, "blob_id", "semi"
            )
            findings = concat(*(_apply_rule(rule) for rule in rules)).alias("findings")
            scan_results = blobs_to_scan.join(pending_scans, "blob_id").select(
                "blob_id", "rule_versions", findings
            )
            self.folder.add_once(
                f"scan-{uuid.uuid4().hex}",
                lambda staging_dir: scan_results.write.parquet(staging_dir.path),
            )
        return n_pairs

    def secrets(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs with findings for ``rules``, with ``secrets`` sorted by start offset, then rule order."""
        rule_versions = lit([rule.version for rule in rules])
        kinds = lit([rule.kind for rule in rules])

        def resolve_kind(span: Column) -> Column:
            return struct(
                kinds[span.rule - 1].alias("kind"),
                span.start.alias("start"),
                span.stop.alias("stop"),
            )

        findings = self.entries().select("blob_id", inline("findings"))
        current_findings = findings.withColumn(
            "rule", array_position(rule_versions, col("rule_version"))
        ).filter(col("rule") > 0)
        spans = sort_array(collect_set(struct("start", "rule", "stop")))
        return current_findings.groupBy("blob_id").agg(
            transform(spans, resolve_kind).alias("secrets")
        )


def _apply_rule(rule: SecretRule) -> Column:
    def build_finding(match: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            match.start.alias("start"),
            match.stop.alias("stop"),
        )

    is_pending = array_contains("rule_versions", rule.version)
    return when(is_pending, transform(rule.find(col("text")), build_finding)).otherwise(
        array()
    )


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Add a ``secrets`` column of the spans (``kind, start, stop``) that the rules find in each row's ``text``.

    Each row is one version of a file or document; its path, commit or id pass through unchanged. Each distinct text
    is scanned once per rule. Runs that share a ``ledger_path`` are incremental: a new commit scans only its new blobs,
    and a rule change reruns only that rule. Without a path, the ledger lasts for the lifetime of the application.

    Null and empty texts have no spans. Texts are never truncated. Duplicate rows each get the same spans.
    Spans of different kinds may overlap; they are sorted by start offset, then rule order. Nulls in other
    columns have no effect. Empty input gives an empty DataFrame, and an existing ``secrets`` column is replaced.
    """
    if not rules:
        raise ValueError("At least one rule is needed.")
    ledger = BlobLedger(
        file_versions.sparkSession,
        ledger_path or create_scratch_folder(file_versions.sparkSession),
    )
    ledger.update(file_versions, rules)
    with_secrets = join_lookup_table(
        file_versions, {"blob_id": blob_id()}, materialize(ledger.secrets(rules))
    )
    return with_secrets.withColumn("secrets", coalesce("secrets", array()))
