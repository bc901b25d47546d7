"""The processing plan as composable stages over the landed tables.

Stage order is fixed because it changes results: web rows are deduplicated
before the union, the union is deduplicated before rules apply, and scoring
follows mapping. Everything stays one lazy plan until a sink runs it.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from scanfold.operators.dedup import dedup_findings, dedup_web, union_findings
from scanfold.operators.host import bad_severity, host_findings, host_results
from scanfold.operators.rules import compile_rules
from scanfold.operators.scoring import score
from scanfold.operators.web import web_findings
from scanfold.schemas import ORDER_COLS, WEB_SCANNER
from scanfold.sources.reports import (
    FILE_COLS, REJECT_REASON, host_documents, host_documents_with_rejects, parse_host_reports, parse_web_reports,
    web_documents, web_documents_with_rejects,
)
from scanfold.sources.tables import read_table

FILE_TABLE_COLS = ("report_id", "run_id", "file_path", "received_at", "body")

ENRICHED_COLS = ("scanner", "report_id", "pos1", "pos2", "pos3", "run_id", "asset", "url_or_port",
                 "finding_name", "severity", "cwe", "rule_id", "attack_tactic",
                 "attack_technique_id", "attack_technique_name", "attack_confidence",
                 "needs_review", "severity_normalized", "risk_score", "priority")

def rank_order() -> list:
    """Ranked order: priority, higher score, then input order."""
    return [F.col("priority").asc(), F.col("risk_score").desc(), *[F.col(c) for c in ORDER_COLS]]


class Sources:
    """Lazily read input tables of one dataset directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def web_files(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "web_scan_files", FILE_TABLE_COLS)

    def host_files(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "host_scan_files", FILE_TABLE_COLS)

    def rules(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "mapping_rules")

    def runs(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "scan_runs")

    def assets(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "asset_register")

    def verdicts(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "agent_verdicts")


def web_rows(web_files: DataFrame, n: int = 10) -> DataFrame:
    return web_findings(web_documents(web_files), n)


def web_rows_with_rejects(web_files: DataFrame, n: int = 10) -> DataFrame:
    """Web rows plus one reject row per unusable file (``_reason`` set), from one parse."""
    return web_findings(web_documents_with_rejects(web_files), n)


def host_rows_with_rejects(host_files: DataFrame, as_of=None) -> DataFrame:
    """Host rows plus reject rows for unusable files and bad scores, from one parse."""
    return host_findings(host_results(host_documents_with_rejects(host_files, as_of)))


def with_kind(rows: DataFrame, *cols: str) -> DataFrame:
    """``cols`` of findings and rejects, with ``kind`` to store them apart and what the quarantine needs."""
    reason = F.col(REJECT_REASON)
    return rows.select(
        *cols, F.when(reason.isNull(), F.lit("finding")).otherwise(F.lit("reject")).alias("kind"),
        F.when(F.col("scanner") == WEB_SCANNER, F.lit("web")).otherwise(F.lit("host")).alias("reject_source"),
        F.when(reason == "invalid_severity", F.col("pos1")).alias("reject_pos"),
        reason.alias("reject_reason"))


def quarantined(stored: DataFrame) -> DataFrame:
    """``source, report_id, result_pos, reason`` of stored reject rows."""
    return stored.select(F.col("reject_source").alias("source"), "report_id",
                         F.col("reject_pos").cast("int").alias("result_pos"), F.col("reject_reason").alias("reason"))


def host_rows(host_files: DataFrame, as_of=None) -> DataFrame:
    return host_findings(host_results(host_documents(host_files, as_of)))


def merged_rows(web_files: DataFrame, host_files: DataFrame, n: int = 10, as_of=None) -> DataFrame:
    """dedup_findings(union(dedup_web(web rows), host rows)), internal columns kept."""
    return dedup_findings(union_findings(dedup_web(web_rows(web_files, n)), host_rows(host_files, as_of)))


def mapped_rows(spark: SparkSession, merged: DataFrame, rules: DataFrame, per_id: bool = False) -> DataFrame:
    return compile_rules(spark, rules).apply(merged, per_id)


def enriched_rows(spark: SparkSession, web_files, host_files, rules, n: int = 10, as_of=None) -> DataFrame:
    """Merged rows with rule labels, canonical severity, score and priority."""
    return score(mapped_rows(spark, merged_rows(web_files, host_files, n, as_of), rules))


def rejected_inputs(web_files: DataFrame, host_files: DataFrame) -> DataFrame:
    """``source, report_id, result_pos, reason`` of all rejects."""
    return rejects_by_run(web_files, host_files).drop("run_id")


def rejects_by_run(web_files: DataFrame, host_files: DataFrame) -> DataFrame:
    """Unparseable files (either source) and host results with a non-numeric score.

    Host files are parsed once: a malformed file yields one reject, a parsed
    file yields one reject per bad-severity result (with host and nvt).
    """
    web_bad = (parse_web_reports(web_files.select(*FILE_COLS, "body")).filter(~F.col("is_valid"))
               .select("run_id", F.lit("web").alias("source"), "report_id",
                       F.lit(None).cast("int").alias("result_pos"),
                       F.lit("invalid_document").alias("reason")))
    parsed = parse_host_reports(host_files.select(*FILE_COLS, "body"))
    doc_bad = F.array(F.struct(F.lit(None).cast("int").alias("result_pos"),
                               F.lit("invalid_document").alias("reason")))
    indexed = F.transform(F.coalesce("results", F.array()), lambda r, i: F.struct(i.alias("pos"), r.alias("r")))
    sev_bad = F.transform(
        F.filter(indexed, lambda x: x["r"]["host"].isNotNull() & x["r"]["nvt"].isNotNull()
                 & bad_severity(x["r"]["severity"])),
        lambda x: F.struct(x["pos"].alias("result_pos"), F.lit("invalid_severity").alias("reason")))
    host_bad = (parsed.select("run_id", "report_id", F.when(~F.col("is_valid"), doc_bad).otherwise(sev_bad).alias("bad"))
                .select("run_id", F.lit("host").alias("source"), "report_id", F.inline("bad")))
    return web_bad.unionByName(host_bad)


__all__ = ["Sources", "web_rows", "host_rows", "merged_rows", "mapped_rows", "enriched_rows",
           "rejected_inputs", "rank_order", "ENRICHED_COLS", "bad_severity"]
