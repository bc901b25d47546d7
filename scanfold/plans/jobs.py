"""One job per query: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds the landed tables (see ``scanfold.sources.tables``).
Jobs that store a table write it under the session's checkpoint directory
(``scanfold.plans.workspace``) and return what was written, read back.
"""

from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanfold.functions import canonical_severity as canonical_severity_col
from scanfold.functions import target_host, target_url
from scanfold.operators import history, summaries as S
from scanfold.operators.dedup import dedup_web as dedup_web_rows
from scanfold.operators.dedup import (
    STAGE_COUNTS, WEB_DEDUP_KEY, first_with_sums, merged_with_counts, stage_totals, union_findings as union_rows,
)
from scanfold.operators.host import HOST_FINDING_COLS, host_asset, host_findings as host_rows_of
from scanfold.operators.host import host_results
from scanfold.operators.ranking import with_rank
from scanfold.operators.rules import compile_rules, rule_shadowing as shadowing, rule_table as rules_of
from scanfold.operators.scoring import (
    read_weights, remediation_due as due_of, rescored, score, severity_column as severity_column_of,
    weighted_priority as weighted_priority_of, weighted_risk as weighted_risk_of,
)
from scanfold.operators.triage import (
    WAITING, apply_verdicts as apply_verdicts_to, checks as checks_of, front_columns as front, latest_verdicts,
    report_order as report_sort_order, report_table as report_table_of, reuse_verdicts as reuse_verdicts_for, validation_queue as queue_of,
    verification_route as route_of,
)
from scanfold.operators.web import (
    WEB_FINDING_COLS, alert_fields, instance_cap as cap_of, instanceless_alerts as instanceless_of,
    report_shape, web_findings as web_rows_of,
)
from scanfold.plans import stages
from scanfold.plans.stages import Sources, rank_order
from scanfold.plans.verdict_store import read_verdict_state, record_verdict_batch
from scanfold.plans.workspace import new_version, replace_result, results_dir, work_dir
from scanfold.schemas import ORDER_COLS, ROW_KEY
from scanfold.sources import csv_exchange
from scanfold.sources.reports import as_of_col, host_documents, web_documents
from scanfold.sources.rule_file import read_rules

KEY = list(ROW_KEY)
WEB_KEY = ["report_id", "pos1", "pos2", "pos3"]
SECTION_COLS = ("section", "label", "rank", "rows", "pct")


# ---------------------------------------------------------------- helpers
def _write_read(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> DataFrame:
    """Overwrite a stored table and return it read back."""
    if partition_by:
        # Rebalance on the partition columns: AQE splits a hot partition value
        # over several tasks and merges small ones, so each value is written
        # by few tasks without one task taking a hot value whole.
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.format(fmt).save(path)
    # The schema is known: reading with it skips footer reads and type
    # inference of the partition values (partition columns come last, as
    # Spark lays them out).
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def _replaced(df: DataFrame, folder: str) -> DataFrame:
    """Make ``df`` the current version of a kept result and return it read back."""
    path = replace_result(df.sparkSession, folder, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _web(src: Sources) -> DataFrame:
    return stages.web_rows(src.web_files())


def _host(src: Sources) -> DataFrame:
    return stages.host_rows(src.host_files())


def _merged(src: Sources) -> DataFrame:
    return stages.merged_rows(src.web_files(), src.host_files())


def _mapped(spark, src: Sources, per_id: bool = False) -> DataFrame:
    return stages.mapped_rows(spark, _merged(src), src.rules(), per_id)


def _enriched(spark, src: Sources) -> DataFrame:
    return score(_mapped(spark, src))


def _needed(df: DataFrame, *columns: str) -> DataFrame:
    """Input order and ``columns`` alone, so that ranking moves and stores narrow rows."""
    return df.select(*dict.fromkeys([*KEY, *ORDER_COLS, *columns]))


def _ranked(spark, src: Sources) -> DataFrame:
    return with_rank(_needed(_enriched(spark, src), "priority", "risk_score"), rank_order())


def _input_first():
    return F.struct(*[F.col(c) for c in ORDER_COLS])


def _ranked_first():
    return F.struct(F.col("priority"), (-F.col("risk_score")).alias("neg_score"),
                    *[F.col(c) for c in ORDER_COLS])


# ---------------------------------------------------------------- ingest
def read_web_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per parsed web report: sites, alerts and instances it holds."""
    return report_shape(web_documents(Sources(spark, base_dir).web_files())).select(
        "report_id", "run_id", "file_path", "site_count", "alert_count", "instance_count")


def read_host_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per result element of a well-formed host report, in document order."""
    res = host_results(host_documents(Sources(spark, base_dir).host_files()))
    r = F.col("r")
    return res.select("report_id", F.col("result_pos").cast("int"),
                      r["host"].isNotNull().alias("has_host"), r["nvt"].isNotNull().alias("has_nvt"),
                      r["severity"].alias("severity_text"))


def rejected_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine table: unparseable files and host results with a non-numeric score."""
    src = Sources(spark, base_dir)
    rej = stages.rejected_inputs(src.web_files(), src.host_files())
    return _write_read(rej, work_dir(spark, "rejected_inputs"))


def scan_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan time each well-formed host report gives its rows."""
    return host_documents(Sources(spark, base_dir).host_files()).select("report_id", "scan_time")


def web_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _web(Sources(spark, base_dir)).select(*WEB_FINDING_COLS)


def instance_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    return cap_of(web_documents(Sources(spark, base_dir).web_files()))


def instanceless_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return instanceless_of(web_documents(Sources(spark, base_dir).web_files()))


def valid_host_results(spark: SparkSession, base_dir: str) -> DataFrame:
    res = host_results(host_documents(Sources(spark, base_dir).host_files()))
    r = F.col("r")
    return (res.filter(r["host"].isNotNull() & r["nvt"].isNotNull())
            .select("report_id", F.col("result_pos").cast("int"), host_asset().alias("asset")))


def host_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _host(Sources(spark, base_dir)).select(*HOST_FINDING_COLS)


def dedup_web(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_web_rows(_web(Sources(spark, base_dir))).select(
        *WEB_KEY, "run_id", "finding_name", "severity", "asset", "url_or_port")


def union_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Sources(spark, base_dir)
    u = union_rows(dedup_web_rows(_web(src)), _host(src))
    return u.select(*KEY, "run_id", "asset", "url_or_port", "finding_name", "severity", "cwe", "cve",
                    "cvss", "plugin_id", "evidence", "solution", "evidence_solution")


def dedup_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _merged(Sources(spark, base_dir)).select(
        *KEY, "run_id", "asset", "url_or_port", "finding_name", "severity")


def stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows at each ingest stage; every row carries the number of earlier rows that it stands for."""
    src = Sources(spark, base_dir)
    return stage_totals(merged_with_counts(_web(src), _host(src)))


ENRICHED_STORE_COLS = (*stages.ENRICHED_COLS, "src", "file_path", "cve", "cvss", "scan_time",
                       "description", "mapping_method", "reason")


def _read_or_empty(spark, path: str, schema) -> DataFrame:
    """A stored folder, or an empty table when the write produced none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _store_with_quarantine(spark, rows: DataFrame, out: str, cols, partition_by=()) -> DataFrame:
    """One write of finding rows and their reject rows: ``out/ingest/kind=finding``
    holds the findings (partitioned by ``partition_by``), ``kind=reject`` the
    quarantine. Returns the stored findings."""
    stored = _write_read(stages.with_kind(rows, *cols), f"{out}/ingest", partition_by=["kind", *partition_by])
    return stored.filter(F.col("kind") == "finding").select(*cols)


def process_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole job: reports -> ranked enriched findings, with stored outputs.

    Each report is parsed once. Unusable files and results travel with the
    findings as reject rows (each its own dedup key) and one write stores
    both, partitioned by ``kind`` and ``run_id``: ``ingest/kind=finding`` is
    the enriched table partitioned by run_id, ``ingest/kind=reject`` the
    quarantine. Each finding carries how many rows of the earlier stages it stands
    for, so the stage counts are sums over the stored table. The stored findings are then ranked.
    """
    src = Sources(spark, base_dir)
    out = work_dir(spark, "process_reports")
    merged = merged_with_counts(stages.web_rows_with_rejects(src.web_files()), stages.host_rows_with_rejects(src.host_files()))
    enriched = score(stages.mapped_rows(spark, merged, src.rules()))
    stored = _store_with_quarantine(spark, enriched, out, [*ENRICHED_STORE_COLS, *STAGE_COUNTS], partition_by=["run_id"])
    stage_totals(stored).write.mode("overwrite").parquet(f"{out}/stage_counts")
    shown = ["run_id", "asset", "url_or_port", "finding_name", "severity", "cwe", "rule_id", "attack_tactic",
             "attack_technique_id", "attack_confidence", "needs_review", "severity_normalized", "risk_score", "priority"]
    return with_rank(_needed(stored, *shown), rank_order(), stored=True).select(*KEY, *shown, "rank")


def stored_quarantine(spark: SparkSession, job: str = "process_reports") -> DataFrame:
    """The quarantine rows stored by this application's run of ``job``."""
    path = f"{work_dir(spark, job)}/ingest/kind=reject"
    schema = "reject_source string, report_id bigint, reject_pos int, reject_reason string"
    return stages.quarantined(_read_or_empty(spark, path, schema))


def ingest_web_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store deduplicated web findings and quarantine unparseable files, in one parse."""
    src = Sources(spark, base_dir)
    out = work_dir(spark, "ingest_web_reports")
    rows = dedup_web_rows(stages.web_rows_with_rejects(src.web_files()))
    cols = ["scanner", *[c for c in WEB_FINDING_COLS if c != "scanner"]]
    return _store_with_quarantine(spark, rows, out, cols).select(
        *KEY, "run_id", "asset", "url_or_port", "finding_name", "severity", "cwe", "plugin_id",
        "description", "evidence", "solution")


def ingest_host_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store host findings and quarantine malformed files and bad scores, in one parse."""
    src = Sources(spark, base_dir)
    out = work_dir(spark, "ingest_host_reports")
    rows = stages.host_rows_with_rejects(src.host_files())
    return _store_with_quarantine(spark, rows, out, HOST_FINDING_COLS).select(
        *KEY, "run_id", "scan_time", "asset", "url_or_port", "finding_name", "severity", "cvss",
        "cve", "cwe")


def merge_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _merged(Sources(spark, base_dir)).select(
        *KEY, "run_id", "asset", "url_or_port", "finding_name", "severity", "cwe", "cve", "cvss",
        "evidence_solution")
    return _write_read(rows, work_dir(spark, "merge_findings"))


def map_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the mapped table; refuse to run on empty rules or findings."""
    src = Sources(spark, base_dir)
    rules = src.rules()
    if rules.isEmpty():
        raise ValueError("the rule table is empty")
    # Stored first, so that the check doesn't parse all reports once more.
    merged = _write_read(_merged(src), work_dir(spark, "findings_to_map"))
    if merged.isEmpty():
        raise ValueError("there are no merged findings to map")
    mapped = stages.mapped_rows(spark, merged, rules).select(
        *KEY, "finding_name", "cwe", "cve", "rule_id", "attack_tactic", "attack_technique_id",
        "attack_technique_name", "attack_confidence", "mapping_method", "reason", "needs_review")
    return _write_read(mapped, work_dir(spark, "map_findings"))


# ---------------------------------------------------------------- rules
def rule_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return rules_of(Sources(spark, base_dir).rules())


def _matches(spark, base_dir, kind) -> DataFrame:
    src = Sources(spark, base_dir)
    rs = compile_rules(spark, src.rules())
    return (_merged(src).select(*KEY, F.explode(rs.matched_ids(rs.of_type(kind))).alias("rule_id")))


def match_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matches(spark, base_dir, "finding_name")


def match_cwe(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matches(spark, base_dir, "cwe")


def match_cve_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matches(spark, base_dir, "cve_prefix")


def match_cve_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    return _matches(spark, base_dir, "cve_regex")


MAPPING_COLS = ("rule_id", "attack_tactic", "attack_technique_id", "attack_technique_name",
                "attack_confidence", "mapping_method", "reason", "needs_review")


def attack_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mapped(spark, Sources(spark, base_dir)).select(*KEY, *MAPPING_COLS)


def attack_mapping_per_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mapped(spark, Sources(spark, base_dir), per_id=True).select(
        *KEY, "rule_id", "attack_tactic", "attack_technique_id", "attack_confidence", "needs_review")


def unmapped_default(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_mapped(spark, Sources(spark, base_dir)).filter(F.col("rule_id").isNull())
            .select(*KEY, *MAPPING_COLS[1:]))


def review_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mapped(spark, Sources(spark, base_dir)).select(*KEY, "attack_confidence", "needs_review")


def remap_with_rules(spark: SparkSession, base_dir: str, rules_file: str) -> DataFrame:
    """Each finding's labels under the rule table and under an edited rules file (YAML), to see what an edit moves."""
    src = Sources(spark, base_dir)
    labels = {"tactic": "attack_tactic", "technique_id": "attack_technique_id", "confidence": "attack_confidence"}
    edited = compile_rules(spark, read_rules(spark, rules_file))
    before = _mapped(spark, src).select(*KEY, "finding_name", "cwe", "cve", *[F.col(c).alias(f"old_{name}") for name, c in labels.items()])
    return edited.apply(before).select(
        *KEY, *[f"old_{name}" for name in labels], F.col("rule_id").alias("new_entry"), *[F.col(c).alias(f"new_{name}") for name, c in labels.items()])


def rule_shadowing(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Sources(spark, base_dir)
    rs = compile_rules(spark, src.rules())
    return shadowing(_merged(src), rs).select("rule_id", "match_type", "matches", "wins", "shadowed")


# ---------------------------------------------------------------- column functions
def web_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_fields(web_documents(Sources(spark, base_dir).web_files())).select(
        "report_id", "pos1", "pos2", "riskdesc", "severity")


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_fields(web_documents(Sources(spark, base_dir).web_files())).select(
        "report_id", "pos1", "pos2", "description", "solution")


def cwe_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_fields(web_documents(Sources(spark, base_dir).web_files())).select(
        "report_id", "pos1", "pos2", "cweid", "cwe")


def evidence_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_web(Sources(spark, base_dir)).filter(F.col("pos3") >= 0)
            .select(*WEB_KEY, F.coalesce(F.col("evidence"), F.lit("")).alias("evidence")))


def cvss_band(spark: SparkSession, base_dir: str) -> DataFrame:
    from scanfold.functions import cvss_band as band, severity_score
    from scanfold.operators.host import bad_severity, has_host_and_nvt
    res = host_results(host_documents(Sources(spark, base_dir).host_files()))
    kept = res.filter(has_host_and_nvt() & ~bad_severity())
    sc = severity_score(F.col("r")["severity"])
    return kept.select("report_id", F.col("result_pos").alias("pos1"), sc.alias("score"),
                       band(sc).alias("severity"))


def cvss_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return _host(Sources(spark, base_dir)).select("report_id", "pos1", "cvss")


def reference_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    from scanfold.operators.host import has_host_and_nvt, ref_ids
    res = host_results(host_documents(Sources(spark, base_dir).host_files()))
    return res.filter(has_host_and_nvt()).select(
        "report_id", F.col("result_pos").alias("pos1"), ref_ids("cve").alias("cve"),
        ref_ids("cwe").alias("cwe"))


def severity_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return severity_column_of(_mapped(spark, Sources(spark, base_dir))).select(*KEY, "source_severity")


def canonical_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    df = severity_column_of(_mapped(spark, Sources(spark, base_dir)))
    return df.select(*KEY, "source_severity",
                     canonical_severity_col("source_severity").alias("severity_normalized"))


def risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return _enriched(spark, Sources(spark, base_dir)).select(*KEY, "severity_normalized", "risk_score")


def priority(spark: SparkSession, base_dir: str) -> DataFrame:
    return _enriched(spark, Sources(spark, base_dir)).select(*KEY, "risk_score", "priority")


SCORE_COLS = (*KEY, "run_id", "asset", "url_or_port", "finding_name", "severity", "cwe", "rule_id",
              "attack_tactic", "attack_technique_id", "attack_technique_name", "attack_confidence",
              "needs_review", "severity_normalized", "risk_score", "priority")


def score_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched table, stored partitioned by run_id."""
    enriched = _enriched(spark, Sources(spark, base_dir)).select(*SCORE_COLS)
    return _write_read(enriched, work_dir(spark, "score_findings"), partition_by=["run_id"]) \
        .select(*SCORE_COLS)


def ranked_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ranked(spark, Sources(spark, base_dir)).select(*KEY, "priority", "risk_score", "rank")


def front_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    df = front(_enriched(spark, Sources(spark, base_dir)).select(*SCORE_COLS))
    return df.select(*[c for c in df.columns if c in (
        "priority", "risk_score", "severity", "finding_name", "scanner", "report_id", "pos1", "pos2",
        "pos3", "run_id", "asset")])


def normalize_target(spark: SparkSession, base_dir: str) -> DataFrame:
    assets = _merged(Sources(spark, base_dir)).select("asset").filter(F.col("asset").isNotNull()).distinct()
    url = target_url(F.col("asset"))
    return assets.select("asset", url.alias("target_url"), target_host(url).alias("target_host"))


def _weighted(spark, src: Sources) -> DataFrame:
    return weighted_priority_of(weighted_risk_of(_enriched(spark, src), src.assets()))


def weighted_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    src = Sources(spark, base_dir)
    return weighted_risk_of(_enriched(spark, src), src.assets()).select(*KEY, "weighted_score")


def weighted_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    return _weighted(spark, Sources(spark, base_dir)).select(*KEY, "weighted_score", "weighted_priority")


def rescore_with_weights(spark: SparkSession, base_dir: str, weights_file: str | None = None) -> DataFrame:
    """Each finding's weighted score and tier before and after an edit of the risk weights.

    ``weights_file`` is JSON text in any place that Spark reads; by default it is the example beside this module.
    """
    text = (spark.read.text(weights_file, wholetext=True).first()["value"] if weights_file
            else Path(__file__).with_name("example_risk_weights.json").read_text())
    src = Sources(spark, base_dir)
    return rescored(_enriched(spark, src), src.assets(), read_weights(text)).select(
        *KEY, "old_score", "old_priority", "new_score", "new_priority")


def remediation_due(spark: SparkSession, base_dir: str) -> DataFrame:
    return due_of(_weighted(spark, Sources(spark, base_dir))).select(
        *KEY, "weighted_priority", "scan_time", "due_at")


def asset_risk_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per asset: findings by weighted tier, top weighted score, first deadline."""
    return S.asset_rollup(due_of(_weighted(spark, Sources(spark, base_dir)))).select(
        "asset", "findings", "p1", "p2", "p3", "p4", "max_weighted_score", "first_due_at")


def late_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished runs that received files after finishing: how many and how late."""
    from scanfold.operators.runs import late_files as late_of
    src = Sources(spark, base_dir)
    return late_of(src.web_files(), src.host_files(), src.runs()).select(
        "run_id", "finished_at", "late_files", "late_web_files", "last_received_at", "hours_late")


def scan_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered assets with the number of runs that scanned them and the last one's start."""
    from scanfold.operators.runs import scan_coverage as coverage_of
    src = Sources(spark, base_dir)
    return coverage_of(web_documents(src.web_files()), host_results(host_documents(src.host_files())), src.runs(), src.assets())


def run_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scan run: files landed, findings produced, last arrival, finished or not."""
    from scanfold.operators.runs import run_progress as progress_of
    src = Sources(spark, base_dir)
    return progress_of(src.web_files(), src.host_files(), src.runs(), _merged(src))


def verification_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_of(_enriched(spark, Sources(spark, base_dir))).select(*KEY, "route", "port_hint")


# ---------------------------------------------------------------- summaries
def web_severity_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    from scanfold.functions.text import WEB_LEVELS
    wd = dedup_web_rows(_web(Sources(spark, base_dir)))
    return S.level_counts(wd, "severity", WEB_LEVELS, with_pct=True)


def asset_count(spark: SparkSession, base_dir: str) -> DataFrame:
    wd = dedup_web_rows(_web(Sources(spark, base_dir)))
    return wd.agg(F.count_distinct(F.coalesce(F.col("asset"), F.lit(""))).alias("assets"))


def host_severity_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.level_counts(_host(Sources(spark, base_dir)), "severity", S.HOST_LEVELS)


def findings_with_cve(spark: SparkSession, base_dir: str) -> DataFrame:
    return _host(Sources(spark, base_dir)).agg(F.count_if(F.col("cve").isNotNull()).alias("rows"))


def mapping_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.mapping_coverage(_mapped(spark, Sources(spark, base_dir)))


def confidence_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.confidence_bands(_mapped(spark, Sources(spark, base_dir)))


def priority_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.level_counts(_enriched(spark, Sources(spark, base_dir)), "priority", S.PRIORITIES)


def tactic_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.top_k(_enriched(spark, Sources(spark, base_dir)), "attack_tactic", _ranked_first()) \
        .select("attack_tactic", "rows", "rank")


def top_finding_types(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    wd = dedup_web_rows(_web(Sources(spark, base_dir)))
    return S.top_k(wd, "finding_name", _input_first(), k).select(
        "rank", "finding_name", F.substring("finding_name", 1, 50).alias("name_short"), "rows")


def top_assets(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    wd = dedup_web_rows(_web(Sources(spark, base_dir)))
    return S.top_k(wd, "asset", _input_first(), k).select("rank", "asset", "rows")


def top_tactics_with_other(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return S.top_with_other(_mapped(spark, Sources(spark, base_dir)), "attack_tactic",
                            _input_first(), k).select("rank", "attack_tactic", "rows", "pct")


def _technique_label():
    return F.concat(F.col("attack_technique_id"), F.lit(" - "),
                    F.coalesce(F.col("attack_technique_name"), F.lit("")))


def top_techniques(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    e = _enriched(spark, Sources(spark, base_dir)).filter(F.col("attack_technique_id").isNotNull())
    return S.top_k(e.withColumn("label", _technique_label()), "label", _ranked_first(), k) \
        .select("rank", "label", "rows")


def web_parse_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web ingest summary from one pass over the web reports.

    The deduplicated rows are stored once, each with the number of extracted
    rows that it stands for, and every section reads the stored rows.
    """
    from scanfold.functions.text import WEB_LEVELS
    wd = first_with_sums(_web(Sources(spark, base_dir)), WEB_DEDUP_KEY, {"extracted": F.lit(1).cast("long")})
    wd = _write_read(wd.select(*ORDER_COLS, "finding_name", "severity", "asset", "extracted"),
                     work_dir(spark, "web_parse_summary", "web_dedup"))
    size = lambda label, rows: F.struct(F.lit(label).alias("label"), F.coalesce(rows, F.lit(0)).alias("rows"))
    stage = wd.agg(F.array(size("extracted", F.sum("extracted")), size("deduplicated", F.count("*"))).alias("sizes")).select(F.inline("sizes"))
    sev = S.level_counts(wd, "severity", WEB_LEVELS, with_pct=True)
    assets = wd.agg(F.count_distinct(F.coalesce(F.col("asset"), F.lit(""))).alias("rows")) \
        .withColumn("label", F.lit("assets"))
    names = S.top_k(wd, "finding_name", _input_first(), 10)
    top_a = S.top_k(wd, "asset", _input_first(), 5)
    return (S.summary_rows("stage", stage, "label")
            .unionByName(S.summary_rows("severity", sev, "severity", pct="pct"))
            .unionByName(S.summary_rows("assets", assets, "label"))
            .unionByName(S.summary_rows("top_names", names, "finding_name", rank="rank"))
            .unionByName(S.summary_rows("top_assets", top_a, "asset", rank="rank")))


def host_parse_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    host = _host(Sources(spark, base_dir))
    agg = host.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("cve").isNotNull()).alias("c"),
                   *[F.count_if(F.col("severity") == lv).alias(f"s{i}") for i, lv in enumerate(S.HOST_LEVELS)])
    rows = [F.struct(F.lit("stage").alias("section"), F.lit("parsed").alias("label"), F.col("n").alias("rows"))]
    rows += [F.struct(F.lit("severity").alias("section"), F.lit(lv).alias("label"), F.col(f"s{i}").alias("rows"))
             for i, lv in enumerate(S.HOST_LEVELS)]
    rows += [F.struct(F.lit("cve").alias("section"), F.lit("with_cve").alias("label"), F.col("c").alias("rows"))]
    return agg.select(F.inline(F.array(*rows))).select(
        "section", "label", F.lit(None).cast("int").alias("rank"), F.col("rows").cast("bigint"),
        F.lit(None).cast("double").alias("pct"))


def mapping_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    mapped = _write_read(_needed(_mapped(spark, Sources(spark, base_dir)), "attack_tactic", "attack_technique_id", "attack_confidence"),
                         work_dir(spark, "mapping_summary"))
    cov = S.mapping_coverage(mapped).select(F.inline(F.array(
        F.struct(F.lit("mapped").alias("label"), F.col("mapped").alias("rows"), F.col("mapped_pct").alias("pct")),
        F.struct(F.lit("unmapped").alias("label"), F.col("unmapped").alias("rows"),
                 F.col("unmapped_pct").alias("pct")))))
    bands = S.confidence_bands(mapped)
    tactics = S.top_with_other(mapped, "attack_tactic", _input_first(), 10)
    return (S.summary_rows("coverage", cov, "label", pct="pct")
            .unionByName(S.summary_rows("bands", bands, "band"))
            .unionByName(S.summary_rows("tactics", tactics, "attack_tactic", rank="rank", pct="pct")))


def enriched_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summaries of the stored enriched table."""
    src = Sources(spark, base_dir)
    stored = _write_read(_enriched(spark, src).select(*ENRICHED_STORE_COLS),
                         work_dir(spark, "enriched_stats", "enriched"), partition_by=["run_id"])
    pri = S.level_counts(stored, "priority", S.PRIORITIES)
    tech = S.top_k(stored.filter(F.col("attack_technique_id").isNotNull())
                   .withColumn("label", _technique_label()), "label", _ranked_first(), 5)
    tac = S.top_k(stored, "attack_tactic", _ranked_first())
    urgent = stored.agg(F.count_if(F.col("priority").isin("P1", "P2")).alias("rows")) \
        .withColumn("label", F.lit("urgent"))
    return (S.summary_rows("priority", pri, "priority")
            .unionByName(S.summary_rows("techniques", tech, "label", rank="rank"))
            .unionByName(S.summary_rows("tactics", tac, "attack_tactic", rank="rank"))
            .unionByName(S.summary_rows("urgent", urgent, "label")))


# ---------------------------------------------------------------- CSV exchange
CSV_COLS = (*KEY, "run_id", "asset", "url_or_port", "finding_name", "severity", "priority", "risk_score")


def write_findings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched table as a header CSV folder and read it back typed.

    A rerun with the same ``out_dir`` replaces its current version, in any session.
    """
    enriched = front(_enriched(spark, Sources(spark, base_dir)).select(*SCORE_COLS))
    path = replace_result(spark, out_dir or results_dir(spark, "write_findings"), lambda version: csv_exchange.write_csv(enriched, version))
    return csv_exchange.read_csv(spark, path, enriched.schema).select(*CSV_COLS)


def read_findings_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the exchange CSV of the enriched table by header name, typed by name."""
    enriched = front(_enriched(spark, Sources(spark, base_dir)).select(*SCORE_COLS))
    path = work_dir(spark, "read_findings_csv", "enriched_csv")
    csv_exchange.write_csv(enriched, path)
    return csv_exchange.read_csv(spark, path, enriched.schema).select(*CSV_COLS)


# ---------------------------------------------------------------- queue, verdicts, report
def _queue(spark, src: Sources) -> DataFrame:
    return queue_of(route_of(_enriched(spark, src)))


def validation_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    q = queue_of(_enriched(spark, Sources(spark, base_dir)).select(*SCORE_COLS))
    return q.select("priority", "risk_score", "severity", "finding_name", "agent_status",
                    "agent_command", "agent_evidence", "scanner", "url_or_port", "report_id",
                    "pos1", "pos2", "pos3")


def build_validation_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the verification queue with route, port hint and target.

    Verdicts are kept in their own table, which this job never touches.
    """
    q = _queue(spark, Sources(spark, base_dir))
    url = F.when(F.col("asset").isNotNull(), target_url(F.col("asset")))
    q = q.withColumn("target_url", url).withColumn("target_host", target_host(F.col("target_url")))
    cols = (*KEY, "run_id", "priority", "agent_status", "route", "port_hint", "target_url", "target_host")
    return _write_read(q.select(*cols, "asset", "url_or_port", "finding_name"),
                       work_dir(spark, "build_validation_queue")).select(*cols)


def _applied(spark, src: Sources) -> DataFrame:
    return apply_verdicts_to(_queue(spark, src), latest_verdicts(src.verdicts()))


def apply_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _applied(spark, Sources(spark, base_dir)).select(
        *KEY, "agent_status", "agent_command", "agent_evidence", "verdict_id", "checked_at")


def record_verdicts(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Record the verdict table into the keyed verdict store and return its state.

    With the ``store_dir`` of an earlier session, it goes on from that state; without one, it starts a new store.
    """
    store = store_dir or new_version(work_dir(spark, "record_verdicts"))
    record_verdict_batch(Sources(spark, base_dir).verdicts(), store)
    return read_verdict_state(spark, store)


def _reused(spark, src: Sources) -> DataFrame:
    return reuse_verdicts_for(_applied(spark, src).filter(F.col("agent_status") == WAITING), src.verdicts())


def reuse_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings that wait for verification, with the latest result for the same finding in another run."""
    return _reused(spark, Sources(spark, base_dir)).select(
        *KEY, "known_status", "known_run_id", "known_verdict_id", "known_checked_at", "known_evidence")


def plan_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outstanding checks, one for equal findings of all runs, in waves that never hit a target twice at once."""
    open_findings = _reused(spark, Sources(spark, base_dir)).filter(F.col("known_status").isNull())
    checks = checks_of(open_findings, _ranked_first())
    return with_rank(checks, [F.col("best")], name="wave", group=["target_host"]).drop("best")


def verdict_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose valid verdicts at the same check time disagree."""
    from scanfold.operators.triage import verdict_conflicts as conflicts_of
    return conflicts_of(Sources(spark, base_dir).verdicts()).select(
        "run_id", "scanner", "asset", "url_or_port", "finding_name", "checked_at", "verdicts",
        "statuses", "kept_verdict_id", "kept_status")


def report_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_table_of(_applied(spark, Sources(spark, base_dir))).select(
        *KEY, "priority", "risk_score", "agent_status", "highlight", "is_verified")


def _report_ranked(spark, src):
    rep = _needed(report_table_of(_applied(spark, src)), "finding_name", "asset", "url_or_port", "priority", "risk_score",
                  "attack_technique_id", "agent_status", "highlight", "is_verified")
    return with_rank(rep, [*report_sort_order(), *[F.col(c) for c in ORDER_COLS]])


def report_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report_ranked(spark, Sources(spark, base_dir)).select(
        *KEY, "is_verified", "priority", "risk_score", "rank")


def export_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean findings report (verdict-filled, in report order).

    A rerun with the same ``out_dir`` replaces its current version, in any session.
    """
    rep = _report_ranked(spark, Sources(spark, base_dir)).select(
        *KEY, "finding_name", "asset", "url_or_port", "priority", "risk_score", "attack_technique_id",
        "agent_status", "highlight", "is_verified", "rank")
    # Ranked partitions are in report order already.
    return _replaced(rep, out_dir or results_dir(spark, "export_report"))


def urgent_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _enriched(spark, Sources(spark, base_dir)).filter(F.col("priority").isin("P1", "P2"))
    ranked = with_rank(_needed(e, "priority", "risk_score", "attack_technique_id", "finding_name", "reason"), rank_order())
    return ranked.select(*KEY, "rank", "priority", "risk_score",
                         F.col("attack_technique_id").alias("technique"),
                         F.substring("finding_name", 1, 60).alias("name_short"),
                         F.substring("reason", 1, 80).alias("reason_short"))


def pending_verifications(spark: SparkSession, base_dir: str) -> DataFrame:
    a = _applied(spark, Sources(spark, base_dir))
    waiting = F.col("agent_status") == "WAITING"
    return a.groupBy("route").agg(F.count_if(waiting).alias("waiting"), F.count_if(~waiting).alias("checked"))


def overdue_findings(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    src = Sources(spark, base_dir)
    due = due_of(_weighted(spark, src), as_of)
    now = as_of_col(as_of)
    late = due.filter(F.col("due_at").isNotNull() & (F.col("due_at") < now))
    applied = apply_verdicts_to(late, latest_verdicts(src.verdicts()))
    hours = F.floor((F.unix_micros(now) - F.unix_micros(F.col("due_at"))) / F.lit(3_600_000_000))
    return applied.select(*KEY, "weighted_priority", "due_at", "agent_status",
                          hours.cast("bigint").alias("overdue_hours"))


# ---------------------------------------------------------------- history and exports
def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected inputs per run, source and reason, to find scanners that emit broken reports."""
    src = Sources(spark, base_dir)
    web, host = src.web_files(), src.host_files()
    files = web.select("run_id", F.lit("web").alias("source")).unionByName(host.select("run_id", F.lit("host").alias("source")))
    return history.quarantine_summary(stages.rejects_by_run(web, host), files)


def technique_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings per technique and scan day, to see whether remediation lowers a technique's count."""
    src = Sources(spark, base_dir)
    # Stored, as the trend reads the counts three times.
    counts = _write_read(history.technique_counts(_mapped(spark, src), src.runs()), work_dir(spark, "technique_trend"))
    return history.technique_trend(counts)


def finding_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each problem's first and last run, its returns and whether it is still open."""
    src = Sources(spark, base_dir)
    seen = _merged(src).select("scanner", "asset", "url_or_port", "finding_name", "run_id")
    # Stored, as scans and problems both come from it.
    return history.finding_lifecycle(_write_read(seen, work_dir(spark, "finding_lifecycle")), src.runs())


def ticket_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scans at which a problem's ticket is opened, closed or reopened."""
    src = Sources(spark, base_dir)
    found = _enriched(spark, src).select("scanner", "asset", "url_or_port", "finding_name", "run_id", "priority")
    # Stored, as scans and problems both come from it.
    return history.ticket_actions(_write_read(found, work_dir(spark, "ticket_actions")), src.runs())


def sla_report(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per weighted tier and month: problems remediated in time, late, overdue or still running."""
    src = Sources(spark, base_dir)
    found = _weighted(spark, src).select("scanner", "asset", "url_or_port", "finding_name", "run_id", F.col("weighted_priority").alias("priority"))
    return history.sla_report(history.ticket_actions(_write_read(found, work_dir(spark, "sla_report")), src.runs()), as_of)


def refresh_asset_register(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Store a register with one current row per host, scanned hosts that the given one lacks included.

    A rerun with the same ``out_dir`` replaces its current version. The given register stays as it is.
    """
    from scanfold.operators.runs import refreshed_register, scanned_hosts
    src = Sources(spark, base_dir)
    scanned = scanned_hosts(web_documents(src.web_files()), host_results(host_documents(src.host_files())))
    return _replaced(refreshed_register(src.assets(), scanned, as_of), out_dir or results_dir(spark, "refresh_asset_register"))


def cve_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets that carry each CVE id, with worst score and last sighting."""
    src = Sources(spark, base_dir)
    return history.cve_exposure(_merged(src), src.runs())


def check_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often verification confirms each check's findings."""
    return history.check_reliability(_applied(spark, Sources(spark, base_dir)))


def siem_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the findings with their verification result as flat events.

    A rerun with the same ``out_dir`` replaces its current version, in any session.
    """
    return _replaced(history.siem_rows(_applied(spark, Sources(spark, base_dir))), out_dir or results_dir(spark, "siem_export"))
