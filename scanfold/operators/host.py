"""Host report results: validity, quarantine of bad scores, projection."""

from pyspark.sql import Column, DataFrame, functions as F

from scanfold.functions import (
    cvss_band, cvss_score, empty_to_null, is_decimal_text, severity_score, strip_ws,
)
from scanfold.schemas import HOST_RESULT, HOST_SCANNER
from scanfold.sources.reports import REJECT_REASON

HOST_FINDING_COLS = ("report_id", "pos1", "pos2", "pos3", "run_id", "scanner", "scan_time",
                     "asset", "url_or_port", "finding_name", "severity", "cvss", "cve", "cwe",
                     "description", "evidence_solution")


def host_results(hdocs: DataFrame) -> DataFrame:
    """One row per listed ``result`` of each document, with its 0-based position."""
    carry = [REJECT_REASON] if REJECT_REASON in hdocs.columns else []
    results = F.col("results")
    if carry:
        # An unusable file passes as one row with a null result.
        results = F.when(F.col(REJECT_REASON).isNotNull(),
                         F.array(F.lit(None).cast(HOST_RESULT))).otherwise(results)
    return hdocs.select("report_id", "run_id", "file_path", "scan_time", *carry,
                        F.posexplode(results).alias("result_pos", "r"))


def has_host_and_nvt() -> Column:
    return F.col("r")["host"].isNotNull() & F.col("r")["nvt"].isNotNull()


def bad_severity(sev: Column = None) -> Column:
    """Severity element present with trimmed text empty or not a decimal number."""
    sev = F.col("r")["severity"] if sev is None else sev
    return sev.isNotNull() & ~F.coalesce(is_decimal_text(strip_ws(sev)), F.lit(False))


def host_asset() -> Column:
    """Host element text before its first child, exactly as written."""
    return F.col("r")["host"]["text"]


def ref_ids(kind: str) -> Column:
    """Comma-joined non-empty ids of refs typed exactly ``kind``, in document order."""
    refs = F.col("r")["nvt"]["refs"]
    picked = F.filter(F.coalesce(refs, F.array()),
                      lambda x: (x["type"] == kind) & (F.coalesce(x["id"], F.lit("")) != ""))
    return empty_to_null(F.array_join(F.transform(picked, lambda x: x["id"]), ","))


def host_findings(results: DataFrame) -> DataFrame:
    """Project valid, non-rejected results into finding rows (``src`` = 1)."""
    r = F.col("r")
    nvt = r["nvt"]
    sol = F.coalesce(nvt["solution"], r["solution"])
    usable = has_host_and_nvt() & ~bad_severity()
    if REJECT_REASON in results.columns:
        # Keep rejects too, with their reason, so they travel with the findings.
        reason = F.coalesce(F.col(REJECT_REASON),
                            F.when(has_host_and_nvt() & bad_severity(), F.lit("invalid_severity")))
        kept = results.withColumn(REJECT_REASON, reason) \
            .filter(usable | F.col(REJECT_REASON).isNotNull())
        carry = [REJECT_REASON]
    else:
        kept = results.filter(usable)
        carry = []
    return kept.select(
        F.lit(1).alias("src"), "file_path", "report_id",
        F.col("result_pos").alias("pos1"), F.lit(-1).alias("pos2"), F.lit(-1).alias("pos3"),
        "run_id", F.lit(HOST_SCANNER).alias("scanner"), "scan_time",
        empty_to_null(host_asset()).alias("asset"),
        empty_to_null(r["port"]).alias("url_or_port"),
        empty_to_null(F.when(nvt["name"].isNull(), F.lit("Unknown")).otherwise(nvt["name"]))
        .alias("finding_name"),
        cvss_band(severity_score(r["severity"])).alias("severity"),
        cvss_score(r["severity"]).alias("cvss"),
        ref_ids("cve").alias("cve"),
        ref_ids("cwe").alias("cwe"),
        empty_to_null(F.substring(r["description"], 1, 800)).alias("description"),
        empty_to_null(F.substring(sol, 1, 500)).alias("evidence_solution"),
        *carry,
    )
