"""Flattening web reports: sites -> alerts -> instances.

Positions come from ``posexplode`` and are 0-based in document order; they
and the file path define input order for every later "first" and tie.
"""

from pyspark.sql import Column, DataFrame, functions as F

from scanfold.functions import clean_text, cwe_label, empty_to_null, evidence_text, web_severity
from scanfold.schemas import WEB_ALERT, WEB_SCANNER, WEB_SITE
from scanfold.sources.reports import REJECT_REASON

# Instances kept per alert when flattening.
DEFAULT_INSTANCE_CAP = 10

WEB_FINDING_COLS = ("report_id", "pos1", "pos2", "pos3", "run_id", "scanner", "asset",
                    "url_or_port", "finding_name", "severity", "cwe", "plugin_id",
                    "description", "evidence", "solution")


def _len0(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def report_shape(docs: DataFrame) -> DataFrame:
    """Per parsed report: number of sites, alerts and instances (before any cap)."""
    site = F.col("doc.site")
    alerts = F.aggregate(F.coalesce(site, F.array()), F.lit(0),
                         lambda acc, s: acc + _len0(s["alerts"]))
    instances = F.aggregate(
        F.coalesce(site, F.array()), F.lit(0),
        lambda acc, s: acc + F.aggregate(F.coalesce(s["alerts"], F.array()), F.lit(0),
                                         lambda a2, a: a2 + _len0(a["instances"])))
    return docs.select("report_id", "run_id", "file_path",
                       _len0(site).alias("site_count"),
                       alerts.cast("int").alias("alert_count"),
                       instances.cast("int").alias("instance_count"))


def _carry(df: DataFrame) -> list:
    """The reject reason column, when the input carries one."""
    return [REJECT_REASON] if REJECT_REASON in df.columns else []


def web_alerts(docs: DataFrame) -> DataFrame:
    """One row per site and alert: file columns, pos1, pos2, ``site_name``, ``alert``.

    When ``docs`` carries ``_reason``, an unusable file passes as one row
    with a null site and alert, so its reject travels with the findings.
    """
    carry = _carry(docs)
    site_arr, alert_arr = F.col("doc.site"), F.col("site")["alerts"]
    if carry:
        bad = F.col(REJECT_REASON).isNotNull()
        site_arr = F.when(bad, F.array(F.lit(None).cast(WEB_SITE))).otherwise(site_arr)
        alert_arr = F.when(bad, F.array(F.lit(None).cast(WEB_ALERT))).otherwise(alert_arr)
    sites = docs.select("report_id", "run_id", "file_path", *carry,
                        F.posexplode(site_arr).alias("pos1", "site"))
    return sites.select("report_id", "run_id", "file_path", *carry, "pos1",
                        F.col("site")["@name"].alias("site_name"),
                        F.posexplode(alert_arr).alias("pos2", "alert"))


def _asset(site_name: Column) -> Column:
    return F.coalesce(site_name, F.lit("unknown"))


def web_findings(docs: DataFrame, n: int = DEFAULT_INSTANCE_CAP) -> DataFrame:
    """One finding per site, alert and each of the alert's first ``n`` instances.

    An alert without instances gives one row at the site itself (pos3 = -1,
    no evidence). Absent or null keys take their defaults; empty text is null.
    Keeps ``file_path`` and ``src`` = 0 for ordering.
    """
    alerts = web_alerts(docs)
    carry = _carry(alerts)
    a = F.col("alert")
    rows = alerts.select(
        "report_id", "run_id", "file_path", *carry, "pos1", "pos2", "site_name", "alert",
        F.posexplode_outer(F.slice(a["instances"], 1, n)).alias("pos3", "inst"))
    asset = _asset(F.col("site_name"))
    inst = F.col("inst")
    has_inst = F.col("pos3").isNotNull()
    return rows.select(
        F.lit(0).alias("src"), "file_path", "report_id", "pos1", "pos2",
        F.coalesce(F.col("pos3"), F.lit(-1)).alias("pos3"),
        "run_id",
        F.lit(WEB_SCANNER).alias("scanner"),
        empty_to_null(asset).alias("asset"),
        empty_to_null(F.when(has_inst, F.coalesce(inst["uri"], asset)).otherwise(asset)).alias("url_or_port"),
        empty_to_null(F.coalesce(a["name"], F.lit("Unknown Alert"))).alias("finding_name"),
        web_severity(a["riskdesc"]).alias("severity"),
        cwe_label(a["cweid"]).alias("cwe"),
        empty_to_null(a["pluginid"]).alias("plugin_id"),
        clean_text(a["desc"], 500).alias("description"),
        empty_to_null(F.when(has_inst, evidence_text(inst["method"], inst["param"], inst["evidence"])))
        .alias("evidence"),
        clean_text(a["solution"], 300).alias("solution"),
        *carry,
    )


def instance_cap(docs: DataFrame, n: int = DEFAULT_INSTANCE_CAP) -> DataFrame:
    """Per alert with instances: how many the report lists and how many are kept."""
    size = F.size(F.col("alert")["instances"])
    return (web_alerts(docs)
            .filter(F.col("alert")["instances"].isNotNull() & (size > 0))
            .select("report_id", "pos1", "pos2", size.alias("instances"),
                    F.least(size, F.lit(n)).alias("kept")))


def instanceless_alerts(docs: DataFrame) -> DataFrame:
    """Alerts whose instances are absent, null or empty: one finding at the site."""
    inst = F.col("alert")["instances"]
    asset = _asset(F.col("site_name"))
    return (web_alerts(docs)
            .filter(inst.isNull() | (F.size(inst) == 0))
            .select("report_id", "pos1", "pos2", asset.alias("asset"),
                    asset.alias("url_or_port"),
                    F.coalesce(F.col("alert")["name"], F.lit("Unknown Alert")).alias("finding_name")))


def alert_fields(docs: DataFrame) -> DataFrame:
    """Per alert: raw riskdesc and cweid with their derived severity, cwe and texts."""
    a = F.col("alert")
    return web_alerts(docs).select(
        "report_id", "pos1", "pos2",
        a["riskdesc"].alias("riskdesc"), web_severity(a["riskdesc"]).alias("severity"),
        a["cweid"].alias("cweid"), cwe_label(a["cweid"]).alias("cwe"),
        clean_text(a["desc"], 500).alias("description"),
        clean_text(a["solution"], 300).alias("solution"))
