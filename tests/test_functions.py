"""Boundary cases of the column functions, evaluated on rows the test builds."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scanfold.functions import (
    canonical_severity, clean_text, cvss_band, cvss_score, cwe_label, evidence_text, priority_tier,
    risk_score, severity_score, target_host, target_url, web_severity,
)
from scanfold.operators import scoring, triage


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_web_severity(spark):
    vals = ["Medium (High)", "Critical (Low)", "HIGH", "Info (Low)", "", "   ", None, "Low", "\tHigh (x)",
            "Informational (Low)"]
    assert one_col(spark, vals, web_severity) == [
        "Medium", "High", "Informational", "Informational", "Informational", "Informational",
        "Informational", "Low", "High", "Informational"]


def test_clean_text(spark):
    assert one_col(spark, [" a\t\n b ", "ab cd", None, "", "x  y\x1cz", "   "],
                   lambda c: clean_text(c, 3)) == ["a b", "ab ", None, None, "x y", None]


def test_cwe_label(spark):
    assert one_col(spark, ["79", "-1", "0", "", None], cwe_label) == ["CWE-79", "CWE--1", "CWE-0", None, None]


def test_evidence_text(spark):
    df = spark.createDataFrame([("POST", "q", "x  y"), (None, None, None), ("GET", "", "ev"), (" ", None, "  ")],
                               "m string, p string, e string")
    got = [r[0] for r in df.select(evidence_text("m", "p", "e")).collect()]
    assert got == ["POST q | x y", "GET  |", "GET  | ev", "|"]


def test_cvss_band_and_score(spark):
    vals = ["-1", "0", "0.1", "3.9", "4.0", "6.9", "7.0", "8.96", "9.0", None, "8.95", " 5.3 "]
    bands = one_col(spark, vals, lambda c: cvss_band(severity_score(c)))
    assert bands == ["Log", "Log", "Low", "Low", "Medium", "Medium", "High", "High", "Critical", "Log",
                     "High", "Medium"]
    scores = one_col(spark, vals, cvss_score)
    assert scores[-2] == Decimal("9.0") and scores[-1] == Decimal("5.3") and scores[-3] == Decimal("0.0")
    assert one_col(spark, ["n/a", "", "1e3", "abc"], severity_score) == [None, None, None, None]


def test_canonical_severity_and_score(spark):
    vals = ["high ", "CRIT", "sever", "moderate", "severe", None, "mod", "very high", "LOW"]
    canon = one_col(spark, vals, canonical_severity)
    assert canon == ["High", "Critical", "Critical", "Medium", "Severe", "Unknown", "Medium", "Very High", "Low"]
    df = spark.createDataFrame([(v,) for v in canon], "s string")
    assert [r[0] for r in df.select(risk_score("s")).collect()] == [8, 10, 10, 5, 0, 0, 5, 0, 2]


def test_priority_tier(spark):
    assert one_col(spark, [10, 7, 6, 5, 4, 1, 0], priority_tier, "int") == ["P1", "P1", "P2", "P2", "P3", "P3", "P4"]


def test_targets(spark):
    vals = ["10.20.0.15", "https://portal.example:8443/x?y", "HTTP://Up.Example", "httpd.example",
            "https://user@h.example/p"]
    urls = one_col(spark, vals, target_url)
    assert urls == ["http://10.20.0.15", "https://portal.example:8443/x?y", "HTTP://Up.Example",
                    "http://httpd.example", "https://user@h.example/p"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in df.select(target_host("u")).collect()] == [
        "10.20.0.15", "portal.example", "Up.Example", "httpd.example", "h.example"]


def test_weighted_examples(spark):
    # The two documented worked examples: 100.0 (P1) and 28.0 (P4).
    rows = spark.createDataFrame(
        [("a.example", "Initial Access", "High", 0.95), ("b.example", "Initial Access", "Medium", 0.5)],
        "asset string, attack_tactic string, severity_normalized string, attack_confidence double")
    assets = spark.createDataFrame(
        [("A.EXAMPLE ", Decimal("1.00"), "internet_facing", datetime(2026, 1, 1)),
         ("b.example", Decimal("0.30"), " Localhost", datetime(2026, 1, 1)),
         ("b.example", Decimal("0.90"), "internal", datetime(2025, 1, 1))],
        "asset_host string, criticality decimal(4,2), exposure string, updated_at timestamp")
    out = scoring.weighted_priority(scoring.weighted_risk(rows, assets)).orderBy("asset").collect()
    assert [(r["weighted_score"], r["weighted_priority"]) for r in out] == [
        (Decimal("100.0"), "P1"), (Decimal("28.0"), "P4")]


def test_remediation_due(spark):
    t = datetime(2026, 5, 1, 12, 0)
    df = spark.createDataFrame([("P1", t), ("P2", t), ("P3", None), ("P4", t)],
                               "weighted_priority string, scan_time timestamp")
    out = scoring.remediation_due(df).collect()
    as_of = datetime(2026, 10, 1)
    assert [r["due_at"] for r in out] == [t + timedelta(hours=24), t + timedelta(days=7),
                                         as_of + timedelta(days=30), None]


def test_report_flags(spark):
    df = spark.createDataFrame([("VERIFIED", "P1"), ("UNVERIFIED", "P2"), ("REPRODUCED", "P3"),
                                ("WAITING", "P4"), (None, None)], "agent_status string, priority string")
    out = triage.report_table(df).collect()
    assert [r["is_verified"] for r in out] == [True, True, False, False, False]
    assert [r["highlight"] for r in out] == ["critical", "high", "medium", None, None]


@pytest.mark.parametrize("name,desc,scanner,cve,route,hint", [
    ("Exposed Git Folder", None, "ZAP", None, "known_issue", None),
    ("Old Library", "see CVE-2099-1234", "OpenVAS", None, "known_issue", None),
    ("Anything", None, "OpenVAS", "CVE-2099-1", "known_issue", None),
    ("SQL Injection", None, "ZAP", None, "injection_cms", None),
    ("Cookie Without Flag", None, "ZAP", None, "web_logic", None),
    ("Cookie Without Flag", None, "OpenVAS", None, "fallback", None),
    ("Weak SSH Algorithm", None, "OpenVAS", None, "infrastructure", None),
    ("Open Redis", None, "OpenVAS", None, "protocol", 6379),
    ("MongoDB Unauthenticated", None, "OpenVAS", None, "protocol", 27017),
    ("Monthly report", None, "OpenVAS", None, "fallback", None),
])
def test_verification_route(spark, name, desc, scanner, cve, route, hint):
    df = spark.createDataFrame([(name, desc, scanner, cve)],
                               "finding_name string, description string, scanner string, cve string")
    r = triage.verification_route(df).first()
    assert (r["route"], r["port_hint"]) == (route, hint)
