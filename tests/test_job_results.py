"""Results of single jobs over the small built dataset, stated row by row.

All reports, rules and verdicts are made up (see ``builders``).
"""

from datetime import datetime
from decimal import Decimal

import pytest

from scanfold.operators.scoring import score, severity_column
from scanfold.plans import jobs

EDGE, COOKIE, CODE, UNNAMED = (0, 0, 0), (0, 0, 1), (0, 0, 3), (0, 1, 0)
SYSTEM, SSH, SSH_AGAIN, PASSWORD, LOGGED = [(1000, i, -1) for i in range(5)]
REDIS, LOW = (1001, 1, -1), (1001, 3, -1)
ODD = [(4, 0, i) for i in range(3)]
MERGED = [EDGE, COOKIE, CODE, UNNAMED, SYSTEM, SSH, PASSWORD, LOGGED, REDIS, LOW, *ODD]


def by_place(df, *columns):
    """Each finding's values, a single one without a tuple."""
    rows = df.collect()
    found = {(r.report_id, r.pos1, r.pos2): r[columns[0]] if len(columns) == 1 else tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_host_results_as_read(spark, golden_dir):
    found = {(r.report_id, r.result_pos): (r.has_host, r.has_nvt, r.severity_text) for r in jobs.read_host_reports(spark, golden_dir).collect()}
    texts = ["10.0", "5.3", "9.8", "7.0", None]
    assert found == {(1000, i): (True, True, t) for i, t in enumerate(texts)} | {(1000, 5): (False, True, None)} | {
        (1001, i): (True, True, t) for i, t in enumerate(["n/a", " 8.95 ", "", "-1"])}
    valid = {(r.report_id, r.result_pos): r.asset for r in jobs.valid_host_results(spark, golden_dir).collect()}
    assert valid == {(1000, i): f"192.0.2.{10 + i // 3}" for i in range(5)} | {(1001, i): f"10.20.0.{15 + i // 3}" for i in range(4)}


def test_host_scores_and_references(spark, golden_dir):
    bands = {(r.report_id, r.pos1): (r.score, r.severity) for r in jobs.cvss_band(spark, golden_dir).collect()}
    assert bands == {(1000, 0): (10.0, "Critical"), (1000, 1): (5.3, "Medium"), (1000, 2): (9.8, "Critical"), (1000, 3): (7.0, "High"),
                     (1000, 4): (0.0, "Log"), (1001, 1): (8.95, "High"), (1001, 3): (-1.0, "Log")}
    rounded = {(r.report_id, r.pos1): r.cvss for r in jobs.cvss_score(spark, golden_dir).collect()}
    assert rounded == {place: Decimal("9.0" if value == 8.95 else str(value)) for place, (value, _) in bands.items()}
    ids = {(r.report_id, r.pos1): (r.cve, r.cwe) for r in jobs.reference_ids(spark, golden_dir).collect()}
    assert {place: pair for place, pair in ids.items() if any(pair)} == {
        (1000, 1): ("CVE-2099-0001,CVE-2099-0002", None), (1000, 3): (None, "CWE-798"), (1001, 0): (None, "CWE-79,CWE-79")}


def test_union_keeps_what_merging_drops(spark, golden_dir):
    union = by_place(jobs.union_findings(spark, golden_dir), "finding_name", "severity")
    merged = by_place(jobs.merge_findings(spark, golden_dir), "finding_name", "severity")
    assert set(merged) == set(MERGED) and merged.items() <= union.items()
    # The same problem again: with another severity, and twice on one port.
    assert {place: union[place] for place in union.keys() - merged.keys()} == {
        (0, 0, 2): ("Cookie No HttpOnly Flag", "Medium"), SSH_AGAIN: ("OpenSSH Multiple Flaws", "Critical")}


def test_mapped_findings(spark, golden_dir):
    mapped = by_place(jobs.map_findings(spark, golden_dir), "rule_id", "attack_tactic", "attack_technique_id", "attack_confidence", "needs_review")
    none = (None, "Unknown", None, 0.0, True)
    assert mapped == dict.fromkeys(MERGED, none) | {
        EDGE: (1, "Initial Access", "T9001", 0.95, False), COOKIE: (11, "Credential Access", "T9010", 0.88, False), CODE: (12, "Unknown", None, 0.5, True),
        SYSTEM: (6, "Execution", "T9005", 0.5, True), SSH: (3, "Initial Access", "T9003", 0.7, False), PASSWORD: (1, "Initial Access", "T9001", 0.95, False),
        ODD[2]: (12, "Unknown", None, 0.5, True)}
    unmapped = by_place(jobs.unmapped_default(spark, golden_dir), "attack_tactic", "mapping_method", "needs_review")
    assert unmapped == {place: ("Unknown", "rule_no_match", True) for place, labels in mapped.items() if labels == none}
    review = by_place(jobs.review_flag(spark, golden_dir), "attack_confidence", "needs_review")
    assert review == {place: labels[3:] for place, labels in mapped.items()}


def test_severity_source_and_spelling(spark, golden_dir):
    source = by_place(jobs.severity_column(spark, golden_dir), "source_severity")
    levels = {EDGE: "High", COOKIE: "Low", CODE: "High", UNNAMED: "Informational", SYSTEM: "Critical", SSH: "Medium", PASSWORD: "High", LOGGED: "Log",
              REDIS: "High", LOW: "Log"} | dict.fromkeys(ODD, "Informational")
    assert source == levels
    assert by_place(jobs.canonical_severity(spark, golden_dir), "source_severity", "severity_normalized") == {p: (s, s) for p, s in levels.items()}


@pytest.mark.parametrize("columns, expected", [
    (("severity", "risk"), ["high", None]), (("risk",), ["CRITICAL", "low"]), ((), ["Unknown", "Unknown"])])
def test_severity_falls_back_to_risk_then_unknown(spark, columns, expected):
    table = spark.createDataFrame([(1, "high", "CRITICAL"), (2, None, "low")], "i int, severity string, risk string").select("i", *columns)
    assert [r.source_severity for r in severity_column(table).orderBy("i").collect()] == expected
    tiers = {"high": "P1", "CRITICAL": "P1", "low": "P3"}
    assert [r.priority for r in score(table).orderBy("i").collect()] == [tiers.get(text, "P4") for text in expected]


def test_summaries(spark, golden_dir):
    sections = lambda df: {(r.section, r.label): (r["rank"], r.rows) for r in df.collect()}
    assert sections(jobs.host_parse_summary(spark, golden_dir)) == {
        ("stage", "parsed"): (None, 7), ("cve", "with_cve"): (None, 1),
        **{("severity", level): (None, n) for level, n in {"Critical": 2, "High": 2, "Medium": 1, "Low": 0, "Log": 2}.items()}}
    assert sections(jobs.enriched_stats(spark, golden_dir)) == {
        **{("priority", f"P{i}"): (None, n) for i, n in enumerate([5, 1, 1, 6], 1)}, ("urgent", "urgent"): (None, 6),
        **{("tactics", name): (i, n) for i, (name, n) in enumerate({"Unknown": 8, "Initial Access": 3, "Execution": 1, "Credential Access": 1}.items(), 1)},
        **{("techniques", name): (i, n) for i, (name, n) in enumerate(
            {"T9001 - Script Injection": 2, "T9005 - Interpreter": 1, "T9003 - Known Flaw": 1, "T9010 - Cookie Theft": 1}.items(), 1)}}


def test_targets(spark, golden_dir):
    found = {r.asset: (r.target_url, r.target_host) for r in jobs.normalize_target(spark, golden_dir).collect()}
    plain = ["10.20.0.15", "10.20.0.16", "192.0.2.10", "192.0.2.11", "unknown"]
    assert found == {a: (f"http://{a}", a) for a in plain} | {f"https://{a}": (f"https://{a}", a) for a in ("odd.example", "shop.example")}


def test_queue_and_report(spark, golden_dir):
    queue = by_place(jobs.build_validation_queue(spark, golden_dir), "agent_status", "route", "port_hint")
    assert queue == dict.fromkeys(MERGED, ("WAITING", "fallback", None)) | {
        COOKIE: ("WAITING", "web_logic", None), SSH: ("WAITING", "known_issue", None), REDIS: ("WAITING", "protocol", 6379)}
    report = by_place(jobs.report_table(spark, golden_dir), "agent_status", "highlight", "is_verified")
    marks = dict.fromkeys([EDGE, CODE, SYSTEM, PASSWORD, REDIS], "critical") | {SSH: "high", COOKIE: "medium"}
    assert report == {p: ({EDGE: "REPRODUCED", SSH: "CHECKED_NO_EXPLOIT"}.get(p, "WAITING"), marks.get(p), False) for p in MERGED}


def test_front_columns_and_csv(spark, golden_dir):
    front = jobs.front_columns(spark, golden_dir)
    assert front.columns[:5] == ["priority", "risk_score", "severity", "finding_name", "scanner"]
    read = by_place(jobs.read_findings_csv(spark, golden_dir), "priority", "risk_score", "asset", "finding_name")
    assert read == by_place(front, "priority", "risk_score", "asset", "finding_name") and read[ODD[1]][3] == "  Padded Name "


def test_overdue_findings(spark, golden_dir):
    late = {SYSTEM: ("P3", datetime(2024, 3, 31, 10), "WAITING", 21926), SSH: ("P2", datetime(2024, 3, 8, 10), "CHECKED_NO_EXPLOIT", 22478),
            PASSWORD: ("P1", datetime(2024, 3, 2, 10), "WAITING", 22622)}
    columns = ("weighted_priority", "due_at", "agent_status", "overdue_hours")
    assert by_place(jobs.overdue_findings(spark, golden_dir), *columns) == late
    # A deadline that ends right now isn't over yet. Web findings count from the time asked for.
    assert by_place(jobs.overdue_findings(spark, golden_dir, datetime(2024, 3, 8, 10)), *columns) == {PASSWORD: (*late[PASSWORD][:3], 144)}


def test_refreshed_register(spark, golden_dir, tmp_path):
    found = {r.asset_host: tuple(r)[1:] for r in jobs.refresh_asset_register(spark, golden_dir, str(tmp_path)).collect()}
    new = (True, None, None, None, datetime(2026, 10, 1))
    assert found == dict.fromkeys(["10.20.0.15", "10.20.0.16", "192.0.2.11", "empty.example", "odd.example"], new) | {
        "192.0.2.10": (False, Decimal("1.00"), "internet_facing", None, datetime(2026, 1, 1)),
        "shop.example": (False, Decimal("0.30"), " Internal", "web", datetime(2026, 1, 1))}


def test_planned_checks(spark, golden_dir):
    found = {(r.target_host, r.wave): (r.finding_name, r.findings) for r in jobs.plan_checks(spark, golden_dir).collect()}
    assert found == {
        ("shop.example", 1): ("Source Code Disclosure", 1), ("shop.example", 2): ("Cookie No HttpOnly Flag", 1),
        ("odd.example", 1): ("Unknown Alert", 1), ("odd.example", 2): ("  Padded Name ", 1), ("odd.example", 3): ("Info Leak", 1),
        ("192.0.2.10", 1): ("Operating System End of Life", 1), ("192.0.2.11", 1): ("Hardcoded Password", 1), ("192.0.2.11", 2): ("Unknown", 1),
        ("10.20.0.15", 1): ("Redis Unknown Service", 1), ("10.20.0.16", 1): ("Low One", 1), ("unknown", 1): ("Unknown Alert", 1)}
