"""Trends, lifecycles, exposure, quarantine shares and export rows on made-up findings."""

from datetime import date, datetime
from decimal import Decimal

from scanfold.operators import history as H
from scanfold.operators.triage import reuse_verdicts

DAYS = [datetime(2026, 3, d, 23, 30) for d in (1, 2, 3, 4)]


def runs(spark):
    rows = [(f"r{i}", t, t) for i, t in enumerate(DAYS)] + [("r0", DAYS[0], DAYS[0]), ("open", DAYS[3], None)]
    return spark.createDataFrame(rows, "run_id string, started_at timestamp, finished_at timestamp")


def test_quarantine_shares(spark):
    rejects = spark.createDataFrame([("r0", "host", 1, "invalid_severity"), ("r0", "host", 1, "invalid_severity"), ("r0", "web", 1, "invalid_document"),
                                     (None, "web", 9, "invalid_document")], "run_id string, source string, report_id long, reason string")
    files = spark.createDataFrame([("r0", "host")] * 4 + [("r0", "web"), (None, "web"), (None, "web"), ("r1", "web")], "run_id string, source string")
    assert {tuple(r) for r in H.quarantine_summary(rejects, files).collect()} == {
        ("r0", "host", "invalid_severity", 2, 1, 4, 0.25), ("r0", "web", "invalid_document", 1, 1, 1, 1.0), (None, "web", "invalid_document", 1, 1, 2, 0.5)}


def test_technique_trend_shows_zeros(spark):
    found = spark.createDataFrame([("r0", "T1"), ("r0", "T1"), ("r0", "T2"), ("r1", None), ("r2", "T2"), ("open", "T3")], "run_id string, attack_technique_id string")
    rows = {tuple(r) for r in H.technique_trend(H.technique_counts(found, runs(spark))).collect()}
    assert rows == {("T1", date(2026, 3, 1), 2, 1), ("T1", date(2026, 3, 2), 0, 1), ("T1", date(2026, 3, 3), 0, 1),
                    ("T2", date(2026, 3, 1), 1, 1), ("T2", date(2026, 3, 2), 0, 1), ("T2", date(2026, 3, 3), 1, 1)}


def test_lifecycle_counts_returns(spark):
    seen = [("OpenVAS", "a", "22/tcp", "back", r) for r in ("r0", "r0", "r2", "open")] + [("OpenVAS", "a", "22/tcp", "always", f"r{i}") for i in range(4)]
    seen += [("ZAP", None, "http://x/1", "page", "r0"), ("ZAP", None, "http://x/2", "page", "r3")]
    table = spark.createDataFrame(seen, "scanner string, asset string, url_or_port string, finding_name string, run_id string")
    assert {tuple(r) for r in H.finding_lifecycle(table, runs(spark)).collect()} == {
        ("OpenVAS", "a", "22/tcp", "back", "r0", "r2", 2, 1, "gone"), ("OpenVAS", "a", "22/tcp", "always", "r0", "r3", 4, 0, "open"),
        ("ZAP", None, None, "page", "r0", "r3", 2, 0, "open")}


def test_cve_exposure_reads_each_id_once(spark):
    rows = [("a", "r0", Decimal("5.0"), "CVE-2099-1, cve-2099-1,,CVE-2099-2"), ("a", "open", None, "cve-2099-2"), (None, "gone", None, "CVE-2099-1"), ("a", "r1", None, None)]
    table = spark.createDataFrame(rows, "asset string, run_id string, cvss decimal(3,1), cve string")
    assert {tuple(r) for r in H.cve_exposure(table, runs(spark)).collect()} == {
        ("CVE-2099-1", "a", 1, 1, Decimal("5.0"), DAYS[0]), ("CVE-2099-2", "a", 2, 2, Decimal("5.0"), DAYS[3]), ("CVE-2099-1", None, 1, 1, None, None)}


def test_check_reliability_leaves_open_checks_out_of_the_share(spark):
    statuses = ["REPRODUCED", "CONFIRMED_PRESENT", "NOT_REPRODUCED", "CHECKED_NO_EXPLOIT", "ERROR", "WAITING"]
    table = spark.createDataFrame([("ZAP", "x", s) for s in statuses] + [("ZAP", None, "WAITING")], "scanner string, finding_name string, agent_status string")
    assert {tuple(r) for r in H.check_reliability(table).collect()} == {("ZAP", "x", 6, 2, 2, 1, 1, 0.5), ("ZAP", None, 1, 0, 0, 0, 1, None)}


def test_export_ports(spark):
    texts = {"https://h.example/a:1": 443, "HTTP://h.example": 80, "http://u@h.example:8080/x": 8080, "https://[::1]:8443": 8443, "http://h:70000": None, "ftp://h": None, None: None}
    rows = [("ZAP", i, t) for i, t in enumerate(texts)] + [("OpenVAS", 90, "443/tcp"), ("OpenVAS", 91, "general/tcp")]
    table = spark.createDataFrame(rows, "scanner string, pos1 int, url_or_port string")
    found = {r.pos1: r.port for r in table.select("pos1", H._port().alias("port")).collect()}
    assert found == dict(enumerate(texts.values())) | {90: 443, 91: None}


def test_tickets_follow_a_problem(spark):
    """Actions of a problem seen in scans 0 and 2 of four, and of one that is always there."""
    seen = [("OpenVAS", "a", "22/tcp", "back", r, p) for r, p in (("r0", "P3"), ("r0", "P1"), ("r2", "P2"), ("open", "P1"))]
    seen += [("OpenVAS", "a", "22/tcp", "always", f"r{i}", "P4") for i in range(4)] + [("ZAP", None, "http://x/1", "page", "r3", "P2")]
    table = spark.createDataFrame(seen, "scanner string, asset string, url_or_port string, finding_name string, run_id string, priority string")
    actions = H.ticket_actions(table, runs(spark))
    assert {tuple(r)[3:] for r in actions.collect()} == {
        ("back", "r0", DAYS[0], "open", "P1"), ("back", "r1", DAYS[1], "close", None), ("back", "r2", DAYS[2], "reopen", "P2"), ("back", "r3", DAYS[3], "close", None),
        ("always", "r0", DAYS[0], "open", "P4"), ("page", "r3", DAYS[3], "open", "P2")}
    # The first ended exactly by its deadline, the second in time, the third's deadline of a week isn't over.
    month = date(2026, 3, 1)
    assert {tuple(r) for r in H.sla_report(actions, datetime(2026, 3, 5)).collect()} == {("P1", month, 1, 1, 0, 0, 0, 1.0), ("P2", month, 2, 1, 0, 0, 1, 1.0)}
    assert {tuple(r)[5] for r in H.sla_report(actions, datetime(2026, 3, 12)).collect() if r.tier == "P2"} == {1}


def test_known_results_of_other_runs(spark):
    key = "run_id string, scanner string, asset string, url_or_port string, finding_name string"
    waiting = spark.createDataFrame([("r9", "ZAP", "a", "u", "x"), ("r9", "ZAP", "a", None, "x"), ("r9", "ZAP", "A", "u", "x")], key)
    results = [(1, "r1", "u", DAYS[0], " reproduced ", "old"), (2, "r2", "u", DAYS[1], "NOT_REPRODUCED", "new"), (3, "r3", "u", DAYS[2], "ERROR", None),
               (4, "r4", "u", DAYS[3], "PENDING", None), (5, "r5", None, DAYS[3], "REPRODUCED", None)]
    verdicts = spark.createDataFrame([(run, "ZAP", "a", url, "x", i, at, status, None, evidence) for i, run, url, at, status, evidence in results],
                                     f"{key}, verdict_id long, checked_at timestamp, agent_status string, agent_command string, agent_evidence string")
    found = {(r.asset, r.url_or_port): (r.known_status, r.known_run_id, r.known_verdict_id, r.known_evidence) for r in reuse_verdicts(waiting, verdicts).collect()}
    assert found == {("a", "u"): ("NOT_REPRODUCED", "r2", 2, "new"), ("a", None): (None,) * 4, ("A", "u"): (None,) * 4}
