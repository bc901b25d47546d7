"""Golden run: two small reports with outputs derived by hand."""

import tempfile
from datetime import datetime, timezone
from decimal import Decimal

import pytest

import builders
from scanfold.plans import jobs

UTC = timezone.utc


@pytest.fixture(scope="module")
def golden_only(spark):
    d = tempfile.mkdtemp(prefix="scanfold-golden-only-")
    builders.write_dataset(spark, d, extra=False)
    return d


def by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_stage_counts(spark, golden_only):
    got = {r["stage"]: r["rows"] for r in jobs.stage_counts(spark, golden_only).collect()}
    assert got == {"web_rows": 6, "web_dedup": 5, "host_rows": 5, "union": 10, "merged": 8}


def test_web_values(spark, golden_only):
    rows = by_key(jobs.web_findings(spark, golden_only), "pos1", "pos2", "pos3")
    xss = rows[(0, 0, 0)]
    assert xss["description"] == "<p>Input is echoed.</p>"
    assert xss["evidence"] == "POST q | x y"
    assert xss["severity"] == "High" and xss["cwe"] == "CWE-79" and xss["plugin_id"] == "40012"
    assert rows[(0, 0, 1)]["evidence"] == "GET  |"
    assert rows[(0, 1, 0)]["evidence"] == "GET  |"
    src = rows[(0, 3, -1)]
    assert src["url_or_port"] == "https://shop.example" and src["evidence"] is None
    assert src["severity"] == "High"
    unknown = rows[(1, 0, -1)]
    assert unknown["asset"] == "unknown" and unknown["finding_name"] == "Unknown Alert"
    assert unknown["cwe"] == "CWE--1" and unknown["severity"] == "Informational"
    assert (2, 0, -1) not in rows  # a site with no alerts gives no row


def test_host_values(spark, golden_only):
    rows = by_key(jobs.host_findings(spark, golden_only), "pos1")
    assert sorted(rows) == [(0,), (1,), (2,), (3,), (4,)]
    eol, ssh, ssh2, pw, unk = (rows[(i,)] for i in range(5))
    assert eol["severity"] == "Critical" and eol["cvss"] == Decimal("10.0")
    assert eol["description"] == " No longer  maintained." and eol["evidence_solution"] == "Upgrade."
    assert eol["url_or_port"] == "general/tcp" and eol["asset"] == "192.0.2.10"
    assert eol["scan_time"] == datetime(2024, 3, 1, 10, 0, tzinfo=UTC).replace(tzinfo=None) or \
        eol["scan_time"].replace(tzinfo=UTC) == datetime(2024, 3, 1, 10, 0, tzinfo=UTC)
    assert ssh["cve"] == "CVE-2099-0001,CVE-2099-0002" and ssh["cvss"] == Decimal("5.3")
    assert ssh["severity"] == "Medium" and ssh2["severity"] == "Critical"
    assert pw["cwe"] == "CWE-798" and pw["evidence_solution"] == "Rotate it." and pw["severity"] == "High"
    assert unk["finding_name"] == "Unknown" and unk["severity"] == "Log" and unk["cvss"] == Decimal("0.0")


def test_enriched_order_and_labels(spark, golden_only):
    ranked = jobs.process_reports(spark, golden_only).orderBy("rank").collect()
    got = [(r["finding_name"], r["rule_id"], r["risk_score"], r["priority"], r["needs_review"]) for r in ranked]
    assert got == [
        ("Operating System End of Life", 6, 10, "P1", True),
        ("Cross Site Scripting (Reflected)", 1, 8, "P1", False),
        ("Source Code Disclosure", 12, 8, "P1", True),
        ("Hardcoded Password", 1, 8, "P1", False),
        ("OpenSSH Multiple Flaws", 3, 5, "P2", False),
        ("Cookie No HttpOnly Flag", 11, 2, "P3", False),
        ("Unknown Alert", None, 0, "P4", True),
        ("Unknown", None, 0, "P4", True),
    ]
    assert [r["rank"] for r in ranked] == list(range(1, 9))
    first = ranked[1]
    assert first["attack_technique_id"] == "T9001" and first["attack_tactic"] == "Initial Access"
    src = ranked[2]
    assert src["attack_technique_id"] is None and src["attack_tactic"] == "Unknown"
    assert src["attack_confidence"] == 0.5


def test_per_id_mapping(spark, golden_only):
    rows = {r["pos1"]: r for r in jobs.attack_mapping_per_id(spark, golden_only).collect()
            if r["scanner"] == "OpenVAS"}
    assert rows[3]["rule_id"] == 7  # CWE-798 no longer matches CWE-79; the name rule wins
    assert rows[1]["rule_id"] == 3


def test_summaries(spark, golden_only):
    sev = {r["severity"]: (r["rows"], r["pct"]) for r in jobs.web_severity_distribution(spark, golden_only).collect()}
    assert sev == {"High": (2, 40.0), "Medium": (1, 20.0), "Low": (1, 20.0), "Informational": (1, 20.0)}
    assert jobs.asset_count(spark, golden_only).first()["assets"] == 2
    host = {r["severity"]: r["rows"] for r in jobs.host_severity_distribution(spark, golden_only).collect()}
    assert host == {"Critical": 2, "High": 1, "Medium": 1, "Low": 0, "Log": 1}
    assert jobs.findings_with_cve(spark, golden_only).first()["rows"] == 1
    pri = {r["priority"]: r["rows"] for r in jobs.priority_breakdown(spark, golden_only).collect()}
    assert pri == {"P1": 4, "P2": 1, "P3": 1, "P4": 2}
    bands = {r["band"]: r["rows"] for r in jobs.confidence_bands(spark, golden_only).collect()}
    assert bands == {"high": 2, "medium": 2, "low": 2, "zero": 2}
    cov = jobs.mapping_coverage(spark, golden_only).first()
    assert (cov["total"], cov["mapped"], cov["unmapped"]) == (8, 5, 3)


def test_top_lists_and_ties(spark, golden_only):
    tt = jobs.top_tactics_with_other(spark, golden_only, k=1).orderBy("rank").collect()
    # Initial Access and Unknown both have 3 rows; Initial Access's first row comes first.
    assert [(r["rank"], r["attack_tactic"], r["rows"], r["pct"]) for r in tt] == [
        (1, "Initial Access", 3, 37.5), (2, "Other", 5, None)]
    td = jobs.tactic_distribution(spark, golden_only).orderBy("rank").collect()
    # Ties follow ranked order: Execution's row ranks 1st, Credential Access's 6th.
    assert [(r["attack_tactic"], r["rows"], r["rank"]) for r in td] == [
        ("Initial Access", 3, 1), ("Unknown", 3, 2), ("Execution", 1, 3), ("Credential Access", 1, 4)]
    tf = jobs.top_finding_types(spark, golden_only).orderBy("rank").collect()
    assert tf[0]["finding_name"] == "Cookie No HttpOnly Flag" and tf[0]["rows"] == 2
    assert [r["finding_name"] for r in tf[1:]] == ["Cross Site Scripting (Reflected)", "Source Code Disclosure",
                                                   "Unknown Alert"]


def test_urgent_and_report(spark, golden_only):
    urgent = jobs.urgent_findings(spark, golden_only).orderBy("rank").collect()
    assert [r["name_short"] for r in urgent] == [
        "Operating System End of Life", "Cross Site Scripting (Reflected)", "Source Code Disclosure",
        "Hardcoded Password", "OpenSSH Multiple Flaws"]
    assert [r["rank"] for r in urgent] == [1, 2, 3, 4, 5]


def test_asset_risk_rollup_adds_up(spark, golden_dir, data_dir):
    """The rollup equals grouping the remediation rows by asset by hand."""
    import os
    from collections import defaultdict

    for d in (golden_dir, os.path.join(data_dir, "sf0.001")):
        due = jobs.remediation_due(spark, d).join(
            jobs.weighted_risk(spark, d), ["scanner", "report_id", "pos1", "pos2", "pos3"])
        assets = {(r["scanner"], r["report_id"], r["pos1"], r["pos2"], r["pos3"]): r["asset"]
                  for r in jobs.score_findings(spark, d).collect()}
        want = defaultdict(lambda: {"findings": 0, "p1": 0, "p2": 0, "p3": 0, "p4": 0,
                                    "max_weighted_score": None, "first_due_at": None})
        for r in due.collect():
            w = want[assets[(r["scanner"], r["report_id"], r["pos1"], r["pos2"], r["pos3"])]]
            w["findings"] += 1
            w[r["weighted_priority"].lower()] += 1
            if r["weighted_score"] is not None and (w["max_weighted_score"] is None
                                                    or r["weighted_score"] > w["max_weighted_score"]):
                w["max_weighted_score"] = r["weighted_score"]
            if r["due_at"] is not None and (w["first_due_at"] is None or r["due_at"] < w["first_due_at"]):
                w["first_due_at"] = r["due_at"]
        got = {r["asset"]: {k: r[k] for k in ("findings", "p1", "p2", "p3", "p4", "max_weighted_score",
                                              "first_due_at")}
               for r in jobs.asset_risk_rollup(spark, d).collect()}
        assert got == dict(want)


def test_late_files_against_plain_python(spark, data_dir):
    """Late files per finished run, counted by hand from the landed tables."""
    import os
    from collections import defaultdict

    import pyarrow.parquet as pq

    dirs = [os.path.join(data_dir, "sf0.001")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        dirs.append(os.path.join(data_dir, "odd"))
    for d in dirs:
        finished = {r["run_id"]: r["finished_at"] for r in pq.read_table(f"{d}/scan_runs.parquet").to_pylist()
                    if r["finished_at"] is not None}
        want = defaultdict(lambda: [0, 0, None])
        for table, web in (("web_scan_files", 1), ("host_scan_files", 0)):
            for f in pq.read_table(f"{d}/{table}.parquet", columns=["run_id", "received_at"]).to_pylist():
                end = finished.get(f["run_id"])
                if end is not None and f["received_at"] > end:
                    w = want[f["run_id"]]
                    w[0] += 1
                    w[1] += web
                    w[2] = f["received_at"] if w[2] is None else max(w[2], f["received_at"])
        got = {r["run_id"]: r for r in jobs.late_files(spark, d).collect()}
        assert set(got) == set(want)
        for run, (n, n_web, last) in want.items():
            r = got[run]
            assert (r["late_files"], r["late_web_files"]) == (n, n_web)
            assert r["last_received_at"].replace(tzinfo=timezone.utc) == last.astimezone(timezone.utc)
            assert r["hours_late"] == int((last - finished[run]).total_seconds() // 3600)


def _utc(t):
    t = t.to_pydatetime() if hasattr(t, "to_pydatetime") else t
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)


def test_verdict_conflicts_against_plain_python(spark, data_dir, golden_dir, tmp_path):
    """Disagreeing verdicts at one check time, grouped by hand from the verdict table."""
    import os
    from collections import defaultdict

    import pyarrow.parquet as pq

    # Made-up verdicts for the test: two keys checked twice at one time with
    # different statuses (one padded and lower case), an exact copy, an
    # invalid status and a key whose repeated verdicts agree.
    t1, t2 = datetime(2026, 3, 1, 10, 0), datetime(2026, 3, 2, 9, 30)
    made_up = [
        (1, "run-1", "ZAP", "a.example", "https://a.example/x", "XSS", t1, "REPRODUCED"),
        (2, "run-1", "ZAP", "a.example", "https://a.example/x", "XSS", t1, " not_reproduced "),
        (2, "run-1", "ZAP", "a.example", "https://a.example/x", "XSS", t1, " not_reproduced "),
        (3, "run-1", "ZAP", "a.example", "https://a.example/x", "XSS", t1, "PENDING"),
        (4, "run-2", "OpenVAS", "10.0.0.1", "22/tcp", "SSH", t2, "ERROR"),
        (5, "run-2", "OpenVAS", "10.0.0.1", "22/tcp", "SSH", t2, "CONFIRMED_PRESENT"),
        (6, "run-2", "OpenVAS", "10.0.0.2", "80/tcp", "HTTP", t2, "ERROR"),
        (7, "run-2", "OpenVAS", "10.0.0.2", "80/tcp", "HTTP", t2, "ERROR"),
    ]
    spark.createDataFrame(
        [(*r, None, None) for r in made_up],
        "verdict_id bigint, run_id string, scanner string, asset string, url_or_port string, "
        "finding_name string, checked_at timestamp, agent_status string, agent_command string, "
        "agent_evidence string").write.parquet(str(tmp_path / "agent_verdicts.parquet"))

    valid = {"CONFIRMED_PRESENT", "REPRODUCED", "CHECKED_NO_EXPLOIT", "NOT_REPRODUCED", "ERROR"}
    key_cols = ("run_id", "scanner", "asset", "url_or_port", "finding_name")
    dirs = [str(tmp_path), golden_dir, os.path.join(data_dir, "sf0.001")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        dirs.append(os.path.join(data_dir, "odd"))
    for d in dirs:
        groups = defaultdict(dict)
        for v in pq.read_table(f"{d}/agent_verdicts.parquet").to_pylist():
            status = (v["agent_status"] or "").strip().upper()
            if status in valid:
                groups[tuple(v[c] for c in key_cols) + (_utc(v["checked_at"]),)][v["verdict_id"]] = status
        want = {}
        for k, by_id in groups.items():
            if len(set(by_id.values())) > 1:
                kept = max(by_id)
                want[k] = (len(by_id), len(set(by_id.values())), kept, by_id[kept])
        got = {tuple(r[c] for c in key_cols) + (_utc(r["checked_at"]),):
               (r["verdicts"], r["statuses"], r["kept_verdict_id"], r["kept_status"])
               for r in jobs.verdict_conflicts(spark, d).collect()}
        assert got == want
        if d == str(tmp_path):
            assert sorted(v[2:] for v in got.values()) == [(2, "NOT_REPRODUCED"), (5, "CONFIRMED_PRESENT")]


def test_run_progress_against_plain_python(spark, data_dir, golden_dir):
    """Files per run counted by hand; findings per run from the merged table."""
    import os
    from collections import Counter

    import pyarrow.parquet as pq

    for d in (golden_dir, os.path.join(data_dir, "sf0.001")):
        runs = {r["run_id"]: r for r in pq.read_table(f"{d}/scan_runs.parquet").to_pylist()}
        web = Counter(r["run_id"] for r in pq.read_table(f"{d}/web_scan_files.parquet", columns=["run_id"]).to_pylist())
        host = Counter(r["run_id"] for r in pq.read_table(f"{d}/host_scan_files.parquet", columns=["run_id"]).to_pylist())
        found = Counter(r["run_id"] for r in jobs.dedup_findings(spark, d).select("run_id").collect())
        got = {r["run_id"]: r for r in jobs.run_progress(spark, d).collect()}
        assert set(got) == set(runs) | set(web) | set(host)
        for run, r in got.items():
            known = runs.get(run)
            assert r["target"] == (known["target"] if known else None)
            assert r["finished"] == bool(known and known["finished_at"] is not None)
            assert (r["web_files"], r["host_files"], r["findings"]) == (web[run], host[run], found[run])
        assert sum(r["findings"] for r in got.values()) == sum(found.values())
