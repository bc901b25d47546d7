"""The distributed jobs agree with the plain-Python statement, row by row,
on hand-built odd inputs and on the smallest landed dataset."""

import decimal
import os
from datetime import timezone

import pyarrow.parquet as pq
import pytest

import bruteforce as B
from scanfold.plans import jobs

KEY = ("scanner", "report_id", "pos1", "pos2", "pos3")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if hasattr(v, "year") and hasattr(v, "tzinfo"):
        return v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v.astimezone(timezone.utc)
    return v


def assert_same(spark_rows, bf_rows, cols, key=KEY):
    got = {tuple(_norm(r[k]) for k in key): {c: _norm(r[c]) for c in cols} for r in spark_rows}
    want = {tuple(_norm(r[k]) for k in key): {c: _norm(r.get(c)) for c in cols} for r in bf_rows}
    assert len(got) == len(spark_rows), "duplicate keys in the job's result"
    assert set(got) == set(want)
    bad = [k for k in got if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]


def _load(d):
    return dict(
        web=pq.read_table(f"{d}/web_scan_files.parquet").to_pylist(),
        host=pq.read_table(f"{d}/host_scan_files.parquet").to_pylist(),
        rules=[B.norm_rule(r) for r in pq.read_table(f"{d}/mapping_rules.parquet").to_pylist()],
        verdicts=pq.read_table(f"{d}/agent_verdicts.parquet").to_pylist())


def _dirs():
    base = os.environ["TEST_DATA_DIR"]
    out = ["golden", f"{base}/sf0.001"]
    if os.path.isdir(f"{base}/odd"):
        out.append(f"{base}/odd")
    return out


@pytest.fixture(scope="module", params=_dirs())
def dataset(request, golden_dir):
    d = golden_dir if request.param == "golden" else request.param
    return d, _load(d)


def test_web_and_host_rows(spark, dataset):
    d, t = dataset
    web = B.web_rows(t["web"])
    cols = ["run_id", "asset", "url_or_port", "finding_name", "severity", "cwe", "plugin_id", "description",
            "evidence", "solution"]
    assert_same([r.asDict() | {"scanner": "ZAP"} for r in jobs.web_findings(spark, d).collect()], web, cols)
    host, rejects = B.host_rows(t["host"])
    hcols = ["run_id", "scan_time", "asset", "url_or_port", "finding_name", "severity", "cvss", "cve", "cwe",
             "description", "evidence_solution"]
    assert_same([r.asDict() for r in jobs.host_findings(spark, d).collect()], host, hcols)
    web_rej = [("web", f["report_id"], None, "invalid_document") for f in t["web"] if B.parse_web(f["body"]) is None]
    want = [dict(source=a, report_id=b, result_pos=c, reason=e) for a, b, c, e in web_rej + rejects]
    assert_same([r.asDict() for r in jobs.rejected_inputs(spark, d).collect()], want, ["reason"],
                key=("source", "report_id", "result_pos"))


def test_dedup_mapping_scoring_rank(spark, dataset):
    d, t = dataset
    web = B.web_rows(t["web"])
    host, _ = B.host_rows(t["host"])
    wd = B.dedup_web(web)
    assert_same([r.asDict() | {"scanner": "ZAP"} for r in jobs.dedup_web(spark, d).collect()], wd,
                ["run_id", "finding_name", "severity", "asset", "url_or_port"])
    merged = B.dedup_merged(wd + host)
    mapped = B.apply_rules(merged, t["rules"])
    cols = ["rule_id", "attack_tactic", "attack_technique_id", "attack_technique_name", "attack_confidence",
            "mapping_method", "reason", "needs_review"]
    assert_same([r.asDict() for r in jobs.attack_mapping(spark, d).collect()], mapped, cols)
    per_id = B.apply_rules(merged, t["rules"], per_id=True)
    assert_same([r.asDict() for r in jobs.attack_mapping_per_id(spark, d).collect()], per_id,
                ["rule_id", "attack_confidence", "needs_review"])
    ranked = B.ranked(B.score_rows(mapped))
    assert_same([r.asDict() for r in jobs.ranked_findings(spark, d).collect()], ranked,
                ["priority", "risk_score", "rank"])


def test_rule_matches(spark, dataset):
    d, t = dataset
    web = B.web_rows(t["web"])
    host, _ = B.host_rows(t["host"])
    merged = B.dedup_merged(B.dedup_web(web) + host)
    for kind, job in (("finding_name", jobs.match_name), ("cwe", jobs.match_cwe)):
        want = [dict(r, rule_id=rule["rule_id"]) for r in merged for rule in t["rules"]
                if rule["match_type"] == kind and B.rule_matches(rule, r)]
        assert_same([x.asDict() for x in job(spark, d).collect()], want, [], key=(*KEY, "rule_id"))
    want = [dict(r, rule_id=rule["rule_id"]) for r in merged for rule in t["rules"]
            if rule["match_type"] == "cve" and B.rule_matches(rule, r)]
    got = jobs.match_cve_prefix(spark, d).collect() + jobs.match_cve_regex(spark, d).collect()
    assert_same([x.asDict() for x in got], want, [], key=(*KEY, "rule_id"))


def test_verdicts(spark, dataset):
    d, t = dataset
    want = list(B.latest_verdicts(t["verdicts"]).values())
    vkey = ("run_id", "scanner", "asset", "url_or_port", "finding_name")
    cols = ["verdict_id", "checked_at", "agent_status", "agent_command", "agent_evidence"]
    assert_same([r.asDict() for r in jobs.record_verdicts(spark, d).collect()], want, cols, key=vkey)
