"""Rule lists of several blocks, times without a zone and settled verdict conflicts, on made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from scanfold.operators import rules as R
from scanfold.operators.triage import VERDICT_KEY, verdict_conflicts
from scanfold.sources.reports import host_documents

RULES = "rule_id int, match_type string, pattern string, technique_id string, technique_name string, tactic string, confidence string, reason string"


def test_first_rule_wins_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(R, "BLOCK_RULES", 3)
    table = spark.createDataFrame([(i, "finding_name", f"name{i % 5}$", f"T{i}", "n", "t", "0.9f" if i == 4 else "0.9", None) for i in range(10)], RULES)
    findings = spark.createDataFrame([(f"name{i}", None, None) for i in range(6)], "finding_name string, cwe string, cve string")
    found = {r.finding_name: (r.rule_id, r.attack_confidence) for r in R.compile_rules(spark, table).apply(findings).collect()}
    assert found == {"name0": (0, 0.9), "name1": (1, 0.9), "name2": (2, 0.9), "name3": (3, 0.9), "name4": (4, 0.5), "name5": (None, 0.0)}


def test_scan_time_without_zone_is_utc_in_any_session(spark):
    body = "<report><report><scan_start>{}</scan_start><results/></report></report>"
    texts = ["2026-02-03T04:05:06", "2026-02-03T04:05:06Z", "2026-02-03T06:05:06+02:00", "2026-02-03"]
    files = spark.createDataFrame([(i, "r", "p", body.format(t)) for i, t in enumerate(texts)], "report_id long, run_id string, file_path string, body string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = [r.s for r in host_documents(files).orderBy("report_id").select(F.unix_seconds("scan_time").alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == [1770091506] * 3 + [1770076800]


def test_settled_conflicts_are_not_listed(spark):
    early, late = datetime(2026, 3, 1), datetime(2026, 3, 2)
    rows = [("settled", early, 1, "ERROR"), ("settled", early, 2, "REPRODUCED"), ("settled", late, 3, "REPRODUCED"),
            ("open", early, 4, "ERROR"), ("open", late, 5, "ERROR"), ("open", late, 6, "REPRODUCED")]
    table = spark.createDataFrame(rows, "run_id string, checked_at timestamp, verdict_id long, agent_status string")
    found = verdict_conflicts(table.withColumns({c: F.lit("x") for c in VERDICT_KEY if c != "run_id"})).collect()
    assert [(r.run_id, r.kept_verdict_id, r.kept_status) for r in found] == [("open", 6, "REPRODUCED")]


def test_host_results_at_any_depth(spark):
    one = "<result><host>{}<asset/>tail</host><nvt/><detection><results><result/></results></detection></result>"
    bodies = [f"<a><b><report><results>{one.format('x')}</results><x><scan_start>2026-02-03</scan_start></x>"
              f"<results>{one.format('')}</results></report></b></a>",
              f"<report><results>{one.format('x')}</results><report><results>{one.format('y')}</results></report></report>",
              "<report/> text", " ", None, "<report/>"]
    files = spark.createDataFrame([(i, "r", "p", b) for i, b in enumerate(bodies)], "report_id long, run_id string, file_path string, body string")
    found = {r.report_id: ([x.host.text for x in r.results], r.scan_time.isoformat()) for r in host_documents(files).collect()}
    assert found == {0: (["x", None], "2026-02-03T00:00:00"), 1: (["x", "y"], "2026-10-01T00:00:00"), 5: ([], "2026-10-01T00:00:00")}
