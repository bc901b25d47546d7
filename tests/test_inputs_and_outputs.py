"""Report folders, odd documents and patterns, edited weights, coverage and results kept between sessions.

All rows and documents are made up for the tests.
"""

import hashlib
import re
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

import builders
from scanfold.operators.rules import compile_rules, to_java_regex
from scanfold.operators.scoring import RiskWeights, read_weights
from scanfold.plans import jobs
from scanfold.plans.workspace import current_version, results_dir
from scanfold.schemas import HOST_DOCUMENT, INPUT_TABLES
from scanfold.sources import host_xml, report_folder
from scanfold.sources.host_xml import PIECE_CHARS, parsed_batches, read_documents
from scanfold.sources.report_folder import land_report_folder
from scanfold.sources.reports import DEFAULT_AS_OF, host_documents, parse_web_reports
from scanfold.sources.rule_file import FIELDS, read_rules


def by_place(rows, *columns):
    return {(r.report_id, r.pos1, r.pos2): tuple(r[c] for c in columns) for r in rows}


def test_web_body_is_one_json_object(spark):
    valid = ['{}', ' \n{"site": null}\n', '{"site": [{"@name": "a", "alerts": ""}]}', '{"site": {"@name": "a"}}']
    invalid = ['{} x', '{} {}', '{},{}', '{}]', "{'site': []}", '[{}]', '{}], "x": [{}', 'null', '3', '', ' ', '{"site": [', None]
    files = spark.createDataFrame(list(enumerate(valid + invalid)), "report_id int, body string")
    found = {r.report_id: r for r in parse_web_reports(files).collect()}
    assert [found[i].is_valid for i in range(len(found))] == [True] * len(valid) + [False] * len(invalid)
    assert found[2].doc.site[0]["@name"] == "a" and found[2].doc.site[0].alerts is None


@pytest.mark.parametrize("pattern", ["[[]x", "a{,3}b$", "[a&&b]+$", r"[]\]]x", r"[^]&]\[", r"(?P<q>x)[\[&](?P=q)", r"a\Z", r"\{,3}", r"(?#web)b(?#a \(note)$", r"[(?#]x"])
def test_patterns_mean_the_same_in_java(spark, pattern):
    texts = ["[x", "x", "aaab", "aaaab", "b", "&", "ab&", "]x", "a[", "&[", "][", "x[x", "x&x", "a", "a\n", "{,3}", ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string").filter(F.col("t").rlike(to_java_regex(pattern))).collect()
    assert [r.t for r in found] == [t for t in texts if re.search(pattern, t)]


def test_rules_match_by_patterns_that_java_lacks(spark):
    """Conditionals run in Python; a pattern that no dialect knows never matches."""
    patterns = {1: ("finding_name", r"^(<)?xss(?(1)>|$)"), 2: ("finding_name", "(?#note)XSS"), 3: ("finding_name", "(?(9)a|b"), 4: ("cve", r"/(c)?ve(?(1)-1|-2)/")}
    rules = spark.createDataFrame([(i, kind, p, "T", None, None, None, None) for i, (kind, p) in patterns.items()], INPUT_TABLES["mapping_rules"])
    rows = [("<XSS>", "CVE-1"), ("xss", "ve-2, CVE-1"), ("<xss", "x, CVE-1"), (None, None)]
    table = spark.createDataFrame(rows, "finding_name string, cve string").withColumn("cwe", F.lit(None).cast("string"))
    matcher = compile_rules(spark, rules)
    found = {r.finding_name: r.ids for r in table.select("finding_name", matcher.matched_ids(matcher.rules).alias("ids")).collect()}
    assert found == {"<XSS>": [1, 2, 4], "xss": [1, 2, 4], "<xss": [2], None: []}
    each = table.select("finding_name", matcher.matched_ids(matcher.of_type("cve_regex"), per_id=True).alias("ids")).collect()
    assert {r.finding_name: r.ids for r in each} == {"<XSS>": [4], "xss": [4], "<xss": [4], None: []}


ISO_TIMES = {
    "2026-02-03T04:05:06Z": (3, 4, 5, 6), "2026-02-03T04:05Z": (3, 4, 5, 0), "20260203T040506Z": (3, 4, 5, 6), "2026-02-03": (3, 0, 0, 0),
    " 2026-02-03T04:05:06+02:00\n": (3, 2, 5, 6), "2026-02-03 04:05:06.000": (3, 4, 5, 6), "2026-02-03T04:05": (3, 4, 5, 0),
    "10:30:00": None, "2026-02-30": None, "2026-02-03x04:05": None, "yesterday": None, "": None, "0001-01-01T00:00:00+02:00": None}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_scan_times_are_iso_8601_in_utc(spark, zone):
    bodies = [f"<r><x><scan_start>{text}</scan_start></x></r>" for text in ISO_TIMES]
    files = spark.createDataFrame([(i, "r", "f", body) for i, body in enumerate(bodies)], "report_id int, run_id string, file_path string, body string")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = {r.report_id: r.s for r in host_documents(files).select("report_id", F.unix_seconds("scan_time").alias("s")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    times = [datetime(2026, 2, *t, tzinfo=timezone.utc) if t else DEFAULT_AS_OF for t in ISO_TIMES.values()]
    assert found == {i: int(t.timestamp()) for i, t in enumerate(times)}


def test_rules_file(spark, golden_dir, tmp_path):
    rules = [{k: v for k, v in zip(FIELDS, (r[1], r[2], r[3], r[4], r[5], r[6], r[7])) if v is not None} for r in builders.RULES]
    write = lambda text: str((tmp_path / "rules.yml").write_text(text) and tmp_path / "rules.yml")
    columns = ("old_tactic", "old_technique_id", "old_confidence", "new_tactic", "new_technique_id", "new_confidence", "new_entry")
    same = by_place(jobs.remap_with_rules(spark, golden_dir, write(yaml.safe_dump({"rules": rules, "version": 3}))).collect(), *columns)
    assert len(same) == 13 and all(row[:3] == row[3:6] for row in same.values()) and same[0, 0, 1][6] == 11
    edited = write("rules:\n- match_type: cwe\n  pattern: 1004\n  technique_id: T1\n  confidence: 0.60\n- {match_type: finding_name, tactic: ~}\n")
    found = by_place(jobs.remap_with_rules(spark, golden_dir, edited).collect(), *columns[3:])
    assert found[0, 0, 1] == ("Unknown", "T1", 0.6, 1) and found[0, 0, 0] == ("Unknown", None, 0.5, 2)  # an absent pattern is empty and matches
    for text in ("", "rules: []", "rules: {a: 1}", "- a", "rules: [x]", "rules: [{pattern: [a]}]", "rules: ["):
        with pytest.raises(ValueError):
            read_rules(spark, write(text + "\n"))
    with pytest.raises(AnalysisException):
        read_rules(spark, str(tmp_path / "missing.yml"))


def test_folder_of_reports(spark, tmp_path):
    files = {("run_id=a%2Fb+c", "1.json"): b'{"site":\r\n[]}', ("run_id=a%2Fb+c", "1.xml"): b"", ("run_id=r", "22.xml"): "<r>é</r>".encode(),
             ("run_id=r", "notes.txt"): b"x", ("run_id=r", "notes.json"): b"x"}
    for (folder, name), body in files.items():
        (tmp_path / "in" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / folder / name).write_bytes(body)
    table = land_report_folder(spark, str(tmp_path / "in"), str(tmp_path / "landed"))
    found = {(r.source, r.report_id): (r.run_id, r.size_bytes, r.content_sha256, r.body.encode()) for r in table.collect()}
    expect = lambda run, body: (run, len(body), hashlib.sha256(body).hexdigest(), body)
    assert found == {("web", 1): expect("a/b c", b'{"site":\r\n[]}'), ("host", 1): expect("a/b c", b""),
                     ("host", 22): expect("r", "<r>é</r>".encode())}


def test_many_small_reports_are_shared_among_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(report_folder, "TASK_FILES", 10)
    (tmp_path / "run_id=r").mkdir()
    for i in range(40):
        (tmp_path / f"run_id=r/{i}.json").write_text("{}" * (i % 3))
    files = report_folder.read_report_folder(spark, str(tmp_path))
    in_tasks = [r["count"] for r in files.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_tasks) == 40 and max(in_tasks) <= 10
    # A store that only Spark reads gives the same rows.
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.reports.link./in", f"file://{tmp_path}")
    shown = lambda df: sorted(df.select("source", "report_id", "run_id", "size_bytes", "content_sha256", "body").collect())
    assert shown(report_folder.read_report_folder(spark, "viewfs://reports/in")) == shown(files)


def test_parsed_host_reports_are_let_go():
    held = []

    def arriving():
        for _ in range(4):
            held.append(pa.total_allocated_bytes())
            yield pa.RecordBatch.from_pydict({"report_id": [1, 2], "body": ["<r>" + " " * 5_000_000 + "</r>", "<r>"]})

    valid = []
    for found in parsed_batches(arriving(), ["report_id"]):
        valid += found["is_valid"].to_pylist()
    assert valid == [True, False] * 4 and max(held) - held[0] < 1_000_000


def test_host_reports_arrive_in_small_batches(spark, monkeypatch):
    def sizes(batches, kept):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([True]), pa.nulls(1, arrow_fields[1].type), pa.nulls(1, arrow_fields[2].type)],
                                             names=["report_id", *arrow_fields.names])

    arrow_fields = to_arrow_schema(HOST_DOCUMENT)
    monkeypatch.setattr(host_xml, "parsed_batches", sizes)
    body = F.concat(F.lit("<r>"), F.repeat(F.lit(" "), 30_000), F.lit("</r>"))
    found = [r.report_id for r in read_documents(spark.range(1500, numPartitions=1).select(F.col("id").alias("report_id"), body.alias("body"))).collect()]
    assert sum(found) > 1500 * 30_000 and max(found) < 16_000_000


def test_long_host_reports_leave_the_parser_alone():
    report = "<report><results><result><host>h</host><description>{}</description></result></results></report>"
    lengths = [10, 3_000_000, 3_000_000, *[10] * 17]
    batch = pa.RecordBatch.from_pydict({"report_id": list(range(20)), "body": [report.format("a" * n) for n in lengths]})
    found = list(parsed_batches(iter([batch]), ["report_id"]))
    assert [b.num_rows for b in found] == [1, 1, 1, 16, 1]
    rows = pa.Table.from_batches(found).to_pylist()
    assert [(r["report_id"], len(r["results"][0]["description"])) for r in rows] == list(enumerate(lengths))


def test_host_reports_are_whole_after_arriving_in_pieces(spark):
    # Characters of one to four bytes, so that pieces end at every kind of place.
    texts = ["aé€😀\n" * n for n in (1, PIECE_CHARS // 5, PIECE_CHARS, 3 * PIECE_CHARS)]
    report = "<report><results><result><host>h</host><description>{}</description></result></results></report>"
    bodies = [report.format(t) for t in texts]
    broken = [None, "", "<r>", "</r>" + bodies[3], bodies[3][:-1], bodies[3] + "<r/>"]
    rows = [(i // 2, body) for i, body in enumerate([b for pair in zip(bodies + bodies[:2], broken) for b in pair])]
    files = spark.createDataFrame(rows, "report_id int, body string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = read_documents(files).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.report_id for r in found] == [i for i, _ in rows]
    assert [r.results and r.results[0].description for r in found] == [t for text in texts + texts[:2] for t in (text, None)]
    assert [r.is_valid for r in found] == [True, False] * 6


def test_stored_findings_are_listed_once(spark, golden_dir, monkeypatch):
    reader, opened = type(spark.read), []
    for name in ("load", "parquet"):
        plain = getattr(reader, name)
        monkeypatch.setattr(reader, name, lambda self, path, plain=plain: opened.append(path) or plain(self, path))
    assert jobs.process_reports(spark, golden_dir).count()
    assert len([path for path in opened if "/ingest" in path]) == 1


def test_rescoring_with_edited_weights(spark, golden_dir, tmp_path):
    columns = ("old_score", "old_priority", "new_score", "new_priority")
    found = by_place(jobs.rescore_with_weights(spark, golden_dir).collect(), *columns)
    assert found[0, 0, 0] == (Decimal("77.9"), "P1", Decimal("85.7"), "P1")  # exposure 1.1
    assert found[0, 0, 1] == (Decimal("47.5"), "P3", Decimal("60.0"), "P2")  # low severity 0.5, exposure 1.1
    assert found[4, 0, 2] == (Decimal("15.0"), "P4", Decimal("18.7"), "P4")  # no tactic 0.5, no asset 0.5, exposure 1.1
    (tmp_path / "weights.json").write_text('{"asset_criticality": {"SHOP.example": 1}, "priority_thresholds": {"P1": 91.9}}')
    found = by_place(jobs.rescore_with_weights(spark, golden_dir, str(tmp_path / "weights.json")).collect(), *columns)
    assert found[0, 0, 0] == (Decimal("77.9"), "P1", Decimal("91.2"), "P2")
    assert read_weights("") == read_weights("{}") == RiskWeights()


def test_scan_coverage(spark, golden_dir):
    found = {r.asset_host: (r.runs, r.last_scanned_at.isoformat()) for r in jobs.scan_coverage(spark, golden_dir).collect()}
    assert found == {"192.0.2.10": (1, "2026-03-01T00:00:00"), "shop.example": (1, "2026-03-01T00:00:00")}


def test_results_outlive_a_session(spark, golden_dir, tmp_path):
    state = lambda s: sorted(map(str, jobs.record_verdicts(s, golden_dir, str(tmp_path / "verdicts")).collect()))
    assert state(spark) == state(spark.newSession())
    for job, form in ((jobs.export_report, "parquet"), (jobs.write_findings, "csv"), (jobs.siem_export, "parquet")):
        folder = tmp_path / job.__name__
        job(spark, golden_dir, str(folder))
        rows = job(spark.newSession(), golden_dir, str(folder)).count()
        version = current_version(spark, str(folder))
        assert spark.read.format(form).option("header", True).load(version).count() == rows == 13
        assert {p.name for p in folder.iterdir()} == {"versions", version.rsplit("/", 1)[1]}  # the first one is gone


def test_results_have_a_fixed_place(spark):
    assert results_dir(spark, "x") == results_dir(spark.newSession(), "x")


def test_findings_take_their_latest_verdict(spark, golden_dir):
    found = by_place(jobs.apply_verdicts(spark, golden_dir).collect(), "agent_status", "agent_command", "verdict_id")
    checked = {place: verdict for place, verdict in found.items() if verdict[0] != "WAITING"}
    assert len(found) == 13 and checked == {(0, 0, 0): ("REPRODUCED", "curl", 1), (1000, 1, -1): ("CHECKED_NO_EXPLOIT", None, 5)}


def test_report_order_queue_and_techniques(spark, golden_dir):
    ranks = sorted((r.rank, r.report_id, r.pos1, r.pos2) for r in jobs.report_order(spark, golden_dir).collect())
    assert ranks[:7] == [(1, 1000, 0, -1), (2, 0, 0, 0), (3, 0, 0, 3), (4, 1000, 3, -1), (5, 1001, 1, -1), (6, 1000, 1, -1), (7, 0, 0, 1)]
    queue = jobs.validation_queue(spark, golden_dir)
    assert queue.columns[:7] == ["priority", "risk_score", "severity", "finding_name", "agent_status", "agent_command", "agent_evidence"]
    assert {r.agent_status for r in queue.collect()} == {"WAITING"}
    assert [(r["rank"], r.label, r.rows) for r in jobs.top_techniques(spark, golden_dir).orderBy("rank").collect()] == [
        (1, "T9001 - Script Injection", 2), (2, "T9005 - Interpreter", 1), (3, "T9003 - Known Flaw", 1), (4, "T9010 - Cookie Theft", 1)]
