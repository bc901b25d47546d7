"""Sinks and state: CSV round trip, verdict store, streams, incremental runs."""

import tempfile
import time
from datetime import datetime

from pyspark.sql import functions as F

import builders
from scanfold.operators.triage import latest_verdicts
from scanfold.plans import incremental, jobs
from scanfold.plans.stages import Sources
from scanfold.plans.verdict_store import read_verdict_state, record_verdict_batch
from scanfold.sources import csv_exchange
from scanfold.streaming import report_stream, urgent_alerts, verdict_stream


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_csv_round_trip(spark):
    # Made-up text with separators, quotes, CR/LF, padding and values a guesser would change.
    data = [(1, 'a,b "quoted"\r\nnext', "  padded  ", "10038", 8, datetime(2026, 1, 2, 3, 4, 5, 678901)),
            (2, None, "N/A", "", 0, None),
            (3, "ünïcödé\ttab", "None", "0010", -1, datetime(2026, 2, 1))]
    df = spark.createDataFrame(data, "id bigint, txt string, name string, plugin string, score int, ts timestamp")
    path = tempfile.mkdtemp(prefix="scanfold-csv-") + "/out"
    csv_exchange.write_csv(df, path)
    csv_exchange.write_csv(df, path)  # a rerun overwrites
    back = csv_exchange.read_csv(spark, path, df.schema)
    assert back.columns == df.columns
    got = {r["id"]: r for r in back.collect()}
    assert len(got) == 3
    assert got[1]["txt"] == 'a,b "quoted"\r\nnext' and got[1]["name"] == "  padded  "
    assert got[1]["plugin"] == "10038" and got[1]["ts"] == datetime(2026, 1, 2, 3, 4, 5, 678901)
    assert got[2]["txt"] is None and got[2]["name"] == "N/A"
    assert got[3]["plugin"] == "0010" and got[3]["score"] == -1
    # Columns bind by header name, not position.
    swapped = tempfile.mkdtemp(prefix="scanfold-csv-") + "/swapped"
    csv_exchange.write_csv(df.select("score", "id", "name", "txt", "plugin", "ts"), swapped)
    again = csv_exchange.read_csv(spark, swapped, df.schema).select(*df.columns)
    assert _rows(again, "id", "score", "name") == _rows(back, "id", "score", "name")


def test_write_findings_equals_enriched(spark, golden_dir):
    written = jobs.write_findings(spark, golden_dir)
    want = jobs.score_findings(spark, golden_dir)
    cols = written.columns
    assert _rows(written, *cols) == _rows(want.select(*cols), *cols)


def test_verdict_store_is_idempotent_and_order_free(spark, golden_dir):
    v = Sources(spark, golden_dir).verdicts()
    want = _rows(latest_verdicts(v), "run_id", "finding_name", "verdict_id", "agent_status")
    store = tempfile.mkdtemp(prefix="scanfold-verdicts-") + "/state"
    late, early = v.filter("verdict_id >= 4"), v.filter("verdict_id < 4")
    record_verdict_batch(late, store)
    record_verdict_batch(early, store)
    record_verdict_batch(early, store)  # retried batch
    record_verdict_batch(v.filter("verdict_id = 1"), store)  # repeated delivery
    got = _rows(read_verdict_state(spark, store), "run_id", "finding_name", "verdict_id", "agent_status")
    assert got == want
    status = {(r[1], r[3]) for r in got}
    assert ("Cross Site Scripting (Reflected)", "REPRODUCED") in status  # latest checked_at wins
    assert ("OpenSSH Multiple Flaws", "CHECKED_NO_EXPLOIT") in status  # same time: higher id wins


def _land(df, path):
    df.write.mode("append").parquet(path)
    time.sleep(1.1)


def test_streaming_report_ingest_matches_batch(spark, golden_dir):
    base = tempfile.mkdtemp(prefix="scanfold-stream-")
    web = spark.read.parquet(f"{golden_dir}/web_scan_files.parquet")
    host = spark.read.parquet(f"{golden_dir}/host_scan_files.parquet")
    # The golden web file arrives last, after files whose paths sort later.
    _land(web.filter("report_id > 0"), f"{base}/web")
    _land(host, f"{base}/host")
    qs = report_stream.start(spark, f"{base}/web", f"{base}/host", f"{base}/out", f"{base}/ckpt",
                             available_now=True)
    for q in qs:
        q.awaitTermination()
    _land(web.filter("report_id = 0"), f"{base}/web")
    # Restart from the checkpoint: earlier files are not processed again.
    qs = report_stream.start(spark, f"{base}/web", f"{base}/host", f"{base}/out", f"{base}/ckpt",
                             available_now=True)
    for q in qs:
        q.awaitTermination()
    got = report_stream.merged_findings(spark, f"{base}/out")
    want = jobs.dedup_findings(spark, golden_dir)
    cols = want.columns
    assert _rows(got.select(*cols), *cols) == _rows(want, *cols)
    rejected, want = report_stream.rejected_inputs(spark, f"{base}/out"), jobs.rejected_inputs(spark, golden_dir)
    assert sorted(map(str, rejected.collect())) == sorted(map(str, want.select(*rejected.columns).collect()))


def test_urgent_problems_raise_one_alert_each(spark, golden_dir):
    base = tempfile.mkdtemp(prefix="scanfold-alerts-")
    files = {source: spark.read.parquet(f"{golden_dir}/{source}_scan_files.parquet") for source in urgent_alerts.SOURCES}
    landings = {source: f"{base}/{source}" for source in files}
    run = lambda: [q.awaitTermination() for q in urgent_alerts.start(spark, landings, f"{base}/out", f"{base}/ckpt", available_now=True)]
    for source, rows in files.items():
        _land(rows, landings[source])
    run()
    raised = lambda: sorted(str(tuple(r)) for r in urgent_alerts.alerts(spark, f"{base}/out").collect())
    first = raised()

    want = {}
    for source, rows in files.items():
        arrived = {r.report_id: r.received_at for r in rows.collect()}
        for f in urgent_alerts.SOURCES[source](rows).collect():
            if f.severity in ("Critical", "High"):
                problem = (f.scanner, f.asset, f.url_or_port if source == "host" else None, f.finding_name)
                place = (arrived[f.report_id], f.report_id, f.pos1, f.pos2, f.pos3)
                new = (place, f.severity, f.run_id)
                want[problem] = min(want.get(problem, new), new)
    assert want and first == sorted(str((*p, severity, place[1], run_id, place[0])) for p, (place, severity, run_id) in want.items())

    # The same reports again, under later ids and in other runs: nothing new. A batch repeated after a stop: the same alerts.
    for source, rows in files.items():
        _land(rows.withColumns({"report_id": F.col("report_id") + 1000, "run_id": F.lit("later")}), landings[source])
    run()
    for source, rows in files.items():
        urgent_alerts.alert_batch(source, f"{base}/out")(rows, 0)
    assert raised() == first


def test_streaming_verdicts(spark, golden_dir):
    base = tempfile.mkdtemp(prefix="scanfold-vstream-")
    v = Sources(spark, golden_dir).verdicts().select(*[f.name for f in verdict_stream.VERDICTS.fields])
    _land(v.filter("verdict_id >= 5"), f"{base}/in")
    verdict_stream.start(spark, f"{base}/in", f"{base}/state", f"{base}/ckpt", available_now=True).awaitTermination()
    _land(v.filter("verdict_id < 5"), f"{base}/in")
    _land(v.filter("verdict_id = 1"), f"{base}/in")
    verdict_stream.start(spark, f"{base}/in", f"{base}/state", f"{base}/ckpt", available_now=True).awaitTermination()
    got = _rows(verdict_stream.state(spark, f"{base}/state"), "run_id", "finding_name", "verdict_id")
    assert got == _rows(latest_verdicts(v), "run_id", "finding_name", "verdict_id")


def test_incremental_runs(spark, golden_dir):
    src = Sources(spark, golden_dir)
    web, host, rules, runs = src.web_files(), src.host_files(), src.rules(), src.runs()
    store = tempfile.mkdtemp(prefix="scanfold-incr-") + "/store"
    early = F.col("received_at") < F.lit(datetime(2026, 3, 1, 0, 3))
    assert incremental.ingest_pass(spark, web.filter(early), host.filter(early), rules, runs, store) == 1
    first = incremental.read_stored(spark, store).count()
    assert incremental.ingest_pass(spark, web, host, rules, runs, store) == 1  # late files of run-1
    assert incremental.ingest_pass(spark, web, host, rules, runs, store) == 0  # nothing new
    stored = incremental.read_stored(spark, store)
    full = jobs.process_reports(spark, golden_dir).filter("run_id = 'run-1'")
    assert stored.count() == full.count() >= first
    assert {r["run_id"] for r in stored.collect()} == {"run-1"}  # run-2 is still open
    ranks = sorted(r["rank_in_run"] for r in stored.collect())
    assert ranks == list(range(1, len(ranks) + 1))
    # Rows of a pass that stopped before its log entry are never seen.
    stored.write.parquet(f"{store}/enriched/version=1")
    assert incremental.read_stored(spark, store).count() == len(ranks)


def test_absent_web_source_and_verdicts(spark, golden_dir, tmp_path):
    """A dataset without web reports or verdicts processes its host reports alone."""
    import os

    from scanfold.plans import jobs

    for t in ("host_scan_files", "mapping_rules", "scan_runs", "asset_register"):
        os.symlink(f"{golden_dir}/{t}.parquet", tmp_path / f"{t}.parquet")
    full = jobs.process_reports(spark, golden_dir)
    host_only = jobs.process_reports(spark, str(tmp_path))
    assert host_only.columns == full.columns
    assert {r["scanner"] for r in host_only.select("scanner").distinct().collect()} <= {"OpenVAS"}
    assert host_only.count() == full.filter("scanner = 'OpenVAS'").count()
    applied = jobs.apply_verdicts(spark, str(tmp_path))
    assert applied.filter("agent_status <> 'WAITING'").count() == 0


def test_process_reports_stores_quarantine_and_counts_in_one_pass(spark, golden_dir, data_dir):
    """The single write stores the same quarantine and stage counts as the separate jobs."""
    import os

    from scanfold.plans import jobs
    from scanfold.plans.workspace import work_dir

    for d in (golden_dir, os.path.join(data_dir, "sf0.001")):
        ranked = jobs.process_reports(spark, d)
        assert ranked.count() == jobs.dedup_findings(spark, d).count()
        got = sorted(tuple(r) for r in jobs.stored_quarantine(spark).collect())
        want = sorted(tuple(r) for r in jobs.rejected_inputs(spark, d)
                      .select("source", "report_id", "result_pos", "reason").collect())
        assert got == want
        stored = spark.read.parquet(f"{work_dir(spark, 'process_reports')}/stage_counts")
        assert sorted(tuple(r) for r in stored.collect()) == \
            sorted(tuple(r) for r in jobs.stage_counts(spark, d).collect())


def test_ingest_jobs_store_quarantine_in_one_pass(spark, golden_dir):
    """Each ingest job's single write holds its source's share of the quarantine."""
    from pyspark.sql import functions as F

    from scanfold.plans import jobs

    for job, source in (("ingest_web_reports", "web"), ("ingest_host_reports", "host")):
        getattr(jobs, job)(spark, golden_dir).count()
        got = sorted(tuple(r) for r in jobs.stored_quarantine(spark, job).collect())
        want = sorted(tuple(r) for r in jobs.rejected_inputs(spark, golden_dir)
                      .filter(F.col("source") == source)
                      .select("source", "report_id", "result_pos", "reason").collect())
        assert got == want
