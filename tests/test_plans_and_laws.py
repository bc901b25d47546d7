"""Plan shape and algebraic laws."""

import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from scanfold.operators.dedup import first_per_key
from scanfold.operators.ranking import with_rank
from scanfold.operators.rules import compile_rules
from scanfold.plans import jobs
from scanfold.plans.stages import Sources


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_or_cartesian(spark, golden_dir):
    for job in (jobs.process_reports, jobs.weighted_risk, jobs.apply_verdicts, jobs.rule_shadowing,
                jobs.mapping_summary, jobs.verification_route):
        text = plan_text(job(spark, golden_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (job.__name__, bad)


def test_rule_mapping_adds_no_shuffle(spark, golden_dir):
    rs = compile_rules(spark, Sources(spark, golden_dir).rules())
    df = spark.createDataFrame([("a", "CWE-79", None), ("Password", None, "CVE-2099-0002")],
                               "finding_name string, cwe string, cve string")
    text = plan_text(rs.apply(df))
    assert "Exchange" not in text and "Join" not in text


def test_dedup_has_partial_limit_before_shuffle(spark, golden_dir):
    text = plan_text(jobs.dedup_findings(spark, golden_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_summaries_add_up(spark, golden_dir):
    total = jobs.dedup_findings(spark, golden_dir).count()
    assert sum(r["rows"] for r in jobs.priority_breakdown(spark, golden_dir).collect()) == total
    assert sum(r["rows"] for r in jobs.confidence_bands(spark, golden_dir).collect()) == total
    assert sum(r["rows"] for r in jobs.top_tactics_with_other(spark, golden_dir, k=2).collect()) == total
    sc = {r["stage"]: r["rows"] for r in jobs.stage_counts(spark, golden_dir).collect()}
    assert sc["union"] == sc["web_dedup"] + sc["host_rows"] and sc["merged"] <= sc["union"]
    assert sc["merged"] == total
    shadow = jobs.rule_shadowing(spark, golden_dir).collect()
    assert all(r["wins"] <= r["matches"] for r in shadow)
    mapped_by_rule = jobs.attack_mapping(spark, golden_dir).filter(F.col("rule_id").isNotNull()).count()
    assert sum(r["wins"] for r in shadow) == mapped_by_rule
    pend = jobs.pending_verifications(spark, golden_dir).collect()
    assert sum(r["waiting"] + r["checked"] for r in pend) == total


def test_dedup_is_idempotent(spark, golden_dir):
    once = jobs.dedup_findings(spark, golden_dir)
    cols = ["src", "file_path", "pos1", "pos2", "pos3"]
    with_order = once.withColumn("src", F.when(F.col("scanner") == "ZAP", 0).otherwise(1)) \
        .withColumn("file_path", F.col("report_id").cast("string"))
    twice = first_per_key(with_order, ("run_id", "scanner", "asset", "url_or_port", "finding_name"), cols)
    assert twice.count() == once.count()


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3)), min_size=0, max_size=40),
       st.integers(1, 6))
def test_rank_is_consecutive_and_partition_free(spark, rows, parts):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v int, i int")
    order = [F.col("v").desc(), F.col("i")]
    got = {r["i"]: r["rank"] for r in with_rank(df, order, num_partitions=parts).collect()}
    want = {i: n + 1 for n, (_, _, i) in enumerate(sorted(data, key=lambda x: (-x[1], x[2])))}
    assert got == want
    grouped = {r["i"]: r["rank"] for r in with_rank(df, order, group=["g"], num_partitions=parts).collect()}
    by_group = {}
    for g, v, i in sorted(data, key=lambda x: (-x[1], x[2])):
        by_group.setdefault(g, []).append(i)
    want_g = {i: n + 1 for ids in by_group.values() for n, i in enumerate(ids)}
    assert grouped == want_g


def test_first_per_key_keeps_first_in_order(spark):
    random.seed(7)
    data = [(random.choice("xyz"), random.randint(0, 5), i) for i in range(60)]
    df = spark.createDataFrame(data, "k string, o int, i int").repartition(5)
    got = {r["k"]: (r["o"], r["i"]) for r in first_per_key(df, ["k"], ["o", "i"]).collect()}
    want = {}
    for k, o, i in sorted(data, key=lambda x: (x[1], x[2])):
        want.setdefault(k, (o, i))
    assert got == want


def test_rule_shadowing_on_full_rule_list(spark, data_dir):
    """Every rule of a real rule list: matches are the match_* rows, wins the mapping."""
    import os
    sf = os.path.join(data_dir, "sf0.01")
    shadow = {r["rule_id"]: r for r in jobs.rule_shadowing(spark, sf).collect()}
    assert len(shadow) == jobs.rule_table(spark, sf).count()
    matched = {}
    for job in (jobs.match_name, jobs.match_cwe, jobs.match_cve_prefix, jobs.match_cve_regex):
        for r in job(spark, sf).groupBy("rule_id").count().collect():
            matched[r["rule_id"]] = r["count"]
    wins = {r["rule_id"]: r["count"] for r in
            jobs.attack_mapping(spark, sf).filter("rule_id IS NOT NULL").groupBy("rule_id").count().collect()}
    for rid, r in shadow.items():
        assert r["matches"] == matched.get(rid, 0)
        assert r["wins"] == wins.get(rid, 0)
        assert r["shadowed"] == r["matches"] - r["wins"] >= 0


def _section(rows, name):
    return {r["label"]: (r["rank"], r["rows"], None if r["pct"] is None else round(r["pct"], 9))
            for r in rows if r["section"] == name}


def test_summaries_equal_their_parts(spark, data_dir):
    import os
    sf = os.path.join(data_dir, "sf0.01")
    web = jobs.web_parse_summary(spark, sf).collect()
    assert _section(web, "stage") == {"extracted": (None, jobs.web_findings(spark, sf).count(), None),
                                      "deduplicated": (None, jobs.dedup_web(spark, sf).count(), None)}
    assert _section(web, "severity") == {r["severity"]: (None, r["rows"], round(r["pct"], 9))
                                         for r in jobs.web_severity_distribution(spark, sf).collect()}
    assert _section(web, "assets") == {"assets": (None, jobs.asset_count(spark, sf).first()["assets"], None)}
    assert _section(web, "top_names") == {r["finding_name"]: (r["rank"], r["rows"], None)
                                          for r in jobs.top_finding_types(spark, sf).collect()}
    assert _section(web, "top_assets") == {r["asset"]: (r["rank"], r["rows"], None)
                                           for r in jobs.top_assets(spark, sf).collect()}
    mapping = jobs.mapping_summary(spark, sf).collect()
    assert _section(mapping, "tactics") == {
        r["attack_tactic"]: (r["rank"], r["rows"], None if r["pct"] is None else round(r["pct"], 9))
        for r in jobs.top_tactics_with_other(spark, sf).collect()}
    cov = jobs.mapping_coverage(spark, sf).first()
    assert _section(mapping, "coverage") == {"mapped": (None, cov["mapped"], round(cov["mapped_pct"], 9)),
                                             "unmapped": (None, cov["unmapped"], round(cov["unmapped_pct"], 9))}
    assert _section(mapping, "bands") == {r["band"]: (None, r["rows"], None)
                                          for r in jobs.confidence_bands(spark, sf).collect()}


def test_processing_jobs_parse_each_report_once(spark, golden_dir, monkeypatch):
    """The one stored write of each processing job parses each source once."""
    import contextlib
    import io
    import re

    seen = []
    write = jobs._write_read

    def spy(df, path, partition_by=None, fmt="parquet"):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        text = buf.getvalue()
        seen.append((len(re.findall(r"from_json\(", text)), text.count("MapInArrow")))
        return write(df, path, partition_by, fmt)

    monkeypatch.setattr(jobs, "_write_read", spy)
    for job, parses in ((jobs.process_reports, (1, 1)), (jobs.ingest_web_reports, (1, 0)),
                        (jobs.ingest_host_reports, (0, 1))):
        seen.clear()
        job(spark, golden_dir)
        assert seen == [parses], job.__name__


def test_ranking_computes_its_input_once(spark):
    """Range bounds are sampled from stored rows, not by a second run of what made them."""
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    rows = spark.range(5000).mapInArrow(count, "id long")
    assert with_rank(rows, [F.col("id").desc()]).filter("rank = 5000 - id").count() == 5000 == made.value
