"""Jobs compared with their plain-SQL statements, run by DuckDB over the same tables."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from scanfold.plans import jobs
from scanfold.plans.statements import statement

TABLES = ("web_scan_files", "host_scan_files", "scan_runs", "mapping_rules", "asset_register",
          "agent_verdicts")

# job -> statement that states its result
PAIRS = {
    "rule_table": "rule_table",
    "record_verdicts": "latest_verdicts",
    "read_web_reports": "web_report_shape",
    "web_severity": "web_severity",
    "cwe_label": "cwe_label",
    "web_findings": "web_findings",
    "dedup_web": "dedup_web",
    "web_severity_distribution": "web_severity_distribution",
    "asset_count": "web_asset_count",
    "top_finding_types": "top_finding_types",
    "top_assets": "top_assets",
    "clean_text": "clean_text",
    "instance_cap": "instance_cap",
    "instanceless_alerts": "instanceless_alerts",
    "evidence_text": "evidence_text",
    "web_parse_summary": "web_parse_summary",
    "late_files": "late_files",
    "verdict_conflicts": "verdict_conflicts",
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job", sorted(PAIRS))
def test_job_equals_statement(spark, sf_dir, duck, job):
    df = getattr(jobs, job)(spark, sf_dir)
    rel = duck.sql(statement(PAIRS[job]))
    assert rel.columns == df.columns
    got, want = _rows(df.collect()), _rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want


def test_every_statement_binds(duck):
    """Each .sql file beside the jobs, included ones too, is valid SQL over the tables."""
    from scanfold.plans.statements import names

    assert set(PAIRS.values()) <= set(names())
    for name in names():
        assert duck.sql(statement(name)).columns
