"""Small hand-built datasets in the landed-table layout.

All report content here is made up for the tests: hosts use documentation
addresses and .example names; CVE ids use the year 2099.
"""

from datetime import datetime, timezone

from pyspark.sql import SparkSession

UTC = timezone.utc

GOLDEN_WEB = """{"site": [
  {"@name": "https://shop.example", "alerts": [
    {"name": "Cross Site Scripting (Reflected)", "riskdesc": "High (Medium)", "cweid": "79",
     "pluginid": "40012", "desc": "<p>Input is\\n  echoed.</p>", "solution": "Encode output.",
     "instances": [
       {"uri": "https://shop.example/a", "method": "POST", "param": "q", "evidence": "x  y"},
       {"uri": "https://shop.example/b"}]},
    {"name": "Cookie No HttpOnly Flag", "riskdesc": "Low (Medium)", "cweid": "1004",
     "instances": [{"uri": "https://shop.example/a"}]},
    {"name": "Cookie No HttpOnly Flag", "riskdesc": "Medium (Low)", "cweid": "1004",
     "instances": [{"uri": "https://shop.example/a"}]},
    {"name": "Source Code Disclosure", "riskdesc": "Critical (High)", "cweid": "540",
     "instances": []}]},
  {"alerts": [{"cweid": "-1"}]},
  {"@name": "https://empty.example", "alerts": []}]}"""

GOLDEN_HOST = """<report><report>
  <scan_start>2024-03-01T10:00:00Z</scan_start>
  <results>
    <result>
      <host>192.0.2.10<asset asset_id="a1"/><hostname>db</hostname></host><port>general/tcp</port>
      <detection><result id="inner"/></detection>
      <nvt><name>Operating System End of Life</name><solution type="Fix">Upgrade.</solution></nvt>
      <severity>10.0</severity><description> No longer  maintained.</description>
    </result>
    <result>
      <host>192.0.2.10</host><port>22/tcp</port><severity>5.3</severity>
      <nvt><name>OpenSSH Multiple Flaws</name><refs>
        <ref type="cve" id="CVE-2099-0001"/><ref type="url" id="u"/><ref type="cve" id="CVE-2099-0002"/>
      </refs></nvt>
    </result>
    <result>
      <host>192.0.2.10</host><port>22/tcp</port><severity>9.8</severity>
      <nvt><name>OpenSSH Multiple Flaws</name></nvt>
    </result>
    <result>
      <host>192.0.2.11</host><port>80/tcp</port><severity>7.0</severity>
      <nvt><name>Hardcoded Password</name><refs><ref type="cwe" id="CWE-798"/></refs></nvt>
      <solution>Rotate it.</solution>
    </result>
    <result><host>192.0.2.11</host><nvt/></result>
    <result><port>443/tcp</port><nvt><name>No host</name></nvt></result>
  </results>
</report></report>"""

# Odd web bodies: truncated, empty, not an object, numeric/zero cweid, null
# and padded names, upper-case and blank risk descriptions, HTML entities.
ODD_WEB = [
    '{"site": [{"@name": "https://odd.example", "alerts": [{"name": "X", "riskdesc": "High',
    "",
    "[1, 2]",
    '{"site": [{"@name": "https://odd.example", "alerts": ['
    '{"name": null, "riskdesc": "HIGH (Low)", "cweid": 0, "desc": "a\\u00a0\\t b &amp; c",'
    ' "instances": [{"uri": null, "method": null, "param": null, "evidence": null}]},'
    '{"name": "  Padded Name ", "riskdesc": "   ", "cweid": "", "instances": null},'
    '{"name": "Info Leak", "riskdesc": "Info (Low)", "cweid": "200",'
    ' "instances": [{"uri": "u0"}, {"uri": "u1"}, {"uri": "u2"}, {"uri": "u3"}, {"uri": "u4"},'
    ' {"uri": "u5"}, {"uri": "u6"}, {"uri": "u7"}, {"uri": "u8"}, {"uri": "u9"}, {"uri": "u10"}, {}]}]}]}',
    '{"@version": "x"}',
]

# Odd host bodies: root-only layout, bad and odd scores, refs to skip.
ODD_HOST = [
    '<report><scan_start>not a time</scan_start><results>'
    '<result><host>10.20.0.15</host><port></port><nvt><name>Redis Unknown Service</name>'
    '<refs><ref type="CVE" id="CVE-2099-9"/><ref type="cve" id=""/><ref type="cwe" id="CWE-79"/>'
    '<ref type="cwe" id="CWE-79"/></refs></nvt><severity>n/a</severity></result>'
    '<result><host>10.20.0.15</host><port>6379/tcp</port><nvt><name>Redis Unknown Service</name></nvt>'
    '<severity> 8.95 </severity><description>Seen &amp; kept</description></result>'
    '<result><host>10.20.0.15</host><nvt><name></name><solution type="x"></solution></nvt>'
    '<severity></severity></result>'
    '<result><host>10.20.0.16</host><nvt><name>Low One</name></nvt><severity>-1</severity>'
    '<solution>Patch &lt;now&gt;</solution></result>'
    '</results></report>',
    '<report><report><results><result><host>10.20.0.17</host>',
    '',
]


def web_files(extra=True):
    bodies = [GOLDEN_WEB] + (ODD_WEB if extra else [])
    rows = []
    for i, b in enumerate(bodies):
        rows.append((i, "run-1", f"landing/run-1/web/{i:020d}.json",
                     datetime(2026, 3, 1, 0, i, tzinfo=UTC), "https://shop.example", b))
    if extra:
        # The golden file lands again under a later id and path.
        n = len(rows)
        rows.append((n, "run-1", f"landing/run-1/web/{n:020d}.json",
                     datetime(2026, 3, 2, tzinfo=UTC), "https://shop.example", GOLDEN_WEB))
    return rows


def host_files(extra=True):
    bodies = [GOLDEN_HOST] + (ODD_HOST if extra else [])
    return [(1000 + i, "run-1" if i == 0 else "run-2", f"landing/run-x/host/{1000 + i:020d}.xml",
             datetime(2026, 3, 1, 1, i, tzinfo=UTC), "10.20.0.0", b) for i, b in enumerate(bodies)]


FILE_SCHEMA = ("report_id bigint, run_id string, file_path string, received_at timestamp, "
               "target string, body string")

# rule_id, match_type, pattern, technique_id, technique_name, tactic, confidence, reason
RULES = [
    (1, "cwe", "CWE-79", " T9001 ", "Script Injection", "Initial Access", "0.95", None),
    (2, "finding_name", "Content Security Policy.*Not Set", "T9002", "Policy Gap", "Initial Access", "0.85", "r"),
    (3, "cve", "CVE-2099-", "T9003", "Known Flaw", "Initial Access", " 0.7 ", None),
    (4, "cve", "/.*-0002/", "T9003", "Known Flaw", "Initial Access", "0.75", None),
    (5, "Finding_Name ", "Cookie", "T9004", "Padded Type", "Credential Access", "0.9", None),
    (6, "finding_name", "exec|system", "T9005", "Interpreter", "Execution", "high", None),
    (7, "FINDING_NAME", "(?P<w>Password)", "T9006", "Secrets", "Credential Access", "0.9", None),
    (8, "finding_name", "Certificate([", "T9007", "Broken", "Defense Evasion", "0.5", None),
    (9, "regex", "Leak", "T9008", "Unknown Type", "Collection", "0.8", None),
    (10, "cwe", "", "T9009", "Empty", "Unknown", "0.3", None),
    (11, "finding_name", "Cookie.*HttpOnly", "T9010", "Cookie Theft", "Credential Access", "0.88", None),
    (12, "finding_name", "Info|Disclosure", "", None, None, None, None),
]
RULE_SCHEMA = ("rule_id int, match_type string, pattern string, technique_id string, technique_name string, "
               "tactic string, confidence string, reason string")

VERDICTS = [
    # verdict_id, run_id, scanner, asset, url_or_port, finding_name, checked_at, status, command, evidence
    (1, "run-1", "ZAP", "https://shop.example", "https://shop.example/a", "Cross Site Scripting (Reflected)",
     datetime(2026, 4, 1, tzinfo=UTC), " reproduced ", "curl", "ok"),
    (2, "run-1", "ZAP", "https://shop.example", "https://shop.example/a", "Cross Site Scripting (Reflected)",
     datetime(2026, 3, 1, tzinfo=UTC), "ERROR", None, None),
    (2, "run-1", "ZAP", "https://shop.example", "https://shop.example/a", "Cross Site Scripting (Reflected)",
     datetime(2026, 3, 1, tzinfo=UTC), "ERROR", None, None),
    (3, "run-1", "OpenVAS", "192.0.2.10", "22/tcp", "OpenSSH Multiple Flaws",
     datetime(2026, 5, 1, tzinfo=UTC), "PENDING", None, None),
    (4, "run-1", "OpenVAS", "192.0.2.10", "22/tcp", "OpenSSH Multiple Flaws",
     datetime(2026, 4, 1, tzinfo=UTC), "NOT_REPRODUCED", "ssh -V", "7.4"),
    (5, "run-1", "OpenVAS", "192.0.2.10", "22/tcp", "OpenSSH Multiple Flaws",
     datetime(2026, 4, 1, tzinfo=UTC), "checked_no_exploit", None, None),
    (6, "run-1", "OpenVAS", "192.0.2.99", "22/tcp", "No Such Finding",
     datetime(2026, 4, 1, tzinfo=UTC), "ERROR", None, None),
    (7, "run-1", "ZAP", "HTTPS://SHOP.EXAMPLE", "https://shop.example/a", "Cross Site Scripting (Reflected)",
     datetime(2026, 6, 1, tzinfo=UTC), "VERIFIED", None, None),
    (8, "run-1", "OpenVAS", "192.0.2.11", "80/tcp", "Hardcoded Password",
     datetime(2026, 4, 1, tzinfo=UTC), None, None, None),
]
VERDICT_SCHEMA = ("verdict_id bigint, run_id string, scanner string, asset string, url_or_port string, "
                  "finding_name string, checked_at timestamp, agent_status string, agent_command string, "
                  "agent_evidence string")

ASSETS = [
    ("192.0.2.10", "1.00", "internet_facing", None, datetime(2026, 1, 1, tzinfo=UTC)),
    ("192.0.2.10", "0.20", "localhost", None, datetime(2025, 1, 1, tzinfo=UTC)),
    (" SHOP.EXAMPLE ", "0.30", " Internal", "web", datetime(2026, 1, 1, tzinfo=UTC)),
]
ASSET_SCHEMA = "asset_host string, criticality string, exposure string, owner string, updated_at timestamp"

RUNS = [("run-1", "https://shop.example", datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 3, 3, tzinfo=UTC), None),
        ("run-2", "10.20.0.0", datetime(2026, 3, 1, tzinfo=UTC), None, "team")]
RUN_SCHEMA = "run_id string, target string, started_at timestamp, finished_at timestamp, requested_by string"


def write_dataset(spark: SparkSession, base: str, extra: bool = True) -> None:
    from pyspark.sql import functions as F
    spark.createDataFrame(web_files(extra), FILE_SCHEMA).write.mode("overwrite").parquet(f"{base}/web_scan_files.parquet")
    spark.createDataFrame(host_files(extra), FILE_SCHEMA).write.mode("overwrite").parquet(f"{base}/host_scan_files.parquet")
    spark.createDataFrame(RULES, RULE_SCHEMA).write.mode("overwrite").parquet(f"{base}/mapping_rules.parquet")
    spark.createDataFrame(VERDICTS, VERDICT_SCHEMA).write.mode("overwrite").parquet(f"{base}/agent_verdicts.parquet")
    (spark.createDataFrame(ASSETS, ASSET_SCHEMA).withColumn("criticality", F.col("criticality").cast("decimal(4,2)"))
     .write.mode("overwrite").parquet(f"{base}/asset_register.parquet"))
    spark.createDataFrame(RUNS, RUN_SCHEMA).write.mode("overwrite").parquet(f"{base}/scan_runs.parquet")
