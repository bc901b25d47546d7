"""Declared schemas for the report bodies and the internal findings layout.

Reports are parsed with these schemas instead of inferring them: inference
needs an extra pass over the data and drifts between batches, and declaring
only the fields we use lets the parser skip everything else.
"""

from pyspark.sql import types as T

S = T.StringType()

# Web scanner report (one JSON document per file). Keys we do not read are
# skipped by the parser. ``cweid`` is a string: a JSON number is kept as its
# integer text ("79"), so numeric and quoted ids read the same.
WEB_INSTANCE = T.StructType([
    T.StructField("uri", S),
    T.StructField("method", S),
    T.StructField("param", S),
    T.StructField("evidence", S),
])
WEB_ALERT = T.StructType([
    T.StructField("name", S),
    T.StructField("riskdesc", S),
    T.StructField("cweid", S),
    T.StructField("pluginid", S),
    T.StructField("desc", S),
    T.StructField("solution", S),
    T.StructField("instances", T.ArrayType(WEB_INSTANCE)),
])
WEB_SITE = T.StructType([
    T.StructField("@name", S),
    T.StructField("alerts", T.ArrayType(WEB_ALERT)),
])
WEB_REPORT = T.StructType([
    T.StructField("site", T.ArrayType(WEB_SITE)),
])

# Host scanner report (one XML document per file), as ``sources.host_xml`` reads
# it. Elements that may be present but empty are structs or empty texts, so
# "present" and "absent" stay distinct. ``severity`` stays text so bad values can
# be rejected.
HOST_RESULT = T.StructType([
    T.StructField("host", T.StructType([T.StructField("text", S)])),
    T.StructField("port", S),
    T.StructField("severity", S),
    T.StructField("description", S),
    T.StructField("solution", S),
    T.StructField("nvt", T.StructType([
        T.StructField("name", S),
        T.StructField("solution", S),
        T.StructField("refs", T.ArrayType(T.StructType([T.StructField("type", S), T.StructField("id", S)]))),
    ])),
])
HOST_DOCUMENT = T.StructType([
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("scan_start", T.TimestampType()),
    T.StructField("results", T.ArrayType(HOST_RESULT)),
])

# Landed report files: one row per file, the whole document in ``body``.
REPORT_FILES = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("run_id", S),
    T.StructField("file_path", S),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("target", S),
    T.StructField("body", S),
])

# Columns that fix input order: web (0) before host (1), then file path, then
# site/alert/instance positions (web) or result position (host).
ORDER_COLS = ("src", "file_path", "pos1", "pos2", "pos3")
# Columns that identify one finding row.
ROW_KEY = ("scanner", "report_id", "pos1", "pos2", "pos3")

WEB_SCANNER = "ZAP"
HOST_SCANNER = "OpenVAS"

# Input tables as landed. Reading with a declared schema skips schema
# inference (a job per read that touches file footers) and fixes the types
# every job relies on.
INPUT_TABLES = {
    "web_scan_files": REPORT_FILES,
    "host_scan_files": REPORT_FILES,
    "scan_runs": "run_id string, target string, started_at timestamp, finished_at timestamp, "
                 "requested_by string",
    "mapping_rules": "rule_id int, match_type string, pattern string, technique_id string, "
                     "technique_name string, tactic string, confidence string, reason string",
    "asset_register": "asset_host string, criticality decimal(4,2), exposure string, owner string, "
                      "updated_at timestamp",
    "agent_verdicts": "verdict_id bigint, run_id string, scanner string, asset string, url_or_port string, "
                      "finding_name string, checked_at timestamp, agent_status string, "
                      "agent_command string, agent_evidence string",
}
# Tables a dataset may lack: no reports from a source, or no verdicts yet.
OPTIONAL_TABLES = ("web_scan_files", "host_scan_files", "agent_verdicts")
