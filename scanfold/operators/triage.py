"""Verification queue, routing, verdicts and the report table.

Verdicts come from an external checker and live in their own table, so
rebuilding the queue never loses them; the queue is joined to the latest
valid verdict per finding key at read time.
"""

from pyspark.sql import Column, DataFrame, functions as F

from scanfold.functions import strip_ws, target_host, target_url
from scanfold.schemas import WEB_SCANNER

FRONT_COLS = ("priority", "risk_score", "severity", "finding_name", "scanner")
QUEUE_FRONT = ("priority", "risk_score", "severity", "finding_name", "agent_status",
               "agent_command", "agent_evidence", "scanner", "url_or_port")
WAITING = "WAITING"
VALID_STATUSES = ("CONFIRMED_PRESENT", "REPRODUCED", "CHECKED_NO_EXPLOIT",
                  "NOT_REPRODUCED", "ERROR")
VERDICT_KEY = ("run_id", "scanner", "asset", "url_or_port", "finding_name")
HIGHLIGHTS = {"P1": "critical", "P2": "high", "P3": "medium"}
VERIFIED_MARK = "VERIFIED"

# Verification layers in precedence order, with the whole words that select
# them (matched ignoring case in the finding name or description).
ROUTES = (
    ("known_issue", ("git", "env", "swagger", "config", "exposed")),
    ("injection_cms", ("SQL", "Injection", "WordPress", "Joomla")),
    ("web_logic", ("CSP", "Cache", "HSTS", "403", "Path Traversal", "User-Agent", "Cookie")),
    ("infrastructure", ("SSH", "SSL", "TLS", "Apache", "Nginx", "EOL", "Algorithm", "Port")),
    ("protocol", ("Redis", "MongoDB", "Memcached", "Unknown Service")),
)
FALLBACK_ROUTE = "fallback"
PORT_HINTS = (("Redis", 6379), ("MongoDB", 27017))
_CVE_ID = r"CVE-[0-9]{4}-[0-9]+"


def front_columns(df: DataFrame, front=FRONT_COLS) -> DataFrame:
    """Move the listed columns that exist to the front; the rest keep their order."""
    first = [c for c in front if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def _words(words) -> str:
    alts = "|".join(w.replace("-", r"\-") for w in words)
    return rf"(?iuU)\b(?:{alts})\b"


def verification_route(df: DataFrame) -> DataFrame:
    """Add ``route`` and ``port_hint``. Only reads the row; contacts nothing."""
    text = F.concat_ws("\n", F.coalesce(F.col("finding_name"), F.lit("")),
                       F.coalesce(F.col("description"), F.lit(""))) \
        if "description" in df.columns else F.coalesce(F.col("finding_name"), F.lit(""))
    has_cve = F.col("cve").isNotNull() if "cve" in df.columns else F.lit(False)
    is_web = F.col("scanner") == WEB_SCANNER
    route = None
    for name, words in ROUTES:
        cond = text.rlike(_words(words))
        if name == "known_issue":
            cond = has_cve | cond | text.rlike(rf"(?iuU)\b{_CVE_ID}\b")
        elif name == "web_logic":
            cond = is_web & cond
        route = F.when(cond, F.lit(name)) if route is None else route.when(cond, F.lit(name))
    route = route.otherwise(F.lit(FALLBACK_ROUTE))
    hint = None
    for word, port in PORT_HINTS:
        cond = (F.col("route") == "protocol") & text.rlike(_words([word]))
        hint = F.when(cond, F.lit(port)) if hint is None else hint.when(cond, F.lit(port))
    return df.withColumn("route", route).withColumn("port_hint", hint.cast("int"))


def validation_queue(df: DataFrame) -> DataFrame:
    """Queue every row: WAITING status and empty command/evidence if absent."""
    add = {}
    if "agent_status" not in df.columns:
        add["agent_status"] = F.lit(WAITING)
    for c in ("agent_command", "agent_evidence"):
        if c not in df.columns:
            add[c] = F.lit(None).cast("string")
    return front_columns(df.withColumns(add) if add else df, QUEUE_FRONT)


def normalized_status(c) -> Column:
    return F.upper(strip_ws(F.col(c) if isinstance(c, str) else c))


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Latest valid verdict per finding key (by checked_at, then verdict_id).

    A max over a struct is a partial aggregate: repeated deliveries and exact
    copies fold away on the map side, and the result does not depend on the
    order or batching in which verdicts arrive.
    """
    status = normalized_status("agent_status")
    latest = F.max(F.struct("checked_at", "verdict_id", status.alias("agent_status"),
                            "agent_command", "agent_evidence"))
    return (verdicts.filter(status.isin(*VALID_STATUSES))
            .groupBy(*VERDICT_KEY).agg(latest.alias("v"))
            .select(*VERDICT_KEY, "v.verdict_id", "v.checked_at", "v.agent_status",
                    "v.agent_command", "v.agent_evidence"))


def apply_verdicts(queue: DataFrame, latest: DataFrame) -> DataFrame:
    """Fill status, command, evidence, verdict_id, checked_at from the latest verdict."""
    base = queue.drop("agent_status", "agent_command", "agent_evidence", "verdict_id", "checked_at")
    v = latest.select(*[F.col(k).alias(f"_v_{k}") for k in VERDICT_KEY],
                      "verdict_id", "checked_at", F.col("agent_status").alias("_v_status"),
                      F.col("agent_command").alias("_v_command"),
                      F.col("agent_evidence").alias("_v_evidence"))
    cond = [base[k] == v[f"_v_{k}"] for k in VERDICT_KEY]
    joined = base.join(v, cond, "left")
    hit = F.col("_v_status").isNotNull()
    out = joined.withColumns({
        "agent_status": F.when(hit, F.col("_v_status")).otherwise(F.lit(WAITING)),
        "agent_command": F.col("_v_command"),
        "agent_evidence": F.col("_v_evidence"),
    })
    return out.drop(*[f"_v_{k}" for k in VERDICT_KEY], "_v_status", "_v_command", "_v_evidence")


def reuse_verdicts(waiting: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add the ``known_`` columns: the latest result that any run has for the same finding, null without one.

    ``waiting`` findings have no valid verdict in their own run, so all results come from other
    runs. Failed checks say nothing about a finding and don't count.
    """
    key = VERDICT_KEY[1:]
    status = normalized_status("agent_status")
    latest = F.max(F.struct("checked_at", "verdict_id", status.alias("status"), "run_id", F.col("agent_evidence").alias("evidence")))
    known = (verdicts.filter(status.isin(*VALID_STATUSES) & (status != "ERROR")).groupBy(*key).agg(latest.alias("v"))
             .select(*key, *[F.col(f"v.{c}").alias(f"known_{c}") for c in ("status", "run_id", "verdict_id", "checked_at", "evidence")]))
    return waiting.join(known, list(key), "left")


def checks(findings: DataFrame, order: Column) -> DataFrame:
    """One check for all findings that one result settles, with their number, the target's host and the ``best`` of ``order``."""
    host = F.lower(strip_ws(target_host(target_url("asset"))))
    key = VERDICT_KEY[1:]
    return findings.groupBy(*key).agg(F.count("*").alias("findings"), F.min(order).alias("best")).select(*key, host.alias("target_host"), "findings", "best")


def report_table(df: DataFrame) -> DataFrame:
    """Add ``highlight`` by priority and ``is_verified`` (status contains VERIFIED)."""
    hl = None
    for tier, label in HIGHLIGHTS.items():
        cond = F.col("priority") == tier
        hl = F.when(cond, F.lit(label)) if hl is None else hl.when(cond, F.lit(label))
    verified = F.coalesce(F.col("agent_status").contains(VERIFIED_MARK), F.lit(False))
    return df.withColumn("highlight", hl).withColumn("is_verified", verified)


def report_order() -> list:
    """Verified first, then priority (nulls last), then higher score (nulls last)."""
    return [F.col("is_verified").desc(), F.col("priority").asc_nulls_last(),
            F.col("risk_score").desc_nulls_last()]


def verdict_conflicts(verdicts: DataFrame) -> DataFrame:
    """Finding keys whose valid verdicts at their latest ``checked_at`` disagree on the status.

    For such a key the latest verdict is decided by ``verdict_id`` alone;
    ``kept_status`` is what that rule keeps. Conflicts that a later check has
    settled are not listed. Exact copies count once.
    Every aggregate is partial, so a key with many verdicts is folded on the
    map side.
    """
    status = normalized_status("agent_status")
    valid = verdicts.select(*VERDICT_KEY, "checked_at", "verdict_id", status.alias("status")) \
        .filter(F.col("status").isin(*VALID_STATUSES))
    return (valid.groupBy(*VERDICT_KEY, "checked_at")
            .agg(F.count_distinct("verdict_id").alias("verdicts"),
                 F.count_distinct("status").alias("statuses"),
                 F.max("verdict_id").alias("kept_verdict_id"),
                 F.max_by("status", "verdict_id").alias("kept_status"))
            .groupBy(*VERDICT_KEY)
            .agg(F.max(F.struct("checked_at", "verdicts", "statuses", "kept_verdict_id", "kept_status")).alias("last"))
            .select(*VERDICT_KEY, "last.*").filter(F.col("statuses") > 1))
