"""Findings over time and in bulk: trends, lifecycles, exposure, quarantine and export rows."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from scanfold.functions import strip_ws, target_host, target_url
from scanfold.operators.scoring import due_after
from scanfold.operators.triage import WAITING
from scanfold.schemas import HOST_SCANNER, ROW_KEY, WEB_SCANNER
from scanfold.sources.reports import as_of_col

_URL_PORT = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:\[[^\]/?#]*\]|[^:/?#]*):([0-9]+)"


PROBLEM = ("scanner", "asset", "port", "finding_name")


def problem_port() -> Column:
    """The port that tells problems on one asset apart: that of host findings, null for web findings."""
    return F.when(F.col("scanner") == HOST_SCANNER, F.col("url_or_port"))


def utc_day(time: str) -> Column:
    """The UTC day of a timestamp, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def finished_runs(runs: DataFrame) -> DataFrame:
    """``run_id, started_at`` of finished runs, each once."""
    return runs.filter("finished_at is not null").groupBy("run_id").agg(F.min("started_at").alias("started_at"))


def quarantine_summary(rejects: DataFrame, files: DataFrame) -> DataFrame:
    """Per run, source and reason: rejected rows, their files, and the share of the run's files.

    ``rejects`` has ``run_id, source, report_id, reason``, ``files`` one row of
    ``run_id, source`` for each landed file.
    """
    found = rejects.groupBy("run_id", "source", "reason").agg(
        F.count("*").alias("rejected"), F.count_distinct("report_id").alias("files"))
    landed = files.groupBy(F.col("run_id").alias("_run"), F.col("source").alias("_source")).agg(F.count("*").alias("run_files"))
    return (found.join(landed, F.col("run_id").eqNullSafe(F.col("_run")) & (F.col("source") == F.col("_source")))
            .select("run_id", "source", "reason", "rejected", "files", "run_files", (F.col("files") / F.col("run_files")).alias("file_share")))


def technique_counts(enriched: DataFrame, runs: DataFrame) -> DataFrame:
    """Findings of finished runs per UTC day of the run's start, run and technique."""
    return (enriched.join(finished_runs(runs), "run_id").groupBy(utc_day("started_at").alias("scan_day"), "run_id", "attack_technique_id")
            .agg(F.count("*").alias("findings")))


def technique_trend(counts: DataFrame) -> DataFrame:
    """Findings for every technique and scan day, zeros included, with the day's number of runs.

    The list of pairs is made in one row; the rule list and the calendar bound it.
    """
    pairs = (counts.agg(F.collect_set("attack_technique_id").alias("ids"), F.collect_set("scan_day").alias("days"))
             .select(F.explode("ids").alias("attack_technique_id"), "days")
             .select("attack_technique_id", F.explode("days").alias("scan_day")))
    found = counts.groupBy("attack_technique_id", "scan_day").agg(F.sum("findings").alias("findings"))
    runs = counts.groupBy("scan_day").agg(F.count_distinct("run_id").alias("runs"))
    return (pairs.join(found, ["attack_technique_id", "scan_day"], "left").join(runs, "scan_day")
            .select("attack_technique_id", "scan_day", F.coalesce("findings", F.lit(0)).alias("findings"), "runs"))


def problem_scans(findings: DataFrame, runs: DataFrame, **values: Column) -> DataFrame:
    """Each problem with the scans that report it: the scan's place ``at``, the place ``before`` and ``after`` it that report the problem too.

    A problem is a finding name on an asset and, for host findings, a port. It
    is followed over the finished runs in which its scanner reports anything
    for the asset; ``latest`` is the place of the last one, and ``next_run_id`` and ``next_started_at`` are
    the scan directly after this one. ``values`` are aggregates over the problem's findings in the scan.
    """
    seen = findings.withColumn("port", problem_port()).groupBy(*PROBLEM, "run_id").agg(F.count("*").alias("findings"), *[v.alias(name) for name, v in values.items()])
    by_asset = Window.partitionBy("_scanner", "_asset")
    in_order = by_asset.orderBy("started_at", "_run")
    scans = (seen.select(F.col("scanner").alias("_scanner"), F.col("asset").alias("_asset"), "run_id").distinct()
             .join(finished_runs(runs), "run_id").withColumnRenamed("run_id", "_run")
             .select("_scanner", "_asset", "_run", "started_at", F.row_number().over(in_order).alias("at"), F.count("*").over(by_asset).alias("latest"),
                     F.lead("_run").over(in_order).alias("next_run_id"), F.lead("started_at").over(in_order).alias("next_started_at")))
    same = (F.col("scanner") == F.col("_scanner")) & F.col("asset").eqNullSafe(F.col("_asset")) & (F.col("run_id") == F.col("_run"))
    reported = Window.partitionBy(*PROBLEM).orderBy("at")
    return (seen.join(scans, same).drop("_scanner", "_asset", "_run")
            .withColumns({"before": F.lag("at").over(reported), "after": F.lead("at").over(reported)}))


def finding_lifecycle(findings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per problem: first and last run that report it, how often it came back, and whether it is open."""
    return (problem_scans(findings, runs).groupBy(*PROBLEM)
            .agg(F.min_by("run_id", "at").alias("first_run_id"), F.max_by("run_id", "at").alias("last_run_id"),
                 F.count("*").alias("runs_seen"), F.count_if(F.col("at") - F.col("before") > 1).alias("reopened"),
                 F.when(F.max("at") == F.max("latest"), "open").otherwise("gone").alias("state")))


def ticket_actions(findings: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per problem and scan that opens, closes or reopens its ticket.

    Findings have a ``priority``. An opening or reopening has the most urgent one of its scan.
    """
    seen = problem_scans(findings, runs, priority=F.min("priority"))
    action = lambda name, run, time, priority: F.struct(F.col(run).alias("run_id"), F.col(time).alias("changed_at"), name.alias("action"), priority.alias("priority"))
    appears = F.col("before").isNull() | (F.col("at") - F.col("before") > 1)
    vanishes = (F.coalesce("after", F.col("latest") + 1) - F.col("at")) > 1
    opened = F.when(appears, action(F.when(F.col("before").isNull(), "open").otherwise("reopen"), "run_id", "started_at", F.col("priority")))
    closed = F.when(vanishes, action(F.lit("close"), "next_run_id", "next_started_at", F.lit(None).cast("string")))
    return seen.select(*PROBLEM, F.inline(F.array_compact(F.array(opened, closed))))


def sla_report(actions: DataFrame, as_of=None) -> DataFrame:
    """Per tier and month of their start: how many problem episodes ended by their deadline.

    An episode lasts from a ticket's opening or reopening to its closing. Tiers without a deadline are left out.
    """
    own = Window.partitionBy(*PROBLEM).orderBy("changed_at", "run_id")
    now, end = as_of_col(as_of), F.col("end")
    episodes = (actions.withColumn("end", F.lead("changed_at").over(own)).filter("action != 'close'")
                .withColumn("due", due_after(F.col("changed_at"), F.col("priority"))).filter("due is not null").withColumn("start_month", F.trunc(utc_day("changed_at"), "month")))
    report = episodes.groupBy(F.col("priority").alias("tier"), "start_month").agg(
        F.count("*").alias("episodes"), F.count_if(end <= F.col("due")).alias("in_time"), F.count_if(end > F.col("due")).alias("late"),
        F.count_if(end.isNull() & (F.col("due") < now)).alias("overdue"), F.count_if(end.isNull() & (F.col("due") >= now)).alias("running"))
    return report.withColumn("in_time_share", F.try_divide("in_time", F.col("in_time") + F.col("late") + F.col("overdue")).cast("double"))


def cve_exposure(findings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per CVE id and asset: findings, runs, worst score and the latest start of a run that saw it."""
    started = runs.groupBy("run_id").agg(F.max("started_at").alias("started_at"))
    ids = F.array_distinct(F.transform(F.split("cve", ","), lambda x: F.upper(strip_ws(x))))
    return (findings.join(started, "run_id", "left").select("asset", "run_id", "cvss", "started_at", F.explode(ids).alias("cve"))
            .filter("cve != ''").groupBy("cve", "asset")
            .agg(F.count("*").alias("findings"), F.count_distinct("run_id").alias("runs"),
                 F.max("cvss").cast("decimal(3,1)").alias("max_cvss"), F.max("started_at").alias("last_seen_at")))


def check_reliability(applied: DataFrame) -> DataFrame:
    """Per scanner and finding name: how many findings verification confirmed, refuted or left open."""
    count = lambda name, *statuses: F.count_if(F.col("agent_status").isin(*statuses)).alias(name)
    totals = applied.groupBy("scanner", "finding_name").agg(
        F.count("*").alias("findings"), count("confirmed", "CONFIRMED_PRESENT", "REPRODUCED"),
        count("not_confirmed", "CHECKED_NO_EXPLOIT", "NOT_REPRODUCED"), count("failed", "ERROR"), count("waiting", WAITING))
    return totals.withColumn("confirmed_share", F.try_divide("confirmed", F.col("confirmed") + F.col("not_confirmed")).cast("double"))


def _port() -> Column:
    """Port of a finding: written in its URL or given by the scheme; for host findings the number before the slash."""
    text = F.col("url_or_port")
    written = F.nullif(F.regexp_extract(text, _URL_PORT, 1), F.lit(""))
    web = (F.when(written.isNotNull(), written).when(text.rlike("(?i)^https://"), "443").when(text.rlike("(?i)^http://"), "80"))
    host = F.nullif(F.regexp_extract(text, r"^\s*([0-9]+)\s*/", 1), F.lit(""))
    number = F.when(F.col("scanner") == WEB_SCANNER, web).otherwise(host).try_cast("int")
    return F.when(number.between(0, 65535), number)


def siem_rows(applied: DataFrame, as_of=None) -> DataFrame:
    """Findings with their verification result as flat events; ``id`` is the same in every run of the job."""
    return applied.select(
        *ROW_KEY, F.concat_ws(":", *ROW_KEY).alias("id"), F.when(F.col("scanner") == WEB_SCANNER, "web").otherwise("host").alias("asset_type"),
        target_host(target_url("asset")).alias("host"), _port().alias("port"), "cve", "cwe", "attack_tactic",
        F.col("attack_technique_id").alias("attack_technique"), "priority", "agent_status", F.col("agent_evidence").alias("evidence"),
        F.coalesce("scan_time", as_of_col(as_of)).alias("timestamp"))
