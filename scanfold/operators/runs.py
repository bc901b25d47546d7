"""Scan runs and the report files that land for them."""

from pyspark.sql import Column, DataFrame, functions as F

from scanfold.functions import strip_ws, target_host, target_url
from scanfold.operators.host import has_host_and_nvt, host_asset
from scanfold.sources.reports import as_of_col


def late_files(web_files: DataFrame, host_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per finished run: files that landed after it finished, and how late the last one was.

    These are the runs whose stored results a later incremental pass must
    recompute. Files of open runs and of runs missing from ``runs`` are not
    counted. The runs side holds one row per run; a run with a large share
    of the files is a skewed join key, which adaptive execution splits.
    """
    cols = ("run_id", "received_at")
    files = (web_files.select(*cols, F.lit(1).alias("web"))
             .unionByName(host_files.select(*cols, F.lit(0).alias("web"))))
    finished = runs.filter(F.col("finished_at").isNotNull()).select("run_id", "finished_at")
    late = files.join(finished, "run_id").filter(F.col("received_at") > F.col("finished_at"))
    hours = F.floor((F.unix_micros(F.max("received_at")) - F.unix_micros(F.first("finished_at")))
                    / F.lit(3_600_000_000))
    return late.groupBy("run_id").agg(
        F.first("finished_at").alias("finished_at"),
        F.count(F.lit(1)).alias("late_files"),
        F.sum("web").cast("bigint").alias("late_web_files"),
        F.max("received_at").alias("last_received_at"),
        hours.cast("bigint").alias("hours_late"))


def run_progress(web_files: DataFrame, host_files: DataFrame, runs: DataFrame,
                 merged: DataFrame) -> DataFrame:
    """Per scan run: files landed per source, merged findings produced, last arrival
    and whether the run has finished.

    One row per run named by ``runs`` or by a landed file. Every side is
    aggregated to one row per run before the joins (partial aggregation
    folds a run with a large share of the files or findings on the map
    side), so the joins match one row to one row.
    """
    cols = ("run_id", "received_at")
    files = (web_files.select(*cols, F.lit(1).alias("web"))
             .unionByName(host_files.select(*cols, F.lit(0).alias("web"))))
    landed = files.groupBy("run_id").agg(
        F.sum("web").cast("bigint").alias("web_files"),
        F.count_if(F.col("web") == 0).alias("host_files"),
        F.max("received_at").alias("last_received_at"))
    found = merged.groupBy("run_id").agg(F.count(F.lit(1)).alias("findings"))
    known = runs.select("run_id", "target", "finished_at")
    return (known.join(landed, "run_id", "full").join(found, "run_id", "left")
            .select("run_id", "target",
                    F.col("finished_at").isNotNull().alias("finished"),
                    F.coalesce("web_files", F.lit(0)).alias("web_files"),
                    F.coalesce("host_files", F.lit(0)).alias("host_files"),
                    F.coalesce("findings", F.lit(0)).alias("findings"),
                    "last_received_at"))


def scanned_hosts(web_docs: DataFrame, results: DataFrame) -> DataFrame:
    """``run_id, asset_host`` of every host that a report names; sites without alerts and results with an unusable score count."""
    sites = web_docs.select("run_id", F.explode("doc.site").alias("site")).select("run_id", F.col("site")["@name"].alias("asset"))
    named = sites.unionByName(results.filter(has_host_and_nvt()).select("run_id", host_asset().alias("asset")))
    return named.select("run_id", _host_name(target_host(target_url("asset"))).alias("asset_host")).filter("asset_host is not null").distinct()


def _host_name(host: Column) -> Column:
    return F.lower(strip_ws(host))


def scan_coverage(web_docs: DataFrame, results: DataFrame, runs: DataFrame, assets: DataFrame) -> DataFrame:
    """Per registered host: how many runs scanned it and when the last of them started.

    Each host and run is one row before the joins, so a host that most results
    name weighs no more than its number of runs.
    """
    started = runs.groupBy("run_id").agg(F.max("started_at").alias("started_at"))
    per_host = (scanned_hosts(web_docs, results).join(started, "run_id", "left")
                .groupBy("asset_host").agg(F.count("run_id").alias("runs"), F.max("started_at").alias("last_scanned_at")))
    registered = assets.select(_host_name(F.col("asset_host")).alias("asset_host")).filter("asset_host is not null").distinct()
    return registered.join(per_host, "asset_host", "left").select("asset_host", F.coalesce("runs", F.lit(0)).alias("runs"), "last_scanned_at")


def refreshed_register(assets: DataFrame, scanned: DataFrame, as_of=None) -> DataFrame:
    """One current row per host: the latest version of registered ones, and scanned hosts that the register lacks.

    New hosts have no ratings yet, so scoring keeps using its defaults for them.
    """
    values = ("criticality", "exposure", "owner", "updated_at")
    # A version without a time is older than any other.
    latest = F.max_by(F.struct(*values), F.struct("updated_at")).alias("v")
    registered = (assets.withColumn("asset_host", _host_name(F.col("asset_host"))).filter("asset_host is not null")
                  .groupBy("asset_host").agg(latest).select("asset_host", F.lit(False).alias("is_new"), "v.*"))
    new = scanned.select("asset_host").distinct().join(registered, "asset_host", "left_anti")
    return registered.unionByName(new.select("asset_host", F.lit(True).alias("is_new"), as_of_col(as_of).alias("updated_at")), allowMissingColumns=True)
