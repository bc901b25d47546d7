"""Incremental processing of finished scan runs.

Each pass processes the runs that are ready (``finished_at`` set) and whose
landed files changed since they were last stored: new runs, and runs that
received late files. A pass appends its rows as a new version. Then one file in
the log names that version as the current one of all its runs, with each run's
signature (file count, latest arrival, id sum).

Readers take a run's rows from its current version only. So they see a run's old
rows or its new ones, never a mixture or none, and a pass that stops before its log
entry has changed nothing: the next pass computes its runs anew.
"""

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanfold.operators.ranking import with_rank
from scanfold.plans import stages
from scanfold.plans.workspace import checkpoint_dir
from scanfold.schemas import ORDER_COLS

STORED_COLS = ("scanner", "report_id", "pos1", "pos2", "pos3", "run_id", "finding_name",
               "priority", "risk_score", "rank_in_run")
SIGNATURE = ("n_files", "last_received", "id_sum")


def _signatures(web_files: DataFrame, host_files: DataFrame) -> DataFrame:
    cols = ("run_id", "report_id", "received_at")
    files = web_files.select(*cols).unionByName(host_files.select(*cols))
    return files.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.max("received_at").alias("last_received"),
        F.sum("report_id").alias("id_sum"))


def _current(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each stored run's current version and signature."""
    last = F.max_by(F.struct("version", *SIGNATURE), "version")
    return spark.read.parquet(f"{store_dir}/processed_runs").groupBy("run_id").agg(last.alias("last")).select("run_id", "last.*")


def _changed(signatures: DataFrame, store_dir: str) -> DataFrame:
    """Runs that the store lacks or holds for other files."""
    try:
        stored = _current(signatures.sparkSession, store_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return signatures
    return signatures.join(stored, ["run_id", *SIGNATURE], "left_anti")


def ingest_pass(spark: SparkSession, web_files: DataFrame, host_files: DataFrame, rules: DataFrame,
                runs: DataFrame, store_dir: str) -> int:
    """Run one pass; returns the number of runs (re)computed. One pass at a time may write a store."""
    ready = runs.filter(F.col("finished_at").isNotNull()).select("run_id").distinct()
    signatures = _signatures(web_files, host_files).join(ready, "run_id", "left_semi")
    # Fix the set of runs for this pass; it drives both the rows and the log.
    checkpoint_dir(spark)
    todo = _changed(signatures, store_dir).checkpoint(eager=True)
    n = todo.count()
    if n == 0:
        return 0
    keep = todo.select("run_id")
    web = web_files.join(keep, "run_id", "left_semi")
    host = host_files.join(keep, "run_id", "left_semi")
    narrow = stages.enriched_rows(spark, web, host, rules).select(*dict.fromkeys([*ORDER_COLS, *STORED_COLS[:-1]]))
    ranked = with_rank(narrow, stages.rank_order(), name="rank_in_run", group=["run_id"])
    version = time.time_ns()
    ranked.select(*STORED_COLS).write.parquet(f"{store_dir}/enriched/version={version}")
    todo.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{store_dir}/processed_runs")
    return n


def read_stored(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current rows of all stored runs."""
    current = _current(spark, store_dir).select("run_id", "version")
    return spark.read.parquet(f"{store_dir}/enriched").join(current, ["run_id", "version"]).select(*STORED_COLS)
