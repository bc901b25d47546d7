"""Streaming alerts: one per urgent problem, written when the first file that shows it arrives.

Landed report files are read as a stream per scanner. A micro-batch's P1
findings are reduced to the first one of each problem, and those without an
earlier alert are stored under the batch's id. A batch that is repeated after a
stop looks only at the batches before it and replaces what it stored, so a
restart neither loses nor repeats an alert. The stored alerts belong to the
checkpoint they were made with.

Files are expected in the order of their ``received_at``, at least between batches.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from scanfold.functions.severity import PRIORITY_BOUNDS, canonical_severity, risk_score
from scanfold.operators.history import PROBLEM, problem_port
from scanfold.plans import stages
from scanfold.schemas import REPORT_FILES

SOURCES = {"web": stages.web_rows, "host": stages.host_rows}
_ALERTS = ("scanner string, asset string, port string, finding_name string, severity string, report_id bigint, "
           "run_id string, received_at timestamp, batch_id bigint")
ALERT_COLS = (*PROBLEM, "severity", "report_id", "run_id", "received_at")


def first_urgent(findings: DataFrame, files: DataFrame) -> DataFrame:
    """Per problem, its first P1 finding by the file's arrival, report id and place in the report.

    ``files`` gives each report's ``received_at``; of a report that landed twice the earlier time counts.
    """
    arrived = files.groupBy("report_id").agg(F.min("received_at").alias("received_at"))
    # A lambda names the severity once; otherwise the generated code outgrows what Java compiles.
    urgent = findings.filter(F.exists(F.array("severity"), lambda s: risk_score(canonical_severity(s)) >= dict(PRIORITY_BOUNDS)["P1"]))
    first = F.min(F.struct("received_at", "report_id", "pos1", "pos2", "pos3", "severity", "run_id"))
    return (urgent.withColumn("port", problem_port()).join(arrived, "report_id").groupBy(*PROBLEM).agg(first.alias("first"))
                  .select(*PROBLEM, *[f"first.{c}" for c in ALERT_COLS[len(PROBLEM):]]))


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_ALERTS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _ALERTS)


def alert_batch(source: str, out_dir: str):
    """What a stream does with each micro-batch of one source's files."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/{source}"
        found = first_urgent(SOURCES[source](batch), batch).alias("new")
        known = _stored(batch.sparkSession, path).filter(F.col("batch_id") < batch_id).select(*PROBLEM).alias("known")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in PROBLEM]
        (found.join(known, same, "left_anti").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return handle


def start(spark: SparkSession, landings: dict[str, str], out_dir: str, checkpoint_dir: str,
          files_per_batch: int | None = None, available_now: bool = False) -> list[StreamingQuery]:
    """Start a stream for each source (``web``, ``host``) and its landing folder."""
    queries = []
    for source, landing in landings.items():
        reader = spark.readStream.schema(REPORT_FILES)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(landing).writeStream.foreachBatch(alert_batch(source, out_dir)).option("checkpointLocation", f"{checkpoint_dir}/{source}")
        queries.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return queries


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    web, host = (_stored(spark, f"{out_dir}/{source}") for source in SOURCES)
    return web.unionByName(host).select(*ALERT_COLS)
