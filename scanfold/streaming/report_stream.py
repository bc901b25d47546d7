"""Streaming ingest of landed report files into the merged findings table.

Landed files (one row per report, as in the landing tables) are read as a
file stream. Each micro-batch is parsed once, and its rows are reduced to the
batch's candidates: the first web row per web dedup key and the first host row per
merged key. Unusable inputs travel with them as reject rows. One write stores both
under the batch id with dynamic partition overwrite, so a replayed batch (after
a restart from the checkpoint) replaces itself.

"First" is decided by input order (file path, positions), not arrival
order: the first row of a key over all files is the first among the
batches' candidates, so the merged table -- deduplication over the stored
candidates -- equals the batch result over all files, late files included.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanfold.operators.dedup import dedup_findings, dedup_web, union_findings
from scanfold.plans import stages
from scanfold.schemas import REPORT_FILES

MERGED_COLS = ("scanner", "report_id", "pos1", "pos2", "pos3", "run_id", "asset", "url_or_port",
               "finding_name", "severity")
_CANDIDATE_COLS = ("src", "file_path", *MERGED_COLS)
_CANDIDATES = ("src int, file_path string, scanner string, report_id bigint, pos1 int, pos2 int, pos3 int, run_id string, "
               "asset string, url_or_port string, finding_name string, severity string")


def _store(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's candidates and rejects side by side in one write, so each report is parsed once."""
    (stages.with_kind(rows, *_CANDIDATE_COLS).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "kind").parquet(path))


def web_batch(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        _store(dedup_web(stages.web_rows_with_rejects(batch)), f"{out_dir}/web", batch_id)
    return handle


def host_batch(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        _store(dedup_findings(stages.host_rows_with_rejects(batch)), f"{out_dir}/host", batch_id)
    return handle


def start(spark: SparkSession, web_landing: str, host_landing: str, out_dir: str,
          checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = False):
    """Start the two file streams; returns the two StreamingQuery handles."""
    queries = []
    for name, landing, handler in (("web", web_landing, web_batch(out_dir)),
                                   ("host", host_landing, host_batch(out_dir))):
        stream = (spark.readStream.schema(REPORT_FILES)
                  .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
        writer = (stream.writeStream.foreachBatch(handler)
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def _stored(spark: SparkSession, out_dir: str, source: str, kind: str) -> DataFrame:
    """The stored rows of one source and kind; empty before the first batch."""
    schema = stages.with_kind(spark.createDataFrame([], f"{_CANDIDATES}, _reason string"), *_CANDIDATE_COLS).schema
    try:
        return spark.read.schema(schema).parquet(f"{out_dir}/{source}").filter(F.col("kind") == kind)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merged_findings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged findings table over every batch stored so far."""
    web, host = (_stored(spark, out_dir, source, "finding").select(*_CANDIDATE_COLS) for source in ("web", "host"))
    return dedup_findings(union_findings(dedup_web(web), host)).select(*MERGED_COLS)


def rejected_inputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine over every batch stored so far."""
    web, host = (_stored(spark, out_dir, source, "reject") for source in ("web", "host"))
    return stages.quarantined(web.unionByName(host))
