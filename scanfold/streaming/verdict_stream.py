"""Streaming verdict recording: keep the latest valid verdict per finding key.

Each micro-batch goes through the keyed verdict store
(``scanfold.plans.verdict_store``). The store keeps the
maximum (checked_at, verdict_id) per key, so late-arriving older verdicts,
repeated deliveries and replays after a restart leave the state unchanged.
"""

from pyspark.sql import DataFrame, SparkSession, types as T

from scanfold.plans.verdict_store import read_verdict_state, record_verdict_batch

VERDICTS = T.StructType([
    T.StructField("verdict_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("scanner", T.StringType()),
    T.StructField("asset", T.StringType()),
    T.StructField("url_or_port", T.StringType()),
    T.StructField("finding_name", T.StringType()),
    T.StructField("checked_at", T.TimestampType()),
    T.StructField("agent_status", T.StringType()),
    T.StructField("agent_command", T.StringType()),
    T.StructField("agent_evidence", T.StringType()),
])


def start(spark: SparkSession, landing: str, store_dir: str, checkpoint_dir: str,
          files_per_batch: int = 1, available_now: bool = False):
    def handle(batch: DataFrame, batch_id: int) -> None:
        record_verdict_batch(batch, store_dir)

    stream = spark.readStream.schema(VERDICTS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def state(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_verdict_state(spark, store_dir)
