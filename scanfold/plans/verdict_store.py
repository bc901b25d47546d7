"""Keyed verdict table: the latest valid verdict per finding key.

Verdicts arrive in batches (files, streaming micro-batches). Each batch is
reduced to its latest valid verdict per key and appended. The state is the
latest verdict per key over everything appended: ``max`` over (checked_at,
verdict_id) is order-independent and idempotent, so batches may arrive in any
order, and a batch recorded again after a stop leaves the state unchanged.
Nothing that an earlier run stored is removed.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from scanfold.operators.triage import VERDICT_KEY, latest_verdicts

STATE_COLS = (*VERDICT_KEY, "verdict_id", "checked_at", "agent_status", "agent_command", "agent_evidence")


def record_verdict_batch(verdicts: DataFrame, store_dir: str) -> None:
    """Add one batch of raw verdicts to the store."""
    latest_verdicts(verdicts).select(*STATE_COLS).write.mode("append").parquet(store_dir)


def read_verdict_state(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current state: one row per finding key with its latest valid verdict."""
    latest = F.max(F.struct("checked_at", "verdict_id", "agent_status", "agent_command", "agent_evidence"))
    return spark.read.parquet(store_dir).groupBy(*VERDICT_KEY).agg(latest.alias("v")).select(*VERDICT_KEY, *[f"v.{c}" for c in STATE_COLS[len(VERDICT_KEY):]])
