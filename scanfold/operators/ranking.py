"""Consecutive ranks over a whole table, or within groups, without moving
all rows into one task.

A window with no PARTITION BY sorts everything in one task. Instead the rows
are range-partitioned on the sort keys (Spark samples the keys, so a hot
group is split over many partitions), sorted within each partition and
numbered locally with ``monotonically_increasing_id`` (partition index in the
upper bits, position in the lower 33). A small aggregation counts rows per
partition (and group); its running sum is each partition's offset. The count
table has at most one row per partition (and group), so for a whole-table
rank it is broadcast.

Range bounds come from a sample, which computes its input once more. So the
rows are first checkpointed (to the session's checkpoint directory), and whatever
made them runs once; callers should pass few columns. The sample's seed depends on
the RDD, so two plans over the same rows may cut them differently. The numbered rows
are therefore checkpointed too, and both the counts and the rows are read from that copy.
"""

from pyspark.sql import DataFrame, Window, functions as F

from scanfold.plans.workspace import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, num_partitions):
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_rank(df: DataFrame, order, name: str = "rank", group=(), num_partitions=None,
              stored: bool = False) -> DataFrame:
    """Add ``name`` = 1..n in ``order`` over the table, or within each ``group``.

    ``order`` must make rows unique (include an input-order key) for ranks to
    be distinct and reproducible. ``stored`` says that ``df`` only reads a stored table.
    """
    group = list(group)
    keys = [*group, *order]
    n = _partitions(df, num_partitions)
    checkpoint_dir(df.sparkSession)
    df = df if stored else df.checkpoint(eager=True)
    numbered = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_seq", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_seq", 33))
                .withColumn("_local", F.col("_seq").bitwiseAND(F.lit(_LOW_BITS))))
    numbered = numbered.checkpoint(eager=True)
    gnames = [f"_g{i}" for i in range(len(group))]
    counts = (numbered.groupBy(F.col("_part").alias("_opart"),
                               *[F.col(g).alias(a) for g, a in zip(group, gnames)])
              .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")))
    w = Window.partitionBy(*gnames).orderBy("_opart").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    if not group:
        # One row per partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
    cond = [F.col("_part") == F.col("_opart")] + \
        [F.col(g).eqNullSafe(F.col(a)) for g, a in zip(group, gnames)]
    joined = numbered.join(offsets, cond, "inner")
    rank = F.col("_off") + (F.col("_local") - F.col("_first")) + 1
    return (joined.withColumn(name, rank.cast("bigint"))
            .drop("_seq", "_part", "_opart", "_local", "_first", "_off", *gnames))
