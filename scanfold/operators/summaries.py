"""Counts, distributions and top-k lists.

Fixed-level distributions are one aggregation with a conditional count per
level, unpivoted afterwards, so empty levels still give a row and no join to
a level table is needed. Top-k lists aggregate first (partial + final, so a
hot key is folded on the map side), then take k rows with a distributed
``TakeOrderedAndProject``; ranks are numbered over those k rows only. Ties
go to the group whose first row comes first in the given order.
"""

from pyspark.sql import DataFrame, Window, functions as F

from scanfold.functions.text import WEB_LEVELS

HOST_LEVELS = ("Critical", "High", "Medium", "Low", "Log")
PRIORITIES = ("P1", "P2", "P3", "P4")
CONFIDENCE_BANDS = (("high", 0.9), ("medium", 0.7))  # then "low" above 0, else "zero"


def _pct(part, total):
    return F.when(total > 0, F.lit(100.0) * part / total).otherwise(F.lit(0.0))


def level_counts(df: DataFrame, column: str, levels, label: str = None, with_pct: bool = False) -> DataFrame:
    """One row per level (zeros included), counted in one pass."""
    label = label or column
    aggs = [F.count_if(F.col(column) == lv).alias(f"c{i}") for i, lv in enumerate(levels)]
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    rows = F.array(*[F.struct(F.lit(lv).alias(label), F.col(f"c{i}").alias("rows"),
                              _pct(F.col(f"c{i}"), F.col("_total")).alias("pct"))
                     for i, lv in enumerate(levels)])
    out = counts.select(F.inline(rows))
    return out if with_pct else out.drop("pct")


def confidence_bands(mapped: DataFrame) -> DataFrame:
    c = F.col("attack_confidence")
    band = F.when(c >= CONFIDENCE_BANDS[0][1], "high").when(c >= CONFIDENCE_BANDS[1][1], "medium") \
        .when(c > 0, "low").otherwise("zero")
    return level_counts(mapped.withColumn("band", band), "band", ("high", "medium", "low", "zero"))


def mapping_coverage(mapped: DataFrame) -> DataFrame:
    agg = mapped.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("attack_technique_id").isNotNull()).alias("mapped"))
    return agg.select("total", "mapped", (F.col("total") - F.col("mapped")).alias("unmapped"),
                      _pct(F.col("mapped"), F.col("total")).alias("mapped_pct"),
                      _pct(F.col("total") - F.col("mapped"), F.col("total")).alias("unmapped_pct"))


def top_k(df: DataFrame, key: str, first_by, k: int = None, label: str = None) -> DataFrame:
    """Groups of ``key`` by row count (desc), ties by first row in ``first_by`` order.

    ``first_by`` is a struct column whose minimum is the group's first row.
    Returns key, rows and rank (int).
    """
    label = label or key
    grouped = df.groupBy(F.col(key).alias(label)).agg(
        F.count(F.lit(1)).alias("rows"), F.min(first_by).alias("_first"))
    ordered = grouped.orderBy(F.col("rows").desc(), F.col("_first").asc())
    if k is not None:
        ordered = ordered.limit(k)
    # At most k rows here (or one per distinct group when k is None and the
    # key is a bounded label such as a tactic).
    w = Window.orderBy(F.col("rows").desc(), F.col("_first").asc())
    return ordered.withColumn("rank", F.row_number().over(w).cast("int")).drop("_first")


def top_with_other(df: DataFrame, key: str, first_by, k: int = 10, other: str = "Other") -> DataFrame:
    """Top k groups with percent of all rows, and one ``Other`` row if more exist.

    One chain over ``df``: count per group and rank, fold ranks above k into
    ``Other`` (rank k+1, pct null), then aggregate the folded rows. ``key``
    must be a bounded label (tactics come from the rule table), so the ranked
    groups are few.
    """
    in_top = F.col("rank") <= k
    folded = top_k(df, key, first_by).select(
        F.when(in_top, F.col("rank")).otherwise(F.lit(k + 1)).alias("rank"),
        F.when(in_top, F.col(key)).otherwise(F.lit(other)).alias(key),
        "rows")
    out = (folded.groupBy("rank", key).agg(F.sum("rows").alias("rows"))
           .withColumn("_total", F.sum("rows").over(Window.partitionBy())))
    return out.select(
        F.col("rank").cast("int").alias("rank"), key, F.col("rows").cast("bigint").alias("rows"),
        F.when(F.col("rank") <= k, _pct(F.col("rows"), F.col("_total"))).cast("double").alias("pct"))


def summary_rows(section: str, df: DataFrame, label: str, rows: str = "rows",
                 rank: str = None, pct: str = None) -> DataFrame:
    """Shape one summary section as (section, label, rank, rows, pct)."""
    return df.select(
        F.lit(section).alias("section"),
        F.col(label).cast("string").alias("label"),
        (F.col(rank).cast("int") if rank else F.lit(None).cast("int")).alias("rank"),
        F.col(rows).cast("bigint").alias("rows"),
        (F.col(pct).cast("double") if pct else F.lit(None).cast("double")).alias("pct"))


def asset_rollup(due: DataFrame) -> DataFrame:
    """Per asset: findings, findings per weighted tier, highest weighted score
    and earliest remediation deadline.

    ``due`` carries weighted_priority, weighted_score and due_at (see
    ``scoring.remediation_due``). One partial aggregation before the shuffle,
    so an asset holding a large share of the findings costs one row per task.
    """
    tier = F.col("weighted_priority")
    return due.groupBy("asset").agg(
        F.count(F.lit(1)).alias("findings"),
        *[F.count_if(tier == p).alias(p.lower()) for p in PRIORITIES],
        F.max("weighted_score").alias("max_weighted_score"),
        F.min("due_at").alias("first_due_at"))
