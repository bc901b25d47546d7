"""Order-aware deduplication.

"First" means first in input order, so ``dropDuplicates`` (which keeps an
arbitrary row) is not used. ``row_number() == 1`` over the key lets Spark plan
a partial ``WindowGroupLimit`` before the shuffle, so every map task sends at
most one row per key: a key holding a third of all rows costs no more shuffle
than any other.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from scanfold.schemas import ORDER_COLS

WEB_DEDUP_KEY = ("run_id", "finding_name", "severity", "asset")
MERGED_DEDUP_KEY = ("run_id", "scanner", "asset", "url_or_port", "finding_name")
STAGE_COUNTS = ("web_rows", "web_dedup", "host_rows")


def first_per_key(df: DataFrame, key, order=ORDER_COLS) -> DataFrame:
    """Keep the first row per key (nulls compare equal) in ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _reject_key(df: DataFrame, key) -> tuple:
    """With a ``_reason`` column, each reject row is a key of its own."""
    if "_reason" not in df.columns:
        return df, tuple(key)
    own = F.when(F.col("_reason").isNotNull(), F.struct("report_id", "pos1"))
    return df.withColumn("_reject_key", own), (*key, "_reject_key")


def dedup_web(web: DataFrame) -> DataFrame:
    """First web finding per run, name, severity and asset."""
    df, key = _reject_key(web, WEB_DEDUP_KEY)
    out = first_per_key(df, key)
    return out.drop("_reject_key") if "_reject_key" in df.columns else out


def dedup_findings(merged: DataFrame) -> DataFrame:
    """First merged finding per run, scanner, asset, location and name."""
    df, key = _reject_key(merged, MERGED_DEDUP_KEY)
    out = first_per_key(df, key)
    return out.drop("_reject_key") if "_reject_key" in df.columns else out


def first_with_sums(df: DataFrame, key, sums: dict[str, Column]) -> DataFrame:
    """The first row per key with sums over all rows that it stands for.

    Both come from one aggregation, which is partial before the shuffle like the
    row limit above. So the sums travel with the rows, and a repeated task can't count twice.
    """
    df, key = _reject_key(df, key)
    rest = [c for c in df.columns if c not in key and c not in sums]
    first = df.groupBy(*key).agg(F.min_by(F.struct(*rest), F.struct(*ORDER_COLS)).alias("_first"), *[F.sum(n).alias(c) for c, n in sums.items()])
    return first.select(*key, "_first.*", *sums).drop("_reject_key")


def merged_with_counts(web: DataFrame, host: DataFrame) -> DataFrame:
    """What both dedup steps and the union give, with the rows of each earlier stage that a row stands for.

    ``web_rows``, ``web_dedup`` and ``host_rows`` sum to the size of these stages. Rejects count nowhere.
    """
    is_finding = F.col("_reason").isNull() if "_reason" in web.columns else F.lit(True)
    count = lambda which: which.cast("long")
    first = first_with_sums(web, WEB_DEDUP_KEY, {"web_rows": count(is_finding)})
    return first_with_sums(union_findings(first, host), MERGED_DEDUP_KEY, {
        "web_rows": F.coalesce("web_rows", F.lit(0)), "web_dedup": count(is_finding & (F.col("src") == 0)), "host_rows": count(is_finding & (F.col("src") == 1))})


def stage_totals(merged: DataFrame) -> DataFrame:
    """``stage, rows`` of every ingest stage, from rows with the counts above."""
    total = merged.agg(F.count("*").alias("merged"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in STAGE_COUNTS])
    sizes = {c: F.col(c) for c in ("web_rows", "web_dedup", "host_rows")} | {"union": F.col("web_dedup") + F.col("host_rows"), "merged": F.col("merged")}
    return total.select(F.inline(F.array(*[F.struct(F.lit(stage).alias("stage"), rows.alias("rows")) for stage, rows in sizes.items()])))


def union_findings(web: DataFrame, host: DataFrame) -> DataFrame:
    """Bag union by column name; a column one side lacks is null there."""
    return web.unionByName(host, allowMissingColumns=True)
