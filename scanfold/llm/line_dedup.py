"""Removal of boilerplate lines by how many sites they spread over.

HyperLogLog sketches estimate each line's number of distinct sites; they merge
in the aggregation, so a line in a third of all documents costs one small row
a task. Lines whose estimate is near the threshold get an exact count. Lines
at or over the threshold are removed everywhere but in the first document that
has them, so no text disappears from the collection.

Near copies of that first document neither count nor lose the line: their
common lines are their own text, and whole copies can still be recognized as
copies later. Fingerprints, the smallest hashes of a text's five-word runs,
tell them from documents that share little but the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from scanfold.llm.names import unused
from scanfold.llm.storage import stored

# One of two sites may quote the other; a line that unrelated documents on a third site have too belongs to none of them.
MIN_SITES = 3
SKETCH_BITS = 12
RELATIVE_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)
RUN_WORDS = 5
FINGERPRINT = 64
# Two texts that each share three quarters with a third share half with each other; the rest allows for the estimate's error.
COPY_SIMILARITY = 0.4


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Of rows ``line, site, place``, the lines on ``min_sites`` sites or more, each with its first place."""
    spread = stored(
        lines.groupBy("line").agg(F.count("*").alias("n"), F.min("place").alias("first"), F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
             .filter(F.col("n") >= min_sites)
             .select("line", "first", F.hll_sketch_estimate("sketch").alias("sites")), "line_spread")
    margin = 1 + 4 * RELATIVE_ERROR * min_sites
    sure = spread.filter(F.col("sites") > min_sites + margin)
    near = spread.filter(F.abs(F.col("sites") - min_sites) <= margin)
    counted = (lines.join(near.select("line"), "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("exact"))
                    .filter(F.col("exact") >= min_sites).select("line"))
    return stored(sure.unionByName(near.join(counted, "line", "left_semi")).select("line", "first"), "boilerplate")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Of rows ``h, text``, each different text's ``FINGERPRINT`` smallest hashes of its runs of words."""
    words = docs.select("h", F.split(F.lower(F.trim("text")), r"\s+").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (RUN_WORDS - 1), F.lit(1)))
    runs = F.transform(starts, lambda i: F.hash(F.slice("words", i, RUN_WORDS)))
    return words.select("h", F.slice(F.sort_array(F.array_distinct(runs)), 1, FINGERPRINT).alias("print")).groupBy("h").agg(F.any_value("print").alias("print"))


def similarity(a: str, b: str) -> Column:
    """Estimated share of common runs among all runs of two fingerprinted texts."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, FINGERPRINT)
    return F.size(F.array_intersect(smallest, F.array_intersect(a, b))) / F.size(smallest)


def without_copies(lines: DataFrame, common: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``lines`` with a common line, but for those in near copies of the line's first document."""
    found = stored(lines.join(common, "line").withColumn("h", F.col("place.h")).withColumn("first_h", F.col("first.h")), "common_lines")
    prints = stored(fingerprints(docs), "fingerprints")
    firsts = prints.join(found.select(F.col("first_h").alias("h")).distinct(), "h", "left_semi").select(F.col("h").alias("first_h"), F.col("print").alias("first_print"))
    # Many lines of one document often have the same first document, so pairs of texts are compared once.
    pairs = found.filter("h != first_h").select("h", "first_h").distinct().join(prints, "h").join(firsts, "first_h")
    copies = stored(pairs.filter(similarity("print", "first_print") >= COPY_SIMILARITY).select("h", "first_h"), "copies")
    is_first = F.col("place").eqNullSafe(F.col("first"))
    return found.filter(is_first | (F.col("h") != F.col("first_h"))).join(copies, ["h", "first_h"], "left_anti").select("line", "site", "place")


def split_lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def remove_boilerplate(docs: DataFrame, *, min_sites: int = MIN_SITES, key: str = "doc_id", text: str = "text", site: str = "source") -> DataFrame:
    """Return all documents without boilerplate lines, with the count ``removed_lines``.

    Lines are compared without blanks at their ends; blank lines stay. A near
    copy of the first document with a line keeps that line. A null
    site counts for no site. Documents that lose no line, null texts included,
    are returned as they are. Rows that repeat a document are treated alike.
    An existing ``removed_lines`` column is replaced.
    """
    docs = docs.drop("removed_lines")
    same = F.xxhash64(text)
    lines = (docs.select(F.col(key).alias("k"), same.alias("h"), F.col(site).alias("site"), F.posexplode(split_lines(text)).alias("at", "raw"))
                 .withColumn("raw", F.trim(F.regexp_replace("raw", "\r$", ""))).filter("raw != ''")
                 .select(F.xxhash64("raw").alias("line"), "site", F.struct("k", "h", "at").alias("place")))
    lines = stored(lines.withColumn("site", F.col("site").cast("string")), "lines")  # read three times; texts are split once
    lines = stored(without_copies(lines, boilerplate_lines(lines, min_sites), docs.select(same.alias("h"), F.col(text).alias("text"))), "spread_lines")
    common = boilerplate_lines(lines, min_sites)
    k, h, numbers = unused(docs, "k", "h", "gone")
    gone = (lines.join(common, "line").filter(~F.col("place").eqNullSafe(F.col("first")))
                 .groupBy(F.col("place.k").alias(k), F.col("place.h").alias(h)).agg(F.collect_set("place.at").alias(numbers)))
    # Documents meet their own few numbers, so a line that many share makes no hot key.
    joined = docs.join(gone, F.col(key).eqNullSafe(F.col(k)) & (same == F.col(h)), "left")
    kept = F.array_join(F.filter(split_lines(text), lambda _, i: ~F.array_contains(numbers, i)), "\n")
    return joined.select(*[F.when(F.col(numbers).isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else docs[c] for c in docs.columns],
                         F.coalesce(F.size(numbers), F.lit(0)).alias("removed_lines"))


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their text after boilerplate removal."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return remove_boilerplate(docs).select("doc_id", "removed_lines", "text")
