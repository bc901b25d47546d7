"""Prepare a document collection for training in five stages.

``run`` applies ``STAGES`` in order to ``documents``. Each stage gets what its
predecessor kept, writes its result to the shared folder and hands on the
written rows. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scanfold.llm import bpe, decontamination, jaccard_join, line_dedup, quality
from scanfold.llm.names import unused
from scanfold.llm.storage import stored


ROW_KEY = "row_key"


def set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """Rename columns that bear one of ``names``, which a stage adds itself."""
    return docs.withColumnsRenamed({old: new for old, new in zip(names, unused(docs, *names)) if old in docs.columns})


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEY``, a hash of id and text; ids alone may be null or repeat."""
    return docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))


def without(docs: DataFrame, unwanted: DataFrame, name: str) -> DataFrame:
    """Rows whose ``ROW_KEY`` isn't among the ``unwanted`` ones."""
    return docs.join(stored(unwanted.select(ROW_KEY).distinct(), name), ROW_KEY, "left_anti")


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row of each ``ROW_KEY``; only rows that repeat are shuffled."""
    repeated = stored(docs.groupBy(ROW_KEY).agg(F.count("*").alias("n")).filter("n > 1").select(ROW_KEY), "repeated")
    return docs.join(repeated, ROW_KEY, "left_anti").unionByName(docs.join(repeated, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rows = set_aside(docs, "evidence", "site_quality", "quality_score", "accepted")
    model = quality.fit(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.assess(rows, model).filter("accepted").select(rows.columns).toDF(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites share, and documents of which nothing else is left."""
    rows = set_aside(docs, "removed_lines")
    cleaned = line_dedup.remove_boilerplate(rows)
    changed = F.col("removed_lines") > 0
    return (cleaned.filter(~changed | (F.trim("text") != ""))
                   .withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast("long"))
                   .select(rows.columns).toDF(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates keep the document with the smallest id, one without an id only if none has one.

    Of rows that repeat both id and text one stays.
    """
    own = set_aside(docs, ROW_KEY)
    rows = with_row_key(own)
    groups = jaccard_join.similar_documents(rows, key=ROW_KEY).select(ROW_KEY, "component_id").distinct()
    members = stored(groups.join(rows.select(ROW_KEY, "doc_id").distinct(), ROW_KEY), "group_members")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY)
    first = members.groupBy("component_id").agg(F.min(order)[ROW_KEY].alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = members.join(first, "component_id").filter(F.col(ROW_KEY) != F.col("first"))
    return without_repeats(without(rows, copies, "near_duplicates")).select(own.columns).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    own = set_aside(docs, ROW_KEY)
    rows = with_row_key(own)
    leaks = decontamination.find_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key=ROW_KEY)
    return without(rows, leaks, "leaks").select(own.columns).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids."""
    return bpe.encode_documents(docs, bpe.tokenizer_definition())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded collection."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
