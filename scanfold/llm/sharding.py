"""Two-pass external shuffle of documents into training shards.

Pass one scatters rows into buckets that fit a task's memory, by a seeded hash
of the key. Pass two puts each bucket into a random order and writes it. The
buckets in turn form one random order of all rows, which is cut into shards
whose row counts differ by one at most. The same seed, rows and shard count
give the same shards on any cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanfold.llm.names import unused
from scanfold.llm.storage import new_folder

BUCKET_BYTES = 32 << 20
SHARDS = 24


def shuffle_into_shards(docs: DataFrame, folder: str, *, shards: int = SHARDS, key: str = "doc_id",
                        text: str = "text", seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows to ``folder``, one subfolder for each shard, and return them.

    The result has the rows' columns, ``shard`` from 0 and ``slot``, the place
    in the shard, gapless from 0; columns of the same names are replaced. Keys
    should be unique: rows that share key and text share a bucket. Null texts and null
    keys are kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 8
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(buckets)).cast("int")
    number_column, = unused(rows, "bucket")

    # One number for each bucket_bytes of input.
    counts = np.zeros(buckets, np.int64)
    for b, n in rows.groupBy(bucket).count().toLocalIterator():
        counts[b] = n
    ends = np.cumsum(counts)
    whole = int(ends[-1])
    shared = spark.sparkContext.broadcast(ends - counts)
    schema = rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema

    def shuffled(group: tuple, table: pa.Table) -> pa.Table:
        number = group[0].as_py()
        table = table.drop_columns([number_column])
        table = table.take(pa.compute.sort_indices(table, [(key, "ascending"), (text, "ascending")]))
        # Generator.permutation is a Fisher-Yates shuffle.
        table = table.take(np.random.default_rng([seed, number]).permutation(len(table)))
        place = shared.value[number] + np.arange(len(table), dtype=np.int64)
        shard = place * shards // whole
        slot = place - -(-shard * whole // shards)
        return table.append_column("shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(slot))

    (rows.withColumn(number_column, bucket).groupBy(number_column).applyInArrow(shuffled, schema)
         .write.partitionBy("shard").parquet(folder))
    return spark.read.schema(schema).parquet(folder)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 24 shards of equal row counts; return each one's size, checksum and place."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(docs, new_folder(spark, "shards")).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))
