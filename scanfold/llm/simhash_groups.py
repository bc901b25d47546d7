"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

A fingerprint has a bit for each bit of the 64-bit hashes of a text's three-word
shingles, repeats included: 1 if over half of the hashes have it.

Equal fingerprints are one row from then on. The others meet through masks that
cover every small difference: each bit position has a number of ``RADIUS + 1`` binary
digits, and each mask keeps the positions whose number has an odd count of ones in
common with the mask's own. The numbers of ``RADIUS`` positions never span all masks, so one
mask at least keeps none of them, and any two fingerprints within the radius are equal under it.

Fingerprints that are equal under a mask aren't compared pair by pair. Two differ in
two bits or fewer exactly if some value differs from both in one bit at most, so each
one lists such values, but only for bits in which its own groups differ at all. At most 65
fingerprints share a value; they are linked to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from scanfold.llm.components import components
from scanfold.llm.storage import stored

WORDS = 3
SEED = 42
RADIUS = 2
_BITS = 64
_PART = 1 << 16


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of 64 bits; any ``radius`` bits are all missing from one of them."""
    numbers = (1 << radius + 1) - 1
    return [sum(1 << bit for bit in range(_BITS) if ((1 + bit % numbers) & mask).bit_count() % 2) for mask in range(1, numbers + 1)]


def fingerprint(text: bytes) -> int:
    """The fingerprint of a whole text; without words it is zero."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII blanks separate
    if not words:
        return 0
    joined, width = b" ".join(words), min(WORDS, len(words))
    ends = list(accumulate(words, lambda at, word: at + 1 + len(word), initial=-1))
    shingles = map(joined.__getitem__, map(slice, [end + 1 for end in ends], ends[width:]))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, count, _PART):
        ones += np.unpackbits(hashes[at:at + _PART].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``print``, the fingerprint as a signed number, of every row; null texts read as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(value.as_buffer().to_pybytes()) if value.is_valid else 0 for value in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(prints, pa.int64())], names=["key", "print"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(run, "key long, print long")


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``print`` values within the radius, directly or through others."""
    masks = np.array(covering_masks(), np.uint64).view(np.int64).tolist()
    under = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(mask)) for mask in masks])).alias("mask", "kept"))
    # Bits in which the members of a group differ; two members that differ in too many are no pair.
    groups = (under.groupBy("mask", "kept").agg(F.bit_or("print").bitwiseXOR(F.bit_and("print")).alias("open"), F.count("*").alias("n"))
                   .filter((F.col("n") > 2) | (F.col("n") == 2) & (F.bit_count("open") <= RADIUS)).drop("n"))
    own = under.join(groups, ["mask", "kept"]).groupBy("print").agg(F.bit_or("open").alias("open"))
    bits = F.filter(F.array(*[F.lit(1 << bit if bit < 63 else -1 << 63) for bit in range(_BITS)]), lambda bit: F.col("open").bitwiseAND(bit) != 0)
    values = own.select("print", F.explode(F.concat(F.array("print"), F.transform(bits, lambda bit: F.col("print").bitwiseXOR(bit)))).alias("value"))
    near = values.groupBy("value").agg(F.collect_set("print").alias("near")).filter(F.size("near") > 1)
    return near.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).filter("a != b").distinct()


def similar_fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row.

    Two rows link if their fingerprints differ in ``RADIUS`` bits at most; a component is the
    smallest key reachable by links. Texts that are null or have no words have the fingerprint zero and
    link like any other. Rows without a key join a component but don't name it.
    """
    rows = stored(fingerprints(docs, key=key, text=text), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("key").alias("least")), "distinct_fingerprints")
    joined = components(close_links(prints.select("print")))
    prints = prints.join(joined, F.col("print") == F.col("id"), "left").withColumn("component", F.coalesce("component", "print"))
    least = prints.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(prints.select("print", "component").join(least, "component").select("print", "component_id"), "named_fingerprints")
    return rows.join(named, "print").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return similar_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
