"""Exact Jaccard self-join of documents on five-word shingles, as link components.

Documents with the same shingles form one class, so copies are never compared.
Classes are found and linked in these steps:

1. Count for each shingle the classes that hold it. A class whose shingles are
   mostly its own cannot reach the similarity and is left out.
2. Sort each remaining class's shingles, rare ones first, in several global
   orders. Similar classes share a shingle among the first few in every order.
3. Under several hashes, deal the classes that share their smallest shingle into
   small crews, and link each class to its crew's leader if they are similar.
   This joins large groups of near copies in linear work.
4. Of classes that step 3 left in different components, those that share a
   prefix shingle under all orders are verified pair by pair.

Two classes in one component need no further comparison, so groups of any size
keep their full connectivity without listing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanfold.llm.components import components
from scanfold.llm.shingles import mix, shingle_sets
from scanfold.llm.storage import stored

PERCENT = 75
ORDERS = 3
LEADERS = 12
CREW = 8
SKETCH_WORDS = 16
RECENT = 8
POSTINGS_PER_RANGE = 1 << 21
_CLASS = "set_id long, n int, tokens array<long>, smallest array<long>, prefixes array<array<long>>, indexed int, sketch array<long>"


def set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 64 * ``SKETCH_WORDS`` slots, whether an odd number of the shingles falls into it.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    slots = mix(shingles) % np.uint64(64 * SKETCH_WORDS)
    return np.packbits(np.bincount(slots.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1).view(np.int64)


def document_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, n_shingles, set_id`` of every document; without words the set id is null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array([n for n, _ in found], pa.int64()), pa.array([i for _, i in found], pa.int64())],
                                             names=["key", "n_shingles", "set_id"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(run, "key long, n_shingles long, set_id long")


def postings(docs: DataFrame, text: str, ranges: int) -> DataFrame:
    """Shingles by range of their hash: each row packs a batch's 32-bit remainders, owners and the owners' ids and sizes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_id(s): s for s in shingle_sets(batch["text"]) if len(s)}
            if not sets:
                continue
            ids, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()], np.uint32)
            tokens = np.concatenate(list(sets.values()))
            owners = np.repeat(np.arange(len(ids), dtype=np.uint16 if len(ids) < 1 << 16 else np.uint32), sizes)
            part = ((tokens >> np.uint64(32)) % np.uint64(ranges)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            tokens, owners = tokens.astype(np.uint32)[order], owners[order]
            bounds = np.searchsorted(part[order], np.arange(ranges + 1))
            for r in np.flatnonzero(np.diff(bounds)):
                own = slice(bounds[r], bounds[r + 1])
                used, owner = np.unique(owners[own], return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([r], pa.int32()), "ids": [ids[used].tobytes()], "sizes": [sizes[used].tobytes()],
                    "tokens": [tokens[own].tobytes()], "owners": [owner.astype(owners.dtype).tobytes()], "wide": [owners.dtype == np.uint32]})

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "part int, ids binary, sizes binary, tokens binary, owners binary, wide boolean")


def shared_shingles(packed: DataFrame, buckets: int) -> DataFrame:
    """Shingles that several classes hold, regrouped by class: each row packs one range's part of one bucket of classes."""
    def run(group: tuple, table: pa.Table) -> pa.Table:
        ids, sizes, tokens = [], [], []
        for row in table.to_pylist():
            owner = np.frombuffer(row["owners"], np.uint32 if row["wide"] else np.uint16)
            ids.append(np.frombuffer(row["ids"], np.int64)[owner])
            sizes.append(np.frombuffer(row["sizes"], np.uint32)[owner])
            tokens.append(np.frombuffer(row["tokens"], np.uint32))
        ids, sizes, tokens = np.concatenate(ids), np.concatenate(sizes), np.concatenate(tokens)
        order = np.lexsort((ids, tokens))
        ids, sizes, tokens = ids[order], sizes[order], tokens[order]
        new = np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (ids[1:] != ids[:-1])])  # copies in several batches count once
        ids, sizes, tokens = ids[new], sizes[new], tokens[new]
        first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        holders = np.diff(np.append(first, len(tokens)))
        holders = np.repeat(holders, holders)
        keep = holders > 1
        ids, sizes, tokens, rarity = ids[keep], sizes[keep], tokens[keep], np.log2(holders[keep]).astype(np.uint8)
        bucket = (ids.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(int(b), order[bounds[b]:bounds[b + 1]]) for b in np.flatnonzero(np.diff(bounds))]
        return pa.table({"bucket": pa.array([b for b, _ in rows], pa.int32()), "part": pa.array([group[0].as_py()] * len(rows), pa.int32())}
                        | {name: pa.array([column[own].tobytes() for _, own in rows], pa.binary())
                           for name, column in (("ids", ids), ("sizes", sizes), ("tokens", tokens), ("rarity", rarity))})

    return packed.groupBy("part").applyInArrow(run, "bucket int, part int, ids binary, sizes binary, tokens binary, rarity binary")


def candidate_classes(shared: DataFrame, percent: int) -> DataFrame:
    """Classes that hold enough shared shingles to be similar to any other, with their prefixes."""
    def run(group: tuple, table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        ids, sizes, tokens, rarity = [np.concatenate([np.frombuffer(r[c], t) for r in rows])
                                      for c, t in (("ids", np.int64), ("sizes", np.uint32), ("tokens", np.uint32), ("rarity", np.uint8))]
        part = np.repeat([r["part"] for r in rows], [len(r["tokens"]) // 4 for r in rows]).astype(np.uint64)
        tokens = part << np.uint64(32) | tokens
        order = np.argsort(ids, kind="stable")
        bounds = np.flatnonzero(np.concatenate([[True], ids[order][1:] != ids[order][:-1], [True]]))
        found = []
        for a, b in zip(bounds, bounds[1:]):
            n, own = int(sizes[order[a]]), order[a:b]
            if 100 * (b - a) < percent * n:
                continue
            t, r = tokens[own], rarity[own]
            length = (b - a) - -(-percent * n // 100) + 1  # shingles of no other class come first and fill the rest
            scrambled = [mix(t + np.uint64(k)) for k in range(max(ORDERS, LEADERS))]
            found.append({"set_id": int(ids[own[0]]), "n": n, "tokens": t.view(np.int64).tolist(),
                          "smallest": [int(t[s.argmin()]) for s in scrambled[:LEADERS]],
                          "prefixes": [t[np.lexsort((s, r))[:length]].view(np.int64).tolist() for s in scrambled[:ORDERS]],
                          # Of two similar classes the smaller has a common shingle even earlier.
                          "indexed": (b - a) - -(-2 * percent * n // (100 + percent)) + 1,
                          "sketch": parity_sketch(t).tolist()})
        longs = pa.list_(pa.int64())
        return pa.Table.from_pylist(found, pa.schema([("set_id", pa.int64()), ("n", pa.int32()), ("tokens", longs), ("smallest", longs), ("prefixes", pa.list_(longs)),
                                                      ("indexed", pa.int32()), ("sketch", longs)]))

    return shared.groupBy("bucket").applyInArrow(run, _CLASS)


def verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Of pairs ``a, b``, those whose shingles reach the similarity."""
    side = lambda c: classes.select(F.col("set_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("tokens").alias(f"t_{c}"))
    both = F.size(F.array_intersect("t_a", "t_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def leader_pairs(classes: DataFrame) -> DataFrame:
    """Each class with the leader of its crew, for each hash.

    Classes with the same smallest shingle are dealt into crews of about
    ``CREW`` at random, anew for each hash, so a large group of near copies is
    tied together by many different leaders and none is in many pairs.
    """
    rows = classes.select(F.col("set_id").alias("a"), F.posexplode("smallest").alias("k", "token"))
    crews = rows.groupBy("k", "token").agg(F.ceil(F.count("*") / CREW).alias("crews"))
    rows = rows.join(crews, ["k", "token"]).withColumn("crew", F.pmod(F.xxhash64("a", "k"), F.col("crews"))).drop("crews")
    leaders = rows.groupBy("k", "token", "crew").agg(F.min("a").alias("b"))
    return rows.join(leaders, ["k", "token", "crew"]).filter("a != b").select("a", "b").distinct()


def prefix_pairs(classes: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes in different components that share a prefix shingle under every order."""
    own = classes.select("set_id", "n", "prefixes", "indexed", F.size("tokens").alias("shared")).join(joined, F.col("set_id") == F.col("id"), "left")
    rows = (own.select("set_id", "n", "shared", "indexed", F.coalesce("component", "set_id").alias("c"), F.posexplode("prefixes").alias("k", "prefix"))
               .select("set_id", "n", "shared", "c", "k", "indexed", "prefix", F.posexplode("prefix").alias("at", "token"))
               .withColumn("recent", F.slice("prefix", F.greatest(F.col("at") - RECENT, F.lit(0)) + 1, F.least("at", F.lit(RECENT)))).drop("prefix")
               .withColumn("early", F.col("at") < F.col("indexed")).drop("indexed"))
    main = (rows.groupBy("k", "token", "c").agg(F.count("*").alias("m"), F.max("early").alias("early")).groupBy("k", "token")
                .agg(F.max(F.struct("m", "c"))["c"].alias("main"), F.count("*").alias("parts"), F.max("early").alias("any"))
                .filter("parts > 1 and any").select("k", "token", "main"))
    rows = stored(rows.join(main, ["k", "token"]).join(classes.select("set_id", "sketch"), "set_id"), "prefixes")
    small = rows.filter("early").select("k", "token", *[F.col(c).alias(f"{c}_b") for c in ("set_id", "n", "shared", "c", "main", "at", "recent", "sketch")])
    # Before and after a common shingle, no more can be common than the side with fewer shingles there has.
    most = F.least("at", "at_b") + F.least(F.col("shared") - F.col("at"), F.col("shared_b") - F.col("at_b"))
    apart = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS))
    enough = lambda common: (100 + percent) * common >= percent * (F.col("n") + F.col("n_b"))
    similar_size = ((F.struct("n_b", "set_id_b") < F.struct("n", "set_id")) & enough(most)
                    & enough((F.col("shared") + F.col("shared_b") - apart) / 2)
                    & ~F.arrays_overlap("recent", "recent_b"))  # the first common shingle of a pair is enough, and has none before it
    # Of two classes in different components, one is outside the shingle's main component.
    outside = small.filter("c_b != main_b").join(rows, ["k", "token"]).filter(similar_size & (F.col("c") != F.col("c_b")))
    inside = small.filter("c_b = main_b").join(rows.filter("c != main"), ["k", "token"]).filter(similar_size)
    pairs = [p.select("k", F.col("set_id").alias("a"), F.col("set_id_b").alias("b")) for p in (outside, inside)]
    return (pairs[0].unionByName(pairs[1]).groupBy("a", "b").agg(F.bit_or(F.expr("shiftleft(1, k)")).alias("orders"))
                    .filter(F.col("orders") == (1 << ORDERS) - 1).select("a", "b"))


def similar_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Return ``key, n_shingles, component_id`` for every document.

    Two documents link if their sets of shingles have a Jaccard similarity of
    ``percent`` / 100 or more; a component is the smallest id reachable by links.
    Texts that are null or have no words link with nothing. Rows that repeat
    an id stay, and each is placed by its own text.
    """
    sets = stored(document_sets(docs, key, text), "shingle_sets")
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    ranges = max(64, -(-total // POSTINGS_PER_RANGE))
    classes = stored(candidate_classes(shared_shingles(postings(docs, text, ranges), ranges), percent), "candidate_classes")
    links = stored(verified(leader_pairs(classes), classes, percent), "leader_links")
    pairs = stored(prefix_pairs(classes, components(links), percent), "prefix_pairs")
    joined = components(links.unionByName(verified(pairs, classes, percent)))

    placed = sets.join(joined, F.col("set_id") == F.col("id"), "left").withColumn("c", F.coalesce("component", "set_id"))
    smallest = placed.filter("c is not null").groupBy("c").agg(F.min("key").alias("least"))
    return placed.join(smallest, "c", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("least", "key").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and the group of near duplicates it belongs to."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
