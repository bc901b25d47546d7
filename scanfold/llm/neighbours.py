"""Nearest neighbours by a block matrix join.

Queries and candidates are cut into blocks, and each pair of blocks is one tile
of the distance matrix. In a tile, a product of int8 vectors gives every
distance with a bound on its quantisation error. Only pairs whose lower bound
reaches a query's nearest upper bounds are computed again, in double precision
on the original vectors, so no true neighbour is lost. Heaps merge the tiles'
short lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
NEIGHBOURS = 10
_FOUND = "query_id long, vec_id long, score double"


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as a float64 matrix."""
    vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def quantised(m: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values, their scales, the length of each rounded vector and of its rounding error."""
    scale = np.abs(m).max(axis=1) / 127
    values = np.rint(m / scale[:, None]).astype(np.int8)
    rounded = values * scale[:, None]
    return values, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(m - rounded, axis=1)


def int8_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products: float32 holds them up to 1040 dimensions, float64 beyond."""
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    return a.astype(kind) @ b.astype(kind).T


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """Each query's ``k`` nearest of the tile's other vectors, nearest first, as (query, id, distance)."""
    qv, qs, ql, qe = quantised(queries)
    cv, cs, cl, ce = quantised(vectors)
    lengths = (vectors ** 2).sum(axis=1)
    for at in range(0, len(queries), 256):
        rows = slice(at, at + 256)
        dot = int8_products(qv[rows], cv) * qs[rows, None] * cs
        slack = 2 * (ql[rows, None] * ce + qe[rows, None] * (cl + ce)) + 1e-9
        square = (queries[rows] ** 2).sum(axis=1)[:, None] + lengths - 2 * dot
        slack += 1e-12 * np.abs(square)
        own = query_ids[rows, None] == ids
        upper = np.where(own, np.inf, square + slack)
        reach = np.partition(upper, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for i in range(len(reach)):
            near = np.flatnonzero((square[i] - slack[i] <= reach[i]) & ~own[i])
            exact = np.sqrt(((vectors[near] - queries[at + i]) ** 2).sum(axis=1))
            for j in np.lexsort((ids[near], exact))[:k]:
                yield int(query_ids[at + i]), int(ids[near[j]]), float(exact[j])


def nearest(vectors: DataFrame, is_query: Column, *, k: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Find each query's ``k`` nearest other rows by Euclidean distance.

    ``is_query`` tells which rows search; all rows are candidates except those
    with the query's own id. Returns ``query_id, rank, vec_id, score``: rank
    from 1, nearest first, ties to the smaller id. Vectors that are null, empty,
    zero or hold a null, NaN or infinity take no part, nor do rows without an
    id. Vectors are compared with those of their own length only. A query
    with fewer than ``k`` candidates gets all of them.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.filter(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.size(vector).alias("d"), is_query.alias("q"))
    n, queries = rows.agg(F.count("*"), F.count_if("q")).first()
    down, across = max(1, -(-queries // QUERY_BLOCK)), max(1, -(-n // CANDIDATE_BLOCK))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = rows.filter("q").select("id", "v", "d", block(down).alias("row"), every(across).alias("column"))
    # New aliases, as a cogroup tells its two sides apart by column identity.
    right = rows.select(*[F.col(c).alias(c) for c in ("id", "v", "d")], block(across).alias("column"), every(down).alias("row"))

    def tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(candidates):
            found = list(nearest_in_tile(queries["id"].to_numpy(), matrix(queries["v"]), candidates["id"].to_numpy(), matrix(candidates["v"]), k))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    tiles = left.groupBy("row", "column", "d").cogroup(right.groupBy("row", "column", "d")).applyInArrow(tile, _FOUND)
    # One sorted list for each query and tile.
    lists = tiles.groupBy("query_id", F.spark_partition_id()).agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    return merged(lists, k)


def merged(lists: DataFrame, k: int) -> DataFrame:
    """Merge each query's sorted short lists by a heap and number the ``k`` nearest."""
    def run(group: tuple, table: pa.Table) -> pa.Table:
        near = list(islice(merge(*([(x["score"], x["vec_id"]) for x in part] for part in table["near"].to_pylist())), k))
        return pa.table({"query_id": pa.array([group[0].as_py()] * len(near), pa.int64()), "rank": pa.array(range(1, len(near) + 1), pa.int32()),
                         "vec_id": pa.array([v for _, v in near], pa.int64()), "score": pa.array([s for s, _ in near], pa.float64())})

    return lists.groupBy("query_id").applyInArrow(run, "query_id long, rank int, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
