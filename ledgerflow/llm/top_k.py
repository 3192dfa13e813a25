"""Exact search for the vectors with the largest inner products, by branch and bound.

Queries and candidates meet in tiles of bounded size. A tile holds its vectors
dimension by dimension. Scores grow block by block of dimensions, and after each
block only those candidates stay that could still reach the query's k-th score:
the rest of an inner product is at most the product of the remaining lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERIES_PER_TILE = 2048
CANDIDATES_PER_TILE = 8192
BLOCK = 16

_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as integers floor(256 x), one per row; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(256 * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def _tails(x: np.ndarray, cuts: range) -> list[np.ndarray]:
    """Lengths of the vectors in rows of ``x`` from each cut on."""
    return [np.sqrt((x[:, c:] ** 2).sum(1)) for c in cuts]


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query (all, if fewer), never the query's own row; ties go to smaller ids."""
    energy = np.argsort(-(vectors**2).sum(0), kind="stable")
    queries, vectors = queries[:, energy], vectors[:, energy]
    width = vectors.shape[1]
    if len(vectors) * len(queries) and width * float(np.abs(vectors).max()) * float(np.abs(queries).max()) >= 2**53:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)  # doubles would round
    cuts = range(BLOCK, width, BLOCK)
    rest, own_rest = _tails(vectors.astype(float), cuts), _tails(queries.astype(float), cuts)
    columns = np.ascontiguousarray(vectors.T)
    probe = np.linspace(0, len(ids) - 1, min(len(ids), 64 * k)).astype(int)
    seen = np.where(query_ids[:, None] == ids[probe], -np.inf, (queries @ columns[:, probe]).astype(float))
    least = np.partition(seen, -k, axis=1)[:, -k] if len(probe) >= k else np.full(len(queries), -np.inf)
    found = []
    for i, q in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[i])
        score = q[:BLOCK] @ columns[:BLOCK, alive]
        for n, cut in enumerate(cuts):
            reach = score + rest[n][alive] * own_rest[n][i]
            stay = reach * (1 + 1e-9 * np.sign(reach)) + 1e-3 >= least[i]
            alive, score = alive[stay], score[stay]
            score = score + q[cut:cut + BLOCK] @ columns[cut:cut + BLOCK, alive]
        top = np.lexsort((ids[alive], -score))[:k]
        found.append((np.full(len(top), query_ids[i]), ids[alive][top], score[top].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` vectors with the largest products for each query.

    Both tables have ``vec_id`` and ``embedding``; components count as floor(256 x).
    Vectors that are NULL or hold NULL or non-finite components, and rows without
    an id, take no part. Repeated candidates each count; of repeated queries the
    largest vector does. Each tile of queries meets each tile of candidates once.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    vectors, queries = (df.where(usable).select(*columns) for df in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    rows, asked = -(-vectors.count() // CANDIDATES_PER_TILE) or 1, -(-queries.count() // QUERIES_PER_TILE) or 1

    def tiled(df: DataFrame, own: str, count: int, other: str, copies: int, query: bool) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other),
                         F.lit(query).alias("query"))

    tiles = tiled(vectors, "c", rows, "q", asked, False).unionByName(tiled(queries, "q", asked, "c", rows, True))

    def search(table: pa.Table) -> pa.Table:
        is_query = table["query"].to_numpy()
        sides = [table.filter(pa.array(is_query == side)) for side in (True, False)]
        if not all(s.num_rows for s in sides):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        width = max(max(s["embedding"].combine_chunks().value_lengths().to_numpy().max() for s in sides), 1)
        (q, q_ids), (x, ids) = ((_matrix(s["embedding"], width), s["vec_id"].to_numpy()) for s in sides)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best_in_tile(q, q_ids, x, ids, k))))

    found = tiles.groupBy("q", "c").applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
