"""Exact top-k search by inner product with MaxScore.

Dimensions are the terms, and a shard's column of values is a term's posting list. For a query each term
has an upper bound on what it can add to a score. Terms with the greatest spread are essential: their
postings are traversed for all vectors of the shard. The others are probed only for vectors whose score
so far, with the bounds of the rest, can still reach the k-th best. Shards' results are then merged.

Queries and vectors meet in blocks: each task holds one shard and one group of queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.llm.embedding_dedup import finite
from accountlens.llm.storage import read_table, stored

SHARD = 8192
QUERIES = 2048
SCALE = 256


def best(query: np.ndarray, postings: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` highest products but for the id ``own``; ties go to smaller ids.

    ``postings`` has a row for each dimension. Values are whole numbers small enough for exact doubles.
    """
    high = np.maximum(query * postings.max(axis=1), query * postings.min(axis=1))
    low = np.minimum(query * postings.max(axis=1), query * postings.min(axis=1))
    order = np.argsort(low - high, kind="stable")
    essential, others = order[: (len(order) + 1) // 2], order[(len(order) + 1) // 2 :]
    partial = query[essential] @ postings[essential]
    partial[ids == own] = -np.inf
    # The most promising vectors are scored in full for a first k-th best.
    first = np.argpartition(-partial, min(4 * k, len(ids) - 1))[: 4 * k]
    first = first[partial[first] > -np.inf]
    bar = -np.inf
    if len(first) >= k:
        bar = np.partition(partial[first] + query[others] @ postings[np.ix_(others, first)], -k)[-k]
    rest = np.flatnonzero((partial + high[others].sum() >= bar) & (partial > -np.inf))
    score = partial[rest] + query[others] @ postings[np.ix_(others, rest)]
    top = np.lexsort((ids[rest], -score))[:k]
    return ids[rest][top], score[top]


def best_of_large(query: np.ndarray, values: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, list[int]]:
    """As ``best``, for numbers whose products doubles can't hold; scores beyond 64 bits count as the nearest bound."""
    score = [-min(max(x, -(1 << 63)), (1 << 63) - 1) for x in (values.astype(object) @ query.astype(object)).tolist()]
    top = sorted((s, i) for s, i in zip(score, ids.tolist()) if i != own)[:k]
    return np.array([i for _, i in top], np.int64), [-s for s, _ in top]


def _search(k: int):
    def searched(key: tuple, rows: pa.Table) -> pa.Table:
        ids, asks = rows["vec_id"].to_numpy(), rows["query"].to_numpy(zero_copy_only=False)
        whole = rows["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        if max(abs(int(whole.max())), abs(int(whole.min()))) ** 2 * whole.shape[1] >= 1 << 53:
            found = [(ids[i], *best_of_large(whole[i], whole[~asks], ids[~asks], ids[i], k)) for i in np.flatnonzero(asks)]
            return answers(found)
        values = whole.astype(np.float64)
        postings, names = np.ascontiguousarray(values[~asks].T), ids[~asks]
        found = [(ids[i], *best(values[i], postings, names, ids[i], k)) for i in np.flatnonzero(asks)] if len(names) else []
        return answers(found)

    def answers(found: list[tuple]) -> pa.Table:
        return pa.table({
            "query_id": pa.array([q for q, x, _ in found for _ in x], pa.int64()),
            "vec_id": pa.array([v for _, x, _ in found for v in x], pa.int64()),
            "score": pa.array([int(s) for *_, x in found for s in x], pa.int64()),
        })

    return searched


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` of each query's ``k`` best vectors.

    Both tables have ``vec_id`` and ``values``, an array of whole numbers. A query never finds its own
    vec_id, and only vectors of its own width. Rows that repeat a vec_id count once, with the smallest
    values. A query without any other vector has no rows.
    """
    def distinct(rows: DataFrame, name: str) -> DataFrame:
        return stored(rows.where("vec_id is not null").groupBy("vec_id").agg(F.min("values").alias("values")), name)

    vectors, queries = distinct(vectors, "vectors"), distinct(queries, "queries")
    shards, groups = max(1, -(-vectors.count() // SHARD)), max(1, -(-queries.count() // QUERIES))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width = F.size("values").alias("width")
    met = vectors.select("vec_id", "values", width, part(shards).alias("shard"), every(groups).alias("group"), F.lit(False).alias("query")).union(
        queries.select("vec_id", "values", width, every(shards).alias("shard"), part(groups).alias("group"), F.lit(True).alias("query"))
    )
    found = met.groupBy("shard", "group", "width").applyInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one by the inner product of components in 256ths."""
    rows = read_table(spark, tables_dir, "embeddings").where(finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = rows.select("vec_id", whole.alias("values"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
