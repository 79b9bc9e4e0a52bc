"""Exact top-k search by inner product, branch and bound over dimension blocks.

Queries and candidates are dealt into blocks of bounded size and every pair of
blocks is one task.  Inside a task candidates lie in vertical layout, one
contiguous row per dimension.  Scores grow one block of dimensions at a time.
What the remaining dimensions can still add is at most the product of the
remaining lengths (Cauchy and Schwarz), so after each block the candidates
that can no longer reach a query's k-th best score are dropped and the
survivors compacted.  No result is approximate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16384
BLOCK_DIMENSIONS = 16
QUERIES_AT_ONCE = 128


def quantized(vector: str, scale: int = 64) -> Column:
    """Every component x as floor(scale * x); null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    """Vectors as columns, short ones filled up with zeros."""
    lists = table["vector"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    flat = lists.flatten().to_numpy()
    if (lengths == dimensions).all():
        return flat.reshape(-1, dimensions).T
    filled = np.zeros((len(lengths), dimensions), flat.dtype)
    filled[np.arange(dimensions) < lengths[:, None]] = flat
    return filled.T


def _search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """Best ``k`` columns of ``vectors`` for each column of ``queries``: (query id, id, score) arrays."""
    energy = (vectors.astype(float) ** 2).sum(axis=1)
    order = np.argsort(-energy, kind="stable")
    largest = np.sqrt((vectors.astype(float) ** 2).sum(0).max() * (queries.astype(float) ** 2).sum(0).max())
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    vectors, queries = np.ascontiguousarray(vectors[order], kind), np.ascontiguousarray(queries[order], kind)
    cuts = range(0, len(order), BLOCK_DIMENSIONS)
    rest = [np.sqrt((vectors[c + BLOCK_DIMENSIONS :].astype(float) ** 2).sum(0)) for c in cuts]
    found = []
    for start in range(0, len(query_ids), QUERIES_AT_ONCE):
        some = slice(start, start + QUERIES_AT_ONCE)
        first = queries[:BLOCK_DIMENSIONS, some].T @ vectors[:BLOCK_DIMENSIONS]
        for own_id, query, scores in zip(query_ids[some], queries[:, some].T, first):
            alive = np.flatnonzero(ids != own_id)
            scores = scores[alive]
            for at, cut in enumerate(cuts):
                if at:
                    block = slice(cut, cut + BLOCK_DIMENSIONS)
                    scores = scores + query[block] @ vectors[block, alive]
                if len(alive) > k and cut + BLOCK_DIMENSIONS < len(order):
                    length = np.sqrt((query[cut + BLOCK_DIMENSIONS :].astype(float) ** 2).sum())
                    most = rest[at][alive] * length * (1 + 1e-9) + 1e-3
                    least = np.partition(scores - most, len(alive) - k)[len(alive) - k]
                    keep = scores + most >= least
                    alive, scores = alive[keep], scores[keep]
            best = np.lexsort((ids[alive], -scores))[:k]
            found.append((np.full(len(best), own_id), ids[alive][best], scores[best].astype(np.int64)))
    return found


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` largest inner products of each query with all candidates of another id.

    Both inputs hold a long id and an array of whole numbers; other columns
    are ignored.  Rows with a null id, vector or component take no part.
    Shorter vectors count as filled up with zeros.  Equal scores go to the
    smaller id.  Returns query_id, rank (from 1), vec_id and score; a query
    without candidates, and an empty table, give no rows.
    """
    sides = []
    for side in (queries, candidates):
        usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull()) & F.col(vec_id).isNotNull()
        rows = side.where(usable).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
        sides.append((rows, max(1, -(-rows.count() // BLOCK_ROWS))))
    (asked, asked_blocks), (given, given_blocks) = sides
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("asked", block(asked_blocks)).withColumn("given", every(given_blocks))
    given = given.withColumn("given", block(given_blocks)).withColumn("asked", every(asked_blocks))

    def cell(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if left.num_rows and right.num_rows:
            dimensions = max(max(t["vector"].combine_chunks().value_lengths().to_numpy().max() for t in (left, right)), 1)
            parts = _search(left["id"].to_numpy(), _matrix(left, dimensions), right["id"].to_numpy(), _matrix(right, dimensions), k)
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.array([], np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    cells = asked.groupBy("asked", "given").cogroup(given.groupBy("asked", "given"))
    best = cells.applyInArrow(cell, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
