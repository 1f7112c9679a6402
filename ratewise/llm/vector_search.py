"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are scored in blocks, each a range of rows with its forward index (the
vectors themselves) and the largest and smallest value of every term. For each
query, the summed term maxima bound all scores of a block; blocks are visited
from the highest bound down until no bound reaches the query's k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import cut_lineage

BLOCK = 256


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Whole-number vectors ``floor(scale * x)``; those null or with null or non-finite parts are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & finite & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows as doubles, which hold these whole numbers exactly; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


class Best:
    """The k best (score, id) of every query so far."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.floor = np.full(len(query_ids), -np.inf)
        self.rows = tuple(np.empty(0, t) for t in (np.int64, np.float64, np.int64))  # query, score, id

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = np.where(self.query_ids[queries][:, None] == ids, -np.inf, scores)
        floor = self.floor[queries]
        if len(ids) >= self.k:
            floor = np.maximum(floor, np.partition(scores, len(ids) - self.k, axis=1)[:, -self.k])
        q, d = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        if not len(q):
            return
        query, score, found = (np.concatenate(c) for c in zip(self.rows, (queries[q], scores[q, d], ids[d])))
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.rows = tuple(c[rank < self.k] for c in (query, score, found))
        kth = rank == self.k - 1
        self.floor[query[kth]] = score[kth]


def search_blocks(best: Best, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Score the blocks of these vectors, for each query from the highest bound down."""
    starts = np.arange(0, len(ids), BLOCK)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    alive = np.arange(len(queries))
    for step in range(len(starts)):
        block = order[alive, step]
        reach = bounds[alive, block] >= best.floor[alive]
        alive, block = alive[reach], block[reach]
        for b in np.unique(block):
            own, rows = alive[block == b], slice(starts[b], starts[b] + BLOCK)
            best.add(own, ids[rows], queries[own] @ vectors[rows].T)
        if not len(alive):
            break


def top_k(
    vectors: DataFrame, is_query: Column, k: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding", wave: int = 20_000
) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    Vectors are scaled and rounded down to whole numbers first. Queries are
    the rows that ``is_query`` selects; about ``wave`` of them are broadcast at
    a time, however many there are. Null vectors and ids and vectors with null
    or non-finite parts take no part; shorter vectors count as ending in
    zeros. Ties go to the smaller id. Rows with a query's own id aren't its
    candidates. Scores must stay below 2**53. Returns ``query_id``, ``rank``
    (from 1), the id column and ``score``.
    """
    index = quantised(vectors, id_col, vector_col, scale)
    asked = quantised(vectors.where(is_query), id_col, vector_col, scale).dropDuplicates(["id"])
    size = asked.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    waves = max(1, -(-size.n // wave))
    schema = "query_id long, id long, score long"
    found = vectors.sparkSession.createDataFrame([], schema)
    for w in range(waves if size.n else 0):
        table = asked.where(F.pmod(F.xxhash64("id"), F.lit(waves)) == w).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        questions = matrix(table.column("vector").chunk(0), size.width)
        shared = vectors.sparkSession.sparkContext.broadcast((table.column("id").to_numpy(), questions))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, queries = shared.value
            best = Best(query_ids, k)
            for batch in batches:
                if batch.num_rows:
                    longest = max(queries.shape[1], int(np.diff(batch.column(1).offsets.to_numpy()).max()))
                    search_blocks(best, queries, batch.column(0).to_numpy(), matrix(batch.column(1), longest)[:, : queries.shape[1]])
            q, score, ids = best.rows
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids), pa.array(score.astype(np.int64))], ["query_id", "id", "score"])

        found = found.unionByName(cut_lineage(index.mapInArrow(search, schema)))
        shared.destroy()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
