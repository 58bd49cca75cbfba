"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are partitioned into shards, and each shard is sorted once per dimension. A query scans
each list from the top for a positive weight or the bottom for a negative one, scoring every
candidate it visits. The query's inner product with the values at the scan depth is an upper bound
on any unseen candidate's score, so the query stops once its k-th score exceeds that bound. The
fewer dimensions dominate the score, the earlier it stops.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from cityflow.llm.vectors import compare_by_tiles, to_matrices, deduplicate_vectors
from cityflow.sources.scratch import materialize

_QUERY_BATCH_SIZE = 256
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    scale: float = 256,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_rows: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, 1-based ``rank``, id and ``score``.

    Each component x is quantized to ``floor(scale * x)``, and scores are exact inner products;
    64-bit overflow raises an error. Ties go to the smaller id, and a query with fewer than ``k``
    candidates returns them all. Shorter vectors are zero-padded. Rows with a null id, a null
    vector, or a null or non-finite component are excluded. Rows are deduplicated by id, and other
    columns are ignored.

    Args:
        skip_own_id: whether to exclude the candidate with the same id as the query.
        tile_rows: the approximate number of candidates, and of queries, a task holds in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, candidates = (
        materialize(
            deduplicate_vectors(df, id_column, vector_column).filter(
                "vector IS NOT NULL"
            )
        )
        for df in (queries, candidates)
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(1, math.ceil(queries.count() / tile_rows))
    num_shards = math.ceil(
        max(parallelism / num_blocks, candidates.count() / tile_rows)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("id"), k, scale, skip_own_id)

    schema = "query_id bigint, id bigint, score bigint"
    hits = compare_by_tiles(
        queries, lit(num_blocks), candidates, lit(num_shards), search, schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = hits.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    )
    return ranked.filter(col("rank") <= k)


class SortedLists:
    """An index of a matrix's rows, sorted in ascending order by each column."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._lists = np.argsort(vectors, axis=0).astype(np.int32)
        self.scores_computed = 0

    def best(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top ``k`` scores and row indices, skipping its excluded row.

        All queries scan the lists together, doubling the depth each round, but stop independently.
        Ties go to the lower row index, and unfilled slots have a score of negative infinity.
        """
        num_rows, num_dims = self._vectors.shape
        scores = np.full((len(queries), k), -math.inf, self._vectors.dtype)
        rows = np.zeros((len(queries), k), int)
        unseen = np.ones(num_rows, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active):
            next_depth = min(num_rows, 2 * depth + 1)
            weights = queries[active]
            new_rows = self._read(weights, depth, next_depth)
            new_rows = np.unique(new_rows[unseen[new_rows]])
            unseen[new_rows], depth = False, next_depth
            new_scores = weights @ self._vectors[new_rows].T
            new_scores[excluded_rows[active, None] == new_rows] = -math.inf
            scores[active], rows[active] = _merge_best(
                scores[active], rows[active], new_scores, new_rows
            )
            self.scores_computed += new_scores.size
            if not unseen.any():
                break
            low, high = self._vectors[
                self._lists[[depth, -1 - depth]], np.arange(num_dims)
            ]
            upper_bounds = np.maximum(weights * low, weights * high).sum(1)
            active = active[scores[active, -1] <= upper_bounds]
        return scores, rows

    def _read(self, weights: np.ndarray, depth: int, next_depth: int) -> np.ndarray:
        """Return the row indices between two depths, from each list end that any query scans."""
        from_top = (weights > 0).any(0)
        from_bottom = (weights < 0).any(0)
        # All rows tie for an all-zero query, so it must scan one list in full.
        from_top[0] |= (weights == 0).all(1).any()
        slices = (
            self._lists[::-1][depth:next_depth, from_top],
            self._lists[depth:next_depth, from_bottom],
        )
        return np.concatenate(slices, axis=None)


def _merge_best(
    scores: np.ndarray, rows: np.ndarray, new_scores: np.ndarray, new_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new scores into each query's running top k. ``new_rows`` must be in ascending order."""
    k = scores.shape[1]
    new_rows = np.broadcast_to(new_rows, new_scores.shape)
    if new_scores.shape[1] > k:
        kth_score = np.partition(new_scores, -k, axis=1)[:, [-k]]
        above = new_scores > kth_score
        tied = new_scores == kth_score
        in_top_k = above | tied & (
            tied.cumsum(1, np.int32) <= k - above.sum(1, keepdims=True)
        )
        new_scores = new_scores[in_top_k].reshape(-1, k)
        new_rows = new_rows[in_top_k].reshape(-1, k)
    scores = np.hstack([scores, new_scores])
    rows = np.hstack([rows, new_rows])
    order = np.lexsort((rows, -scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(rows, order, 1)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, scale: float, skip_own_id: bool
) -> pa.Table:
    if not len(block) or not len(shard):
        return _HITS_SCHEMA.empty_table()
    queries, vectors = (
        np.floor(scale * m) for m in to_matrices(block["vector"], shard["vector"])
    )
    # Doubles add integers exactly only up to 2^53, so fall back to Python ints for larger scores.
    if np.abs(queries).sum(1).max() * np.abs(vectors).max() >= 2**52:
        queries, vectors = map(np.frompyfunc(int, 1, 1), (queries, vectors))
    query_ids = block["id"].to_numpy()
    ids = shard["id"].to_numpy()
    excluded_rows = np.where(
        skip_own_id & np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
    )
    index, hits = SortedLists(vectors), []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores, rows = index.best(
            queries[batch], min(k, len(ids)), excluded_rows[batch]
        )
        is_hit = scores > -math.inf
        hit_query_ids = np.repeat(query_ids[batch], is_hit.sum(1))
        columns = [hit_query_ids, ids[rows[is_hit]], scores[is_hit].astype(np.int64)]
        hits.append(pa.record_batch(columns, schema=_HITS_SCHEMA))
    return pa.Table.from_batches(hits)
