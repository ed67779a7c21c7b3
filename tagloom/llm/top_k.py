"""Exact top-k inner product search, score-at-a-time over an impact-ordered index (Anh and Moffat 2006).

Rows are partitioned into shards and queries into blocks. Each task indexes one shard and searches it for one block,
so neither side is broadcast and task size stays bounded as the data grows. Per-shard results are merged by rank.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from tagloom.llm.arrays import from_lists, offsets_to_row_indices, concat_ranges
from tagloom.operators.ordering import top_n_per_group
from tagloom.sources.scratch import materialize

_LEVELS = 16
_QUERY_BATCH_SIZE = 128
# Rescoring one component of a vector costs about as much as reading this many postings.
_RESCORING_COST = 4
# Just below the largest bigint. Spark orders NaN above it.
_MAX_SCORE = 9.2e18


class ImpactIndex:
    """An inverted index of a shard's vectors, with one posting segment per dimension and quantized impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        step = max(1, math.ceil(np.abs(vectors).max() / _LEVELS))
        impacts = np.rint(vectors / step).astype(np.int8)
        residuals = vectors.astype(np.float64)
        # Scores accumulate in float32. This bounds the total rounding error per unit of query norm.
        error_bound = (
            np.linalg.norm(residuals, axis=1) * (vectors.shape[1] + 8) * 2.0**-22
        )

        self._levels = []
        for level in range(_LEVELS, 0, -1):
            segments = []
            for impact in (level, -level):
                dimensions, rows = np.nonzero(impacts.T == impact)
                residuals[rows, dimensions] -= impact * step
                dimensions, starts = np.unique(dimensions, return_index=True)
                segments += [
                    (*segment, impact * step)
                    for segment in zip(dimensions, np.split(rows, starts[1:]))
                ]
            self._levels.append(
                (segments, np.linalg.norm(residuals, axis=1) + error_bound)
            )
        self.postings = np.count_nonzero(impacts)
        self.postings_read = 0

    def _possible_members(
        self, query: np.ndarray, scores: np.ndarray, residual_norms: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the indices of candidate rows that can still be in the top k.

        A row's residual adds at most its norm times the query norm to its score. The row is pruned if this
        upper bound is below the exact scores of k other rows.
        """
        eligible = np.flatnonzero(scores > -np.inf)
        if len(eligible) <= k:
            return eligible
        threshold = (self._vectors[np.argpartition(scores, -k)[-k:]] @ query).min()
        return np.flatnonzero(
            scores + np.linalg.norm(query) * residual_norms >= threshold
        )

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's index with the ids and exact scores of its top k rows, excluding its own id.

        Segments are read in descending impact order. A query terminates early once rescoring its remaining
        candidates is cheaper than reading the remaining postings.
        """
        active = np.arange(len(ids))
        unread_postings = self.postings
        scores = np.where(self._ids[:, None] == ids, np.float32(-np.inf), np.float32(0))
        for segments, residual_norms in self._levels:
            weights = np.ascontiguousarray(queries[active].T, np.float32)
            for dimension, rows, impact in segments:
                scores[rows] += np.float32(impact) * weights[dimension]
                unread_postings -= len(rows)
            # Defer pruning: the few highest impacts rarely rule out any rows, and each attempt scans all rows.
            if 2 * unread_postings > self.postings:
                continue
            still_active = np.ones(len(active), bool)
            for active_idx, (query_idx, partial_scores) in enumerate(
                zip(active, np.ascontiguousarray(scores.T))
            ):
                candidates = self._possible_members(
                    queries[query_idx], partial_scores, residual_norms, k
                )
                if (
                    unread_postings == 0
                    or len(candidates) * queries.shape[1] * _RESCORING_COST
                    <= unread_postings
                ):
                    exact_scores = self._vectors[candidates] @ queries[query_idx]
                    top_indices = np.lexsort((self._ids[candidates], -exact_scores))[:k]
                    still_active[active_idx] = False
                    self.postings_read += self.postings - unread_postings
                    yield query_idx, self._ids[candidates[top_indices]], exact_scores[
                        top_indices
                    ]
            active = active[still_active]
            scores = np.ascontiguousarray(scores[:, still_active])
            if not active.size:
                return


def _search_tile(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64),) * 3]
    if len(rows) and len(queries):
        values, offsets = from_lists(
            pa.concat_arrays([*rows["vector"].chunks, *queries["vector"].chunks])
        )
        vectors = np.zeros((len(offsets) - 1, max(1, np.diff(offsets).max())), np.int64)
        vectors[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
            values
        )
        index = ImpactIndex(rows["id"].to_numpy(), vectors[: len(rows)])
        query_ids = queries["id"].to_numpy()
        query_vectors = vectors[len(rows) :]
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            for query_idx, top_ids, scores in index.search(
                query_ids[batch], query_vectors[batch], k
            ):
                results.append(
                    (
                        np.full(len(top_ids), query_ids[start + query_idx]),
                        top_ids,
                        scores,
                    )
                )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )


def to_fixed_point(vector_col: str | Column, scale: int) -> Column:
    """Map components to ``floor(scale * x)``. Return null if any is null or non-finite, or a score could overflow."""
    scaled = transform(vector_col, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < _MAX_SCORE, transform(scaled, lambda x: floor(x)))


def top_k_by_inner_product(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` rows for each query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the exact inner product of the ``to_fixed_point`` vectors, and ties go to the smaller id. Rows
    with the query's own id are excluded. Rows and queries with a null id or an invalid vector are dropped, and
    shorter vectors are zero-padded. Duplicate rows are separate candidates, while queries are deduplicated by
    id, keeping the smallest vector. Other columns are ignored. A query with fewer than ``k`` candidates returns
    all of them, so the result is empty if either input is empty.
    """

    def prepare_vectors(df: DataFrame) -> DataFrame:
        return df.select(
            col(id_col).cast("bigint").alias("id"),
            to_fixed_point(vector_col, scale).alias("vector"),
        )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        bucket_expr = f"int(pmod(xxhash64(number), {n_buckets})) AS {bucket_col}"
        replica_expr = f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}"
        return df.selectExpr("id", "vector", bucket_expr, replica_expr).groupBy(
            "shard", "block"
        )

    corpus_df = materialize(
        prepare_vectors(rows).withColumn("number", monotonically_increasing_id())
    ).dropna()
    query_df = materialize(
        prepare_vectors(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    ).dropna()
    n_shards, n_blocks = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (corpus_df, query_df)
    )
    tiles = group_by_tile(corpus_df, "shard", n_shards, "block", n_blocks).cogroup(
        group_by_tile(
            query_df.withColumn("number", col("id")),
            "block",
            n_blocks,
            "shard",
            n_shards,
        )
    )
    candidates_df = tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")
