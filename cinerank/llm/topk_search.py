"""Exact top-k search by inner product over integer features, with block pruning.

Rows with similar vectors are put next to each other and cut into blocks.
The largest and smallest value of each feature in a block bound the score
that a query can reach there. A query visits blocks by falling bound,
scores their rows from the block's forward index, and stops when the next
bound is below its k-th best score, so the result is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.vectors import nearest, usable

BLOCK_ROWS = 32
_EXACT = 1 << 52
_SCORES_AT_ONCE = 1 << 22


def features(vectors: np.ndarray, scale: int = 256) -> np.ndarray:
    """``floor(scale * x)`` of each component, in double precision."""
    return np.floor(np.float64(scale) * vectors.astype(np.float64))


def _best(at: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, at))
    start = np.searchsorted(at[order], at[order])
    return order[np.arange(len(order)) - start < k]


def _every_score(queries, ids, rows, query_ids, k):
    """For features too large for exact floating point sums. Scores saturate at the range of a long."""
    top = (1 << 63) - 1
    exact_rows = [[int(x) for x in row] for row in rows]
    found = []
    for i, query in enumerate(queries):
        q = [int(x) for x in query]
        scores = ((-max(-top, min(top, sum(a * b for a, b in zip(q, row)))), int(n)) for n, row in zip(ids, exact_rows))
        found += [(i, n, -s) for s, n in sorted(x for x in scores if x[1] != query_ids[i])[:k]]
    return tuple(np.array(c, np.int64) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def block_search(queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, k: int):
    """The k best rows of each query as (index of the query, row id, score)."""
    limit = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if not limit < _EXACT:
        return _every_score(queries, ids, rows, query_ids, k)
    # Rows whose strongest features agree become neighbours.
    strongest = np.argsort(-np.abs(rows), axis=1, kind="stable")[:, :3]
    signed = 2 * strongest + (np.take_along_axis(rows, strongest, axis=1) < 0)
    order = np.lexsort(signed.T[::-1])
    ids, rows = ids[order], rows[order]
    edges = np.arange(0, len(ids), BLOCK_ROWS)
    most, least = np.maximum.reduceat(rows, edges), np.minimum.reduceat(rows, edges)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    visit = np.argsort(-bounds, axis=1, kind="stable")

    kept = tuple(np.zeros(0, np.int64) for _ in range(3))
    kth = np.full(len(queries), -np.inf)
    active, step = np.arange(len(queries)), 0
    while len(active) and step < len(edges):
        wave = max(1, min(2 * step or 4, _SCORES_AT_ONCE // (BLOCK_ROWS * len(active))))
        blocks = visit[active, step : step + wave]
        wanted = np.take_along_axis(bounds[active], blocks, axis=1) >= kth[active, None]
        asking, where = np.nonzero(wanted)
        asking, where = active[asking], blocks[asking, where]
        by_block = np.argsort(where, kind="stable")
        parts = [kept]
        for group in np.split(by_block, np.flatnonzero(np.diff(where[by_block])) + 1) if len(by_block) else []:
            at, start = asking[group], edges[where[group[0]]]
            own = slice(start, start + BLOCK_ROWS)
            scores = (queries[at] @ rows[own].T).astype(np.int64)
            good = (scores >= kth[at, None]) & (ids[own][None, :] != query_ids[at, None])
            q, r = np.nonzero(good)
            parts.append((at[q], ids[own][r], scores[q, r]))
        merged = tuple(np.concatenate(c) for c in zip(*parts))
        kept = tuple(c[_best(*merged, k)] for c in merged)
        counts = np.bincount(kept[0], minlength=len(queries))
        lowest = np.full(len(queries), np.inf)
        np.minimum.at(lowest, kept[0], kept[2])
        kth = np.where(counts >= k, lowest, -np.inf)
        step += wave
        if step < len(edges):
            active = active[bounds[active, visit[active, step]] >= kth[active]]
    return kept


def top_k(df: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k rows with the highest scores for each row where ``queries`` holds.

    The score is the integer inner product of the vectors' features. A query
    finds every row but its own. Null ids, null or empty vectors and vectors
    with null or non-finite components take no part; repeated ids count once.
    """
    search = lambda q, ids, rows, own: block_search(features(q, scale), ids, features(rows, scale), own, k)
    return nearest(usable(df.where(queries), id_col, vector_col), usable(df, id_col, vector_col), k, search, "long")
