"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

Each tree hashes every row to a long bit string, one random hyperplane per
bit, and keeps the strings sorted, so the rows that share a prefix with a
query are a range of the array. A query descends to its longest matching
prefixes and then ascends in all trees at once, one bit at a time, until the
ranges hold enough candidates. Their scores are then computed exactly.

Vectors are lengthened by one component that makes all rows equally long;
the smallest angle is then the largest inner product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.vectors import nearest, usable

TREES = 48
BITS = 32
#: Share of a cell's rows that the trees' ranges must add up to, repeats counted, before the ascent ends.
CANDIDATE_SHARE = 1.0
_SEED = 7


def _codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    bits = (vectors @ planes.T > 0).reshape(len(vectors), -1, BITS)
    return bits @ (np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def forest_search(queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, k: int, trees: int = TREES, share: float = CANDIDATE_SHARE):
    """About the k best rows of each query as (index of the query, row id, score)."""
    queries, rows = queries.astype(np.float64), rows.astype(np.float64)
    # Scaled by the largest component first, so that no square overflows.
    scaled = rows / np.abs(rows).max()
    norms = np.sqrt((scaled**2).sum(axis=1))
    scaled /= norms.max()
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    planes = np.random.default_rng(_SEED).standard_normal((trees * BITS, rows.shape[1] + 1))
    held = _codes(np.column_stack([scaled, rest]), planes)
    asked = _codes(np.column_stack([queries / np.abs(queries).max(axis=1, keepdims=True), np.zeros(len(queries))]), planes)

    order = np.argsort(held, axis=0, kind="stable")
    low, high = (np.empty((BITS + 1, trees, len(queries)), np.int32) for _ in range(2))
    for t in range(trees):
        codes = held[order[:, t], t]
        for cut in range(BITS + 1):
            prefix = asked[:, t] >> cut << cut
            low[cut, t] = np.searchsorted(codes, prefix)
            high[cut, t] = np.searchsorted(codes, prefix + (1 << cut))
    sizes = high - low
    # One tree's range has no repeats: it shows that there are k rows besides the query's own.
    enough = (sizes.sum(axis=1, dtype=np.int64) >= share * len(ids)) & (sizes.max(axis=1) > k)
    enough[BITS] = True
    level = enough.argmax(axis=0)

    found = []
    for i, cut in enumerate(level):
        seen = np.zeros(len(ids), bool)
        for t in range(trees):
            seen[order[low[cut, t, i] : high[cut, t, i], t]] = True
        near = np.flatnonzero(seen & (ids != query_ids[i]))
        scores = (rows[near] * queries[i]).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        found.append((np.full(len(best), i), ids[near][best], scores[best]))
    return tuple(np.concatenate(c) for c in zip(*found))


def neighbours(df: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", trees: int = TREES, share: float = CANDIDATE_SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the k nearest rows of each row where ``queries`` holds.

    ``score`` is the inner product of the original vectors in double precision.
    A query finds every row but its own. Null ids, null, empty or zero vectors
    and vectors with null or non-finite components take no part; repeated ids
    count once. Fewer rows than ``k`` are all found.
    """
    rows = usable(df, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    asked = usable(df.where(queries), id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    search = lambda q, ids, held, own: forest_search(q, ids, held, own, k, trees, share)
    return nearest(asked, rows, k, search, "double")
