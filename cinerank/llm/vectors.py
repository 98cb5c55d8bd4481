"""Search every query vector against every row in bounded cells.

Rows and queries are dealt by a hash of their ids into groups of a bounded
size. Each pair of a row group and a query group is one cell, which a task
searches with numpy; the best rows of the cells are then merged. A vector
that a third of the rows repeat is spread like any other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 16_384
QUERIES_PER_CELL = 2048

#: (query vectors, row ids, row vectors, query ids) -> (index of the query, row id, score) arrays
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows with an id and a vector of finite components only."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; of rows that repeat an id, one."""
    ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
    flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(table.num_rows, -1)[first]


def nearest(queries: DataFrame, rows: DataFrame, k: int, search: Search, score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best rows other than itself.

    ``queries`` and ``rows`` have ``id, vector``. Only vectors of equal length
    meet. Ties go to the smaller id.
    """
    n_rows, n_queries = rows.count(), queries.count()
    row_groups, query_groups = max(1, -(-n_rows // ROWS_PER_CELL)), max(1, -(-n_queries // QUERIES_PER_CELL))
    to_all = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    width = F.size("vector").alias("width")
    left = queries.select("id", "vector", width, dealt(query_groups).alias("q"), to_all(row_groups).alias("r"))
    right = rows.select("id", "vector", width, dealt(row_groups).alias("r"), to_all(query_groups).alias("q"))
    cell = ["width", "r", "q"]
    score = pa.float64() if score_type == "double" else pa.int64()

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64),) * 3
        if asked.num_rows and held.num_rows:
            query_ids, wanted = _matrix(asked)
            at, ids, scores = search(wanted, *_matrix(held), query_ids)
            found = query_ids[at], ids, scores
        return pa.table([pa.array(found[0]), pa.array(found[1]), pa.array(found[2], score)], ["query_id", "vec_id", "score"])

    best = (
        left.groupBy(*cell)
        .cogroup(right.groupBy(*cell))
        .applyInArrow(run, f"query_id long, vec_id long, score {score_type}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
