"""Titles liked by the same customers, by an exact blocked tally.

Counting shared customers row by row would shuffle every pair of titles that
a customer likes. Here tasks count for themselves: titles are dealt into tiles
and customers into blocks, and the task of a block and a tile adds up, in a
matrix of bounded size, how often each title of the tile is liked together
with any other. Only finished rows of the matrix leave a task, so what is
shuffled depends on the catalog, not on how many titles a customer likes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.sources.store import materialize

#: Memory of a task's matrix, and the likes that it counts before another block is worth its rows.
TALLY_BYTES = 1 << 25
BLOCK_LIKES = 20_000_000
_FEWEST_TILES = 8


def similar_titles(likes: DataFrame, k: int = 10, tally_bytes: int = TALLY_BYTES, block_likes: int = BLOCK_LIKES) -> DataFrame:
    """``movie_id, rank, similar_id, n_both, similarity``: the ``k`` titles most liked by the same customers.

    ``likes`` has ``customer_id`` and ``movie_id``; repeats count once and rows
    with a null are ignored. Similarity is the number of customers who like both
    titles by the number who like either; ties go to the smaller id. The ids
    of all liked titles, one number each, travel with the tasks.
    """
    liked = likes.where("customer_id IS NOT NULL AND movie_id IS NOT NULL").select("customer_id", F.col("movie_id").cast("long").alias("movie_id"))
    lists = materialize(liked.groupBy("customer_id").agg(F.collect_set("movie_id").alias("titles")), "liked_titles")
    sizes = lists.select(F.explode("titles").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n")).orderBy("id").toArrow()
    ids, n_likes = sizes["id"].to_numpy(), sizes["n"].to_numpy()
    n_titles = len(ids)
    tiles = max(_FEWEST_TILES, -(-4 * n_titles * n_titles // tally_bytes))
    blocks = -(-int(n_likes.sum()) // block_likes) or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One copy of a customer's titles, as their places in ``ids``, for each tile that holds one of them."""
        for batch in batches:
            out = []
            for block, titles in zip(batch["block"].to_pylist(), batch["titles"]):
                places = np.searchsorted(ids, titles.values.to_numpy()).astype("<i4")
                out.extend((block, tile, places.tobytes()) for tile in np.unique(places % tiles).tolist())
            yield pa.RecordBatch.from_pydict(
                {name: pa.array(column, kind) for (name, kind), column in zip(dealt, zip(*out) if out else ([], [], []))}
            )

    dealt = [("block", pa.int32()), ("tile", pa.int32()), ("places", pa.binary())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tally of each block and tile, which arrive one after another."""
        now, tally = None, None

        def rows() -> pa.RecordBatch:
            places = range(now[1], n_titles, tiles)
            return pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int32()), "counts": [row.tobytes() for row in tally]})

        for batch in batches:
            for block, tile, places in zip(*(column.to_pylist() for column in batch.columns)):
                if now != (block, tile):
                    if now:
                        yield rows()
                    now, tally = (block, tile), np.zeros((len(range(tile, n_titles, tiles)), n_titles), "<i4")
                liked_here = np.frombuffer(places, "<i4")
                own = liked_here[liked_here % tiles == tile] // tiles
                tally[own[:, None], liked_here] += 1
        if now:
            yield rows()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``k`` best partners of each title, from its rows of all blocks."""
        for batch in batches:
            for place, parts in zip(*(column.to_pylist() for column in batch.columns)):
                both = sum(np.frombuffer(part, "<i4").astype(np.int64) for part in parts)
                both[place] = 0
                others = np.flatnonzero(both)
                similarity = both[others] / (n_likes[place] + n_likes[others] - both[others])
                if len(others) > k:
                    least = np.partition(similarity, -k)[-k]
                    others, similarity = others[similarity >= least], similarity[similarity >= least]
                order = np.lexsort((others, -similarity))[:k]
                yield pa.RecordBatch.from_pydict({
                    "movie_id": np.full(len(order), ids[place]),
                    "rank": np.arange(1, len(order) + 1, dtype=np.int32),
                    "similar_id": ids[others[order]],
                    "n_both": both[others[order]],
                    "similarity": similarity[order],
                })

    shared = lists.where(F.size("titles") > 1).select(F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int").alias("block"), "titles")
    dealt_out = shared.mapInArrow(deal, "block int, tile int, places binary").repartition("block", "tile")
    counts = dealt_out.sortWithinPartitions("block", "tile").mapInArrow(count, "place int, counts binary")
    by_title = counts.groupBy("place").agg(F.collect_list("counts").alias("parts"))
    return by_title.mapInArrow(best, "movie_id long, rank int, similar_id long, n_both long, similarity double")
