"""Alternating least squares for any number of customers and a catalog that every task can hold.

The ratings are grouped by customer once. In each round every task computes its
customers' factors from the movies' and adds up what the movies' own
least-squares problems need. Only these sums travel, one row per task and
movie, so that neither the customers' factors nor a much-rated movie's ratings
ever have to meet in one place. There are as many tasks as the cluster runs at
once, however many ratings there are, so sums grow with the catalog alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.sources.store import materialize

# Functions that run on executors travel with each job, so executors need no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ratings whose customers one written file should hold.
RATINGS_PER_FILE = 4_000_000
#: Customers whose factors a task computes at once, so few that their sums stay in the processor's cache.
CUSTOMERS_AT_ONCE = 15_000
#: Movies whose sums travel in one batch.
MOVIES_AT_ONCE = 50_000
_FACTORS = "id int, features array<float>"


def sums_per_movie(rank: int) -> int:
    """Numbers that a movie's least-squares problem consists of."""
    return rank * (rank + 1) // 2 + rank + 1


def _solve(products: np.ndarray, targets: np.ndarray, n: np.ndarray, reg_param: float) -> np.ndarray:
    """Factors, one column per customer or movie, from the sums over its ``n`` ratings.

    ``products`` has the upper triangles of the symmetric matrices. All columns are eliminated at once.
    """
    rank = len(targets)
    square = np.zeros((rank, rank), int)
    square[np.triu_indices(rank)] = range(len(products))
    a = products[np.maximum(square, square.T)]
    a[range(rank), range(rank)] += reg_param * n
    x = targets.copy()
    for k in range(rank):
        for row in range(k + 1, rank):
            share = a[row, k] / a[k, k]
            a[row, k + 1 :] -= share * a[k, k + 1 :]
            x[row] -= share * x[k]
    for k in reversed(range(rank)):
        x[k] /= a[k, k]
        x[:k] -= a[:k, k] * x[k]
    return x


def _sums(features: np.ndarray, of: np.ndarray | slice, into: np.ndarray, stars: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each of ``size`` groups ``into``: sums of products of the features ``of`` its ratings, of features times stars, and their number.

    They come one by one, as all of them for a long catalog take much memory.
    """
    for a, b in zip(*np.triu_indices(len(features))):
        yield np.bincount(into, (features[a] * features[b])[of], size)
    for feature in features:
        yield np.bincount(into, feature[of] * stars, size)
    yield np.bincount(into, minlength=size)


def _solve_sums(sums: np.ndarray, rank: int, reg_param: float) -> np.ndarray:
    return _solve(sums[: -rank - 1], sums[-rank - 1 : -1], sums[-1], reg_param)


def _factor_batch(ids: pa.Array, factors: np.ndarray) -> pa.RecordBatch:
    rank, n = factors.shape
    lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype="int32") * rank, factors.T.astype("float32").ravel())
    return pa.RecordBatch.from_arrays([ids.cast(pa.int32()), lists], ["id", "features"])


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they have ``CUSTOMERS_AT_ONCE`` rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= CUSTOMERS_AT_ONCE:
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


class GroupedRatings:
    """Ratings written once by customer, for any number of fits.

    ``ratings`` has a customer, a movie and a rating column, in this order and without nulls; repeats count.
    """

    def __init__(self, ratings: DataFrame):
        self.spark = ratings.sparkSession
        rows = ratings.toDF("customer", "movie", "stars")
        movies = rows.groupBy("movie").agg(F.count(F.lit(1)).alias("n")).orderBy("movie").toArrow()
        self.movies = movies["movie"].to_numpy()
        places = self.spark.createDataFrame(pa.table({"movie": movies["movie"], "place": np.arange(len(movies), dtype="int32")}))
        files = max(self.spark.sparkContext.defaultParallelism, -(-int(np.sum(movies["n"].to_numpy())) // RATINGS_PER_FILE))
        rated = F.sort_array(F.collect_list(F.struct("place", F.col("stars").cast("float").alias("stars"))))
        rows = rows.join(F.broadcast(places), "movie").repartition(files, "customer")
        self.customers = materialize(rows.groupBy("customer").agg(rated.alias("rated")), "ratings_by_customer")

    def first_factors(self, rank: int, seed: int) -> np.ndarray:
        """Random directions, one column per movie."""
        drawn = np.abs(np.random.default_rng(seed).normal(size=(rank, len(self.movies))))
        return (drawn / np.linalg.norm(drawn, axis=0)).astype("float32")

    def _customer_sums(self, features: np.ndarray):
        """A function from a table of customers to the movies, customers and stars of its ratings and each customer's sums."""

        def sums(table: pa.Table):
            rated = table["rated"].combine_chunks()
            place, stars = (x.to_numpy().astype(kind) for x, kind in zip(rated.flatten().flatten(), ("int64", "float64")))
            who = np.repeat(np.arange(len(rated)), rated.value_lengths().to_numpy())
            # Only the rated movies' features are multiplied, so a batch takes no longer in a long catalog.
            own = features[:, place].astype("float64")
            return place, who, stars, np.stack([*_sums(own, slice(None), who, stars, len(rated))])

        return sums

    def customer_factors(self, features: np.ndarray, reg_param: float) -> DataFrame:
        """``id, features`` of every customer, given the movies' factors."""
        customer_sums, rank = self._customer_sums(features), len(features)

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _together(batches):
                *_, own = customer_sums(table)
                yield _factor_batch(table["customer"].combine_chunks(), _solve_sums(own, rank, reg_param))

        return self.customers.mapInArrow(solve, _FACTORS)

    def movie_factors(self, features: np.ndarray) -> DataFrame:
        """``id, features`` of every movie as a table."""
        return self.spark.createDataFrame(pa.Table.from_batches([_factor_batch(pa.array(self.movies), features)]), _FACTORS)

    def movie_sums(self, features: np.ndarray, reg_param: float) -> DataFrame:
        """``id, sums`` of each task and movie: what the movies' problems need if the customers' factors follow from ``features``."""
        customer_sums, (rank, n_movies) = self._customer_sums(features), features.shape
        width = sums_per_movie(rank)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, n_movies))
            for table in _together(batches):
                place, who, stars, own = customer_sums(table)
                rated, place = np.unique(place, return_inverse=True)
                for row, added in zip(total, _sums(_solve_sums(own, rank, reg_param), who, place, stars, len(rated))):
                    row[rated] += added
            rated = np.flatnonzero(total[-1])
            for at in range(0, len(rated), MOVIES_AT_ONCE):
                part = rated[at : at + MOVIES_AT_ONCE]
                # Single precision halves what travels; the factors have no more.
                sums = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype="int32") * width, total[:, part].T.astype("float32").ravel())
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), sums], ["id", "sums"])

        tasks = self.spark.sparkContext.defaultParallelism
        return self.customers.coalesce(tasks).mapInArrow(add_up, "id int, sums array<float>")

    def next_factors(self, features: np.ndarray, reg_param: float) -> np.ndarray:
        """The movies' factors after one more round: first the customers' follow from ``features``, then the movies' from these."""
        rank = len(features)
        width = sums_per_movie(rank)

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [(b["id"].to_numpy(), b["sums"].flatten().to_numpy().reshape(-1, width)) for b in batches]
            if not parts:
                return
            rated = np.unique(np.concatenate([ids for ids, _ in parts]))
            total = np.zeros((len(rated), width))
            for ids, sums in parts:
                np.add.at(total, np.searchsorted(rated, ids), sums)
            for at in range(0, len(rated), MOVIES_AT_ONCE):
                part = slice(at, at + MOVIES_AT_ONCE)
                yield _factor_batch(pa.array(rated[part]), _solve_sums(total[part].T, rank, reg_param))

        added = self.movie_sums(features, reg_param)
        solved = added.repartition(self.spark.sparkContext.defaultParallelism, "id").mapInArrow(solve, _FACTORS).toArrow()
        following = np.zeros_like(features)
        following[:, solved["id"].to_numpy()] = solved["features"].combine_chunks().flatten().to_numpy().reshape(-1, rank).T
        return following
