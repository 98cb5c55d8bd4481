"""Mean stars in which each customer counts by how well they agree with everyone's scores.

Scores depend on weights and weights on scores, so both are computed in turn
until they settle. The ratings are added up per customer and movie and grouped
by customer once. Each round then reads them where they lie and only moves two
sums per task and movie, however many ratings there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.joins import small_side
from cinerank.sources.store import materialize

# Functions that run on executors travel with each job, so executors need no copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ratings whose customers one written file should hold.
RATINGS_PER_FILE = 4_000_000


def _by_customer(ratings: DataFrame, places: DataFrame, files: int) -> DataFrame:
    """``customer_id, rated``: what each customer gave the movies, which are named by their places.

    Repeats are added up first, so that a customer's row is never longer than the catalog.
    """
    stars = F.col("rating").cast("double")
    rows = ratings.join(small_side(places), "movie_id").repartition(files, "customer_id")
    pairs = rows.groupBy("customer_id", "place").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(stars).alias("total"), F.sum(stars * stars).alias("squares")
    )
    rated = F.collect_list(F.struct("place", "n", "total", "squares"))
    return materialize(pairs.groupBy("customer_id").agg(rated.alias("rated")), "ratings_by_customer")


def _weigh(rated: pa.ListArray, scores: np.ndarray):
    """The customers' numbers of ratings and weights, and customer, place, number and total of each of their movies."""
    place, n, total, squares = (column.to_numpy() for column in rated.flatten().flatten())
    who = np.repeat(np.arange(len(rated)), rated.value_lengths().to_numpy())
    score = scores[place]
    misses = np.bincount(who, squares - 2 * total * score + n * score * score, len(rated))
    given = np.bincount(who, n, len(rated))
    return given, (given + 1) / (misses + 1), who, place, n, total


def _next_scores(customers: DataFrame, scores: np.ndarray) -> np.ndarray:
    """The movies' scores after each customer got the weight that follows from ``scores``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stars, weights = np.zeros(len(scores)), np.zeros(len(scores))
        for batch in batches:
            _, weight, who, place, n, total = _weigh(batch["rated"], scores)
            np.add.at(stars, place, weight[who] * total)
            np.add.at(weights, place, weight[who] * n)
        rated = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rated.astype("int32"), stars[rated], weights[rated])], ["place", "stars", "weights"])

    # As many tasks as run at once, so that the sums grow with the catalog alone.
    tasks = customers.sparkSession.sparkContext.defaultParallelism
    sums = customers.coalesce(tasks).mapInArrow(add_up, "place int, stars double, weights double")
    found = sums.groupBy("place").agg((F.sum("stars") / F.sum("weights")).alias("score")).toArrow()
    following = np.zeros_like(scores)
    following[found["place"].to_numpy()] = found["score"].to_numpy()
    return following


def reliability_weighted_means(ratings: DataFrame, tolerance: float = 1e-7, max_rounds: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Scores per movie and weights per customer that fit together.

    ``ratings`` has ``customer_id``, ``movie_id`` and ``rating``, none of them
    null; repeats count. A score is the mean rating weighted by customer. A weight
    is (n + 1) / (S + 1) for n ratings with the squared differences S from the
    scores of their movies. Everybody weighs the same at first. Rounds end when no
    score changes by more than ``tolerance``; if that takes more than
    ``max_rounds``, an error is raised. Returns ``movie_id, n, plain_mean, score``
    and ``customer_id, n, weight``. No ratings give two empty tables.
    """
    spark = ratings.sparkSession
    plain = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("rating").cast("double")).alias("plain_mean"))
    plain = materialize(plain, "plain_means")
    movies = plain.orderBy("movie_id").toArrow()
    place = pa.array(np.arange(len(movies), dtype="int32"))
    places = spark.createDataFrame(pa.table({"movie_id": movies["movie_id"], "place": place}))
    files = max(spark.sparkContext.defaultParallelism, -(-int(np.sum(movies["n"].to_numpy())) // RATINGS_PER_FILE))
    customers = _by_customer(ratings, places, files)
    scores = movies["plain_mean"].to_numpy()
    for _ in range(max_rounds):
        before, scores = scores, _next_scores(customers, scores)
        change = np.max(np.abs(scores - before), initial=0)
        if change <= tolerance:
            break
    else:
        raise RuntimeError(f"scores still change by {change} after {max_rounds} rounds")

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given, weight, *_ = _weigh(batch["rated"], scores)
            yield pa.RecordBatch.from_arrays([batch["customer_id"], pa.array(given.astype("int64")), pa.array(weight)], ["customer_id", "n", "weight"])

    customer_type = customers.schema["customer_id"].dataType.simpleString()
    weighed = materialize(customers.mapInArrow(weights, f"customer_id {customer_type}, n bigint, weight double"), "weights")
    settled = spark.createDataFrame(pa.table({"movie_id": movies["movie_id"], "score": scores}))
    return plain.join(small_side(settled), "movie_id"), weighed
