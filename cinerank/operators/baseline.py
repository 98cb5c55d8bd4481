"""Damped-mean bias baseline: global mean plus a movie and a customer offset.

``prediction = mu + b_movie + b_customer`` with
``b_movie = sum(r - mu) / (movie_damping + n_movie)`` and
``b_customer = sum(r - mu - b_movie) / (customer_damping + n_customer)``.
It is the usual reference point for a factorisation model on rating data:
three aggregations, no iteration. Each offset table is written once and then
read by its size check and its joins. The offset tables are broadcast after a
size check (movie offsets are catalog-sized), so a customer or movie with a
large share of the rows causes no skewed join; above the limit the customer
offsets are joined by key with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.joins import small_side
from cinerank.sources.store import materialize


def fit_biases(train: DataFrame, movie_damping: float = 25.0, customer_damping: float = 10.0):
    """Return (mu column, movie offsets, customer offsets) learned from ``train``."""
    mu = train.agg(F.avg("rating")).scalar()
    movies = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - mu) / (F.count(F.lit(1)) + F.lit(movie_damping))).alias("b_movie")
    )
    movies = materialize(movies, "movie_offsets")
    with_movie = train.join(small_side(movies), "movie_id")
    customers = with_movie.groupBy("customer_id").agg(
        (F.sum(F.col("rating") - mu - F.col("b_movie")) / (F.count(F.lit(1)) + F.lit(customer_damping))).alias(
            "b_customer"
        )
    )
    return mu, movies, materialize(customers, "customer_offsets")


def predict_biases(rows: DataFrame, mu, movies: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``pred_mean``, ``pred_movie`` and ``prediction`` (unknown offsets count as 0)."""
    out = rows.join(small_side(movies), "movie_id", "left").join(small_side(customers), "customer_id", "left")
    bm = F.coalesce(F.col("b_movie"), F.lit(0.0))
    bc = F.coalesce(F.col("b_customer"), F.lit(0.0))
    return out.select(
        *rows.columns, mu.alias("pred_mean"), (mu + bm).alias("pred_movie"), (mu + bm + bc).alias("prediction")
    )


def bias_rmse(scored: DataFrame) -> DataFrame:
    """Test rows and the RMSE of the mean, mean + movie, and full bias predictions."""

    def rmse(c):
        return F.sqrt(F.avg((F.col("rating") - F.col(c)) ** 2))

    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        rmse("pred_mean").alias("rmse_mean"),
        rmse("pred_movie").alias("rmse_movie"),
        rmse("prediction").alias("rmse_biases"),
    )
