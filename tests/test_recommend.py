"""Candidate generation, stand-in ranking and ALS on a planted low-rank table."""

import pytest
from pyspark.sql import functions as F

from cinerank.operators import model as md


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def planted(spark):
    grid = spark.range(120).select(F.col("id").alias("u")).select("u", F.explode(F.sequence(F.lit(0), F.lit(59))).alias("i"))
    rating = 3 + (F.col("u") % 3 - 1) * (F.col("i") % 3 - 1) + (F.col("u") % 2 * 2 - 1) * (F.col("i") % 2 * 2 - 1)
    df = grid.select(F.col("u").cast("int").alias("customer_id"), F.col("i").cast("int").alias("movie_id"), rating.cast("int").alias("rating"))
    return md.split_sides(df).cache()


def test_als_recovers_planted_ratings(spark, planted):
    assert planted.where("side = 'train'").count() == 5783
    assert planted.where("side = 'test'").count() == 1417
    model = md.train(planted.where("side = 'train'"), md.AlsParams(seed=42))
    scored = md.score(model, planted.where("side = 'test'"))
    rmse = md.rmse_of(scored).collect()[0]["rmse"]
    assert rmse < 0.4
    users = {r["id"]: r["features"] for r in model.userFactors.collect()}
    items = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    for r in scored.limit(200).collect():
        dot = sum(a * b for a, b in zip(users[r["customer_id"]], items[r["movie_id"]]))
        assert r["prediction"] == pytest.approx(dot, abs=1e-5)
