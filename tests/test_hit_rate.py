"""Hits of recommendation lists against lists built in full for every customer."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from cinerank.plans import models
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_hits_equal_those_of_full_lists(spark, dataset):
    base, root = os.path.join(data_root(), dataset), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = models.recommendation_hit_rate(spark, base, root).collect()[0]
    # The second call reads the model and the split that the first one kept.
    tm = models.first_file_model(spark, base, root, "recommendation_hit_rate")
    train = tm.train.select("customer_id", "movie_id")
    movies = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    customers = train.select("customer_id").distinct()
    liked = tm.test.where("rating IN (4, 5)").select("customer_id", "movie_id").distinct()
    liked = liked.join(movies, "movie_id", "left_semi").join(customers, "customer_id", "left_semi")
    unseen = liked.select("customer_id").distinct().crossJoin(movies).join(train, ["customer_id", "movie_id"], "left_anti")
    scored = tm.model.transform(unseen)

    def hits(by):
        best = Window.partitionBy("customer_id").orderBy(F.desc(by), "movie_id")
        top = scored.withColumn("rank", F.row_number().over(best)).where("rank <= 10")
        return top.join(liked, ["customer_id", "movie_id"], "left_semi").count()

    n = liked.count()
    assert (got["n_customers"], got["n_relevant"]) == (liked.select("customer_id").distinct().count(), n)
    assert (got["model_hits"], got["popular_hits"]) == (hits("prediction"), hits("n"))
    assert got["popular_hits"] > 0
    assert (got["model_recall"], got["popular_recall"]) == (got["model_hits"] / n, got["popular_hits"] / n)
