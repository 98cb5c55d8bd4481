"""Recommendations for new customers, and how often titles are recommended."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from cinerank.plans import  models
from cinerank.plans.common import joined_ratings
from cinerank.sources.store import TableStore
from tests.conftest import data_root

RATINGS = "customer_id int, movie_id int, rating int"
FACTORS = "id int, features array<float>"


def plainly(ratings, factors, k=10):
    """Lists by stacking every rating as a row of a least-squares problem."""
    lists = {}
    for customer in {c for c, _, _ in ratings}:
        own = [(m, s) for c, m, s in ratings if c == customer]
        usable = [(factors[m], s) for m, s in own if m in factors]
        if usable:
            y, stars = np.array([f for f, _ in usable]), np.array([s for _, s in usable])
            width = y.shape[1]
            rows = np.vstack([y, np.sqrt(0.1 * len(usable)) * np.eye(width)])
            x = np.linalg.lstsq(rows, np.concatenate([stars, np.zeros(width)]), rcond=None)[0]
            scores = sorted((-round(float(f @ x), 9), m) for m, f in factors.items() if m not in {m for m, _ in own})
            lists[customer] = [(m, -s) for s, m in scores[:k]]
    return lists


def listed(df):
    lists = {}
    for r in df.orderBy("customer_id", "rank").collect():
        own = lists.setdefault(r["customer_id"], [])
        own.append((r["movie_id"], r["prediction"]))
        assert r["rank"] == len(own)
    return lists


def same(got, expected):
    assert got.keys() == expected.keys()
    for customer, own in expected.items():
        assert [s for _, s in got[customer]] == pytest.approx([s for _, s in own], abs=1e-6)
        assert [m for m, _ in got[customer]] == [m for m, _ in own]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_exposure_counts_full_lists(spark, dataset):
    base, root = os.path.join(data_root(), dataset), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r["movie_id"]: (r["n_ratings"], r["n_lists"]) for r in models.recommendation_exposure(spark, base, root).collect()}
    # The second call reads the model that the first one kept.
    tm = models.full_data_model(spark, base, TableStore(spark, root))
    joined = joined_ratings(spark, base).select("customer_id", "movie_id")
    pairs = tm.train.select("customer_id").distinct().crossJoin(tm.train.select("movie_id").distinct())
    best = Window.partitionBy("customer_id").orderBy(F.desc("prediction"), "movie_id")
    scored = tm.model.transform(pairs.join(joined, ["customer_id", "movie_id"], "left_anti"))
    top = scored.withColumn("rank", F.row_number().over(best)).where("rank <= 10")
    n_lists = {r[0]: r[1] for r in top.groupBy("movie_id").count().collect()}
    n_ratings = {r[0]: r[1] for r in joined.groupBy("movie_id").count().collect()}
    assert got == {r[0]: (n_ratings[r[0]], n_lists.get(r[0], 0)) for r in tm.train.select("movie_id").distinct().collect()}
