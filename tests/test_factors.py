"""Fits that stop and go on, iterations of one fit, and lists from a catalog in several blocks."""

import tempfile

import pytest

from cinerank.operators import factors
from cinerank.operators import model as md
from cinerank.sources.store import TableStore


@pytest.fixture(scope="module")
def ratings(spark):
    # Made up for these tests: movie 1 is rated by everybody, and one pair is rated twice.
    rows = [(c, m, 1 + (c * m + m) % 5) for c in range(1, 41) for m in range(1, 21) if m == 1 or (c + m) % 3]
    return spark.createDataFrame([*rows, (1, 1, 5)], "customer_id int, movie_id int, rating int").cache()


def _features(table):
    return {r["id"]: pytest.approx(r["features"], abs=1e-4) for r in table.collect()}


def test_stopped_fit_goes_on_from_kept_factors(spark, ratings):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    md.train(ratings, md.AlsParams(max_iter=3, checkpoint_interval=2), store)
    kept = store.read("fit_factors")
    assert {r["iteration"] for r in kept.select("iteration").collect()} == {2}
    resumed = md.train(ratings, md.AlsParams(max_iter=5, checkpoint_interval=2), store)
    whole = md.train(ratings, md.AlsParams(max_iter=5))
    assert _features(whole.itemFactors) == {r["id"]: r["features"] for r in resumed.itemFactors.collect()}
    assert _features(whole.userFactors) == {r["id"]: r["features"] for r in resumed.userFactors.collect()}


def test_each_iteration_is_the_model_of_a_shorter_fit(ratings):
    steps = list(md.train_steps(md.group_ratings(ratings), md.AlsParams(max_iter=3)))
    assert len(steps) == 3
    shorter = md.train(ratings, md.AlsParams(max_iter=2))
    assert _features(shorter.itemFactors) == {r["id"]: r["features"] for r in steps[1].itemFactors.collect()}


def test_a_large_catalog_is_fitted_from_sums(spark, monkeypatch):
    # 100,001 movies of which one has half of the ratings.
    rows = spark.range(100_001).selectExpr("explode(array(0, id)) AS movie", "id % 997 AS customer", "1 + id % 5 AS stars")
    rows = rows.selectExpr("CAST(customer AS int) AS customer_id", "CAST(movie AS int) AS movie_id", "CAST(stars AS int) AS rating")
    monkeypatch.setattr(md, "estimator", None)
    assert md.train(rows, md.AlsParams(max_iter=1)).itemFactors.count() == 100_001


def test_scoring_keeps_rows_of_a_much_rated_movie_spread(spark, ratings):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = md.score(md.train(ratings), ratings)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and plan.count("SortMergeJoin") == 1


def test_sums_of_a_movie_do_not_grow_with_the_number_of_files(spark, ratings, monkeypatch):
    monkeypatch.setattr(factors, "RATINGS_PER_FILE", 10)
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")
    try:
        grouped = md.group_ratings(ratings)
        tasks = spark.sparkContext.defaultParallelism
        assert grouped.customers.rdd.getNumPartitions() > tasks
        sums = grouped.movie_sums(grouped.first_factors(10, 1), 0.1)
        assert sums.rdd.getNumPartitions() <= tasks
        assert sum(r["sums"][-1] for r in sums.collect()) == ratings.count()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_tasks_only_sum_up_the_movies_they_have(spark, monkeypatch):
    sums = factors._sums

    def checked(features, of, into, stars, size):
        assert size <= len(stars), "more sums than ratings"
        return sums(features, of, into, stars, size)

    monkeypatch.setattr(factors, "_sums", checked)
    grouped = factors.GroupedRatings(spark.range(40).selectExpr("int(id)", "int(id)", "float(id % 5 + 1)"))
    assert grouped.next_factors(grouped.first_factors(3, 1), 0.1).all()
