"""Laws of the model jobs on the smallest tables (ALS has no exact oracle)."""

import math

import pytest
from pyspark.sql import functions as F

from cinerank.plans import models
from cinerank.plans.common import joined_ratings
from tests.conftest import data_root
from tests.helpers import duck

def test_train_evaluate_counts_and_errors(spark, sf0001):
    row = models.als_train_evaluate(spark, sf0001).collect()[0]
    sides = duck(sf0001).sql(
        f"SELECT side, count(*) FROM ({models.SPLIT_RATINGS_TRAIN_TEST_SQL}) "
        "WHERE customer_id IS NOT NULL AND rating IS NOT NULL GROUP BY side"
    ).fetchall()
    assert dict(sides) == {"train": row["n_train"], "test": row["n_test"]}
    assert 0 < row["n_scored"] <= row["n_test"]
    assert math.isfinite(row["rmse"]) and math.isfinite(row["train_rmse"])


def test_full_data_model_counts_every_row_and_beats_the_mean(spark, sf0001):
    row = models.als_full_data_train(spark, sf0001).collect()[0]
    split = models.SPLIT_RATINGS_TRAIN_TEST_SQL.replace("WHERE source_file = 'ratings_1.txt'", "")
    n_train, n_test, n_scored, mean_error = duck(sf0001).sql(f"""
        WITH s AS (SELECT * FROM ({split}) WHERE customer_id IS NOT NULL AND rating IS NOT NULL),
          t AS (SELECT * FROM s WHERE side = 'train')
        SELECT (SELECT count(*) FROM t), count(*),
          count_if(customer_id IN (SELECT customer_id FROM t) AND movie_id IN (SELECT movie_id FROM t)),
          (SELECT stddev_pop(rating) FROM t)
        FROM s WHERE side = 'test'""").fetchall()[0]
    assert (row["n_train"], row["n_test"], row["n_scored"]) == (n_train, n_test, n_scored)
    assert row["train_rmse"] < mean_error


def test_grid_search_flags_one_best(spark, sf0001):
    rows = models.als_hyperparameter_search(spark, sf0001).collect()
    assert len(rows) == 9 and sum(r["best"] for r in rows) == 1
    assert len({r["n_scored"] for r in rows}) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["rmse"] == min(r["rmse"] for r in rows)


def test_iteration_trace_has_every_iteration(spark, sf0001):
    rows = sorted(models.als_iteration_trace(spark, sf0001).collect(), key=lambda r: r["iteration"])
    assert [r["iteration"] for r in rows] == list(range(1, 11))
    assert rows[-1]["train_rmse"] < rows[0]["train_rmse"]


def test_per_file_comparison_counts(spark, sf0001):
    rows = models.per_file_model_comparison(spark, sf0001).collect()
    got = {r["source_file"]: r for r in rows}
    assert len(got) == 4
    for r in rows:
        assert r["n_scored"] <= r["n_test"] and math.isfinite(r["rmse"]) and math.isfinite(r["baseline_rmse"])


def test_save_reload_reproduces_predictions(spark, sf0001):
    rows = models.als_model_save_reload(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert r["prediction_after"] == pytest.approx(r["prediction_before"], rel=1e-6)


def test_recommendations_skip_rated_movies(spark, sf0001):
    recs = models.recommend_for_customer(spark, sf0001)
    seen = joined_ratings(spark, sf0001).select("customer_id", "movie_id")
    assert recs.join(seen, ["customer_id", "movie_id"], "left_semi").count() == 0
    per = {}
    for r in recs.collect():
        per.setdefault(r["customer_id"], []).append((r["rank"], r["prediction"]))
    for lst in per.values():
        lst.sort()
        assert [k for k, _ in lst] == list(range(1, len(lst) + 1)) and len(lst) <= 10
        preds = [p for _, p in lst]
        assert preds == sorted(preds, reverse=True)
    assert recs.agg(F.max("rank")).collect()[0][0] <= 10


def test_request_answers_on_odd_rows(spark):
    base = f"{data_root()}/odd"
    answers = models.als_recommend_requests(spark, base)
    seen = joined_ratings(spark, base).select("customer_id", "movie_id")
    assert answers.join(seen, ["customer_id", "movie_id"], "left_semi").count() == 0
    requests = {r["request_id"]: r["top_n"] for r in spark.read.parquet(f"{base}/rec_requests.parquet").collect()}
    per = {}
    for r in answers.collect():
        per.setdefault(r["request_id"], []).append((r["rank"], r["prediction"]))
    for rid, lst in per.items():
        lst.sort()
        assert [k for k, _ in lst] == list(range(1, len(lst) + 1))
        assert requests[rid] is not None and len(lst) <= requests[rid]
        preds = [p for _, p in lst]
        assert preds == sorted(preds, reverse=True)
