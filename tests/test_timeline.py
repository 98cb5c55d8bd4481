"""Planted changes, breaks and heavy raters in made-up histories."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinerank.operators import sampling, timeline

SCHEMA = "movie_id int, customer_id int, rating int, rated_on date, source_file string"
FIRST, LAST = dt.date(2000, 1, 1), dt.date(2001, 12, 31)


def test_planted_change_is_found(spark):
    months = spark.range(24).select(F.expr("CAST(add_months(DATE '2000-01-01', id) AS DATE)").alias("rated_on"), "id")
    # Movie 1 doubles from the 13th month on, movie 2 always has its share, movie 3 fills the rest.
    counts = months.select("rated_on", F.explode(F.map_from_arrays(
        F.array(F.lit(1), F.lit(2), F.lit(3)), F.array(F.when(F.col("id") < 12, 50).otherwise(100), F.lit(50), F.when(F.col("id") < 12, 400).otherwise(350))
    )).alias("movie_id", "n"))
    rows = counts.select("movie_id", "rated_on", F.explode(F.sequence(F.lit(1), "n")))
    got = {r["movie_id"]: r for r in timeline.share_changes(rows, FIRST, LAST).collect()}
    assert (got[1]["month"], got[1]["changed"]) == (dt.date(2001, 1, 1), True)
    assert (got[1]["share_before"], got[1]["share_after"]) == (pytest.approx(0.1), pytest.approx(0.2))
    assert not got[2]["changed"] and got[2]["score"] == pytest.approx(0, abs=1e-9)
    one_month = timeline.share_changes(rows.where("rated_on = DATE '2000-05-01'"), FIRST, LAST).collect()
    assert {tuple(r)[1:] for r in one_month} == {(None, None, None, None, False)}


def test_a_break_longer_than_a_month_starts_a_period(spark):
    days = [0, 30, 30, 61, 62, 93]
    rows = spark.createDataFrame([(1, 7, 3, FIRST + dt.timedelta(d), "f") for d in days], SCHEMA)
    got = sorted((r["period"], r["n_days"], r["n_ratings"], r["break_days"]) for r in timeline.active_periods(rows).collect())
    assert got == [(1, 2, 3, None), (2, 2, 2, 31), (3, 1, 1, 31)]


def test_tasks_that_cut_periods_grow_in_number_and_not_in_size(spark, monkeypatch):
    rows = spark.createDataFrame([(1, c, 3, FIRST, "f") for c in range(400)], SCHEMA)
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 10, raising=False)
    assert timeline.active_periods(rows).rdd.getNumPartitions() == 40


def test_features_add_up_over_months_and_move_rows_twice(spark):
    days = [(1, 7, 5, "2000-01-30"), (1, 8, 3, "2000-01-31"), (1, 8, 1, "2000-01-31"), (1, 7, 4, "2000-02-01"), (2, 8, 2, "2000-03-05")]
    rows = spark.createDataFrame(days, "movie_id int, customer_id int, rating int, day string").withColumn("rated_on", F.to_date("day"))
    found = timeline.point_in_time_features(rows)
    assert sorted((r["movie_id"], r["rating"], r["movie_n"], r["movie_mean"], r["customer_n"], r["customer_mean"]) for r in found.collect()) == [
        (1, 1, 1, 5.0, 0, None), (1, 3, 1, 5.0, 0, None), (1, 4, 3, 3.0, 1, 5.0), (1, 5, 0, None, 0, None), (2, 2, 0, None, 2, 2.0)
    ]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    # Only the months of the movies are joined, never one row for each day.
    assert plan.count("Join") == 1


def test_heavy_raters_do_not_fill_the_sample(spark):
    # One customer has half of the rows, five hundred others share the rest.
    rows = [(i, 0, 3, None, "a") for i in range(5000)] + [(i % 10, 1 + i // 10, 3, None, "a") for i in range(5000)] + [(1, 1, 1, None, "b")] * 11
    table = spark.createDataFrame(rows, SCHEMA)
    got = sampling.balanced_sample(table).collect()
    assert [sum(r["source_file"] == f for r in got) for f in "ab"] == [1000, 2]
    assert sum(r["customer_id"] == 0 for r in got) < 20
    assert sorted(map(str, got)) == sorted(map(str, sampling.balanced_sample(table.repartition(9)).collect()))
    assert sampling.balanced_sample(table.limit(0)).count() == 0
