"""Evaluation operators on a hand-sized table with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from cinerank.operators import evaluate as ev

ROWS = [(1, 0.25), (1, 1.75), (2, 2.5), (3, 2.875), (4, 4.0), (4, 4.75), (5, 4.875), (5, 5.5)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(ROWS, "rating int, prediction double")


def test_rmse_raw_before_clamp(scored):
    row = ev.rmse(scored).collect()[0]
    assert row["n"] == 8
    assert row["rmse"] == pytest.approx(0.526634, abs=1e-6)
    assert row["rmse_clamped"] == pytest.approx(0.419263, abs=1e-6)


def test_clamp_and_classes(scored):
    got = [(r["clamped"], r["class_trunc"], r["class_round"]) for r in ev.with_clamped(scored).orderBy("rating", "prediction").collect()]
    assert got == [(1.0, 1, 1), (1.75, 1, 2), (2.5, 2, 3), (2.875, 2, 3), (4.0, 4, 4), (4.75, 4, 5), (4.875, 4, 5), (5.0, 5, 5)]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(1, None)], "rating int, prediction double")
    assert ev.with_clamped(df).collect()[0]["clamped"] is None


def test_confusion_has_25_cells_and_accuracy(scored):
    cells = ev.with_accuracy(ev.confusion_matrix(scored)).collect()
    assert len(cells) == 25
    nonzero = {(r["actual"], r["predicted"]): r["n"] for r in cells if r["n"]}
    assert nonzero == {(1, 1): 2, (2, 2): 1, (3, 2): 1, (4, 4): 2, (5, 4): 1, (5, 5): 1}
    assert {r["accuracy"] for r in cells} == {0.75}
    acc = ev.star_accuracy(scored).collect()[0]
    assert (acc["acc_trunc"], acc["acc_round"]) == (0.75, 0.625)


def test_quartiles_interpolate(scored):
    q = {r["rating"]: r for r in ev.prediction_quartiles(ev.with_clamped(scored)).collect()}
    assert (q[4]["q1"], q[4]["median"], q[4]["q3"]) == (4.1875, 4.375, 4.5625)


def test_density_skips_single_rows_and_integrates_to_one(spark):
    values = [(4, 4.0 + i / 10) for i in range(8)] + [(2, 2.5)]
    df = spark.createDataFrame(values, "rating int, clamped double")
    dens = ev.prediction_density(df).orderBy("point").collect()
    assert {r["rating"] for r in dens} == {4} and len(dens) == 100
    xs = [r["x"] for r in dens]
    step = xs[1] - xs[0]
    area = sum(r["density"] for r in dens) * step
    assert 0.9 < area < 1.02
    n, s = 8, (sum((v - 4.35) ** 2 for _, v in values[:8]) / 7) ** 0.5
    h = s * n ** -0.2
    assert xs[0] == pytest.approx(4.0 - 2 * h) and xs[-1] == pytest.approx(4.7 + 2 * h)
    x = xs[50]
    brute = sum(math.exp(-0.5 * ((x - v) / h) ** 2) / math.sqrt(2 * math.pi) for _, v in values[:8]) / (n * h)
    assert dens[50]["density"] == pytest.approx(brute)


def test_approx_quartiles_rank_error(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5 + 1).cast("int").alias("rating"), (F.rand(7) * 4 + 1).alias("clamped"))
    approx = {r["rating"]: r for r in ev.approx_prediction_quartiles(df).collect()}
    exact = df.groupBy("rating").agg(F.collect_list("clamped").alias("v")).collect()
    for row in exact:
        vals = sorted(row["v"])
        a = approx[row["rating"]]
        assert a["min"] == vals[0] and a["max"] == vals[-1] and a["n"] == len(vals)
        for p, key in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            share = sum(1 for v in vals if v <= a[key]) / len(vals)
            assert abs(share - p) <= 0.01
