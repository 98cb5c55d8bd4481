"""Ranges of the test error against resampling row by row."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators.resampling import error_ranges
from cinerank.plans import models
from tests.conftest import data_root


def by_rows(rating, prediction, mean, resamples=4000):
    drawn = np.random.default_rng(7).integers(0, len(rating), (resamples, len(rating)))
    rmse, base = [np.sqrt(((rating - p) ** 2)[drawn].mean(axis=1)) for p in (prediction, np.full(len(rating), mean))]
    return [*np.quantile(rmse, [0.025, 0.975]), *np.quantile(base - rmse, [0.025, 0.975])]


def check(got, rating, prediction, mean):
    rmse, base = [np.sqrt(np.mean((rating - p) ** 2)) for p in (prediction, mean)]
    assert got["n_scored"] == len(rating)
    assert [got["rmse"], got["baseline_rmse"], got["gain"]] == pytest.approx([rmse, base, base - rmse], abs=1e-9)
    low, high, gain_low, gain_high = by_rows(rating, prediction, mean)
    assert [got["rmse_low"], got["rmse_high"]] == pytest.approx([low, high], abs=0.1 * (high - low))
    assert [got["gain_low"], got["gain_high"]] == pytest.approx([gain_low, gain_high], abs=0.1 * (gain_high - gain_low))


@pytest.mark.parametrize("n", [6, 3000])
def test_ranges_equal_those_of_drawn_rows(spark, n):
    random = np.random.default_rng(1)
    rating = random.integers(1, 6, n)
    prediction = (0.6 * rating + 1.2 + random.normal(0, 0.7, n)).astype("float32").astype("float64")
    scored = spark.createDataFrame(list(zip(rating.tolist(), prediction.tolist())), "rating int, prediction double")
    got = error_ranges(scored, F.lit(3.1)).first()
    check(got, rating, prediction, 3.1)
    assert got == error_ranges(scored.repartition(3), F.lit(3.1)).first()


def test_ranges_of_a_trained_model(spark):
    base, root = os.path.join(data_root(), "sf0.01"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = models.model_gain_confidence(spark, base, root).first()
    tm = models.first_file_model(spark, base, root, "model_gain_confidence")
    scored = tm.scored.toPandas()
    check(got, scored["rating"].to_numpy(), scored["prediction"].to_numpy("float64"), tm.train.agg(F.avg("rating")).first()[0])


def test_no_scored_rows_give_no_ranges(spark):
    got = error_ranges(spark.createDataFrame([], "rating int, prediction float"), F.lit(None).cast("double")).first()
    assert tuple(got) == (0, *[None] * 7)
