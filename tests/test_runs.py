"""End-to-end runs: stage counts equal the single jobs, and reruns resume or replace."""

import os
import tempfile

import pytest

from cinerank.plans import models


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_checkpointed_training_resumes(spark, sf0001):
    root = _fresh()
    first = models.als_checkpointed_training(spark, sf0001, root).collect()[0]
    second = models.als_checkpointed_training(spark, sf0001, root).collect()[0]
    assert (first["resumed"], second["resumed"]) == (False, True)
    assert (first["n_train"], first["n_test"], first["n_scored"]) == (second["n_train"], second["n_test"], second["n_scored"])
    assert abs(first["rmse"] - second["rmse"]) < 1e-9
