"""Reliability-weighted scores against the same computation in plain Python."""

import os
from collections import defaultdict

import pytest

from cinerank.operators import reliability
from cinerank.operators.reliability import reliability_weighted_means
from cinerank.sources.store import materialize

SCHEMA = "customer_id int, movie_id int, rating int"


def settled(ratings):
    by_movie, by_customer = defaultdict(list), defaultdict(list)
    for customer, movie, stars in ratings:
        by_movie[movie].append((customer, stars))
        by_customer[customer].append((movie, stars))
    weight, scores = defaultdict(lambda: 1.0), {}
    while True:
        before = scores
        scores = {m: sum(weight[c] * s for c, s in r) / sum(weight[c] for c, _ in r) for m, r in by_movie.items()}
        if before and max(abs(scores[m] - before[m]) for m in scores) < 1e-11:
            return scores, dict(weight)
        weight = {c: (len(r) + 1) / (sum((s - scores[m]) ** 2 for m, s in r) + 1) for c, r in by_customer.items()}


def test_an_erratic_customer_counts_less(spark):
    # Three customers agree on four movies; the fourth one gives the opposite stars.
    agreed = {1: 5, 2: 1, 3: 5, 4: 1}
    rows = [(c, m, s) for c in (1, 2, 3) for m, s in agreed.items()] + [(4, m, 6 - s) for m, s in agreed.items()]
    scores, weights = reliability_weighted_means(spark.createDataFrame(rows, SCHEMA))
    expected, expected_weights = settled(rows)
    assert {r["movie_id"]: r["score"] for r in scores.collect()} == pytest.approx(expected, abs=1e-6)
    assert {r["customer_id"]: r["weight"] for r in weights.collect()} == pytest.approx(expected_weights, abs=1e-5)
    first = scores.where("movie_id = 1").first()
    assert first["plain_mean"] == 4 and first["score"] > 4.8


def test_no_ratings_give_no_scores(spark):
    scores, weights = reliability_weighted_means(spark.createDataFrame([], SCHEMA))
    assert (scores.count(), weights.count()) == (0, 0)


def test_rounds_write_nothing(spark, monkeypatch):
    written = []
    monkeypatch.setattr(reliability, "materialize", lambda df, label: written.append(label) or materialize(df, label))
    rows = [(c, m, (c * m) % 5 + 1) for c in range(1, 9) for m in range(1, 6)]
    scores, _ = reliability.reliability_weighted_means(spark.createDataFrame(rows + rows[:7], SCHEMA))
    expected, _ = settled(rows + rows[:7])
    assert {r["movie_id"]: r["score"] for r in scores.collect()} == pytest.approx(expected, abs=1e-6)
    assert len(written) == len(set(written)), "the rounds wrote tables"
