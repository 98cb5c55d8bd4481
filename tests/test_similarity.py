"""Similar titles and near-equal titles against plain comparisons of all pairs."""

import os
import random
from collections import defaultdict

import pytest

from cinerank.operators import near_titles, similarity


def test_tally_of_many_tiles_and_blocks(spark):
    chance = random.Random(2)
    likes = [(chance.randrange(120), chance.choice([3, 10, 11, 40, 41, 42, 700, 2_000_000_000])) for _ in range(500)]
    likes += [(1, i) for i in range(60)] + [(None, 3), (5, None)]
    table = spark.createDataFrame(likes, "customer_id int, movie_id int")
    fans = defaultdict(set)
    for customer, movie in likes:
        if customer is not None and movie is not None:
            fans[movie].add(customer)
    want = []
    for movie, liked_by in fans.items():
        others = [(-len(liked_by & f) / len(liked_by | f), other, len(liked_by & f)) for other, f in fans.items() if other != movie and liked_by & f]
        want += [(movie, rank, other, n, -s) for rank, (s, other, n) in enumerate(sorted(others)[:4], 1)]
    for limits in ({}, {"tally_bytes": 1000, "block_likes": 50}):
        assert sorted(map(tuple, similarity.similar_titles(table, k=4, **limits).collect())) == sorted(want), limits
    assert similarity.similar_titles(table.limit(0)).count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (x != y)))
        row = now
    return row[-1]


def test_no_near_title_is_missed(spark):
    chance = random.Random(4)
    short = ["", "a", "é", "ab", "abc", "𝄞b", "aé𝄞"]
    words = short + ["".join(chance.choices("abé𝄞 ", k=chance.randrange(3, 14))) for _ in range(150)] + ["ab" * 200, "ba" * 200, "ab" * 199 + "a"]
    table = spark.createDataFrame([(w,) for w in [*words, None, "ab"]], "title string")
    for edits in (0, 1, 2):
        got = {(r["a"], r["b"]): r["distance"] for r in near_titles.near_matches(table, table, edits).collect()}
        distances = {(a, b): _distance(a, b) for a in words for b in words if abs(len(a) - len(b)) <= edits}
        assert got == {pair: n for pair, n in distances.items() if n <= edits}
