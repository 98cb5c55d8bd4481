"""Sources and sinks: headerless CSV round trip, multi-file union, views with bound values."""

import os
import tempfile

from pyspark.sql import functions as F

from cinerank.schemas import FLAT_RATINGS
from cinerank.sources import csv_io, tables
from cinerank.sources.store import TableStore


def test_csv_round_trip_keeps_nulls_and_repeats(spark, sf001):
    ratings = tables.movie_ratings(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    path = csv_io.write_ratings_csv(store, ratings)
    back = csv_io.read_ratings_csv(spark, path, FLAT_RATINGS)
    cols = ["movie_id", "customer_id", "rating", "rated_on"]
    assert back.exceptAll(ratings.select(*cols)).count() == 0
    assert ratings.select(*cols).exceptAll(back).count() == 0
    first_line = spark.read.text(path).first()[0]
    assert first_line.count(",") == 3 and not first_line.startswith("movie_id")


def test_multi_file_read_is_a_union_all(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in (("a.csv", "1,2,3,2005-01-01\n1,2,3,2005-01-01\n"), ("b.csv", "4,,5,\n")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    both = csv_io.read_ratings_csv(spark, [os.path.join(folder, "a.csv"), os.path.join(folder, "b.csv")], FLAT_RATINGS)
    assert both.count() == 3
    assert both.where(F.col("customer_id").isNull() & F.col("rated_on").isNull()).count() == 1
    again = tables.combine(both, both)
    assert again.count() == 6


def test_views_with_bound_values(spark, sf001):
    tables.register_views(spark, sf001, ["movie_titles"])
    some = tables.movie_titles(spark, sf001).where(F.col("title").contains('"')).first()
    if some is None:
        some = tables.movie_titles(spark, sf001).where(F.col("title").isNotNull()).first()
    got = spark.sql("SELECT movie_id FROM movie_titles WHERE title = :t", args={"t": some["title"]}).collect()
    assert some["movie_id"] in [r[0] for r in got]
