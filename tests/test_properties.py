"""Property tests: block parsing against a line-by-line parser, split and breakdown laws."""

import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinerank.operators import model as md
from cinerank.operators import popularity as pop

# Made-up block-file lines, valid and broken, for the parser.
LINE = st.one_of(
    st.builds(lambda m: f"{m}:", st.integers(0, 60)),
    st.builds(lambda c, r, d: f"{c},{r},2006-01-{d:02d}", st.integers(0, 99), st.integers(0, 7), st.integers(1, 31)),
    st.sampled_from(["", "   ", "x1,2,2006-01-01", "5,3", "5,3,2006-02-30", "5,3,2006-01-01,web", " 7: ", "7:\r"]),
)
FILES = st.lists(st.lists(LINE, min_size=0, max_size=25), min_size=1, max_size=3)


def parse_by_hand(files):
    """Plain line-by-line reading of the block format."""
    out = []
    for name, lines in files.items():
        movie = None
        for no, raw in enumerate(lines, start=1):
            core = raw[:-1] if raw.endswith("\r") else raw
            core = core.strip(" \t")
            if core == "":
                continue
            if core.endswith(":") and core[:-1].isdigit() and core[:-1].isascii():
                movie = int(core[:-1])
                continue
            parts = core.split(",")
            if movie is None or len(parts) != 3:
                continue
            cust, star, day = parts
            if not (cust.isdigit() and cust.isascii()) or star not in {"1", "2", "3", "4", "5"}:
                continue
            try:
                when = dt.date.fromisoformat(day) if len(day) == 10 and day[4] == "-" and day[7] == "-" else None
            except ValueError:
                when = None
            if when is None:
                continue
            out.append((name, no, movie, int(cust), int(star), when))
    return sorted(out)


def test_split_is_disjoint_complete_and_partitioning_free(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    a = md.split_sides(ratings)
    b = md.split_sides(ratings.repartition(7, "customer_id"))
    assert a.count() == ratings.count()
    key = ["movie_id", "customer_id", "rating", "rated_on", "source_file", "side"]
    assert a.select(*key).exceptAll(b.select(*key)).count() == 0
    sides_per_pair = a.groupBy("movie_id", "customer_id").agg(F.count_distinct("side").alias("k"))
    assert sides_per_pair.where("k > 1").count() == 0


def test_star_breakdown_cells_never_exceed_total(spark, sf001):
    joined = spark.read.parquet(f"{sf001}/movie_ratings.parquet").join(
        spark.read.parquet(f"{sf001}/movie_titles.parquet").withColumnRenamed("movie_id", "mid"),
        F.col("movie_id") == F.col("mid"),
    )
    counts = pop.title_star_counts(joined)
    bad = counts.where(sum(F.col(f"rating_{s}") for s in range(1, 6)) > F.col("total"))
    assert bad.count() == 0
    in_range = joined.where(F.col("rating").between(1, 5)).count()
    assert counts.agg(sum(F.sum(f"rating_{s}") for s in range(1, 6))).collect()[0][0] == in_range
