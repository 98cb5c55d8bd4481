"""Row numbering independent of partitioning; approximate aggregates within bounds."""

import os
import tempfile

from pyspark.sql import functions as F

from cinerank.operators import approx, rows
from cinerank.plans.common import joined_ratings
from cinerank.sources.store import TableStore

ORDER = ["movie_id", "customer_id", "rated_on", "rating", "source_file"]


def test_row_numbers_gap_free_and_partition_independent(spark, sf001):
    ratings = spark.read.parquet(os.path.join(sf001, "movie_ratings.parquet"))
    order = [F.col(c).asc_nulls_first() for c in ORDER]
    a = rows.with_row_index(ratings, order, num_partitions=3)
    b = rows.with_row_index(ratings.repartition(11), order, num_partitions=17)
    got_a = sorted(tuple(r) for r in a.select("row_no", *ORDER).collect())
    got_b = sorted(tuple(r) for r in b.select("row_no", *ORDER).collect())
    assert got_a == got_b
    assert [r[0] for r in got_a] == list(range(1, ratings.count() + 1))


def test_zip_rows_pairs_by_position(spark):
    a = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(30,), (10,), (20,)], "w int")
    z = rows.zip_rows(a, b, [F.col("k")], [F.col("w")]).orderBy("row_no").collect()
    assert [(r["v"], r["w"]) for r in z] == [("a", 10), ("b", 20), ("c", 30)]


def test_approx_distinct_within_bound(spark, sf001):
    joined = joined_ratings(spark, sf001)
    exact = {r["title"]: r["d"] for r in joined.groupBy("title").agg(F.count_distinct("customer_id").alias("d")).collect()}
    for r in approx.approx_distinct_raters_per_title(joined).collect():
        assert abs(r["approx_customers"] - exact[r["title"]]) <= max(10, 0.1 * exact[r["title"]])
        assert r["approx_customers"] <= r["n_rows"]


def test_approx_percentiles_within_rank_bound(spark, sf001):
    joined = joined_ratings(spark, sf001)
    counts = sorted(r["c"] for r in joined.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("c")).collect())
    out = approx.approx_activity_percentiles(joined).orderBy("p").collect()
    n = len(counts)
    values = [r["value"] for r in out]
    assert values == sorted(values)
    for r in out:
        assert r["n_customers"] == n and r["value"] in set(counts)
        below = sum(1 for c in counts if c < r["value"]) / n
        upto = sum(1 for c in counts if c <= r["value"]) / n
        assert below - 0.01 <= r["p"] <= upto + 0.01


def test_approx_top_titles_within_bound(spark, sf001):
    joined = joined_ratings(spark, sf001)
    total = joined.count()
    exact = {r["title"]: r["n"] for r in joined.groupBy("title").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = approx.approx_most_rated_titles(joined).orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, 11))
    for r in out:
        assert abs(r["approx_n"] - exact[r["title"]]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {t for t, n in exact.items() if n > tenth + 0.002 * total}
    assert must <= {r["title"] for r in out}
    assert [r["approx_n"] for r in out] == sorted((r["approx_n"] for r in out), reverse=True)


def test_row_numbers_spread_a_run_of_identical_rows(spark):
    # A third of the rows are copies of one row.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).cast("int").alias("k"),
        F.lit("x").alias("v"),
    )
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    out = rows.with_row_index(df, [F.col("k"), F.col("v")], num_partitions=6, store=store)
    got = sorted((r["row_no"], r["k"]) for r in out.collect())
    assert [n for n, _ in got] == list(range(1, 3001))
    assert [k for _, k in got] == sorted(k for _, k in got)
    sizes = [r["count"] for r in store.read("positioned_rows").groupBy("_pid").count().collect()]
    assert max(sizes) < 1000
