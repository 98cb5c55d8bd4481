"""Bounded-memory approximate aggregates for data too large for exact answers.

Each runs in one pass with a fixed-size sketch per group that merges
map-side: HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
percentiles, and a frequent-items sketch for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_raters_per_title(joined: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per title: exact rows and approximate distinct non-null customers.

    The estimate is capped by the exact count of non-null customer values,
    a true upper bound of the distinct count.
    """
    return joined.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("customer_id", rsd).alias("_approx"),
        F.count("customer_id").alias("_nonnull"),
    ).select("title", "n_rows", F.least("_approx", "_nonnull").alias("approx_customers"))


def approx_activity_percentiles(
    joined: DataFrame, ps: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of joined rows per customer, plus the exact customer count."""
    per_customer = joined.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    summary = per_customer.agg(
        F.percentile_approx("c", list(ps), accuracy).alias("_v"), F.count(F.lit(1)).alias("n_customers")
    )
    rows = summary.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("_v").alias("v"))).alias(
            "_i", "_e"
        ),
        "n_customers",
    )
    return rows.select(F.col("_e.p").alias("p"), F.col("_e.v").cast("bigint").alias("value"), "n_customers")


def approx_most_rated_titles(joined: DataFrame, k: int = 10, max_items_tracked: int = 16384) -> DataFrame:
    """Approximate ``k`` most-rated titles from a frequent-items sketch.

    A null title is one group: titles are keyed as ``'t:' + title`` and a
    null as ``'n'`` so the sketch never sees a null and no title collides
    with the null key.
    """
    key = F.when(F.col("title").isNull(), F.lit("n")).otherwise(F.concat(F.lit("t:"), F.col("title")))
    top = joined.select(key.alias("_key")).agg(
        F.expr(f"approx_top_k(_key, {int(k)}, {int(max_items_tracked)})").alias("_top")
    )
    rows = top.select(F.posexplode("_top").alias("_pos", "_e"))
    title = F.when(F.col("_e.item") == F.lit("n"), F.lit(None).cast("string")).otherwise(
        F.expr("substring(_e.item, 3)")
    )
    return rows.select(
        (F.col("_pos") + 1).cast("int").alias("rank"), title.alias("title"), F.col("_e.count").cast("bigint").alias("approx_n")
    )
