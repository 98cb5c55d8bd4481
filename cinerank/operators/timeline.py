"""What was known at each point of the rating history, and when customers were active."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.sources.store import materialize

#: Ratings that a task sorts and counts by customer. They take little room when moved, so their size says less than their number.
ROWS_PER_TASK = 500_000


def point_in_time_features(ratings: DataFrame) -> DataFrame:
    """Every rating with the number and mean of its movie's and its customer's ratings on earlier days.

    Expects complete rows. A movie's ratings are counted month by month, and the
    months before are looked up, so that those of a popular movie stay spread over tasks.
    Rows are moved twice: once by customer, once by movie and month.
    """
    month = F.trunc("rated_on", "month").alias("month")
    rows = ratings.select("movie_id", "customer_id", "rating", "rated_on")
    months = rows.groupBy("movie_id", month).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    earlier = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("movie_id", "month", F.sum("n").over(earlier).alias("months_n"), F.sum("total").over(earlier).alias("months_total"))
    day = F.date_diff("rated_on", F.lit(datetime.date(1970, 1, 1)))

    def until_yesterday(*key: str):
        return Window.partitionBy(*key).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)

    def known(rows: DataFrame, name: str, *key: str) -> DataFrame:
        before = until_yesterday(*key)
        total = F.coalesce(F.sum("rating").over(before), F.lit(0))
        return rows.select("*", F.count(F.lit(1)).over(before).alias(f"{name}_n"), total.alias(f"{name}_total"))

    # Whole numbers travel, since they take less room than means.
    both = known(known(rows, "customer", "customer_id").select("*", month), "days", "movie_id", "month").join(months, ["movie_id", "month"])
    movie_n = F.col("days_n") + F.coalesce("months_n", F.lit(0))
    movie_mean = F.try_divide(F.col("days_total") + F.coalesce("months_total", F.lit(0)), movie_n)
    return both.select(
        *rows.columns, movie_n.alias("movie_n"), movie_mean.alias("movie_mean"),
        "customer_n", F.try_divide("customer_total", "customer_n").alias("customer_mean"), (F.col("rating") - movie_mean).alias("error"),
    )


def active_periods(ratings: DataFrame, longest_break: int = 30) -> DataFrame:
    """The periods in which each customer rated without a break of more than ``longest_break`` days.

    Expects rows with a customer and a day. ``break_days`` is the time since the period before, null for the first.
    """
    in_order = Window.partitionBy("customer_id").orderBy("rated_on")
    since = F.date_diff("rated_on", F.lag("rated_on").over(in_order))
    # Dealt out by customer first, a customer's rows are counted, cut and added up where they lie.
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // ROWS_PER_TASK))
    days = ratings.select("customer_id", "rated_on").repartition(tasks, "customer_id")
    days = days.groupBy("customer_id", "rated_on").agg(F.count(F.lit(1)).alias("n")).withColumn("since", since)
    period = F.lit(1) + F.count_if(F.col("since") > longest_break).over(in_order)
    return days.withColumn("period", period.cast("int")).groupBy("customer_id", "period").agg(
        F.min("rated_on").alias("first_on"), F.max("rated_on").alias("last_on"),
        F.count(F.lit(1)).alias("n_days"), F.sum("n").alias("n_ratings"),
        F.max(F.when(F.col("since") > longest_break, F.col("since"))).alias("break_days"),
    )


def share_changes(ratings: DataFrame, first: datetime.date, last: datetime.date, least_score: float = 10.0) -> DataFrame:
    """For each movie the month from which its share of all ratings differs most from before.

    Expects rated days between ``first`` and ``last``. The score is a
    log-likelihood ratio: how much better two shares explain the movie's
    ratings than one. ``changed`` tells whether it reaches ``least_score``.
    Only counts for each movie and month are compared, never single ratings.
    """
    month = F.trunc("rated_on", "month")
    counts = materialize(ratings.groupBy("movie_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n")), "monthly_ratings")
    calendar = F.sequence(F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"), F.expr("INTERVAL 1 MONTH"))

    def before_and_after(rows: DataFrame, key: list[str], a: str, b: str) -> DataFrame:
        """Rows before each calendar month and from it on."""
        grid = rows.select(*key).distinct().select(*key, F.explode(calendar).alias("month"))
        months = grid.join(rows, [*key, "month"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
        of_key = Window.partitionBy(*key)
        before = F.sum("n").over(of_key.orderBy("month")) - F.col("n")
        return months.select(*key, "month", before.alias(a), (F.sum("n").over(of_key) - before).alias(b))

    everything = counts.groupBy("month").agg(F.sum("n").alias("n"))
    # One row for each month of the calendar.
    totals = F.broadcast(before_and_after(everything, [], "all_before", "all_after"))
    sides = before_and_after(counts, ["movie_id"], "before", "after").join(totals, "month")

    def term(own: str, all_own: str) -> Column:
        ratio = F.col(own) * (F.col("all_before") + F.col("all_after")).cast("double") / (F.col(all_own) * (F.col("before") + F.col("after")).cast("double"))
        return F.when(F.col(own) > 0, F.col(own) * F.log(ratio)).otherwise(0.0)

    score = F.when((F.col("all_before") > 0) & (F.col("all_after") > 0), term("before", "all_before") + term("after", "all_after"))
    scored = sides.withColumn("score", score).withColumn("best", F.max("score").over(Window.partitionBy("movie_id")))
    shares = F.struct(
        "month", (F.col("before") / F.col("all_before")).alias("share_before"), (F.col("after") / F.col("all_after")).alias("share_after"), "score"
    )
    # Equal scores may differ by rounding; the earliest month counts.
    found = scored.groupBy("movie_id").agg(F.min(F.when(F.col("score") >= F.col("best") - 1e-9, shares)).alias("found"))
    return found.select("movie_id", "found.*", F.coalesce(F.col("found.score") >= least_score, F.lit(False)).alias("changed"))
