"""Popularity reports: most-rated titles, per-star and per-month leaders,
star breakdowns, star shares, concentration and title-level lookups.

Titles are grouped exactly as stored, so catalog ids sharing a title merge
(pass ``by='movie_id'`` where a report should keep ids apart). All counts
are one aggregation each; the per-group top-k runs on the aggregated rows.
Where a report takes ``weight``, its input may be counted already: the column
says how many rating rows each row stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions import calendar as cal
from cinerank.functions.stars import in_range
from cinerank.operators.joins import small_side
from cinerank.sources.store import materialize
from cinerank.operators.ranking import by_count_then_title, top_k
from cinerank.schemas import STARS


def _rows(weight: str | None, where: Column | None = None) -> Column:
    """Number of rating rows, of those that meet ``where`` if given."""
    one = F.col(weight) if weight else F.lit(1)
    return F.coalesce(F.sum(one if where is None else F.when(where, one)), F.lit(0)).cast("long")


def most_rated_titles(joined: DataFrame, k: int = 10, weight: str | None = None) -> DataFrame:
    """The ``k`` titles with the most joined rows: rank, title, n."""
    counts = joined.groupBy("title").agg(_rows(weight).alias("n"))
    return top_k(counts, by_count_then_title(), k).select("rank", "title", "n")


def most_rated_movie_ids(joined: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movie ids with the most joined rows, ids sharing a title kept apart."""
    counts = joined.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.any_value("title").alias("title")
    )
    ranked = top_k(counts, [F.col("n").desc(), F.col("movie_id").asc()], k)
    return ranked.select("rank", "movie_id", "title", "n")


def title_star_counts(joined: DataFrame, weight: str | None = None) -> DataFrame:
    """Per title: total joined rows and ``rating_1``..``rating_5`` (0 when none)."""
    stars = [_rows(weight, F.col("rating") == F.lit(s)).alias(f"rating_{s}") for s in STARS]
    return joined.groupBy("title").agg(_rows(weight).alias("total"), *stars)


def top_title_star_breakdown(joined: DataFrame, k: int = 10, weight: str | None = None) -> DataFrame:
    """Star-by-star counts of the ``k`` most-rated titles, in one aggregation."""
    ranked = top_k(title_star_counts(joined, weight), by_count_then_title("total"), k)
    return ranked.select("rank", "title", "total", *[f"rating_{s}" for s in STARS])


def top_titles_per_star(joined: DataFrame, k: int = 50, weight: str | None = None) -> DataFrame:
    """For each star 1..5, the ``k`` titles with the most rows of that star."""
    counts = (
        joined.where(in_range(F.col("rating")))
        .groupBy("rating", "title")
        .agg(_rows(weight).alias("n"))
    )
    return top_k(counts, by_count_then_title(), k, partition_by=["rating"]).select(
        "rating", "rank", "title", "n"
    )


def top_titles_per_month(joined: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated titles of every (year, month) of the rating dates."""
    counts = (
        joined.where(F.col("rated_on").isNotNull())
        .groupBy(F.year("rated_on").alias("year"), F.month("rated_on").alias("month"), "title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k(counts, by_count_then_title(), k, partition_by=["year", "month"]).select(
        "year", "month", "rank", "title", "n"
    )


def top_titles_by_mean_rating(joined: DataFrame, k: int = 10, min_ratings: int = 100) -> DataFrame:
    """Highest mean in-range star among titles with at least ``min_ratings`` such rows."""
    stats = (
        joined.where(in_range(F.col("rating")) & F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
        .where(F.col("n") >= F.lit(min_ratings))
    )
    order = [F.col("mean").desc(), F.col("n").desc(), F.col("title").asc()]
    return top_k(stats, order, k).select("rank", "title", "n", "mean")


def star_rating_shares(joined: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per rating value (out-of-range and null included) and its percentage."""
    counts = joined.groupBy("rating").agg(_rows(weight).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("rating", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def popularity_concentration(joined: DataFrame, ks: tuple[int, ...] = (1, 10, 100, 1000)) -> DataFrame:
    """Share of all joined rows held by the ``k`` most-rated movies, per ``k``.

    The global ordering runs on per-movie counts (one row per movie), not on
    rating rows; ties at a cut do not change the sum.
    """
    per_movie = joined.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = per_movie.withColumn("pos", F.row_number().over(Window.orderBy(F.col("n").desc())))
    sums = ranked.agg(
        F.sum("n").alias("total"),
        *[F.sum(F.when(F.col("pos") <= F.lit(k), F.col("n"))).alias(f"top_{k}") for k in ks],
    )
    rows = ", ".join(f"{k}, COALESCE(top_{k}, 0)" for k in ks)
    return sums.selectExpr(f"stack({len(ks)}, {rows}) AS (k, n_top)", "total").select(
        F.col("k").cast("int").alias("k"),
        F.col("n_top").cast("bigint").alias("n_top"),
        F.try_divide(F.col("n_top"), F.col("total")).cast("double").alias("share"),
    )


def ratings_by_release_decade(joined: DataFrame) -> DataFrame:
    """Movies, rows and in-range mean per release decade (null year -> null decade)."""
    decade = (F.floor(F.col("release_year") / F.lit(10)) * F.lit(10)).cast("int")
    return joined.groupBy(decade.alias("decade")).agg(
        F.count_distinct("movie_id").alias("n_movies"),
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(in_range(F.col("rating")), F.col("rating"))).alias("mean_rating"),
    )


def title_star_count(joined: DataFrame, questions: DataFrame) -> DataFrame:
    """Answer (title, star) questions: joined rows with that exact title and star.

    ``questions`` has columns ``title`` and ``star``; values are matched by
    equality as data, never spliced into query text, so any character works.
    """
    counts = (
        joined.where(F.col("title").isNotNull() & F.col("rating").isNotNull())
        .groupBy("title", F.col("rating").alias("star"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return questions.join(counts, ["title", "star"], "left").select(
        "title", "star", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def title_star_questions(titles: DataFrame) -> DataFrame:
    """Every distinct non-null catalog title paired with each star 1..5."""
    return (
        titles.where(F.col("title").isNotNull())
        .select("title")
        .distinct()
        .select("title", F.explode(F.array(*[F.lit(s) for s in STARS])).alias("star"))
    )


def shared_title_groups(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles held by two or more catalog ids, with their ids and rating rows."""
    groups = (
        titles.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.size("movie_ids") >= F.lit(2))
    )
    members = groups.select("title", F.explode("movie_ids").alias("_id"))
    per_movie = ratings.where(F.col("movie_id").isNotNull()).groupBy(
        F.col("movie_id").cast("bigint").alias("_id")
    ).agg(F.count(F.lit(1)).alias("_n"))
    n_ratings = members.join(per_movie, "_id", "left").groupBy("title").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_ratings")
    )
    return groups.join(n_ratings, "title").select(
        "title", "movie_ids", F.size("movie_ids").cast("int").alias("n_ids"), "n_ratings"
    )


def by_weekday(joined: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per ISO weekday (Monday = 1), with the short English name."""
    d = F.col("rated_on")
    return joined.groupBy(cal.day_no(d).alias("day_no"), cal.weekday_name(d).alias("weekday")).agg(
        _rows(weight).alias("n")
    )


def by_month(joined: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per calendar month pooled over years, with the English month name."""
    d = F.col("rated_on")
    return joined.groupBy(cal.month_no(d).alias("month_no"), cal.month_name(d).alias("month")).agg(
        _rows(weight).alias("n")
    )


def by_year_month(joined: DataFrame) -> DataFrame:
    """Monthly series: rows, in-range rows and their mean star per (year, month)."""
    return (
        joined.where(F.col("rated_on").isNotNull())
        .groupBy(F.year("rated_on").alias("year"), F.month("rated_on").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(in_range(F.col("rating"))).alias("n_valid"),
            F.avg(F.when(in_range(F.col("rating")), F.col("rating"))).alias("mean_rating"),
        )
    )


def star_mix_by_weekday(joined: DataFrame) -> DataFrame:
    """All 35 (weekday, star) cells with counts and the share of the weekday."""
    counts = (
        joined.where(F.col("rated_on").isNotNull() & in_range(F.col("rating")))
        .groupBy(cal.day_no(F.col("rated_on")).alias("day_no"), "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = joined.sparkSession
    grid = spark.range(1, 8).select(F.col("id").cast("int").alias("day_no")).select(
        "day_no", F.explode(F.array(*[F.lit(s) for s in STARS])).alias("rating")
    )
    cells = grid.join(counts, ["day_no", "rating"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    day_total = F.sum("n").over(Window.partitionBy("day_no"))
    return cells.select(
        "day_no", "rating", "n", F.when(day_total > 0, F.col("n") / day_total).alias("share")
    )


def with_calendar_names(joined: DataFrame) -> DataFrame:
    """Add English ``weekday`` and ``month`` names of ``rated_on`` to every row."""
    d = F.col("rated_on")
    return joined.withColumn("weekday", cal.weekday_name(d)).withColumn("month", cal.month_name(d))


def yearly_trend(joined: DataFrame, ranked_titles: DataFrame) -> DataFrame:
    """Per ranked title and rating year: rows and in-range mean star.

    ``ranked_titles`` (``rank, title``) is a short list, broadcast after a
    size check; a null title is matched null-safely.
    """
    picked = small_side(materialize(ranked_titles.select("rank", F.col("title").alias("_t")), "ranked_titles"))
    rows = joined.where(F.col("rated_on").isNotNull()).join(picked, joined["title"].eqNullSafe(picked["_t"]))
    return rows.groupBy("rank", "title", F.year("rated_on").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(in_range(F.col("rating")), F.col("rating"))).alias("mean_rating"),
    )
