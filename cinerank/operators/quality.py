"""Data-quality operators for the rating history and the title catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.stars import in_range
from cinerank.operators.joins import with_catalog_flag
from cinerank.schemas import HISTORY_FIRST_DAY, HISTORY_LAST_DAY

RATING_COLUMNS = ["movie_id", "customer_id", "rating", "rated_on", "source_file"]
KEY_FIELDS = ["movie_id", "customer_id", "rating", "rated_on"]


def _outside_history(d):
    return (d < F.lit(HISTORY_FIRST_DAY)) | (d > F.lit(HISTORY_LAST_DAY))


def validate_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``reason``: the first defect of each row, or null for a valid row.

    Checks in order: a null field, a star outside 1..5, a date outside the
    history span, a movie missing from the catalog.
    """
    flagged = with_catalog_flag(ratings, titles, "_known")
    any_null = F.lit(False)
    for c in KEY_FIELDS:
        any_null = any_null | F.col(c).isNull()
    reason = (
        F.when(any_null, F.lit("null_field"))
        .when(~in_range(F.col("rating")), F.lit("rating_range"))
        .when(_outside_history(F.col("rated_on")), F.lit("date_range"))
        .when(~F.col("_known"), F.lit("unknown_movie"))
    )
    return flagged.select(*RATING_COLUMNS, reason.alias("reason"))


def drop_incomplete(ratings: DataFrame) -> DataFrame:
    """Rows where no column is null; values and repeats are left unchanged."""
    return ratings.na.drop(how="any")


def exact_duplicates(ratings: DataFrame, cols: list[str] = RATING_COLUMNS) -> DataFrame:
    """Groups of rows equal in every column (null equals null) with two or more copies."""
    return ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (movie, customer): the latest complete in-range rating.

    Equal dates go to the higher star. ``max`` over a struct (date, rating)
    is an ordinary partial aggregate, so no window sorts whole groups.
    """
    ok = ratings.where(
        F.col("movie_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("rated_on").isNotNull()
        & in_range(F.col("rating"))
    )
    best = ok.groupBy("movie_id", "customer_id").agg(
        F.max(F.struct("rated_on", "rating")).alias("_best"), F.count(F.lit(1)).alias("n_rows")
    )
    return best.select(
        "movie_id", "customer_id", F.col("_best.rating").alias("rating"),
        F.col("_best.rated_on").alias("rated_on"), "n_rows",
    )


QUALITY_CHECKS = [
    "rows", "null_movie", "null_customer", "null_rating", "null_date", "rating_range",
    "date_range", "unknown_movie", "repeat_rows", "repeat_pairs",
]


def rating_quality_report(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Count every defect kind per source file; 0 where a file has none.

    One chain of aggregations, with no branch that rescans the table:
    distinct rows with their multiplicity, then per (file, movie, customer)
    pair, then per file. Each
    check is a weighted count along the way, and the catalog test runs on
    the pair level against the broadcast catalog ids.
    """
    k = F.col("_k")
    m, c, r, d = (F.col(x) for x in KEY_FIELDS)

    def weighted(cond):
        return F.sum(F.when(cond, k).otherwise(F.lit(0)))

    # Both groupings aggregate map-side before their shuffle, so a group of
    # identical rows (or one pair) holding a large share of the table is
    # collapsed in every task instead of landing whole in one.
    rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    pairs = rows.groupBy("source_file", "movie_id", "customer_id").agg(
        F.sum(k).alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        weighted(r.isNull()).alias("_null_rating"),
        weighted(d.isNull()).alias("_null_date"),
        weighted(r.isNotNull() & ~r.between(1, 5)).alias("_rating_range"),
        weighted(d.isNotNull() & _outside_history(d)).alias("_date_range"),
    )
    flagged = with_catalog_flag(pairs, titles, "_known")
    n = F.col("_rows")
    per_file = flagged.groupBy("source_file").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(m.isNull(), n).otherwise(0)).alias("null_movie"),
        F.sum(F.when(c.isNull(), n).otherwise(0)).alias("null_customer"),
        F.sum("_null_rating").alias("null_rating"),
        F.sum("_null_date").alias("null_date"),
        F.sum("_rating_range").alias("rating_range"),
        F.sum("_date_range").alias("date_range"),
        F.sum(F.when(m.isNotNull() & ~F.col("_known"), n).otherwise(0)).alias("unknown_movie"),
        (F.sum(n) - F.sum("_distinct")).alias("repeat_rows"),
        (F.sum(F.when(m.isNotNull() & c.isNotNull(), n).otherwise(0)) - F.count_if(m.isNotNull() & c.isNotNull())).alias(
            "repeat_pairs"
        ),
    )
    stack = ", ".join(f"'{name}', CAST(`{name}` AS BIGINT)" for name in QUALITY_CHECKS)
    return per_file.selectExpr("source_file", f"stack({len(QUALITY_CHECKS)}, {stack}) AS (check, n)")


def per_file_join_counts(ratings: DataFrame, titles: DataFrame, total_label: str = "all") -> DataFrame:
    """Rows, joined rows and dropped rows per source file plus a total row."""
    flagged = with_catalog_flag(ratings.select("source_file", "movie_id"), titles, "_known")
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_known")).alias("n_joined")
    )
    total = per_file.agg(
        F.lit(total_label).alias("source_file"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_joined").cast("bigint").alias("n_joined"),
    )
    both = per_file.unionByName(total)
    return both.select("source_file", "n_rows", "n_joined", (F.col("n_rows") - F.col("n_joined")).alias("n_dropped"))


def orphan_movie_ratings(ratings: DataFrame, titles: DataFrame, update_ids: DataFrame) -> DataFrame:
    """Per movie id missing from the catalog: rows, date span, and whether updates supply it.

    ``update_ids`` holds the ``movie_id`` values of accepted catalog update lines.
    """
    orphans = with_catalog_flag(
        ratings.where(F.col("movie_id").isNotNull()).select("movie_id", "rated_on"), titles, "_known"
    ).where(~F.col("_known"))
    per_movie = orphans.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("rated_on").alias("first_on"), F.max("rated_on").alias("last_on")
    )
    supplied = update_ids.select(F.col("movie_id").cast("bigint").alias("_uid")).distinct().withColumn(
        "in_updates", F.lit(True)
    )
    out = per_movie.join(supplied, per_movie["movie_id"].cast("bigint") == supplied["_uid"], "left")
    return out.select(
        "movie_id", "n", "first_on", "last_on", F.coalesce(F.col("in_updates"), F.lit(False)).alias("in_updates")
    )


def catalog_quality_report(titles: DataFrame) -> DataFrame:
    """One-row profile of catalog defects: nulls, padding, non-ASCII, shared titles.

    Built as a chain of aggregations (per title, per lower-cased title, then
    overall), so shared titles and case variants need no self-join.
    """
    t = F.col("title")
    per_title = titles.groupBy("title").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("release_year").isNull()).alias("null_year"),
        F.min("release_year").alias("min_year"),
        F.max("release_year").alias("max_year"),
    )
    per_lower = per_title.groupBy(F.lower(t).alias("_low")).agg(
        F.sum("ids").alias("ids"),
        F.sum("null_year").alias("null_year"),
        F.sum(F.when(t.isNull(), F.col("ids")).otherwise(0)).alias("null_title"),
        F.sum(F.when(t.rlike(r"(?U)\A\s|\s\z"), F.col("ids")).otherwise(0)).alias("padded_title"),
        F.sum(F.when(t.rlike(r"[^\x00-\x7F]"), F.col("ids")).otherwise(0)).alias("non_ascii_title"),
        F.count_if(t.isNotNull() & (F.col("ids") >= 2)).alias("shared_titles"),
        F.count(t).alias("spellings"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
    )
    return per_lower.agg(
        F.coalesce(F.sum("ids"), F.lit(0)).cast("bigint").alias("n_titles"),
        F.coalesce(F.sum("null_year"), F.lit(0)).cast("bigint").alias("null_year"),
        F.coalesce(F.sum("null_title"), F.lit(0)).cast("bigint").alias("null_title"),
        F.coalesce(F.sum("padded_title"), F.lit(0)).cast("bigint").alias("padded_title"),
        F.coalesce(F.sum("non_ascii_title"), F.lit(0)).cast("bigint").alias("non_ascii_title"),
        F.coalesce(F.sum("shared_titles"), F.lit(0)).cast("bigint").alias("shared_titles"),
        F.count_if(F.col("_low").isNotNull() & (F.col("spellings") >= 2)).alias("case_variants"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
    )
