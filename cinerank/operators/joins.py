"""Joins of rating facts to the title catalog, with a checked broadcast.

The catalog is a dimension table (tens of thousands of rows) while ratings
grow without bound. Broadcasting the catalog turns the enrich join into a
map-side hash join: no shuffle of the ratings, and no skew from a movie that
holds a large share of all rows. The broadcast is only requested after the
side's row count is checked; beyond the limit the join is left to Spark's
planner (sort-merge or shuffled hash, with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is explicitly broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


ENRICHED_COLUMNS = ["movie_id", "customer_id", "rating", "rated_on", "release_year", "title", "source_file"]


def enrich(ratings: DataFrame, titles: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner-join rating rows to their catalog entry on ``movie_id``.

    Ratings with a null or unknown movie id drop; nothing else is filtered,
    and repeated rating rows stay repeated (catalog ids are unique). The
    ratings' 32-bit id is compared by value with the catalog's 64-bit id.
    """
    cat = titles.select(
        F.col("movie_id").alias("_cat_id"), "release_year", "title"
    )
    cat = small_side(cat, max_broadcast_rows)
    joined = ratings.join(cat, ratings["movie_id"].cast("bigint") == cat["_cat_id"], "inner")
    cols = [c for c in ENRICHED_COLUMNS if c in joined.columns]
    return joined.select(*cols)


def catalog_ids(titles: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Distinct catalog ids as ``_cat_id`` (bigint), broadcast when small."""
    ids = titles.select(F.col("movie_id").alias("_cat_id")).where(F.col("_cat_id").isNotNull()).distinct()
    return small_side(ids, max_broadcast_rows)


def with_catalog_flag(ratings: DataFrame, titles: DataFrame, flag: str = "in_catalog") -> DataFrame:
    """Add a boolean column telling whether each row's movie is in the catalog."""
    ids = catalog_ids(titles).withColumn(flag, F.lit(True))
    out = ratings.join(ids, ratings["movie_id"].cast("bigint") == ids["_cat_id"], "left")
    return out.drop("_cat_id").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
